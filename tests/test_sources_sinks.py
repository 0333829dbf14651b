"""Small sources and sinks: literal rows, landed CSV files, the console sink,
unions and connects."""

import os

from pyspark.sql import functions as F

from teleflow.operators.union import connect, union_all
from teleflow.plans.ingest import read_csv_call_files
from teleflow.sources.collection import from_collection


def test_from_collection(spark):
    df = from_collection(spark, [(10,), (15,), (20,)], "value int")
    assert [r.value for r in df.collect()] == [10, 15, 20]


def test_union_keeps_duplicates_and_connect_maps_each_side(spark):
    a = from_collection(spark, [(1,), (2,), (3,)], "value int")
    b = from_collection(spark, [(5,), (2,)], "value int")
    c = from_collection(spark, [(6,), (2,)], "value int")
    d = from_collection(spark, [(7,), (2,)], "value int")
    merged = union_all(a, b, c, d)
    assert merged.count() == 9 and merged.filter("value = 2").count() == 4
    words = from_collection(spark, [("a",), ("b",), ("c",)], "value string")
    both = connect(a, {"number": F.col("value")}, words, {"text": F.col("value")})
    assert both.count() == 6
    assert both.filter(F.col("number").isNotNull()).count() == 3


def test_read_csv_call_files(spark, scratch):
    path = os.path.join(scratch, "calls.csv")
    # Invented landed lines: two good calls and one with a non-numeric time.
    with open(path, "w", encoding="utf-8") as f:
        f.write("station_1,186,189,success,1000,5\nstation_2,186,,busy,2000,0\nstation_3,1,2,fail,x,0\n")
    rows = sorted(tuple(r) for r in read_csv_call_files(spark, path).collect())
    assert rows == [("station_1", "186", "189", "success", 1000, 5), ("station_2", "186", None, "busy", 2000, 0)]
