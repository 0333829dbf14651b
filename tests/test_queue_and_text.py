"""Queue-record and text jobs checked against plain Python over the same
Parquet rows (Python's UTF-8 decoder with errors="replace" substitutes one
U+FFFD per maximal invalid sequence, and str.upper applies the full Unicode
case mapping)."""

import collections
import os

import pyarrow.parquet as pq
import pytest

from teleflow.plans import queue_jobs, words
from tests.compare import assert_same_rows


def table_rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def dec(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def java_split(s):
    if s == "":
        return [""]
    body = s.rstrip(" ")
    return [] if body == "" else body.split(" ")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root
    return os.path.join(data_root(), request.param)


def text_in(folder):
    return [r for r in table_rows(folder, "queue_records") if r["topic"] == "text-in"]


def test_values_suffixed(spark, folder):
    exp = [(r["partition"], r["offset"], None if r["value"] is None else dec(r["value"]) + "---first")
           for r in text_in(folder)]
    assert_same_rows(queue_jobs.queue_values_suffixed(spark, folder).collect(), exp)


def test_key_value_text(spark, folder):
    exp = []
    for r in text_in(folder):
        k = dec(r["key"]) if r["key"] is not None else "null"
        v = dec(r["value"]) if r["value"] is not None else "null"
        exp.append((r["partition"], r["offset"], f"{k}:{v}", f"{k}:{v}---first"))
    assert_same_rows(queue_jobs.queue_key_value_text(spark, folder).collect(), exp)


def test_key_value_map_and_pairs(spark, folder):
    pairs = []
    for r in text_in(folder):
        k = dec(r["key"]) if r["key"] is not None else "null"
        v = dec(r["value"]) if r["value"] is not None else "null"
        pairs.append((r["partition"], r["offset"], k, v))
    assert_same_rows(queue_jobs.queue_key_value_pairs(spark, folder).collect(), pairs)
    got = [(r["partition"], r["offset"], dict(r["entry"])) for r in
           queue_jobs.queue_key_value_map(spark, folder).collect()]
    assert_same_rows(got, [(p, o, {k: v}) for p, o, k, v in pairs])


def test_queue_word_count(spark, folder):
    counts = collections.Counter()
    for r in text_in(folder):
        if r["value"] is not None:
            counts.update(java_split(dec(r["value"])))
    assert_same_rows(queue_jobs.queue_text_word_count(spark, folder).collect(), list(counts.items()))


def test_queue_call_ingest_partitions_input(spark, folder):
    calls = [r for r in table_rows(folder, "queue_records") if r["topic"] == "station-calls"]
    parsed = queue_jobs.queue_call_ingest(spark, folder).count()
    quarantined = queue_jobs.queue_call_quarantine(spark, folder).count()
    assert parsed + quarantined == len(calls)
    assert quarantined > 0


def test_uppercase_lines(spark, folder):
    exp = [(r["line_id"], "sinkString", None, r["value"].upper().encode("utf-8"))
           for r in table_rows(folder, "text_lines")]
    assert_same_rows(words.uppercase_lines_to_queue(spark, folder).collect(), exp)
