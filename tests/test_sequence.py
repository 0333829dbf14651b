"""Chunked order-dependent operators give the same rows as a plain
sequential computation, whatever the chunk width."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from teleflow.operators import sequence
from teleflow.operators.sequence import chunk_width, running_aggregate, with_neighbors
from tests.compare import assert_same_rows


def make_rows(n=400, seed=7):
    """Rows with a hot key, redelivered copies (same seq), null values and
    out-of-order times."""
    rnd = random.Random(seed)
    rows = []
    seq = 0
    while len(rows) < n:
        seq += rnd.choice([1, 1, 2, 50])
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 9)}"
        value = None if rnd.random() < 0.1 else rnd.randint(-20, 100)
        t = seq * 10 + rnd.randint(-300, 30)
        rows.append((key, seq, t, value))
        if rnd.random() < 0.05:
            rows.append((key, seq, t, value))
    return rows


SCHEMA = "k string, seq bigint, t bigint, v bigint"


def brute_running(rows, keyed, how, inclusive):
    df = pd.DataFrame(rows, columns=["k", "seq", "t", "v"]).sort_values("seq", kind="stable")
    out = []
    state = {}
    for r in df.itertuples(index=False):
        key = r.k if keyed else None
        vals = state.setdefault(key, [])
        seen = vals + ([r.v] if inclusive else [])
        nonnull = [x for x in seen if x is not None and not pd.isna(x)]
        if how == "sum":
            res = int(sum(nonnull))
        elif how == "count":
            res = len(seen)
        else:
            res = max(nonnull) if nonnull else None
        out.append((r.k, r.seq, r.t, None if pd.isna(r.v) else int(r.v), res))
        vals.append(r.v)
    return out


@pytest.mark.parametrize("width", [None, 1, 7, 100, 10_000])
@pytest.mark.parametrize("keyed", [True, False])
@pytest.mark.parametrize("how,inclusive", [("sum", True), ("count", True), ("max", True), ("max", False)])
def test_running_aggregate(spark, width, keyed, how, inclusive):
    rows = make_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    value = F.lit(1) if how == "count" else "v"
    out = running_aggregate(df, ["k"] if keyed else [], ["seq"], value, how, "r",
                            inclusive=inclusive, width=width)
    assert_same_rows(out.select("k", "seq", "t", "v", "r").collect(),
                     brute_running(rows, keyed, how, inclusive), f"{how} width={width}")


def brute_neighbors(rows):
    df = pd.DataFrame(rows, columns=["k", "seq", "t", "v"]).sort_values(["k", "t", "seq"], kind="stable")
    out = []
    for _, g in df.groupby("k", sort=False):
        items = list(g.itertuples(index=False))
        for i, r in enumerate(items):
            prev = items[i - 1] if i > 0 else None
            nxt = items[i + 1] if i + 1 < len(items) else None
            out.append((r.k, r.seq, r.t, prev is not None, prev.t if prev else None,
                        nxt is not None, nxt.t if nxt else None, items[0].t))
    return out


@pytest.mark.parametrize("width", [None, 1, 13, 500, 100_000])
def test_with_neighbors(spark, width):
    # Distinct (t, seq) per key so that neighbours are well defined.
    rows = list({(k, s, t): (k, s, t, v) for k, s, t, v in make_rows()}.values())
    df = spark.createDataFrame(rows, SCHEMA)
    out = with_neighbors(df, ["k"], ["t", "seq"], ["t"], previous=True, following=True,
                         first=True, width=width)
    got = out.select("k", "seq", "t", "has_prev", "prev_t", "has_next", "next_t", "first_t").collect()
    assert_same_rows(got, brute_neighbors(rows), f"width={width}")
    firsts = out.filter("is_first").count()
    assert firsts == len({r[0] for r in rows})


def test_null_keys_stay(spark):
    df = spark.createDataFrame([(None, 1, 1, 5), ("a", 2, 2, 6), (None, 3, 3, 7)], SCHEMA)
    totals = running_aggregate(df, ["k"], ["seq"], "v", "sum", "r").select("k", "seq", "r").collect()
    assert_same_rows(totals, [(None, 1, 5), ("a", 2, 6), (None, 3, 12)])
    previous = with_neighbors(df, ["k"], ["seq"], ["v"]).select("k", "seq", "prev_v").collect()
    assert_same_rows(previous, [(None, 1, None), ("a", 2, None), (None, 3, 5)])


def test_far_off_values_do_not_widen_chunks(spark):
    # Rows a second apart, and a few from clocks that were reset decades ago.
    times = spark.range(20_000).selectExpr("if(id % 4000 = 0, id, 1700000000000 + id * 1000) as t")
    width = chunk_width(times, "t", 200)
    sizes = [row["count"] for row in times.groupBy(F.floor(F.col("t") / width)).count().collect()]
    assert max(sizes) <= 400
    assert len(sizes) <= 200


def test_tasks_grow_with_rows(spark, monkeypatch):
    monkeypatch.setattr(sequence, "ROWS_PER_TASK", 200)
    rows = spark.range(8000).selectExpr("id as seq", "id % 2 as k")
    totals = running_aggregate(rows, ["k"], ["seq"], F.lit(1), "count", "n", rows_per_chunk=100)
    tasks = [row["count"] for row in totals.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 8000 and len(tasks) > 20 and max(tasks) <= 1000


def test_rows_are_never_broadcast(spark):
    rows = spark.range(100).selectExpr("id as seq", "id % 2 as k")
    totals = running_aggregate(rows, ["k"], ["seq"], F.lit(1), "count", "n")
    assert "Join LeftOuter" in totals._jdf.queryExecution().optimizedPlan().toString()
