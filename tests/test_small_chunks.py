"""Chunked reports equal a brute-force computation when a hot key is cut into
many chunks, and on tables of a few rows far apart in time."""

import random

import pytest
from pyspark.sql import functions as F

from teleflow.operators import sequence
from teleflow.operators.alerts import _numbered_fails, failure_alerts, failure_bursts
from teleflow.operators.overlaps import hourly_load, last_to_end, open_elsewhere
from teleflow.operators.runs import ends_of_runs, sessions
from teleflow.plans.arrival import DURATION_ADDITIONS_SQL
from teleflow.plans.occupancy import answered_calls
from teleflow.schemas import CALL_RECORDS
from tests.compare import assert_same_rows

HOUR = 3_600_000
RESET_CLOCK = 946_684_800_000  # 2000-01-01, as a station reports after losing its time


def spans(n=200, seed=5):
    """Invented calls: most by one caller, many at the same moments, some crossing hours."""
    rnd = random.Random(seed)
    rows = []
    for seq in range(n):
        start = rnd.randrange(0, 4 * HOUR, 60_000)
        length = rnd.choice([0, 60_000, 600_000, HOUR, 2 * HOUR])
        rows.append((seq, "hot" if rnd.random() < 0.7 else rnd.choice("ab"), rnd.choice("xyz"), start, start + length))
    return rows


SPANS = "seq bigint, k string, place string, start bigint, end bigint"


def test_hourly_load(spark):
    rows = spans()
    expected = []
    for key in "hot", "a", "b":
        mine = [(start, end) for _, k, _, start, end in rows if k == key and end > start]
        for hour in range(0, 8 * HOUR, HOUR):
            busy = sum(max(0, min(end, hour + HOUR) - max(start, hour)) for start, end in mine)
            if busy:
                moments = sorted({max(start, hour) for start, end in mine if start < hour + HOUR and end > hour})
                peak, first = max((sum(start <= t < end for start, end in mine), -t) for t in moments)
                expected.append((key, hour, busy, peak, -first))
    found = hourly_load(spark.createDataFrame(rows, SPANS), ["k"], rows_per_chunk=7)
    assert_same_rows(found.collect(), expected)


def test_open_elsewhere(spark):
    rows = spans()
    frame = spark.createDataFrame(rows, SPANS)
    found = open_elsewhere(frame.select("seq", "k", "place", "start"), frame, "k", "place", "start", rows_per_chunk=7)
    assert_same_rows(found.select("seq", "open_elsewhere").collect(), [
        (seq, sum(k == other and place != there and a <= start < b for _, other, there, a, b in rows)) for seq, k, place, start, _ in rows])


def test_open_elsewhere_between_starts(spark):
    frame = spark.createDataFrame([(1, "a", "x", 0, 100), (2, "a", "y", 10, 90), (3, "a", "y", 20, 20)], SPANS)
    points = spark.createDataFrame([(7, "a", "x", 50), (8, "a", "z", 50), (9, "a", "y", 100)], "seq long, k string, place string, start long")
    found = open_elsewhere(points, frame, "k", "place", "start", rows_per_chunk=1)
    assert_same_rows(found.select("seq", "open_elsewhere").collect(), [(7, 1), (8, 2), (9, 0)])


def test_last_to_end(spark):
    rows = spans()
    frame = spark.createDataFrame(rows, SPANS)
    found = last_to_end(frame.select("seq", "k", "start"), frame, "k", "start", rows_per_chunk=7)
    expected = []
    for seq, k, _, start, _ in rows:
        end, blocking = max([(b, -other) for other, same, _, a, b in rows if same == k and a <= start < b], default=(None, None))
        expected.append((seq, None if blocking is None else -blocking, end))
    assert_same_rows(found.select("seq", "blocking_seq", "free_time").collect(), expected)


def test_runs_longer_than_a_chunk(spark):
    kinds = ["fail"] * 40 + ["success", "fail", "fail", "success", None, "success"] + ["fail"] * 3 + ["success"]
    rows = [(1, i, i * 5, kind) for i, kind in enumerate(kinds)]
    events = spark.createDataFrame(rows, "id bigint, seq bigint, t bigint, kind string")
    failed, passed = F.col("kind") == "fail", F.col("kind") == "success"
    found = ends_of_runs(events, "id", ["t", "seq"], failed, passed, "t", rows_per_chunk=4)
    assert_same_rows(found.select("seq", "run_length", "run_start", "last_times.first", "last_times.final").collect(),
                     [(40, 40, 0, 185, 195), (49, 3, 230, 230, 240)])
    by_session = sessions(events.where("seq < 45 or seq > 47"), "id", ["t", "seq"], failed, 15, rows_per_chunk=4)
    assert_same_rows(by_session.select("session_start", "session_end", "events", "marked", "longest_run").collect(),
                     [(0, 220, 45, 42, 40), (240, 245, 2, 1, 1)])


@pytest.mark.parametrize("width", [1, 3, 1000])
def test_duration_additions(spark, width):
    values = [None, None, 0, 0, 5, None, -5, 0, 7]
    rows = [(seq, "s", "success", value) for seq, value in enumerate(values)] + [(8, "s", "success", 7)]
    spark.createDataFrame(rows, "seq bigint, sid string, call_type string, duration bigint").createOrReplaceTempView("few_calls")
    found = spark.sql(DURATION_ADDITIONS_SQL.format(calls="few_calls", width=width)).collect()
    assert_same_rows(found, [("s", 1, None), ("s", 2, 0), ("s", 3, 5), ("s", 4, 0), ("s", 5, 7), ("s", 6, 14)])


@pytest.mark.parametrize("times", [[], [RESET_CLOCK], [RESET_CLOCK, 1_720_000_000_000], [-2 ** 62, 2 ** 62 - 5000]])
def test_alerts_of_few_rows(spark, times):
    calls = spark.createDataFrame([(i, "b", "fail", t) for i, t in enumerate(times)], "seq bigint, call_in string, call_type string, call_time bigint")
    found = failure_alerts(calls, "call_in", "call_time", "call_type")
    assert_same_rows(found.select("call_in", "alert_time", "fail_time").collect(), [("b", t + 5000, t) for t in times])
    assert failure_bursts(calls, "call_in", "call_time", "call_type").count() == len(times)


def test_calls_of_one_time_are_shared_out(spark, monkeypatch):
    # Invented calls of two callees that all arrive at once; every 50th one of "b" succeeds, as does the last of "c".
    monkeypatch.setattr(sequence, "ROWS_PER_TASK", 100)
    rows = [(i, "b", "success" if i % 50 == 0 else "fail", 7) for i in range(990)] + [(None, "b", "fail", 7), (3, "c", "fail", 7), (4, "c", "success", 7)]
    calls = spark.createDataFrame(rows + rows[:20], "seq bigint, call_in string, call_type string, t bigint")
    fails = _numbered_fails(calls, "call_in", "t", "call_type", "fail", 5000, "seq", 100, rising=True).where("key = 'b'")
    assert fails.select(F.spark_partition_id()).distinct().count() > 1
    found = [failure_alerts(calls, "call_in", "t", "call_type", rows_per_chunk=100, rising=rising).collect() for rising in (True, False)]
    assert_same_rows(found[0], found[1])
    assert_same_rows(found[0], [("b", 5007, 7)])


def test_answered_calls_are_narrow_and_counted_once(spark, scratch):
    rows = [(1, "s", "a", "b", "success", 5, 9), (1, "s", "a", "b", "success", 5, 9), (2, "s", "a", "b", "fail", 6, 0)]
    spark.createDataFrame(rows, CALL_RECORDS).write.parquet(f"{scratch}/call_records.parquet")
    assert [tuple(row) for row in answered_calls(spark, scratch, "sid", "duration").collect()] == [(1, "s", 9)]
