"""Small hand-checked cases: a ten-line call log, a few login events, two text
lines and single-key boundary cases."""

import pytest
from pyspark.sql import functions as F

from teleflow.operators import lateness as L
from teleflow.operators.alerts import failure_alerts
from teleflow.operators.changelog import apply_changelog, retract_changelog_of_counts
from teleflow.operators.intervals import call_intervals
from teleflow.operators.patterns import adjacent_matches
from teleflow.operators.routing import successes, type_is
from teleflow.operators.words import count_words
from teleflow.plans.behaviour import failed_login_bursts
from teleflow.plans.call_windows import call_counts, longest_calls, success_window_stats
from teleflow.sources.call_lines import parse_call_lines, parsed_calls

ORIGIN = 1_700_000_000_000

# Made up for these tests: two stations, three callers. Times are seconds after
# ORIGIN. Line 7 jumps ahead, so lines 8 and 10 come too late; line 10 repeats 5.
SAMPLE_CALLS = [
    ("north", "ann", "xena", "success", 1, 30),
    ("north", "bob", "xena", "busy", 2, 0),
    ("north", "ann", "yuri", "success", 4, 50),
    ("south", "cid", "zoe", "fail", 6, 0),
    ("south", "cid", "zoe", "success", 12, 20),
    ("north", "ann", "xena", "success", 11, 10),
    ("south", "cid", "xena", "success", 31, 5),
    ("north", "bob", "yuri", "success", 13, 7),
    ("north", "ann", "yuri", "barring", 14, 0),
    ("south", "cid", "zoe", "success", 12, 20),
]


@pytest.fixture(scope="module")
def calls(spark):
    lines = [(i, f"{sid},{caller},{callee},{kind},{ORIGIN + 1000 * second},{duration}")
             for i, (sid, caller, callee, kind, second, duration) in enumerate(SAMPLE_CALLS, 1)]
    df = spark.createDataFrame(lines, "line_id bigint, value string")
    return parsed_calls(parse_call_lines(df)).withColumnRenamed("line_id", "seq")


def test_sample_parses_completely(calls):
    assert calls.count() == 10
    types = {r.call_type: r["count"] for r in calls.groupBy("call_type").count().collect()}
    assert types == {"success": 7, "busy": 1, "fail": 1, "barring": 1}


def test_sample_counts_and_durations(calls):
    per_station = {r.sid: r["count"] for r in calls.groupBy("sid").count().collect()}
    assert per_station == {"north": 6, "south": 4}
    secs = {r.sid: r.s for r in successes(calls).groupBy("sid").agg(F.sum("duration").alias("s")).collect()}
    assert secs == {"north": 97, "south": 45}


def test_sample_tumbling_stats(calls):
    got = {((r.window_start - ORIGIN) // 1000, r.sid, r.calls, r.total_duration)
           for r in success_window_stats(calls, 5000).collect()}
    assert got == {(0, "north", 2, 80), (10, "north", 2, 17), (10, "south", 2, 40), (30, "south", 1, 5)}


def test_sample_longest_calls(calls):
    rows = longest_calls(calls).collect()
    assert sorted(r.seq for r in rows if r.sid == "north") == [3, 3, 6, 6]
    # Lines 5 and 10 last equally long; the later one wins.
    assert sorted(r.seq for r in rows if r.sid == "south") == [7, 7, 10, 10]


def test_sample_intervals(calls):
    first = {r.seq: r.interval_ms // 1000 for r in call_intervals(calls, since="first").collect()}
    assert first == {3: 3, 6: 10, 9: 13, 8: 11, 5: 6, 7: 25, 10: 6}
    previous = {r.seq: r.interval_ms // 1000 for r in call_intervals(calls, since="previous").collect()}
    assert previous == {3: 3, 6: 7, 9: 3, 8: 11, 5: 6, 7: 19, 10: -19}


def test_sample_late_data(calls):
    ok = successes(L.with_arrival_watermark(calls, "call_time", 2000))
    late = {r.seq for r in L.too_late_rows(ok, "call_time", 10000, 5000, 5000).collect()}
    assert late == {8, 10}
    counted = L.counted_window_rows(ok, "call_time", 10000, 5000, 5000)
    assert {r.seq for r in counted.select("seq").distinct().collect()} == {1, 3, 5, 6, 7}


def test_sample_changelog(calls):
    log = retract_changelog_of_counts(calls, ["sid"], ["seq"])
    adds = log.filter("is_add").count()
    retractions = log.filter("NOT is_add").count()
    assert (adds, retractions) == (10, 8)
    final = {r.sid: r.number for r in apply_changelog(log, ["sid"]).collect()}
    assert final == {"north": 6, "south": 4}


def test_login_sample(spark):
    # Made up: a success between failures, another user's failure, and one 18 s later.
    events = [(7, "fail", 10), (8, "fail", 11), (7, "fail", 12), (7, "fail", 13), (7, "success", 14),
              (7, "fail", 20), (7, "fail", 21), (7, "fail", 22), (7, "fail", 40)]
    rows = [(seq, user, f"user {user}", kind, second) for seq, (user, kind, second) in enumerate(events)]
    df = spark.createDataFrame(rows, "seq bigint, id bigint, user_name string, event_type string, login_time bigint")
    got = sorted((r.first_time, r.second_time, r.third_time) for r in failed_login_bursts(df).collect())
    assert got == [(10, 12, 13), (20, 21, 22)]


def test_word_sample(spark):
    df = spark.createDataFrame([("red blue red",), ("Blue 你好 red",)], "value string")
    got = {r.word: r["count"] for r in count_words(df).collect()}
    assert got == {"red": 3, "blue": 1, "Blue": 1, "你好": 1}


@pytest.mark.parametrize("line,words", [("a  b ", ["a", "", "b"]), (" a", ["", "a"]), ("", [""]),
                                        ("  ", []), ("She she friend.", ["She", "she", "friend."]),
                                        ("x\ty z ", ["x\ty z"])])
def test_word_split_edges(spark, line, words):
    from teleflow.operators.words import words_of
    df = spark.createDataFrame([(1, line)], "line_id bigint, value string")
    got = [r.word for r in words_of(df).orderBy("position").collect()]
    assert got == words


def alerts_for(spark, events, delay=5000):
    rows = [(i, "n", t * 1000, kind) for i, (kind, t) in enumerate(events)]
    df = spark.createDataFrame(rows, "seq bigint, call_in string, call_time bigint, call_type string")
    return sorted(r.alert_time // 1000 for r in failure_alerts(df, "call_in", "call_time", "call_type",
                                                               delay_ms=delay).collect())


@pytest.mark.parametrize("events,expected", [
    ([("fail", 0)], [5]),
    ([("fail", 0), ("busy", 3)], []),
    ([("fail", 0), ("success", 5)], [5]),
    ([("fail", 0), ("fail", 4), ("fail", 6)], [5, 11]),
    ([("fail", 0), (None, 2)], []),
    ([("fail", 0), ("FAIL", 2), ("fail", 3)], [8]),
    ([("fail", t) for t in range(0, 30)], [5, 10, 15, 20, 25, 30]),
])
def test_alert_boundaries(spark, events, expected):
    assert alerts_for(spark, events) == expected


@pytest.mark.parametrize("times_ms,matches", [
    ([("fail", 0), ("fail", 1000), ("success", 2000), ("fail", 3000)], 0),
    ([("fail", 0), ("fail", 5000), ("fail", 10000)], 0),
    ([("fail", 0), ("fail", 5000), ("fail", 9999)], 1),
])
def test_pattern_boundaries(spark, times_ms, matches):
    rows = [(i, 1, kind, t) for i, (kind, t) in enumerate(times_ms)]
    df = spark.createDataFrame(rows, "seq bigint, id bigint, event_type string, t bigint")
    m = adjacent_matches(df, "id", "t", "seq", [type_is("fail", "event_type")] * 3, 10000, ["seq"])
    assert m.count() == matches


@pytest.mark.parametrize("times,late", [((100, 112, 104), False), ((100, 117, 104), True)])
def test_lateness_boundaries(spark, times, late):
    rows = [(i, "s", "success", t * 1000) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "seq bigint, sid string, call_type string, call_time bigint")
    stamped = L.with_arrival_watermark(df, "call_time", 2000)
    status = {(r.window_start // 1000): r.status for r in
              L.windows_with_status(stamped.filter("seq = 2"), "call_time", 10000, 5000, 5000).collect()}
    too_late = L.too_late_rows(stamped, "call_time", 10000, 5000, 5000).count()
    assert (too_late == 1) == late
    if not late:
        assert status[100] == "late" and status[95] == "dropped"


def test_window_boundaries(spark):
    df = spark.createDataFrame([("s", 4999), ("s", 5000)], "sid string, call_time bigint")
    assert call_counts(df, ["sid"], 5000).count() == 2
    df = spark.createDataFrame([("s", 30000), ("s", 31000), ("s", 32000)], "sid string, call_time bigint")
    got = {r.window_start // 1000: r.calls for r in call_counts(df, ["sid"], 5000, 3000).collect()}
    assert got[27] == 2 and got[30] == 3


@pytest.mark.parametrize("events,expected", [
    ([("fail", 0)], [5]),
    ([("fail", 0), ("busy", 3)], []),
    ([("fail", 0), ("fail", 4), ("fail", 6)], [5, 11]),
    ([("fail", t) for t in range(0, 30)], [5, 10, 15, 20, 25, 30]),
    ([("fail", t / 2) for t in range(0, 61)] + [("busy", 31)], [5, 10, 15, 20, 25, 30]),
    ([("fail", t / 2) for t in range(0, 61)] + [("busy", 34.5)], [5, 10, 15, 20, 25, 30]),
    ([("fail", t / 2) for t in range(0, 61)] + [("busy", 35)], [5, 10, 15, 20, 25, 30, 35]),
])
def test_alert_chains_by_pointer_doubling(spark, events, expected):
    rows = [(i, "n", int(t * 1000), kind) for i, (kind, t) in enumerate(events)]
    df = spark.createDataFrame(rows, "seq bigint, call_in string, call_time bigint, call_type string")
    got = failure_alerts(df, "call_in", "call_time", "call_type", force_chains=True)
    assert sorted(r.alert_time / 1000 for r in got.collect()) == expected


def test_window_process_pandas(calls):
    import pandas as pd
    from teleflow.operators.windows import window_process_pandas

    def describe(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"sid": [pdf["sid"].iloc[0]], "window_start": [int(pdf["window_start"].iloc[0])],
                             "calls": [len(pdf)], "longest": [int(pdf["duration"].max())]})

    got = window_process_pandas(calls, ["sid"], "call_time", 5000, describe,
                                "sid string, window_start bigint, calls long, longest long")
    native = call_counts(calls, ["sid"], 5000)
    assert sorted((r.sid, r.window_start, r.calls) for r in got.collect()) == \
        sorted((r.sid, r.window_start, r.calls) for r in native.collect())
