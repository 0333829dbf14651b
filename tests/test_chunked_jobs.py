"""The arrival-order jobs give the reference SQL's rows when their inputs are
cut into many small chunks (as on a large table), not only in one chunk."""

import pytest
from pyspark.sql import functions as F

from teleflow.operators import lateness as L
from teleflow.operators.alerts import failure_alerts
from teleflow.operators.changelog import retract_changelog_of_counts
from teleflow.operators.intervals import call_intervals
from teleflow.operators.routing import successes
from teleflow.operators.sequence import running_aggregate, running_count_desc_position
from teleflow.operators.words import running_word_counts, words_of
from teleflow.plans import reference_sql
from teleflow.plans.behaviour import MATCH_COLUMNS
from teleflow.operators.patterns import adjacent_matches
from teleflow.operators.routing import type_is
from teleflow.sources.tables import read_table
from tests.compare import assert_same_rows, duckdb_rows

SMALL = 700


def check(result, name, folder):
    cols, expected = duckdb_rows(reference_sql(name), folder)
    assert_same_rows(result.select(*cols).collect(), expected, name)


def test_watermark_trace_chunked(spark, sf_medium):
    calls = read_table(spark, sf_medium, "call_records")
    out = L.watermark_trace(calls, "call_time", 3000, rows_per_chunk=SMALL)
    check(out, "bounded_watermark_trace", sf_medium)


def test_late_counts_chunked(spark, sf_medium):
    calls = read_table(spark, sf_medium, "call_records")
    ok = successes(L.with_arrival_watermark(calls, "call_time", 2000, rows_per_chunk=SMALL))
    check(L.late_tolerant_counts(ok, ["sid"], "call_time", 10000, 5000, 5000),
          "late_tolerant_window_counts", sf_medium)


def test_running_duration_chunked(spark, sf_medium):
    ok = successes(read_table(spark, sf_medium, "call_records"))
    out = running_aggregate(ok, ["sid"], ["seq"], "duration", "sum", "total_duration",
                            rows_per_chunk=SMALL)
    check(out, "running_success_duration", sf_medium)


def test_changelog_chunked(spark, sf_medium):
    calls = read_table(spark, sf_medium, "call_records")
    check(retract_changelog_of_counts(calls, ["sid"], ["seq"], rows_per_chunk=SMALL),
          "calls_per_station_changelog", sf_medium)


@pytest.mark.parametrize("since,name", [("first", "caller_intervals"),
                                        ("previous", "caller_intervals_since_previous")])
def test_intervals_chunked(spark, sf_medium, since, name):
    calls = read_table(spark, sf_medium, "call_records")
    check(call_intervals(calls, since=since, rows_per_chunk=SMALL), name, sf_medium)


def test_alerts_chunked(spark, sf_medium):
    calls = read_table(spark, sf_medium, "call_records")
    check(failure_alerts(calls, "call_in", "call_time", "call_type", rows_per_chunk=SMALL),
          "callee_failure_alerts", sf_medium)


def test_list_positions_chunked(spark, sf_medium):
    lines = read_table(spark, sf_medium, "text_lines")
    out = running_count_desc_position(lines, "line_id", rows_per_chunk=50)
    out = out.select(F.lit("l_words").alias("list_key"), "position", "value")
    check(out, "lines_to_list_store", sf_medium)


@pytest.mark.parametrize("width", [10, 37, 600])
def test_login_pattern_small_chunks(spark, sf_medium, width):
    logins = read_table(spark, sf_medium, "login_events")
    m = adjacent_matches(logins, "id", "login_time", "seq", [type_is("fail", "event_type")] * 3, 10,
                         ["seq", "user_name", "login_time"], width=width)
    names = ["first", "second", "third"]
    out = m.select("id", F.col("step_1.user_name").alias("user_name"),
                   *[F.col(f"step_{i + 1}.seq").alias(f"{names[i]}_seq") for i in range(3)],
                   *[F.col(f"step_{i + 1}.login_time").alias(f"{names[i]}_time") for i in range(3)])
    check(out.select(*MATCH_COLUMNS), "login_failure_bursts", sf_medium)


def test_alerts_by_pointer_doubling(spark, sf_medium):
    calls = read_table(spark, sf_medium, "call_records")
    out = failure_alerts(calls, "call_in", "call_time", "call_type", rows_per_chunk=SMALL, force_chains=True)
    check(out, "callee_failure_alerts", sf_medium)


def test_failure_bursts_chunked(spark, sf_medium):
    from teleflow.operators.alerts import failure_bursts
    calls = read_table(spark, sf_medium, "call_records")
    out = failure_bursts(calls, "call_in", "call_time", "call_type", rows_per_chunk=SMALL)
    check(out.withColumnRenamed("key", "call_in"), "callee_failure_bursts", sf_medium)
