"""Jobs that depend on arrival order (``seq``): watermark traces, late data,
running totals, changelogs and per-caller intervals.

A stream would see the rows in ``seq`` order; these jobs fix the watermark
each row meets on arrival, so batch runs and replays give the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teleflow.operators import lateness as L
from teleflow.operators.changelog import retract_changelog_of_counts
from teleflow.operators.intervals import call_intervals
from teleflow.operators.routing import successes
from teleflow.operators.sequence import DEFAULT_ROWS_PER_CHUNK, chunk_width, running_aggregate
from teleflow.operators.tables import register_call_table
from teleflow.operators.windows import longest_first
from teleflow.sources.tables import read_table

RECORD_COLUMNS = ["seq", "sid", "call_out", "call_in", "call_type", "call_time", "duration"]


def _calls(spark, folder):
    return read_table(spark, folder, "call_records")


def watermark_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Ascending watermark: the largest event time so far, with no delay."""
    out = L.watermark_trace(_calls(spark, folder).select("seq", "sid", "call_time"), "call_time", 0)
    return out.select("seq", "sid", "call_time", "max_time", "watermark")


def bounded_watermark_trace(spark: SparkSession, folder: str, delay_ms: int = 3000) -> DataFrame:
    """Bounded-out-of-orderness watermark: the largest event time so far minus 3 s."""
    out = L.watermark_trace(_calls(spark, folder).select("seq", "sid", "call_time"), "call_time", delay_ms)
    return out.select("seq", "sid", "call_time", "max_time", "watermark")


def _success_with_watermark(spark, folder, delay_ms):
    calls = L.with_arrival_watermark(_calls(spark, folder), "call_time", delay_ms)
    return successes(calls)


def late_tolerant_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Successes per station over 10 s windows every 5 s with a 2 s watermark
    delay and 5 s of allowed lateness; late rows still counted are reported."""
    ok = _success_with_watermark(spark, folder, 2000)
    return L.late_tolerant_counts(ok, ["sid"], "call_time", 10000, 5000, 5000)


def late_calls_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """Successful calls too late for every window they belong to."""
    ok = _success_with_watermark(spark, folder, 2000)
    return L.too_late_rows(ok, "call_time", 10000, 5000, 5000).select(*RECORD_COLUMNS)


def stream_tumbling_success_stats(spark: SparkSession, folder: str) -> DataFrame:
    """5 s windows with a 3 s watermark delay; rows behind a closed window are dropped."""
    ok = _success_with_watermark(spark, folder, 3000)
    rows = L.counted_window_rows(ok, "call_time", 5000, None)
    return rows.groupBy("sid", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("duration").alias("total_duration"))


def stream_sliding_success_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Successful seconds over 10 s windows every 5 s with a 3 s watermark delay."""
    ok = _success_with_watermark(spark, folder, 3000)
    rows = L.counted_window_rows(ok, "call_time", 10000, 5000)
    return rows.groupBy("sid", "window_start", "window_end").agg(
        F.sum("duration").alias("total_duration"))


def stream_longest_call_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Longest successful call per station over 10 s windows every 5 s with a
    3 s watermark delay; the later arrival wins ties."""
    ok = _success_with_watermark(spark, folder, 3000)
    rows = L.counted_window_rows(ok, "call_time", 10000, 5000)
    cols = ["seq", "call_out", "call_in", "call_time", "duration"]
    top = rows.groupBy("sid", "window_start", "window_end").agg(
        F.max_by(F.struct(*cols), F.struct(*longest_first())).alias("_top"))
    return top.select("sid", "window_start", "window_end", *[F.col(f"_top.{c}").alias(c) for c in cols])


def running_success_duration(spark: SparkSession, folder: str) -> DataFrame:
    """For every successful call in arrival order, its station's successful
    seconds so far (nulls add nothing)."""
    ok = successes(_calls(spark, folder)).select("seq", "sid", "duration")
    out = running_aggregate(ok, ["sid"], ["seq"], "duration", "sum", "total_duration")
    return out.select("seq", "sid", "total_duration")


def calls_per_station_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Retract changelog of the per-station call count, in arrival order."""
    calls = _calls(spark, folder).select("seq", "sid")
    return retract_changelog_of_counts(calls, ["sid"], ["seq"])


def caller_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Per caller, milliseconds from the caller's first call to each later one."""
    calls = _calls(spark, folder).select("seq", "call_out", "call_time")
    return call_intervals(calls, since="first").select("call_out", "seq", "call_time", "interval_ms")


def caller_intervals_since_previous(spark: SparkSession, folder: str) -> DataFrame:
    """Per caller, milliseconds since the caller's previous call in arrival order."""
    calls = _calls(spark, folder).select("seq", "call_out", "call_time")
    return call_intervals(calls, since="previous").select("call_out", "seq", "call_time", "interval_ms")


#: Every change of a station's successful seconds, as new values only. Calls are
#: cut into chunks of ``seq``, so that a busy station is summed by many tasks:
#: ``earlier_calls`` and ``earlier_additions`` hold what came before each chunk.
DURATION_ADDITIONS_SQL = """
WITH successes AS (
  SELECT sid, seq, duration, floor(seq / {width}) AS chunk FROM {calls} WHERE call_type = 'success'
), earlier_calls AS (
  SELECT sid, chunk, sum(sum(duration)) OVER earlier AS total, coalesce(sum(count(*)) OVER earlier, 0) AS calls
  FROM successes GROUP BY sid, chunk
  WINDOW earlier AS (PARTITION BY sid ORDER BY chunk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), within AS (
  SELECT sid, chunk, row_number() OVER so_far AS place, sum(duration) OVER so_far AS now,
         sum(duration) OVER (PARTITION BY sid, chunk ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM successes
  WINDOW so_far AS (PARTITION BY sid, chunk ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), totals AS (
  SELECT sid, chunk, place, calls + place AS call_number,
         CASE WHEN total IS NULL THEN now ELSE total + coalesce(now, 0) END AS d_c,
         CASE WHEN total IS NULL THEN before ELSE total + coalesce(before, 0) END AS last_d_c
  FROM within JOIN earlier_calls USING (sid, chunk)
), additions AS (
  SELECT * FROM totals WHERE call_number = 1 OR d_c IS DISTINCT FROM last_d_c
), earlier_additions AS (
  SELECT sid, chunk, coalesce(sum(count(*)) OVER (PARTITION BY sid ORDER BY chunk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS versions
  FROM additions GROUP BY sid, chunk
)
SELECT sid, versions + row_number() OVER (PARTITION BY sid, chunk ORDER BY place) AS version, d_c
FROM additions JOIN earlier_additions USING (sid, chunk)
"""


def sql_success_duration_additions(spark: SparkSession, folder: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """SQL over the registered call table: each new value of a station's successful
    seconds in arrival order, numbered per station. A call that leaves the value
    as it was adds nothing; the change from null to 0 counts."""
    calls = register_call_table(_calls(spark, folder), "call_arrivals")
    return spark.sql(DURATION_ADDITIONS_SQL.format(calls="call_arrivals", width=chunk_width(calls, "seq", rows_per_chunk)))


def watermark_delay_losses(spark: SparkSession, folder: str, size_ms: int = 5000, longest_s: int = 60) -> DataFrame:
    """For watermark delays of 0 to ``longest_s`` seconds: successful calls that
    arrive after their window closed, and the windows that miss some."""
    calls = successes(L.with_arrival_watermark(_calls(spark, folder), "call_time", 0))
    window = F.col("call_time") - F.pmod("call_time", F.lit(size_ms))
    # A call is lost under every delay up to this one.
    longest = F.floor((F.col("wm") - window - (size_ms - 1)) / 1000)
    lost = calls.where(longest >= 0).select("sid", window.alias("window_start"), F.least(longest, F.lit(longest_s)).alias("longest"))
    windows = lost.groupBy("sid", "window_start", "longest").agg(F.count(F.lit(1)).alias("calls"))
    by_delay = windows.groupBy("longest").agg(F.sum("calls").alias("calls"))
    by_window = windows.groupBy("sid", "window_start").agg(F.max("longest").alias("longest")).groupBy("longest").agg(F.count(F.lit(1)).alias("windows"))
    delays = spark.range(longest_s + 1).select(F.col("id").cast("int").alias("delay_seconds"))
    counts = by_delay.join(by_window, "longest", "full")
    return (delays.join(F.broadcast(counts), F.col("longest") >= F.col("delay_seconds"), "left").groupBy("delay_seconds")
            .agg(F.coalesce(F.sum("calls"), F.lit(0)).alias("lost_calls"), F.coalesce(F.sum("windows"), F.lit(0)).alias("incomplete_windows")))
