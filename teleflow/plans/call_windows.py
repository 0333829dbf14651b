"""Windowed call statistics in event time (the call's own ``call_time``).

All of these read every row of ``call_records`` however late it arrived, so
their results do not depend on arrival order. The streaming forms, which drop
rows behind a watermark, are in :mod:`teleflow.plans.arrival`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teleflow.operators.lookup import name_numbers
from teleflow.operators.routing import successes
from teleflow.operators.tables import register_call_table
from teleflow.operators.windows import longest_first, top_row_per_window, window_aggregate
from teleflow.sources.tables import read_table

WINDOW_COLUMNS = ["seq", "call_out", "call_in", "call_time", "duration"]


def success_window_stats(calls: DataFrame, size_ms: int = 5000) -> DataFrame:
    """Count and total duration of successful calls per station and window."""
    return window_aggregate(
        successes(calls), ["sid"], "call_time", size_ms,
        [F.count(F.lit(1)).alias("calls"), F.sum("duration").alias("total_duration")])


def tumbling_success_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and 5-second window: successful calls and their seconds."""
    calls = read_table(spark, folder, "call_records")
    return success_window_stats(calls, 5000)


def sql_tumbling_success_stats(spark: SparkSession, folder: str,
                               view: str = "station_calls") -> DataFrame:
    """The same statistics written in SQL over a registered call table whose
    ``event_time`` column is the event-time attribute."""
    register_call_table(read_table(spark, folder, "call_records"), view)
    return spark.sql(f"""
        SELECT sid,
               unix_millis(window.start) AS window_start,
               unix_millis(window.end)   AS window_end,
               count(*)                  AS calls,
               sum(duration)             AS total_duration
        FROM {view}
        WHERE call_type = 'success'
        GROUP BY window(event_time, '5 seconds'), sid""")


def sliding_success_duration(spark: SparkSession, folder: str,
                             view: str = "station_calls") -> DataFrame:
    """SQL job: successful seconds per station over 10-second windows every 5 seconds."""
    register_call_table(read_table(spark, folder, "call_records"), view)
    return spark.sql(f"""
        SELECT sid,
               unix_millis(window.start) AS window_start,
               unix_millis(window.end)   AS window_end,
               sum(duration)             AS total_duration
        FROM {view}
        WHERE call_type = 'success'
        GROUP BY window(event_time, '10 seconds', '5 seconds'), sid""")


def call_counts(calls: DataFrame, keys, size_ms: int, slide_ms: int | None = None) -> DataFrame:
    return window_aggregate(calls, keys, "call_time", size_ms,
                            [F.count(F.lit(1)).alias("calls")], slide_ms)


def tumbling_call_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Calls of every type per station in 5-second windows."""
    return call_counts(read_table(spark, folder, "call_records"), ["sid"], 5000)


def sliding_call_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Calls of every type per station over 5-second windows every 3 seconds."""
    return call_counts(read_table(spark, folder, "call_records"), ["sid"], 5000, 3000)


def global_call_windows(spark: SparkSession, folder: str) -> DataFrame:
    """All calls, unkeyed, in 2-second windows."""
    return call_counts(read_table(spark, folder, "call_records"), [], 2000)


def longest_calls(calls: DataFrame, size_ms: int = 10000, slide_ms: int = 5000) -> DataFrame:
    """Longest successful call per station and sliding window; a null
    duration ranks lowest and the later arrival (larger seq) wins ties."""
    return top_row_per_window(successes(calls), ["sid"], "call_time", size_ms,
                              longest_first(), WINDOW_COLUMNS, slide_ms)


def longest_call_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Longest successful call per station in 10-second windows every 5
    seconds, with the winner's call details; the later arrival wins ties."""
    return longest_calls(read_table(spark, folder, "call_records"))


def named_longest_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Longest calls per window with caller and callee replaced by directory names."""
    top = longest_calls(read_table(spark, folder, "call_records"))
    directory = read_table(spark, folder, "phone_directory")
    named = name_numbers(top, directory, {"call_out": "caller", "call_in": "callee"})
    return named.select("sid", "window_start", "window_end", "seq", "caller", "callee",
                        "call_time", "duration")
