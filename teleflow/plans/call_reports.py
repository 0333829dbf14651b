"""Reports over call records and the phone directory: per-station and hourly
summaries, top callers, approximate counts, and validation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teleflow.functions.times import floor_to
from teleflow.operators import aggregates as agg
from teleflow.operators.anomaly import fit_failure_model, score_failure_windows, station_windows
from teleflow.operators.lookup import directory_conflicts as conflicts
from teleflow.operators.routing import VALID_CALL_TYPES, successes
from teleflow.operators.tables import register_call_table
from teleflow.sources.tables import read_table

HOUR_MS = 3_600_000


def with_hour(calls: DataFrame) -> DataFrame:
    return calls.withColumn("hour_start", floor_to(F.col("call_time"), HOUR_MS))


def station_hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and UTC hour: calls by type and successful seconds."""
    calls = with_hour(read_table(spark, folder, "call_records"))
    return agg.call_type_breakdown(calls, ["sid", "hour_start"])


def top_callers_per_hour(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` callers with most calls in each UTC hour (ties by number)."""
    calls = with_hour(read_table(spark, folder, "call_records"))
    per_caller = agg.count_by(calls, ["hour_start", "call_out"], "calls")
    top = agg.top_k_per_group(per_caller, ["hour_start"], k,
                              [F.col("calls").desc(), F.col("call_out").asc()])
    return top.select("hour_start", "rank", "call_out", "calls")


def approx_distinct_callers_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct callers per station and UTC hour, in fixed memory per group."""
    calls = with_hour(read_table(spark, folder, "call_records"))
    return agg.approx_distinct(calls, ["sid", "hour_start"], "call_out", "est_callers")


def approx_success_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 95th percentile of successful call seconds per station."""
    calls = successes(read_table(spark, folder, "call_records")).filter(F.col("duration").isNotNull())
    return agg.approx_quantiles(calls, ["sid"], "duration", [0.5, 0.95], ["p50", "p95"],
                                count_name="successes")


def call_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per exact call type text, and whether it is a valid type."""
    return agg.value_profile(read_table(spark, folder, "call_records"), "call_type",
                             VALID_CALL_TYPES)


def directory_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Directory numbers with more than one distinct name."""
    return conflicts(read_table(spark, folder, "phone_directory"))


def calls_per_station(spark: SparkSession, folder: str) -> DataFrame:
    """All calls per station, any type, in a column named ``number``."""
    return agg.count_by(read_table(spark, folder, "call_records"), ["sid"], "number")


def sql_success_duration_per_station(spark: SparkSession, folder: str,
                                     view: str = "station_calls") -> DataFrame:
    """SQL over the registered call table: successful seconds per station as ``d_c``."""
    register_call_table(read_table(spark, folder, "call_records"), view)
    return spark.sql(f"""
        SELECT sid, sum(duration) AS d_c
        FROM {view}
        WHERE call_type = 'success'
        GROUP BY sid""")


def failure_anomaly_model(spark: SparkSession, folder: str, window_ms: int = 300_000,
                          z_threshold: float = 4.0) -> DataFrame:
    """Learn each station's usual failure share per hour of day and score every
    5-minute station window against it; ``flagged`` marks windows whose
    failures stand far above the usual share."""
    windows = station_windows(read_table(spark, folder, "call_records"), window_ms)
    model = fit_failure_model(windows)
    return score_failure_windows(windows, model, z_threshold)


def hot_station_load(spark: SparkSession, folder: str, minute_ms: int = 60_000) -> DataFrame:
    """Per station and event-time minute: its calls, all calls of that minute
    and its share, to watch a hot cell over time. Both counts are grouped
    aggregates; the per-minute totals (one row per minute) are joined back,
    and adaptive execution broadcasts them once it has measured them."""
    calls = read_table(spark, folder, "call_records").withColumn(
        "minute_start", floor_to(F.col("call_time"), minute_ms))
    per_station = agg.count_by(calls, ["sid", "minute_start"], "calls")
    per_minute = agg.count_by(calls, ["minute_start"], "all_calls")
    return (per_station.join(per_minute, "minute_start")
            .withColumn("share", F.col("calls") / F.col("all_calls"))
            .select("sid", "minute_start", "calls", "all_calls", "share"))
