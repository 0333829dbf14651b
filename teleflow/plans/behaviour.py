"""Behaviour jobs: failure alerts per callee and bursts of failed logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teleflow.operators.alerts import failure_alerts, failure_bursts
from teleflow.operators.lateness import with_arrival_watermark
from teleflow.operators.patterns import adjacent_matches
from teleflow.operators.routing import type_is
from teleflow.operators.runs import ends_of_runs, sessions
from teleflow.operators.sequence import chunk_width
from teleflow.sources.tables import read_table

MATCH_COLUMNS = ["id", "user_name", "first_seq", "second_seq", "third_seq",
                 "first_time", "second_time", "third_time"]


def callee_failure_alerts(spark: SparkSession, folder: str, delay_ms: int = 5000) -> DataFrame:
    """Per callee, an alert ``delay_ms`` after a failed call unless a call of
    another type reaches the number first (event-time timers)."""
    calls = read_table(spark, folder, "call_records")
    return failure_alerts(calls, "call_in", "call_time", "call_type", "fail", delay_ms)


def failed_login_bursts(logins: DataFrame, n: int = 3, within_s: int = 10,
                        width: int | None = None) -> DataFrame:
    """``n`` adjacent failed logins of one user, the last less than
    ``within_s`` seconds after the first; overlapping matches all count.
    ``width`` is the time-chunk width (derived from the rows when omitted)."""
    steps = [type_is("fail", "event_type")] * n
    m = adjacent_matches(logins, "id", "login_time", "seq", steps, within_s,
                         ["seq", "user_name", "login_time"], width=width)
    names = ["first", "second", "third"]
    return m.select(
        "id", F.col("step_1.user_name").alias("user_name"),
        *[F.col(f"step_{i + 1}.seq").alias(f"{names[i]}_seq") for i in range(n)],
        *[F.col(f"step_{i + 1}.login_time").alias(f"{names[i]}_time") for i in range(n)])


def login_failure_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Three adjacent failed logins per user within 10 seconds."""
    return failed_login_bursts(read_table(spark, folder, "login_events")).select(*MATCH_COLUMNS)


def stream_login_failure_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """The same pattern as a stream sees it with a zero-delay watermark:
    events older than the newest earlier arrival are late and ignored."""
    logins = read_table(spark, folder, "login_events")
    # Chunk widths come from the table itself (the kept rows are a subset),
    # so the watermark is not computed a second time just to size chunks.
    width = chunk_width(logins, "login_time")
    stamped = with_arrival_watermark(logins, "login_time", 0)
    kept = stamped.filter(F.col("wm").isNull() | (F.col("login_time") >= F.col("wm"))).drop("wm")
    return failed_login_bursts(kept, width=width).select(*MATCH_COLUMNS)


def callee_failure_bursts(spark: SparkSession, folder: str, gap_ms: int = 5000) -> DataFrame:
    """Per callee, runs of failed calls with no other call type between them
    and less than ``gap_ms`` between neighbours: start and end time and the
    number of failures (a redelivered copy counts once). These are the
    numbers that fail without pause, and the units the failure timers walk."""
    calls = read_table(spark, folder, "call_records")
    bursts = failure_bursts(calls, "call_in", "call_time", "call_type", "fail", gap_ms)
    return bursts.select(F.col("key").alias("call_in"), "burst_start", "burst_end", "failures")


def station_failure_share_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and UTC hour of day (0-23): calls, failures (type exactly
    ``fail``) and their share; the baseline the anomaly model learns from."""
    calls = read_table(spark, folder, "call_records")
    hour = F.floor(F.pmod(F.col("call_time"), F.lit(86_400_000)) / F.lit(3_600_000)).cast("int")
    out = calls.groupBy("sid", hour.alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(type_is("fail")).alias("fails"))
    return out.withColumn("fail_share", F.col("fails") / F.col("calls"))


def logins_after_failure_bursts(spark: SparkSession, folder: str, failures: int = 3, within_s: int = 10) -> DataFrame:
    """Successful logins right after at least ``failures`` failed ones of the same
    user, the last of which came within ``within_s`` seconds: a sign of a guessed
    password. ``failures`` and ``first_fail_time`` describe the whole unbroken run."""
    logins = read_table(spark, folder, "login_events").dropDuplicates(["seq"])
    found = ends_of_runs(logins, "id", ["login_time", "seq"], type_is("fail", "event_type"), type_is("success", "event_type"), "login_time", failures)
    return found.where(F.col("last_times.final") - F.col("last_times.first") < within_s).select(
        "seq", "id", "user_name", "login_time", F.col("run_length").alias("failures"), F.col("run_start").alias("first_fail_time"))


def login_sessions(spark: SparkSession, folder: str, idle_s: int = 1800) -> DataFrame:
    """Each user's logins in sessions separated by ``idle_s`` idle seconds, with
    their failures and the longest run of failures."""
    logins = read_table(spark, folder, "login_events").dropDuplicates(["seq"])
    found = sessions(logins, "id", ["login_time", "seq"], type_is("fail", "event_type"), idle_s)
    return found.select("id", "session_start", "session_end", "events", F.col("marked").alias("failures"), F.col("longest_run").alias("longest_fail_run"))
