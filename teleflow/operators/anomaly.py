"""Failure-share anomaly model for stations.

The model learns, for every station and time-of-day slot (an hour of the UTC
day by default), the usual share of calls that fail. Shares are smoothed
towards the share of all stations in the same slot, so a station with few
calls borrows strength from the rest. A station window is then scored with
the binomial z-score of its failures against that share; the window itself is
left out of its own baseline, so one bad window cannot hide itself.

Everything is grouped aggregation and equi-joins on small aggregated tables:
calls are reduced to one row per (station, window) with map-side combining
before any join, and the all-station table has one row per slot (24 at
most), which is a proven bound for broadcasting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teleflow.functions.times import floor_to
from teleflow.operators.routing import type_is

DAY_MS = 86_400_000


def station_windows(calls: DataFrame, window_ms: int = 300_000, slot_ms: int = 3_600_000,
                    fail_value: str = "fail") -> DataFrame:
    """Calls and failures per station and event-time window, with the
    window's time-of-day slot."""
    w = calls.withColumn("window_start", floor_to(F.col("call_time"), window_ms))
    out = w.groupBy("sid", "window_start").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(type_is(fail_value)).alias("fails"))
    slot = F.floor(F.pmod(F.col("window_start"), F.lit(DAY_MS)) / F.lit(slot_ms)).cast("int")
    return out.withColumn("window_end", F.col("window_start") + F.lit(window_ms)).withColumn("slot", slot)


def fit_failure_model(windows: DataFrame, prior_weight: float = 50.0) -> DataFrame:
    """Per station and slot: calls, failures and the all-station failure share
    of the slot, enough to score any window of that slot."""
    per_station = windows.groupBy("sid", "slot").agg(
        F.sum("calls").alias("slot_calls"), F.sum("fails").alias("slot_fails"))
    per_slot = windows.groupBy("slot").agg(
        (F.sum("fails") / F.sum("calls")).alias("slot_share"))
    return (per_station.join(F.broadcast(per_slot), "slot")
            .withColumn("prior_weight", F.lit(float(prior_weight))))


def score_failure_windows(windows: DataFrame, model: DataFrame, z_threshold: float = 4.0,
                          min_fails: int = 5, leave_out: bool = True) -> DataFrame:
    """Expected share, z-score and flag for every station window.

    With ``leave_out`` the window's own calls are removed from its station's
    baseline (use it when scoring the data the model was fitted on).
    """
    j = windows.join(model, ["sid", "slot"])
    base_calls = F.col("slot_calls") - (F.col("calls") if leave_out else F.lit(0))
    base_fails = F.col("slot_fails") - (F.col("fails") if leave_out else F.lit(0))
    a = F.col("prior_weight")
    share = (base_fails + a * F.col("slot_share")) / (base_calls + a)
    share = F.least(F.greatest(share, F.lit(1e-6)), F.lit(1 - 1e-6))
    expected = F.col("calls") * F.col("expected_share")
    spread = F.sqrt(expected * (F.lit(1.0) - F.col("expected_share")))
    return (j.withColumn("expected_share", share)
            .withColumn("z_score", (F.col("fails") - expected) / spread)
            .withColumn("flagged", (F.col("z_score") >= F.lit(z_threshold)) & (F.col("fails") >= F.lit(min_fails)))
            .select("sid", "window_start", "window_end", "slot", "calls", "fails",
                    "expected_share", "z_score", "flagged"))
