"""Jobs about calls in progress and where callers are: station load, cloned
numbers, busy lines and movements between stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teleflow.operators.overlaps import hourly_load, last_to_end, open_elsewhere
from teleflow.operators.routing import successes, type_is
from teleflow.operators.sequence import with_neighbors
from teleflow.session import stored
from teleflow.sources.tables import read_table

DAY_SECONDS = 86_400


def distinct_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Every call once; a redelivered copy has the ``seq`` of its original."""
    return read_table(spark, folder, "call_records").dropDuplicates(["seq"])


def answered_calls(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """``seq`` and ``columns`` of every successful call once, stored for several uses."""
    answered = successes(read_table(spark, folder, "call_records")).select("seq", *columns)
    return stored(answered.dropDuplicates(["seq"]), "answered-calls")


def with_span(calls: DataFrame) -> DataFrame:
    """Calls with ``start`` and ``end``; one without a duration ends at once."""
    return calls.withColumns({"start": F.col("call_time"), "end": F.col("call_time") + F.coalesce("duration", F.lit(0)) * 1000})


def station_traffic_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and UTC hour: milliseconds in successful calls, the most calls
    in progress at once and when that was first reached. Calls longer than a day
    are left out as broken records."""
    calls = answered_calls(spark, folder, "sid", "call_time", "duration").where(F.col("duration").between(1, DAY_SECONDS))
    load = hourly_load(with_span(calls), ["sid"])
    return load.select("sid", "hour_start", "busy_ms", F.col("peak").alias("peak_calls"), "peak_time")


def cloned_number_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Successful calls that start while their caller is in a call at another
    station, with the number of such calls: a sign of a cloned number."""
    calls = with_span(answered_calls(spark, folder, "call_out", "sid", "call_time", "duration"))
    found = open_elsewhere(calls, calls, "call_out", "sid", "call_time")
    return found.where("open_elsewhere > 0").select("seq", "call_out", "sid", "call_time", "open_elsewhere")


def busy_call_causes(spark: SparkSession, folder: str) -> DataFrame:
    """For each busy call, the call that kept its number busy for longest and when
    it ended; both null if the number was in no successful call."""
    calls = distinct_calls(spark, folder)
    busy = calls.where(type_is("busy") & F.col("call_in").isNotNull()).select("seq", "sid", "call_in", "call_time")
    held = (with_span(successes(calls).where("duration > 0"))
            .select("seq", "start", "end", F.explode(F.array("call_out", "call_in")).alias("call_in")).where("call_in is not null"))
    return last_to_end(busy, held, "call_in", "call_time").select("seq", "sid", "call_in", "call_time", "blocking_seq", "free_time")


def station_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Per ordered pair of stations: how often a caller's next call came from the
    second one, by how many callers, and the shortest time between two such calls."""
    calls = distinct_calls(spark, folder).select("seq", "call_out", "sid", "call_time")
    moves = with_neighbors(calls, ["call_out"], ["call_time", "seq"], ["sid", "call_time"]).where("has_prev and prev_sid <> sid")
    return moves.groupBy(F.col("prev_sid").alias("from_sid"), F.col("sid").alias("to_sid")).agg(
        F.count(F.lit(1)).alias("moves"), F.countDistinct("call_out").alias("callers"),
        F.min(F.col("call_time") - F.col("prev_call_time")).alias("fastest_ms"))
