"""How many spans of a key are open at a moment, without pairing spans.

A span opens at its start and closes at its end, so the number open at a
moment is a running total of openings minus closings. The total runs in chunks
(:mod:`teleflow.operators.sequence`), so a key with most of the spans is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teleflow.operators.sequence import DEFAULT_ROWS_PER_CHUNK, chunking, running_aggregate

HOUR_MS = 3_600_000


def open_counts(spans: DataFrame, keys: Sequence[str], start: str = "start", end: str = "end",
                rows_per_chunk: int | None = None) -> DataFrame:
    """Per key and moment ``t`` at which a span starts or ends: how many are
    ``open`` from then on. A span holds its start but not its end, and one that
    does not end after its start adds a moment but is never open."""
    lasts = (F.col(end) > F.col(start)).cast("int")
    edges = F.array(F.struct(F.col(start).alias("t"), lasts.alias("change")), F.struct(F.col(end).alias("t"), (-lasts).alias("change")))
    moments = (spans.select(*keys, F.explode(edges).alias("edge")).groupBy(*keys, F.col("edge.t").alias("t"))
               .agg(F.sum("edge.change").alias("change")))
    return running_aggregate(moments, keys, ["t"], "change", "sum", "open", rows_per_chunk=rows_per_chunk).drop("change")


def hourly_load(spans: DataFrame, keys: Sequence[str], start: str = "start", end: str = "end",
                rows_per_chunk: int | None = None) -> DataFrame:
    """Per key and hour with an open span: ``busy_ms`` (time open, summed over
    spans), ``peak`` (most spans open at once, those from earlier hours
    included) and ``peak_time`` (the first moment with that many)."""
    spans = spans.where(F.col(end) > F.col(start)).select(*keys, F.col(start).alias("start"), F.col(end).alias("end"))
    hour = F.col("start") - F.pmod("start", F.lit(HOUR_MS))
    hours = spans.select(*keys, "start", "end", F.explode(F.sequence(hour, F.col("end") - 1, F.lit(HOUR_MS))).alias("hour_start"))
    inside = F.least("end", F.col("hour_start") + HOUR_MS) - F.greatest("start", "hour_start")
    busy = hours.groupBy(*keys, "hour_start").agg(F.sum(inside).alias("busy_ms"))
    # A moment at the start of each hour shows the spans that go on from the one before.
    marks = busy.select(*keys, F.col("hour_start").alias("start"), F.col("hour_start").alias("end"))
    counts = open_counts(spans.union(marks), keys, rows_per_chunk=rows_per_chunk)
    peaks = (counts.groupBy(*keys, (F.col("t") - F.pmod("t", F.lit(HOUR_MS))).alias("hour_start"))
             .agg(F.min(F.struct((-F.col("open")).alias("fewest"), "t")).alias("top")))
    return busy.join(peaks, [*keys, "hour_start"]).select(
        *keys, "hour_start", "busy_ms", (-F.col("top.fewest")).alias("peak"), F.col("top.t").alias("peak_time"))


def open_elsewhere(points: DataFrame, spans: DataFrame, key: str, place: str, time_col: str, start: str = "start",
                   end: str = "end", rows_per_chunk: int | None = None) -> DataFrame:
    """``points`` with ``open_elsewhere``: the spans of the same ``key`` that are
    open at the point's time at another ``place``. Points without a key, place or
    time are left out."""
    edges = F.array(F.struct(F.col(start).alias("t"), F.lit(1).alias("change")), F.struct(F.col(end).alias("t"), F.lit(-1).alias("change")))
    asked = points.dropna(subset=[key, place, time_col]).select(
        F.col(key).alias("_key"), F.col(place).alias("_place"), F.col(time_col).alias("t"), F.lit(0).alias("change"), F.struct(*points.columns).alias("_point"))
    moments = (spans.where(F.col(end) > F.col(start)).select(F.col(key).alias("_key"), F.col(place).alias("_place"), F.explode(edges).alias("edge"))
               .select("_key", "_place", "edge.*").unionByName(asked, allowMissingColumns=True))
    width, tasks = chunking(moments, "t", rows_per_chunk or DEFAULT_ROWS_PER_CHUNK)
    rows = moments.select("*", F.floor(F.col("t") / width).alias("_chunk"), F.col("change").alias("here"), F.col("change").alias("all"))
    # Spans still open when a chunk begins are put in front of it, where its time is null.
    changes = rows.groupBy("_key", "_place", "_chunk").agg(F.sum("change").alias("change"))

    def carried(groups: Sequence[str], name: str) -> DataFrame:
        before = Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
        return (changes.groupBy(*groups, "_chunk").agg(F.sum("change").alias("change"))
                .select(*groups, "_chunk", F.sum("change").over(before).alias(name)).where(F.col(name) != 0))

    for groups, name in ((["_key", "_place"], "here"), (["_key"], "all")):
        rows = rows.unionByName(carried(groups, name), allowMissingColumns=True)
    chunk = ["_key", "_chunk"]
    until = [Window.partitionBy(*groups).orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow) for groups in (chunk, [*chunk, "_place"])]
    counted = rows.repartition(tasks, *chunk).withColumn("_open", F.sum("all").over(until[0])).withColumn("_here", F.sum("here").over(until[1]))
    return counted.where("_point is not null").select("_point.*", (F.coalesce("_open", F.lit(0)) - F.coalesce("_here", F.lit(0))).alias("open_elsewhere"))


def last_to_end(points: DataFrame, spans: DataFrame, key: str, time_col: str, start: str = "start", end: str = "end",
                span_id: str = "seq", rows_per_chunk: int | None = None) -> DataFrame:
    """``points`` with ``blocking_<span_id>`` and ``free_time``: of the spans of the
    same ``key`` that are open at the point's time, the one that ends last (the
    smallest id if several do) and its end; null where none is open."""
    latest = F.struct(F.col(end).alias("end"), (-F.col(span_id)).alias("id"))
    opened = spans.select(F.col(key).alias("_key_value"), F.col(start).alias("_t"), F.lit(0).alias("_asks"), latest.alias("_latest"))
    asked = points.select(F.col(key).alias("_key_value"), F.col(time_col).alias("_t"), F.lit(1).alias("_asks"), F.struct(*points.columns).alias("_point"))
    rows = opened.unionByName(asked, allowMissingColumns=True)
    found = running_aggregate(rows, ["_key_value"], ["_t", "_asks"], "_latest", "max", "_last", rows_per_chunk=rows_per_chunk).where("_asks = 1")
    still = F.col("_last.end") > F.col("_t")
    return found.select("_point.*", F.when(still, -F.col("_last.id")).alias(f"blocking_{span_id}"),
                        F.when(still, F.col("_last.end")).alias("free_time"))
