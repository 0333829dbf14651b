"""Unbroken runs of events and sessions between idle times, of any length.

Runs are numbered by running counts that are computed in chunks
(:mod:`teleflow.operators.sequence`), so a run may be longer than any chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teleflow.operators.sequence import DEFAULT_ROWS_PER_CHUNK, chunking, running_aggregate, with_neighbors


def ends_of_runs(events: DataFrame, key: str, order: Sequence[str], in_run: Column, ends: Column, time_col: str,
                 last: int = 3, rows_per_chunk: int | None = None) -> DataFrame:
    """Events where ``ends`` holds that directly follow a run of at least ``last``
    events of their key with ``in_run``. Adds ``run_length``, ``run_start`` (time
    of the run's first event) and ``last_times`` (``first`` and ``final`` time of
    its last ``last`` events). ``order`` must tell the rows of a key apart."""
    width, tasks = chunking(events, order[0], rows_per_chunk or DEFAULT_ROWS_PER_CHUNK)
    numbered = running_aggregate(events, [key], order, F.lit(1), "count", "_place", width=width, tasks=tasks)
    broken = F.when(~F.coalesce(in_run, F.lit(False)), F.col("_place"))
    marked = running_aggregate(numbered, [key], order, broken, "max", "_broken_at", inclusive=False, width=width, tasks=tasks)
    length = F.col("_place") - 1 - F.coalesce("_broken_at", F.lit(0))
    found = marked.where(ends).withColumn("run_length", length).where(F.col("run_length") >= last)
    places = {"run_start": F.col("_place") - F.col("run_length"), "_first": F.col("_place") - last, "_final": F.col("_place") - 1}
    wanted = found.select(key, "_place", F.explode(F.array(*[F.struct(F.lit(name).alias("name"), place.alias("at")) for name, place in places.items()])).alias("want"))
    times = numbered.select(key, F.col("_place").alias("at"), F.col(time_col).alias("time"))
    known = (wanted.select(key, "_place", "want.*").join(times, [key, "at"]).groupBy(key, "_place")
             .agg(*[F.max(F.when(F.col("name") == name, F.col("time"))).alias(name) for name in places]))
    return found.join(known, [key, "_place"]).withColumn(
        "last_times", F.struct(F.col("_first").alias("first"), F.col("_final").alias("final"))).drop("_place", "_broken_at", "_first", "_final")


def sessions(events: DataFrame, key: str, order: Sequence[str], in_run: Column, idle: int,
             rows_per_chunk: int | None = None) -> DataFrame:
    """Per key and session: start and end (by ``order[0]``), ``events``, those with
    ``in_run`` (``marked``) and the longest unbroken run of them (``longest_run``).
    An event ``idle`` or more after the one before opens a session."""
    time_col = order[0]
    width, tasks = chunking(events, time_col, rows_per_chunk or DEFAULT_ROWS_PER_CHUNK)
    flagged = events.withColumn("_marked", F.coalesce(in_run, F.lit(False)))
    stepped = with_neighbors(flagged, [key], order, [time_col], width=width, tasks=tasks)
    opens = ~F.col("has_prev") | (F.col(time_col) - F.col(f"prev_{time_col}") >= idle)
    stepped = stepped.withColumn("_opens", opens.cast("bigint"))
    counted = running_aggregate(stepped, [key], order, "_opens", "sum", "_session", width=width, tasks=tasks)
    breaks = ((F.col("_opens") == 1) | ~F.col("_marked")).cast("bigint")
    runs = (running_aggregate(counted, [key], order, breaks, "sum", "_run", width=width, tasks=tasks).groupBy(key, "_session", "_run")
            .agg(F.min(time_col).alias("start"), F.max(time_col).alias("end"), F.count(F.lit(1)).alias("n"), F.count_if("_marked").alias("marked")))
    return runs.groupBy(key, "_session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("n").alias("events"),
        F.sum("marked").alias("marked"), F.max("marked").alias("longest_run")).drop("_session")
