"""Event-time windows on epoch-millisecond columns.

Windows are ``[start, start + size)`` with ``start`` a multiple of ``slide``
counted from epoch 0, so they line up across jobs and data sets. A tumbling
window has ``slide == size``; a sliding window gives each row every window that
contains it (``ceil(size / slide)`` at most). Window bounds are computed with
integer arithmetic inside the JVM, and a row is replicated only into the few
windows that hold it, so the grouped aggregate that follows keeps its
map-side partial aggregation: a hot station is combined before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teleflow.functions.times import floor_to


def window_start_candidates(time_col: str, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of the ``ceil(size / slide)`` latest windows that
    begin at or before the row's time. When ``size`` is a multiple of
    ``slide`` every one of them holds the row; otherwise the oldest may not."""
    t = F.col(time_col)
    last = floor_to(t, slide_ms)
    n = max(1, math.ceil(size_ms / slide_ms))
    return F.array(*[last - F.lit(i * slide_ms) for i in range(n)])


def with_windows(df: DataFrame, time_col: str, size_ms: int, slide_ms: int | None = None,
                 start: str = "window_start", end: str = "window_end") -> DataFrame:
    """One row per (input row, window holding it), with window bound columns.

    The candidate starts are exploded and, only when needed, filtered with a
    plain predicate, so the whole step stays in generated code.
    """
    slide = slide_ms or size_ms
    if slide == size_ms:
        out = df.withColumn(start, floor_to(F.col(time_col), size_ms))
    else:
        out = df.withColumn(start, F.explode(window_start_candidates(time_col, size_ms, slide)))
        if size_ms % slide != 0:
            out = out.filter(F.col(start) + F.lit(size_ms) > F.col(time_col))
    return out.withColumn(end, F.col(start) + F.lit(size_ms))


def window_aggregate(df: DataFrame, keys: Sequence[str], time_col: str, size_ms: int,
                     aggs: Sequence[Column], slide_ms: int | None = None) -> DataFrame:
    """Group by ``keys`` and window; empty windows produce no row.

    With no keys the result is one global count per window.
    """
    w = with_windows(df, time_col, size_ms, slide_ms)
    return w.groupBy(*keys, "window_start", "window_end").agg(*aggs)


def top_row_per_window(df: DataFrame, keys: Sequence[str], time_col: str, size_ms: int,
                       rank_by: Sequence[Column], columns: Sequence[str],
                       slide_ms: int | None = None) -> DataFrame:
    """For each key and window, the row whose ``rank_by`` struct is largest.

    Implemented as ``max_by`` so each task keeps one candidate per group and
    the shuffle carries partial winners only. ``rank_by`` must hold no nulls so
    the order is total; the caller encodes tie-breaks into it.
    """
    w = with_windows(df, time_col, size_ms, slide_ms)
    picked = w.groupBy(*keys, "window_start", "window_end").agg(
        F.max_by(F.struct(*columns), F.struct(*rank_by)).alias("_top"))
    return picked.select(*keys, "window_start", "window_end",
                         *[F.col(f"_top.{c}").alias(c) for c in columns])


def longest_first(duration: str = "duration", order: str = "seq") -> list[Column]:
    """Ranking for "longest call wins, a null duration ranks lowest, the later
    arrival wins ties", as a null-free struct."""
    d = F.col(duration)
    return [d.isNotNull(), F.coalesce(d, F.lit(0)), F.col(order)]


def process_windows(df: DataFrame, keys: Sequence[str], time_col: str, size_ms: int,
                    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str,
                    slide_ms: int | None = None) -> DataFrame:
    """Hand all rows of each key's window to ``function`` and return what it yields.

    The rows come in record batches with all columns of ``df`` and the window's
    ``window_start`` and ``window_end``, so a large window is streamed through one
    task and never held whole. Prefer :func:`window_aggregate` for aggregates."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return function(batches)

    return with_windows(df, time_col, size_ms, slide_ms).groupBy(*keys, "window_start", "window_end").applyInArrow(run, schema)


def window_process_pandas(df: DataFrame, keys: Sequence[str], time_col: str, size_ms: int,
                          function, schema: str, slide_ms: int | None = None) -> DataFrame:
    """Hand all rows of each key's window to ``function(pandas.DataFrame)``,
    which returns a pandas DataFrame matching ``schema`` (the general
    whole-window form). One window's rows are held in memory by one task;
    prefer :func:`window_aggregate` when the result is an aggregate."""
    w = with_windows(df, time_col, size_ms, slide_ms)
    return w.groupBy(*keys, "window_start", "window_end").applyInPandas(function, schema)
