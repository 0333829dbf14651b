"""Watermarks defined per row in arrival order, and what they mean for windows.

For a row, the watermark ``wm`` is the largest event time among the rows that
arrived *before* it (any key, any type), minus a fixed delay; the first row
has none. This is the watermark a streaming engine holds when the row
arrives, fixed per row so that results are repeatable. The running maximum is
a global prefix over arrival order, computed with
:func:`teleflow.operators.sequence.running_aggregate` so that no single task
holds the whole table.

For a window ending at ``e`` (exclusive) a row is

* ``on_time`` when it has no watermark or ``wm < e - 1`` (the window has not
  fired yet);
* ``late`` when ``e - 1 <= wm < e - 1 + lateness``: the window already fired
  but is still kept, so it is counted and the window fires again;
* ``dropped`` otherwise.

A row dropped from every window it belongs to goes to the late side output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teleflow.operators.sequence import running_aggregate
from teleflow.operators.windows import with_windows

ON_TIME, LATE, DROPPED = "on_time", "late", "dropped"


def with_max_time(df: DataFrame, time_col: str, order: str = "seq", out: str = "max_time",
                  inclusive: bool = True, rows_per_chunk: int | None = None) -> DataFrame:
    """Largest ``time_col`` over the rows up to this one in arrival order."""
    return running_aggregate(df, [], [order], time_col, "max", out, inclusive=inclusive,
                             rows_per_chunk=rows_per_chunk)


def watermark_trace(df: DataFrame, time_col: str, delay_ms: int = 0, order: str = "seq",
                    rows_per_chunk: int | None = None) -> DataFrame:
    """Per row: the largest event time so far (this row included) and the
    watermark it yields, that maximum minus ``delay_ms``."""
    out = with_max_time(df, time_col, order, "max_time", True, rows_per_chunk)
    return out.withColumn("watermark", F.col("max_time") - F.lit(delay_ms))


def with_arrival_watermark(df: DataFrame, time_col: str, delay_ms: int, order: str = "seq",
                           out: str = "wm", rows_per_chunk: int | None = None) -> DataFrame:
    """Add ``out``: the watermark in force when the row arrives (null for the
    first row)."""
    before = with_max_time(df, time_col, order, "_max_before", False, rows_per_chunk)
    return before.withColumn(out, F.col("_max_before") - F.lit(delay_ms)).drop("_max_before")


def window_status(wm: Column, end: Column, lateness_ms: int = 0) -> Column:
    """``on_time``, ``late`` or ``dropped`` for a row and a window end."""
    fired = end - F.lit(1)
    return (F.when(wm.isNull() | (wm < fired), F.lit(ON_TIME))
             .when(wm < fired + F.lit(lateness_ms), F.lit(LATE))
             .otherwise(F.lit(DROPPED)))


def windows_with_status(df: DataFrame, time_col: str, size_ms: int, slide_ms: int | None,
                        lateness_ms: int = 0, wm: str = "wm") -> DataFrame:
    """One row per (row, window holding it) with the row's ``status`` there."""
    w = with_windows(df, time_col, size_ms, slide_ms)
    return w.withColumn("status", window_status(F.col(wm), F.col("window_end"), lateness_ms))


def counted_window_rows(df: DataFrame, time_col: str, size_ms: int, slide_ms: int | None,
                        lateness_ms: int = 0, wm: str = "wm") -> DataFrame:
    """The (row, window) pairs in which the row is counted."""
    w = windows_with_status(df, time_col, size_ms, slide_ms, lateness_ms, wm)
    return w.filter(F.col("status") != DROPPED)


def late_tolerant_counts(df: DataFrame, keys: Sequence[str], time_col: str, size_ms: int,
                         slide_ms: int | None, lateness_ms: int, wm: str = "wm") -> DataFrame:
    """Per key and window: counted rows and those counted late."""
    w = counted_window_rows(df, time_col, size_ms, slide_ms, lateness_ms, wm)
    return w.groupBy(*keys, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("status") == LATE).alias("late_calls"))


def too_late_rows(df: DataFrame, time_col: str, size_ms: int, slide_ms: int | None,
                  lateness_ms: int, wm: str = "wm") -> DataFrame:
    """Rows counted in none of their windows (the late side output). The
    window ending last decides: if it dropped the row, every earlier window
    did too."""
    slide = slide_ms or size_ms
    t = F.col(time_col)
    last_end = t - F.pmod(t, F.lit(slide)) + F.lit(size_ms)
    return df.filter(window_status(F.col(wm), last_end, lateness_ms) == DROPPED)
