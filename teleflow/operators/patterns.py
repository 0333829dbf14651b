"""Sequences of adjacent events per key within a time span.

A match is ``len(steps)`` consecutive rows of one key (in time, then seq,
order) where the i-th row satisfies the i-th step condition and the last row
comes less than ``within`` after the first. Matches may overlap.

Rows are cut into time chunks of at least ``within``; every chunk also receives a copy of the rows that fall in the first ``within`` of the next
chunk (a halo), so each match starting in a chunk lies wholly inside that
chunk plus its halo. The following rows are then read with ``lead`` inside
each (key, chunk) partition, so a key with a large share of the rows is
spread over many tasks, and only rows starting in a chunk's own range are
reported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teleflow.operators.sequence import DEFAULT_ROWS_PER_CHUNK, chunk_width


def adjacent_matches(df: DataFrame, key: str, time_col: str, order: str,
                     steps: Sequence[Column], within: int, columns: Sequence[str],
                     width: int | None = None, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """One row per match: ``key`` and, for every step i (1-based), a struct
    ``step_i`` holding ``columns`` of the i-th row."""
    if width is None:
        width = chunk_width(df, time_col, rows_per_chunk)
    flags = [F.coalesce(s, F.lit(False)).alias(f"_ok{i}") for i, s in enumerate(steps)]
    base = df.select(key, time_col, order, *[c for c in columns if c not in (key, time_col, order)], *flags)
    width = max(int(width), int(within))
    own = F.floor(F.col(time_col) / F.lit(width))
    native = base.withColumn("_chunk", own).withColumn("_halo", F.lit(False))
    in_head = F.col(time_col) - own * F.lit(width) < F.lit(within)
    halo = base.filter(in_head).withColumn("_chunk", own - 1).withColumn("_halo", F.lit(True))
    rows = native.unionByName(halo)
    w = Window.partitionBy(key, "_chunk").orderBy(time_col, order)
    row = F.struct(*[F.col(c) for c in dict.fromkeys([*columns, time_col])])
    n = len(steps)
    out = rows.select(key, "_halo", time_col,
                      *[(F.lead(row, i).over(w) if i else row).alias(f"step_{i + 1}") for i in range(n)],
                      *[(F.lead(f"_ok{i}", i).over(w) if i else F.col("_ok0")).alias(f"_m{i}") for i in range(n)])
    cond = ~F.col("_halo")
    for i in range(n):
        cond = cond & F.coalesce(F.col(f"_m{i}"), F.lit(False))
    cond = cond & (F.col(f"step_{n}.{time_col}") - F.col(time_col) < F.lit(within))
    return out.filter(cond).select(key, *[f"step_{i + 1}" for i in range(n)])
