"""Order-dependent computations per key (running totals, previous and next
rows) that stay parallel when one key holds a large share of the rows.

A window partitioned by the key alone would send every row of a hot key (a
busy station, a scripted user) to one task, and a window with no key at all
(the global running maximum behind a watermark) would send the whole table to
one task. Instead each key's rows are cut into *chunks*: consecutive ranges of
the first order column, each holding a bounded number of rows. Three steps
follow, all plain DataFrame operations:

1. aggregate each (key, chunk) to one row (its partial total, first and last
   row), with map-side combining;
2. run the key's window over that small chunk table to get, for every chunk,
   what came before it (the prefix total, the last row of the previous chunk,
   the first row of the next one);
3. join that back on (key, chunk) and finish with a window partitioned by
   (key, chunk), which reuses the join's partitioning.

Chunks are equal ranges of the order column. Their width comes from counted
rows: percentiles of the column show where its rows lie densest, and there a
chunk holds about ``rows_per_chunk`` rows. A few far-off values, such as clocks
that were reset, thus end up in chunks of their own and do not widen the
others. Any chunking gives the same results; the width only bounds the work
per task, and the same steps run at every input size.

Rows are grouped and joined by one struct of the key columns. It is never null
itself, so rows with null keys stay and form a key of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ROWS_PER_CHUNK = 500_000
#: Rows of one task, on average, where chunks are put together. Sorted keys and
#: orders compress so well that their shuffled size says little about their memory.
ROWS_PER_TASK = 200_000
CHUNK = "_chunk"
KEY = "_key"


def chunk_width(df: DataFrame, column: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                keyed: bool = True) -> int:
    """The width that :func:`chunking` gives."""
    return chunking(df, column, rows_per_chunk, keyed)[0]


def chunking(df: DataFrame, column: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
             keyed: bool = True) -> tuple[int, int]:
    """Width of ``column`` ranges that hold about ``rows_per_chunk`` rows where
    the column is densest, and fewer elsewhere; and the number of tasks that
    the chunks are dealt to, which grows with the rows.

    Unkeyed computations get at least two chunks per core, because their only
    partitioning is the chunk. The width never exceeds the span of the column,
    so that it fits the column's type however few and far apart the rows are.
    """
    shares = [i / 100 for i in range(101)]
    stats = df.agg(F.percentile_approx(column, shares).alias("marks"), F.count(column).alias("n")).first()
    n = int(stats["n"])
    if n == 0:
        return 1, 1
    tasks = -(-n // ROWS_PER_TASK)
    if not keyed:
        cores = df.sparkSession.sparkContext.defaultParallelism
        rows_per_chunk = min(rows_per_chunk, max(1, -(-n // (2 * cores))))
    marks = [int(mark) for mark in stats["marks"]]
    steps = [after - before for before, after in zip(marks, marks[1:]) if after > before]
    width = -(-min(steps, default=1) * 100 * rows_per_chunk // n)
    return max(1, min(width, marks[-1] - marks[0], 2 ** 63 - 1)), tasks


def with_chunk(df: DataFrame, keys: Sequence[str], column: str, width: int) -> tuple[DataFrame, list[str]]:
    """Add the key struct and the chunk number, and name the columns added.

    The chunk is a non-decreasing function of ``column`` (a null value sorts
    first, so it goes to a chunk before all others). Both columns are
    non-nullable, so the optimizer infers no null filter on one side of the
    join back only, and both uses of the input share their shuffle."""
    chunk = F.coalesce(F.floor(F.col(column) / F.lit(width)), F.lit(-(2 ** 63)))
    added = {KEY: F.struct(*keys)} if keys else {}
    added[CHUNK] = chunk
    return df.withColumns(added), list(added)


def _resolve_width(df, keys, order, width, tasks, rows_per_chunk):
    if width is not None:
        return width, tasks
    return chunking(df, order[0], rows_per_chunk or DEFAULT_ROWS_PER_CHUNK, keyed=bool(keys))


def _with_chunks(rows: DataFrame, chunks: DataFrame, chunk_key: Sequence[str], tasks: int | None) -> DataFrame:
    """``rows`` with the columns of their chunk, whole chunks dealt to ``tasks``
    tasks, or as Spark sees fit if that is None. Every row has a chunk; the left
    join only sees to it that Spark never broadcasts the rows."""
    dealt = rows if tasks is None else rows.repartition(tasks, *chunk_key)
    return dealt.join(chunks, chunk_key, "left")


_PART = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_MERGE = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def running_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[str], value,
                      how: str, out: str, inclusive: bool = True, width: int | None = None,
                      tasks: int | None = None, rows_per_chunk: int | None = None) -> DataFrame:
    """Add ``out``: the ``how`` (sum, count, max or min) of ``value`` over the
    key's rows up to this one in ``order`` (this row included when
    ``inclusive``). Sums and counts start at 0; max and min are null until a
    non-null value is seen. Rows equal in ``order`` are taken in some order,
    so they should be identical copies or the order should be unique. Rows
    with null keys are kept and count as one key.
    """
    width, tasks = _resolve_width(df, keys, order, width, tasks, rows_per_chunk)
    v = F.col(value) if isinstance(value, str) else value
    part, merge = _PART[how], _MERGE[how]
    d, chunk_key = with_chunk(df, keys, order[0], width)
    per_chunk = d.groupBy(*chunk_key).agg(part(v).alias("_part"))
    chunks = Window.partitionBy(*chunk_key[:-1]).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_chunk.select(*chunk_key, merge("_part").over(chunks).alias("_before"))
    rows = Window.partitionBy(*chunk_key).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    within = part(v).over(rows)
    if how in ("sum", "count"):
        total = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(within, F.lit(0))
    elif how == "max":
        total = F.greatest(F.col("_before"), within)
    else:
        total = F.least(F.col("_before"), within)
    return _with_chunks(d, prefix, chunk_key, tasks).withColumn(out, total).drop(*chunk_key, "_before")


def with_neighbors(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str], previous: bool = True, following: bool = False,
                   first: bool = False, width: int | None = None,
                   tasks: int | None = None, rows_per_chunk: int | None = None) -> DataFrame:
    """Add, per key in ``order``, the values of ``columns`` on the previous row
    (``prev_<c>``) and/or the next row (``next_<c>``), plus flags
    ``has_prev`` / ``has_next``; with ``first``, the key's first row values
    (``first_<c>``) and ``is_first`` for that row. Rows with null keys are kept and count as one key.
    """
    width, tasks = _resolve_width(df, keys, order, width, tasks, rows_per_chunk)
    d, chunk_key = with_chunk(df, keys, order[0], width)
    edges = d.groupBy(*chunk_key).agg(*_edge_aggregates(d, order, columns))
    wk = Window.partitionBy(*chunk_key[:-1]).orderBy(CHUNK)
    sel = [*chunk_key]
    if previous or first:
        sel.append(F.lag("_tail").over(wk).alias("_prev_tail"))
    if following:
        sel.append(F.lead("_head").over(wk).alias("_next_head"))
    if first:
        sel.append(F.first("_head").over(
            wk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_key_head"))
    edges = edges.select(*sel)
    j = _with_chunks(d, edges, chunk_key, tasks)
    w = Window.partitionBy(*chunk_key).orderBy(*order)
    is_chunk_head = F.row_number().over(w) == 1
    is_chunk_tail = F.lead(F.lit(1)).over(w).isNull()
    new_cols: dict[str, Column] = {}
    if previous or first:
        new_cols["has_prev"] = F.when(is_chunk_head, F.col("_prev_tail").isNotNull()).otherwise(F.lit(True))
    if previous:
        for c in columns:
            new_cols[f"prev_{c}"] = F.when(is_chunk_head, F.col(f"_prev_tail.{c}")).otherwise(F.lag(c).over(w))
    if following:
        new_cols["has_next"] = F.when(is_chunk_tail, F.col("_next_head").isNotNull()).otherwise(F.lit(True))
        for c in columns:
            new_cols[f"next_{c}"] = F.when(is_chunk_tail, F.col(f"_next_head.{c}")).otherwise(F.lead(c).over(w))
    if first:
        for c in columns:
            new_cols[f"first_{c}"] = F.col(f"_key_head.{c}")
    out = j.withColumns(new_cols)
    if first:
        out = out.withColumn("is_first", ~F.col("has_prev"))
        if not previous:
            out = out.drop("has_prev")
    return out.drop(*chunk_key, "_prev_tail", "_next_head", "_key_head")


_FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                T.FloatType, T.DoubleType, T.DateType, T.TimestampType)


def _edge_aggregates(d: DataFrame, order: Sequence[str], columns: Sequence[str]) -> list[Column]:
    """First (``_head``) and last (``_tail``) row of each chunk.

    With one order column and fixed-width values, one ``min_by``/``max_by``
    per column keeps the aggregate hash-based; rows tied on the order are
    identical copies, so taking columns from different copies is harmless.
    Otherwise the whole row is picked by a struct-ordered ``min_by``/``max_by``.
    """
    types = {f.name: f.dataType for f in d.schema.fields}
    if len(order) == 1 and all(isinstance(types[c], _FIXED_WIDTH) for c in [*columns, order[0]]):
        o = F.col(order[0])
        head = F.struct(*[F.min_by(c, o).alias(c) for c in columns])
        tail = F.struct(*[F.max_by(c, o).alias(c) for c in columns])
        return [head.alias("_head"), tail.alias("_tail")]
    row = F.struct(*[F.col(c) for c in columns])
    rank = F.struct(*[F.col(c) for c in order])
    return [F.min_by(row, rank).alias("_head"), F.max_by(row, rank).alias("_tail")]


def running_count_desc_position(df: DataFrame, order: str, out: str = "position",
                                width: int | None = None,
                                rows_per_chunk: int | None = None) -> DataFrame:
    """0-based position of each row when all rows are listed by ``order``
    descending (the number of rows with a larger ``order``)."""
    flipped = df.withColumn("_neg_order", -F.col(order))
    ranked = running_aggregate(flipped, [], ["_neg_order"], F.lit(1), "count", "_n",
                               inclusive=True, width=width, rows_per_chunk=rows_per_chunk)
    return ranked.withColumn(out, F.col("_n") - F.lit(1)).drop("_n", "_neg_order")
