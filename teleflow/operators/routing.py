"""Projections, filters, labels and routes over call records.

Call types are free text and compared exactly: ``success`` is a success;
``Success``, ``success `` (trailing space), the empty text and null are not.
Routes are columns, not separate jobs, so one scan feeds every route and a
sink can write each route from the same micro-batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALID_CALL_TYPES = ("success", "fail", "busy", "barring")  # the four call outcomes


def type_is(value: str, column: str = "call_type") -> Column:
    """Null-safe exact comparison: false (never null) for a null type."""
    return F.col(column).eqNullSafe(F.lit(value))


def is_success(column: str = "call_type") -> Column:
    return type_is("success", column)


def successes(df: DataFrame, column: str = "call_type") -> DataFrame:
    return df.filter(is_success(column))


def with_route(df: DataFrame, routes: Mapping[str, Column], default: str,
               column: str = "route") -> DataFrame:
    """Add the name of the first route whose condition holds, else ``default``.

    Conditions that are null count as false, so every row gets exactly one
    route and the routes partition the input.
    """
    expr = None
    for name, cond in routes.items():
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(column, expr)


def with_labels(df: DataFrame, labels: Mapping[str, Column], column: str = "labels") -> DataFrame:
    """Add an array of every label whose condition holds; labels may overlap."""
    tagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in labels.items()]
    return df.withColumn(column, F.array_compact(F.array(*tagged)))


def select_label(df: DataFrame, label: str, column: str = "labels") -> DataFrame:
    """Rows carrying ``label`` (one selected stream of a split)."""
    return df.filter(F.array_contains(F.col(column), label))


def explode_labels(df: DataFrame, column: str = "labels", out: str = "route") -> DataFrame:
    """One row per (row, label)."""
    return df.withColumn(out, F.explode(F.col(column))).drop(column)


def route_frames(df: DataFrame, names: Sequence[str], column: str = "route") -> dict[str, DataFrame]:
    """One DataFrame per route name, for writing each route to its own output."""
    return {n: df.filter(F.col(column) == n).drop(column) for n in names}


def write_routes(df: DataFrame, path: str, column: str = "route") -> None:
    """Write every route to its own folder (``<path>/<column>=<name>``) in
    one pass over the rows."""
    df.write.mode("errorifexists").partitionBy(column).parquet(path)


def key_by(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None,
           num_partitions: int | None = None) -> DataFrame:
    """Hash-partition rows by ``keys`` so each key is handled by one task.

    With ``order``, rows are also sorted within each partition so a task sees
    a key's rows in that order. Rows are unchanged.
    """
    cols = [F.col(k) for k in keys]
    out = df.repartition(num_partitions, *cols) if num_partitions else df.repartition(*cols)
    if order:
        out = out.sortWithinPartitions(*keys, *order)
    return out
