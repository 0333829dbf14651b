"""Grouped aggregates: counts, profiles, top-k per group and sketches.

All of them are single ``groupBy`` aggregates, so Spark combines rows inside
each task before the shuffle (a station or caller holding a large share of the
rows is reduced to one partial row per task). Top-k per group uses a
``row_number`` filter, which Spark turns into a per-task group limit below the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teleflow.operators.routing import type_is


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def value_profile(df: DataFrame, column: str, valid: Sequence[str]) -> DataFrame:
    """Rows per exact value of ``column`` (null and empty text included) and
    whether the value is one of ``valid``."""
    return (df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("is_valid", F.coalesce(F.col(column).isin(*valid), F.lit(False))))


def call_type_breakdown(calls: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: all calls, one count per valid call type, the rest as
    ``other``, and successful seconds (0 when there are none)."""
    counts = {
        "successes": "success", "fails": "fail", "busy": "busy", "barring": "barring",
    }
    aggs: list[Column] = [F.count(F.lit(1)).alias("calls")]
    aggs += [F.count_if(type_is(t)).alias(name) for name, t in counts.items()]
    aggs.append(F.coalesce(F.sum(F.when(type_is("success"), F.col("duration"))),
                           F.lit(0)).cast("bigint").alias("success_seconds"))
    out = calls.groupBy(*keys).agg(*aggs)
    other = F.col("calls") - sum((F.col(n) for n in counts), F.lit(0))
    return out.withColumn("other", other).select(
        *keys, "calls", *counts, "other", "success_seconds")


def top_k_per_group(df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column],
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (ties broken by the
    order itself, so callers pass a total order), with their 1-based rank."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def top_k_overall(df: DataFrame, k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with their rank. Spark keeps the
    best ``k`` rows per task and merges them, so no full sort happens."""
    top = df.orderBy(*order).limit(k)
    # Ranking runs over the k kept rows only.
    w = Window.orderBy(*order)
    return top.withColumn(rank, F.row_number().over(w))


def approx_distinct(df: DataFrame, keys: Sequence[str], column: str, out: str,
                    relative_sd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct values per group: a fixed-size
    sketch per group (about 3 KB at 2% relative error) that merges across
    tasks, whatever the number of rows."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(column, relative_sd).alias(out))


def approx_quantiles(df: DataFrame, keys: Sequence[str], column: str,
                     probabilities: Sequence[float], names: Sequence[str],
                     accuracy: int = 1000, count_name: str | None = None) -> DataFrame:
    """Greenwald-Khanna quantile estimates per group; each is a value present
    in the group, with rank error at most ``1 / accuracy`` of its size."""
    aggs = [F.percentile_approx(column, list(probabilities), accuracy).alias("_q")]
    if count_name:
        aggs.insert(0, F.count(F.lit(1)).alias(count_name))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *([count_name] if count_name else []),
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
