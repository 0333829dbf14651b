"""Changelogs of running aggregates, as a table sink would receive them.

A retract changelog has, for the first row of a key, one addition with the
new value, and for every later row a retraction of the old value followed by
an addition of the new one. ``version`` numbers the key's changes from 1, and
the retraction sorts before the addition of the same version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teleflow.operators.sequence import running_aggregate


def retract_changelog_of_counts(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                                value_name: str = "number",
                                rows_per_chunk: int | None = None) -> DataFrame:
    """Changelog of a running row count per key in ``order``."""
    counted = running_aggregate(df, keys, order, F.lit(1), "count", "version",
                                rows_per_chunk=rows_per_chunk)
    v = F.col("version")
    retract = F.struct(F.lit(False).alias("is_add"), (v - 1).alias(value_name))
    add = F.struct(F.lit(True).alias("is_add"), v.alias(value_name))
    changes = F.when(v == 1, F.array(add)).otherwise(F.array(retract, add))
    return (counted.select(*keys, "version", F.explode(changes).alias("_c"))
            .select(*keys, "version", "_c.is_add", f"_c.{value_name}"))


def additions_only(changelog: DataFrame) -> DataFrame:
    """The upsert view of a retract changelog: additions only."""
    return changelog.filter(F.col("is_add"))


def apply_changelog(changelog: DataFrame, keys: Sequence[str], value_name: str = "number") -> DataFrame:
    """Final table from a changelog: per key, the value of the last addition."""
    adds = additions_only(changelog)
    return adds.groupBy(*keys).agg(F.max_by(value_name, "version").alias(value_name))
