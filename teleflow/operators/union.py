"""Merging inputs: same-typed unions and two-typed connects. Neither joins or
removes duplicates; both are narrow (no shuffle)."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame


def union_all(*frames: DataFrame) -> DataFrame:
    """All rows of all inputs, matched by column name, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def connect(left: DataFrame, left_map: Mapping[str, Column],
            right: DataFrame, right_map: Mapping[str, Column]) -> DataFrame:
    """Map each side to a common set of columns with its own mapping, then
    union; a column one side lacks is null for its rows."""
    a = left.select(*[c.alias(n) for n, c in left_map.items()])
    b = right.select(*[c.alias(n) for n, c in right_map.items()])
    return a.unionByName(b, allowMissingColumns=True)
