"""Literal rows and small socket feeds."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def from_collection(spark: SparkSession, rows: Iterable, schema) -> DataFrame:
    """A DataFrame of literal rows with a declared schema (for fixtures and
    lookup constants; data of any size belongs in files)."""
    return spark.createDataFrame(list(rows), schema)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a TCP socket as a stream of ``value``.
    A socket cannot be replayed, so a job that must survive restarts reads
    landed files or a queue instead."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
