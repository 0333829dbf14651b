"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from teleflow.session import fresh_folder


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    The table outlives lost executors and is computed once however often it is
    read. Folders stay until the checkpoint folder is cleaned up.
    """
    spark = frame.sparkSession
    folder = fresh_folder(spark, purpose)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)
