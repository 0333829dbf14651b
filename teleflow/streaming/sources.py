"""Streaming sources: landed files, replayable and resumable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from teleflow.sources.text_files import split_lines


def landed_files(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of files landing in ``path`` (new files only, each once).

    The file source records which files each micro-batch read in the query's
    checkpoint, so a restarted query neither skips nor re-reads a file.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def landed_text_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of landed text files (see
    :func:`teleflow.sources.text_files.split_lines`); a job numbers them per
    micro-batch, which always holds whole files."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return split_lines(reader, path)
