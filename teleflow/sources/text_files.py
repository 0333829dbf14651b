"""Lines of raw text files with their line numbers, however large a file is.

Spark reads a large file in splits, and the tasks that do so do not know how
many lines stand before theirs. So the lines of each split are counted, the
counts of a file's earlier splits are added up, and each line adds its place
inside its own split. Only the counts, one row per split, are shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def split_lines(reader, path: str) -> DataFrame:
    """Lines below ``path`` with their file and split (``file_name, split_start,
    value``), for ``spark.read`` or ``spark.readStream``.

    A line ends at a line feed and nothing else; one carriage return right before
    it, and a byte-order mark that opens the file, are not part of the line.
    """
    value = F.expr("if(endswith(value, '\r'), substring(value, 1, length(value) - 1), value)")
    return reader.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split_start"), value.alias("value"))


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, value`` of whole files given as :func:`split_lines`;
    the first line is number 1. Lines must come straight from the files, as a
    filter or a shuffle would change their places."""
    placed = lines.withColumn("_row", F.monotonically_increasing_id())
    splits = placed.groupBy("file_name", "split_start").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "split_start", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    # One row per file split, so well under a megabyte for each terabyte of text.
    return placed.join(F.broadcast(offsets), ["file_name", "split_start"]).select(
        "file_name", (F.col("_row") + F.col("_offset")).alias("line_no"), "value")


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files below ``path`` with its file and number."""
    return with_line_numbers(split_lines(spark.read, path))
