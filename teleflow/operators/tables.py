"""Expose DataFrames (batch or streaming) as named SQL tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_event_time(df: DataFrame, millis: str = "call_time", out: str = "event_time",
                    watermark_delay: str | None = None) -> DataFrame:
    """Add ``out`` as the epoch-millisecond column ``millis`` turned into a
    timestamp, and mark it as the event-time column with a watermark when a
    delay is given (``"3 seconds"``)."""
    out_df = df.withColumn(out, F.timestamp_millis(F.col(millis)))
    if watermark_delay is not None:
        out_df = out_df.withWatermark(out, watermark_delay)
    return out_df


def register_call_table(calls: DataFrame, name: str, watermark_delay: str | None = None) -> DataFrame:
    """Register call records under ``name`` with columns seq, sid, call_out,
    call_in, call_type, call_time, duration and event_time."""
    cols = [c for c in ["seq", "sid", "call_out", "call_in", "call_type", "call_time", "duration"]
            if c in calls.columns]
    table = with_event_time(calls.select(*cols), watermark_delay=watermark_delay)
    table.createOrReplaceTempView(name)
    return table


def describe_columns(spark, name: str) -> DataFrame:
    """One row per column of table ``name``: position (from 1), column_name
    and data_type in SQL spelling (``bigint``, ``string``, ``timestamp``)."""
    fields = spark.table(name).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")
