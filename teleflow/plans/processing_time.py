"""Processing-time jobs: windows and timers on the wall clock of arrival.

The processing time of a row is the time the engine handles it:
``current_timestamp()``, which Spark fixes once per query run (per
micro-batch on a stream). A batch run therefore sees every row arrive at the
same instant; a stream (see :mod:`teleflow.streaming`) sees each micro-batch
arrive at its own instant. Results depend on the clock and are not
repeatable, which is the point of these jobs: they describe arrival load,
not event time.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teleflow.operators.alerts import failure_alerts
from teleflow.operators.windows import process_windows, window_aggregate
from teleflow.sources.tables import read_table

# The window function runs on executors, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROC_MS = "proc_ms"


def with_processing_time(df: DataFrame, out: str = PROC_MS) -> DataFrame:
    """Add the arrival wall-clock time in epoch milliseconds."""
    return df.withColumn(out, F.unix_millis(F.current_timestamp()))


def processing_time_station_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Calls per station in 5-second processing-time windows (an incremental
    count: Spark keeps one partial count per station and window)."""
    calls = with_processing_time(read_table(spark, folder, "call_records"))
    return window_aggregate(calls, ["sid"], PROC_MS, 5000, [F.count(F.lit(1)).alias("calls")])


def processing_time_sliding_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Calls per station over 5-second processing-time windows every 3 seconds."""
    calls = with_processing_time(read_table(spark, folder, "call_records"))
    return window_aggregate(calls, ["sid"], PROC_MS, 5000, [F.count(F.lit(1)).alias("calls")], 3000)


def count_calls(window: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for a station's window: its calls, counted over all of its rows."""
    first, calls = None, 0
    for batch in window:
        first = first or batch.select(["sid", "window_start", "window_end"]).slice(0, 1).to_pylist()[0]
        calls += batch.num_rows
    yield pa.RecordBatch.from_pylist([{**first, "calls": calls}])


def processing_time_window_process(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's 5-second processing-time window handed whole to a
    function that counts its calls."""
    calls = with_processing_time(read_table(spark, folder, "call_records").select("sid"))
    return process_windows(calls, ["sid"], PROC_MS, 5000, count_calls, "sid string, window_start bigint, window_end bigint, calls bigint")


def processing_time_global_window(spark: SparkSession, folder: str) -> DataFrame:
    """All calls, unkeyed, in 2-second processing-time windows: count and seconds."""
    calls = with_processing_time(read_table(spark, folder, "call_records"))
    return window_aggregate(calls, [], PROC_MS, 2000, [
        F.count(F.lit(1)).alias("calls"), F.sum("duration").alias("total_duration")])


def processing_time_failure_alerts(spark: SparkSession, folder: str, delay_ms: int = 5000) -> DataFrame:
    """Per callee, an alert ``delay_ms`` of wall-clock time after a failed
    call, cancelled by any other call type arriving first. Rows are taken in
    arrival order (``seq``) at their processing time."""
    calls = with_processing_time(read_table(spark, folder, "call_records"))
    return failure_alerts(calls, "call_in", PROC_MS, "call_type", "fail", delay_ms, rising=True)
