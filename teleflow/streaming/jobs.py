"""Restartable streaming jobs and streaming window statistics.

Outputs are written per micro-batch into ``batch_id=<n>`` folders with
overwrite. A micro-batch that is replayed after a failure has the same id and
the same input, so it rewrites the same folder: together with Spark's
checkpointed offsets and state this makes the outputs exactly-once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teleflow.functions.text import decode_utf8
from teleflow.operators.routing import is_success
from teleflow.operators.tables import register_call_table
from teleflow.operators.words import words_of
from teleflow.sources.call_lines import parse_call_lines, parsed_calls, quarantined
from teleflow.sources.text_files import with_line_numbers

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotent write of one micro-batch's rows."""
    df.write.mode("overwrite").parquet(os.path.join(path, f"{BATCH}={batch_id}"))


def latest_per_key(spark: SparkSession, path: str, keys, value: str) -> DataFrame:
    """The last written ``value`` per key across micro-batch folders (the
    compacted view of an update stream)."""
    updates = spark.read.parquet(path)
    return updates.groupBy(*keys).agg(F.max_by(value, BATCH).alias(value))


def start_word_count(lines: DataFrame, output: str, checkpoint: str, trigger_seconds: int = 5,
                     available_now: bool = False):
    """Running word count over a stream of lines. Totals live in the
    checkpointed state store; each trigger writes the words whose totals
    changed. Progress and totals are saved every trigger (5 s by default)."""
    counts = words_of(lines, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: write_batch(batch, output, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def word_count_totals(spark: SparkSession, output: str) -> DataFrame:
    """Current totals of a word-count job: the latest update of every word."""
    return latest_per_key(spark, output, ["word"], "count")


def start_call_ingest(lines: DataFrame, calls_path: str, quarantine_path: str, checkpoint: str,
                      trigger_seconds: int = 5, available_now: bool = False,
                      keep=("line_id", "file_name", "line_no")):
    """Parse landed call-log lines into typed calls and quarantine the rest,
    both from the same micro-batch, each line exactly once. Lines of raw text
    files are numbered first."""
    raw = "split_start" in lines.columns
    keep = [c for c in keep if c in lines.columns or raw and c == "line_no"]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = with_line_numbers(batch) if raw else batch
        parsed = parse_call_lines(batch, keep=keep).persist()
        try:
            call_keep = [c for c in keep if c == "line_id"] or keep
            write_batch(parsed_calls(parsed, keep=call_keep), calls_path, batch_id)
            write_batch(quarantined(parsed, keep), quarantine_path, batch_id)
        finally:
            parsed.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def ingested_calls(spark: SparkSession, calls_path: str) -> DataFrame:
    return spark.read.parquet(calls_path).drop(BATCH)


def stream_success_window_stats(calls: DataFrame, size: str = "5 seconds", slide: str | None = None,
                                delay: str = "3 seconds") -> DataFrame:
    """Per station and event-time window: successful calls and their seconds,
    emitted once when the watermark closes the window (append mode).

    Every call advances the watermark, successful or not: the success test is
    inside the aggregate (``count_if``) rather than a filter, because a filter
    would be pushed below the watermark and only successes would move it.
    Windows with no success are dropped after aggregation.
    """
    stamped = calls.withColumn("event_time", F.timestamp_millis("call_time")).withWatermark("event_time", delay)
    win = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    ok = is_success()
    agg = stamped.groupBy(win.alias("w"), "sid").agg(
        F.count_if(ok).alias("calls"), F.sum(F.when(ok, F.col("duration"))).alias("total_duration"))
    return agg.filter(F.col("calls") > 0).select(
        "sid", F.unix_millis("w.start").alias("window_start"), F.unix_millis("w.end").alias("window_end"),
        "calls", "total_duration")


def stream_sql_window_durations(spark: SparkSession, calls: DataFrame, view: str = "call_stream",
                                size: str = "10 seconds", slide: str = "5 seconds",
                                delay: str = "3 seconds") -> DataFrame:
    """Successful seconds per station and sliding window, written in SQL over
    a streaming table with an event-time column and watermark. Run in append
    mode, each window is emitted once, when the watermark closes it. All calls
    move the watermark; windows without a success are removed after grouping."""
    register_call_table(calls, view, watermark_delay=delay)
    return spark.sql(f"""
        SELECT sid,
               unix_millis(window.start) AS window_start,
               unix_millis(window.end)   AS window_end,
               sum(CASE WHEN call_type = 'success' THEN duration END) AS total_duration
        FROM {view}
        GROUP BY window(event_time, '{size}', '{slide}'), sid
        HAVING count_if(call_type = 'success') > 0""")


def stream_processing_time_counts(calls: DataFrame, keys=("sid",), size: str = "5 seconds",
                                  slide: str | None = None, sums=()) -> DataFrame:
    """Calls per key, and totals of the columns ``sums``, in processing-time windows of a stream: every row is
    stamped with its micro-batch's wall-clock time. Run in update mode to see
    each window's count as it grows, or append mode to get each window once
    after it ends."""
    stamped = calls.withColumn("proc_time", F.current_timestamp()).withWatermark("proc_time", "0 seconds")
    win = F.window("proc_time", size, slide) if slide else F.window("proc_time", size)
    totals = {"calls": F.count(F.lit(1)), **{f"total_{name}": F.sum(name) for name in sums}}
    return stamped.groupBy(win.alias("w"), *keys).agg(*[total.alias(name) for name, total in totals.items()]).select(
        *keys, F.unix_millis("w.start").alias("window_start"), F.unix_millis("w.end").alias("window_end"), *totals)


def start_queue_call_ingest(records: DataFrame, calls_path: str, quarantine_path: str,
                            checkpoint: str, trigger_seconds: int = 5, available_now: bool = False):
    """Streaming ingest of call-log lines carried by queue records (for
    example a Kafka stream of topic ``station-calls``): values are decoded as
    UTF-8 and parsed; records that do not parse are quarantined with their
    partition and offset. The source's offsets are saved in the checkpoint,
    so a restarted job resumes after the last finished micro-batch."""
    lines = records.select("partition", "offset", decode_utf8("value").alias("value"))
    return start_call_ingest(lines, calls_path, quarantine_path, checkpoint, trigger_seconds,
                             available_now, keep=("partition", "offset"))
