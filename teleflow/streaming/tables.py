"""Written tables that streaming jobs keep up to date, and queue updates.

A table is written whole per micro-batch, from the version before and what the
batch adds. A batch that is run again after a failure starts from the same
version, so nothing is lost or counted twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from teleflow.operators.overlaps import HOUR_MS
from teleflow.operators.routing import is_success
from teleflow.operators.words import running_word_counts, words_of
from teleflow.plans.words import word_count_update_records
from teleflow.sources.call_lines import parse_call_lines, parsed_calls, quarantined
from teleflow.sources.queue import value_text
from teleflow.sources.text_files import with_line_numbers
from teleflow.streaming.jobs import BATCH, write_batch


def before_batch(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    """What the micro-batches before ``batch_id`` wrote to ``folder``."""
    if not batch_id:
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, {BATCH} int").parquet(folder).where(F.col(BATCH) < batch_id).drop(BATCH)


def last_version(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of a table that is written whole per micro-batch."""
    versions = spark.read.parquet(folder)
    return versions.where(F.col(BATCH) == versions.agg(F.max(BATCH)).first()[0]).drop(BATCH)


SUMMARY_SCHEMA = "sid string, hour_start bigint, calls bigint, successes bigint, success_seconds bigint, files bigint"


def station_hours(calls: DataFrame) -> DataFrame:
    """Calls (with ``file_name``) per station and UTC hour, in the columns of the summary table."""
    hour = F.col("call_time") - F.pmod("call_time", F.lit(HOUR_MS))
    per_file = calls.groupBy("sid", hour.alias("hour_start"), "file_name").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(is_success()).alias("successes"),
        F.coalesce(F.sum(F.when(is_success(), F.col("duration"))), F.lit(0)).alias("success_seconds"))
    return per_file.withColumn("files", F.lit(1)).groupBy("sid", "hour_start").agg(
        *[F.sum(name).alias(name) for name in ("calls", "successes", "success_seconds", "files")])


def file_name_of(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def start_station_summary(lines: DataFrame, folder: str, checkpoint: str, name_of: Callable[[Column], Column] = file_name_of):
    """Keep a station-by-hour summary of landed call-log text files.

    ``lines`` streams raw text files (:func:`teleflow.streaming.sources.landed_text_lines`).
    Below ``folder`` each micro-batch writes ``summary`` (the whole table, see
    :func:`last_version`), ``quarantine`` (lines that do not parse, with file and
    line number) and ``files``. A file counts once, even if it lands again
    elsewhere: ``name_of`` turns its path into the name that tells it from others.
    """
    summary, quarantine, files = (os.path.join(folder, name) for name in ("summary", "quarantine", "files"))

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = batch.groupBy(name_of(F.col("file_name")).alias("name")).agg(F.min("file_name").alias("file_name"))
        new = landed.join(before_batch(spark, files, batch_id, "name string, file_name string"), "name", "left_anti")
        write_batch(new.select("name", "file_name"), files, batch_id)
        new = spark.read.parquet(os.path.join(files, f"{BATCH}={batch_id}"))
        parsed = parse_call_lines(with_line_numbers(batch).join(new, "file_name", "left_semi"), keep=["file_name", "line_no"]).persist()
        try:
            write_batch(quarantined(parsed, ["file_name", "line_no"]), quarantine, batch_id)
            changes = station_hours(parsed_calls(parsed, keep=["file_name"]))
            if batch_id:
                changes = changes.unionByName(spark.read.schema(SUMMARY_SCHEMA).parquet(os.path.join(summary, f"{BATCH}={batch_id - 1}")))
            totals = [F.sum(name).alias(name) for name in ("calls", "successes", "success_seconds", "files")]
            write_batch(changes.groupBy("sid", "hour_start").agg(*totals), summary, batch_id)
        finally:
            parsed.unpersist()

    return (lines.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(update).trigger(availableNow=True).start())


def start_word_updates(lines: DataFrame, publish: Callable[[DataFrame, int], None], totals: str, checkpoint: str, topic: str = "kafkaKV"):
    """Publish one queue record per word occurrence, its value the word's running count.

    ``publish`` gets the records of a micro-batch (``topic, key, value``) and its
    number. A word's records are in one partition, in rising order, as a queue
    keeps the order of one writer only. Counts go on from the ``totals`` that
    earlier batches wrote.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        counted = running_word_counts(words_of(batch))
        known = (before_batch(batch.sparkSession, totals, batch_id, "word string, count bigint")
                 .groupBy("word").agg(F.max("count").alias("earlier")))
        now = counted.join(known, "word", "left").withColumn("count", F.col("count") + F.coalesce("earlier", F.lit(0))).persist()
        try:
            write_batch(now.groupBy("word").agg(F.max("count").alias("count")), totals, batch_id)
            publish(word_count_update_records(now.repartition("word").sortWithinPartitions("word", "count"), topic), batch_id)
        finally:
            now.unpersist()

    return (lines.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(update).trigger(availableNow=True).start())


RECORD_ID = ["partition", "offset"]
#: Orders a station's calls, whatever order they arrive in.
PLACE = "struct<call_time: bigint, timestamp: timestamp_ntz, partition: int, offset: bigint>"
STATUS_SCHEMA = f"sid string, calls bigint, last struct<place: {PLACE}, call_type: string>, last_success {PLACE}, calls_since_success bigint"


def start_station_status(records: DataFrame, folder: str, checkpoint: str):
    """Keep a table of each station's current state from queue records of call lines.

    Below ``folder`` each micro-batch writes ``status`` (the whole table, see
    :func:`station_status`), ``quarantine`` (records that do not parse, with
    partition and offset), ``seen`` (the records taken, so that a redelivered
    one does not count again) and ``open`` (the calls after each station's last
    success, as a late success may come before some of them).
    """
    status, quarantine, seen, after = (os.path.join(folder, name) for name in ("status", "quarantine", "seen", "open"))

    def previous(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
        if not batch_id:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(os.path.join(path, f"{BATCH}={batch_id - 1}"))

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = (batch.dropDuplicates(RECORD_ID).withColumn("value", value_text(False))
               .join(before_batch(spark, seen, batch_id, "partition int, offset bigint"), RECORD_ID, "left_anti"))
        parsed = parse_call_lines(new, keep=[*RECORD_ID, "timestamp"]).persist()
        try:
            write_batch(parsed.select(*RECORD_ID), seen, batch_id)
            write_batch(quarantined(parsed, RECORD_ID), quarantine, batch_id)
            calls = parsed_calls(parsed, keep=[*RECORD_ID, "timestamp"]).select(
                "sid", "call_type", F.struct("call_time", "timestamp", *RECORD_ID).alias("place"))
            found = calls.groupBy("sid").agg(
                F.count(F.lit(1)).alias("calls"), F.max(F.struct("place", "call_type")).alias("last"),
                F.max(F.when(is_success(), F.col("place"))).alias("last_success"))
            known = previous(spark, status, batch_id, STATUS_SCHEMA).drop("calls_since_success")
            merged = known.unionByName(found).groupBy("sid").agg(
                F.sum("calls").alias("calls"), F.max("last").alias("last"), F.max("last_success").alias("last_success"))
            waiting = previous(spark, after, batch_id, f"sid string, place {PLACE}").unionByName(calls.select("sid", "place"))
            later = waiting.join(merged.select("sid", "last_success"), "sid").where("last_success is null or place > last_success")
            write_batch(later.select("sid", "place"), after, batch_id)
            since = (spark.read.schema(f"sid string, place {PLACE}").parquet(os.path.join(after, f"{BATCH}={batch_id}"))
                     .groupBy("sid").agg(F.count(F.lit(1)).alias("calls_since_success")))
            write_batch(merged.join(since, "sid", "left").fillna(0, ["calls_since_success"]), status, batch_id)
        finally:
            parsed.unpersist()

    return (records.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(update).trigger(availableNow=True).start())


def station_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's number of calls, last call, last success and calls since then."""
    return last_version(spark, os.path.join(folder, "status")).select(
        "sid", "calls", F.col("last.place.call_time").alias("last_time"), F.col("last.call_type").alias("last_type"),
        F.col("last_success.call_time").alias("last_success_time"), "calls_since_success")
