"""Jobs over message-queue records: decoded values, key/value shapes, word
counts and call ingest from a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teleflow.operators.words import count_words
from teleflow.sources import queue as Q
from teleflow.sources.call_lines import parse_call_lines, parsed_calls, quarantined
from teleflow.sources.tables import read_table

TEXT_TOPIC = "text-in"
CALLS_TOPIC = "station-calls"


def _topic(spark, folder, topic):
    return Q.topic_records(read_table(spark, folder, "queue_records"), topic)


def queue_values_suffixed(spark: SparkSession, folder: str) -> DataFrame:
    """Values of topic ``text-in`` as UTF-8 text with ``---first`` appended."""
    return Q.values_suffixed(_topic(spark, folder, TEXT_TOPIC))


def queue_key_value_text(spark: SparkSession, folder: str) -> DataFrame:
    """Records of ``text-in`` as ``key:value`` text, plain and suffixed."""
    return Q.key_value_text(_topic(spark, folder, TEXT_TOPIC))


def queue_key_value_map(spark: SparkSession, folder: str) -> DataFrame:
    """Records of ``text-in`` as one-entry maps from key text to value text."""
    return Q.key_value_map(_topic(spark, folder, TEXT_TOPIC))


def queue_key_value_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Records of ``text-in`` as (key text, value text) pairs."""
    return Q.key_value_pairs(_topic(spark, folder, TEXT_TOPIC))


def queue_text_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over the decoded text records (null values skipped)."""
    texts = _topic(spark, folder, TEXT_TOPIC).select(Q.value_text(False).alias("value"))
    return count_words(texts.filter(F.col("value").isNotNull()))


def _parsed_queue_calls(spark, folder):
    recs = _topic(spark, folder, CALLS_TOPIC).withColumn("value", Q.value_text(False))
    return parse_call_lines(recs, keep=("partition", "offset"))


def queue_call_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed calls parsed from the call-log lines of topic ``station-calls``."""
    return parsed_calls(_parsed_queue_calls(spark, folder), keep=("partition", "offset"))


def queue_call_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Records of ``station-calls`` that do not parse, with partition and offset."""
    return quarantined(_parsed_queue_calls(spark, folder), ["partition", "offset"])
