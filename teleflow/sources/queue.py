"""Message-queue records (Kafka layout: key, value, topic, partition, offset,
timestamp, timestamp_type) and their decoded forms.

Bytes are decoded as UTF-8 with each maximal invalid byte sequence replaced by
U+FFFD. A missing key or value can be rendered as the text ``null``.

``read_topic`` and ``write_topic`` use Spark's Kafka connector, which must be
on the classpath; the transforms below work on any DataFrame in the record
layout, such as a stream from that connector or a table of landed records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teleflow.functions.text import decode_utf8

NULL_TEXT = "null"
FIRST_SUFFIX = "---first"


def topic_records(records: DataFrame, topic: str) -> DataFrame:
    return records.filter(F.col("topic") == topic)


def key_text(null_as_text: bool = True):
    k = decode_utf8("key")
    return F.coalesce(k, F.lit(NULL_TEXT)) if null_as_text else k


def value_text(null_as_text: bool = True):
    v = decode_utf8("value")
    return F.coalesce(v, F.lit(NULL_TEXT)) if null_as_text else v


def values_suffixed(records: DataFrame, suffix: str = FIRST_SUFFIX) -> DataFrame:
    """Value text with ``suffix`` appended; a null value stays null."""
    return records.select("partition", "offset",
                          F.concat(value_text(False), F.lit(suffix)).alias("value_text"))


def key_value_text(records: DataFrame, suffix: str = FIRST_SUFFIX) -> DataFrame:
    """``key:value`` text, plain and suffixed; missing parts read ``null``."""
    pair = F.concat_ws(":", key_text(), value_text())
    return records.select("partition", "offset", pair.alias("pair"),
                          F.concat(pair, F.lit(suffix)).alias("suffixed"))


def key_value_map(records: DataFrame) -> DataFrame:
    """A one-entry map from key text to value text."""
    return records.select("partition", "offset", F.create_map(key_text(), value_text()).alias("entry"))


def key_value_pairs(records: DataFrame) -> DataFrame:
    return records.select("partition", "offset", key_text().alias("key_text"),
                          value_text().alias("value_text"))


def as_queue_records(df: DataFrame, topic: str, value, key=None) -> DataFrame:
    """Shape rows as outgoing queue records: ``topic``, ``key`` and ``value``
    as bytes (UTF-8 for text). A missing key is a null key."""
    k = F.lit(None).cast("binary") if key is None else key.cast("binary")
    return df.select(F.lit(topic).alias("topic"), k.alias("key"), value.cast("binary").alias("value"))


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
               group_id: str | None = None, streaming: bool = True) -> DataFrame:
    """Records of ``topic`` through Spark's Kafka source. Progress is kept in
    the query's checkpoint, so a restarted query resumes where it stopped."""
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return reader.load()


def write_topic(records: DataFrame, servers: str, checkpoint: str):
    """Start a streaming write of (topic, key, value) records to Kafka."""
    return (records.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("checkpointLocation", checkpoint).start())
