"""Word-count jobs over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teleflow.operators import words as W
from teleflow.operators.sequence import running_count_desc_position
from teleflow.sources.queue import as_queue_records
from teleflow.sources.tables import read_table

LIST_KEY = "l_words"


def batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Final count of every distinct word over all lines."""
    return W.count_words(read_table(spark, folder, "text_lines"))


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word of each line with its position and a count of one."""
    words = W.words_of(read_table(spark, folder, "text_lines"))
    return words.select("line_id", "position", "word", F.lit(1).alias("one"))


def table_function_word_count(spark: SparkSession, folder: str, view: str = "text_lines_in") -> DataFrame:
    """SQL job: the registered table function turns lines into word rows and
    a grouped query sums them per word as ``cnt``."""
    read_table(spark, folder, "text_lines").createOrReplaceTempView(view)
    fn = W.register_split_words(spark)
    return spark.sql(f"""
        SELECT t.word, sum(t.one) AS cnt
        FROM {view}, LATERAL {fn}({view}.value) t
        GROUP BY t.word""")


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """For every word occurrence (by line, then position), its running count."""
    words = W.words_of(read_table(spark, folder, "text_lines"))
    return W.running_word_counts(words).select("line_id", "position", "word", "count")


def approx_top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with their counts (counted exactly, which
    is within any error allowance; each task keeps only its best ``k``)."""
    counts = W.count_words(read_table(spark, folder, "text_lines"))
    return W.top_words(counts, k)


def word_counts_to_queue(spark: SparkSession, folder: str, topic: str = "kafkaKV") -> DataFrame:
    """Compacted view of the word-count updates published to ``topic``: per
    word (the record key) the last record, whose value is the total count as
    decimal text. The streaming job publishes one record per occurrence."""
    counts = W.count_words(read_table(spark, folder, "text_lines"))
    return as_queue_records(counts, topic, F.col("count").cast("string"), F.col("word"))


def uppercase_lines_to_queue(spark: SparkSession, folder: str, topic: str = "sinkString") -> DataFrame:
    """Every line upper-cased (full Unicode mapping) as a keyless record for ``topic``."""
    lines = read_table(spark, folder, "text_lines")
    recs = lines.select("line_id", F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                        F.upper("value").cast("binary").alias("value"))
    return recs


def list_after_pushes(lines: DataFrame, list_key: str = LIST_KEY, order: str = "line_id") -> DataFrame:
    """The list left by pushing every line onto its head in ``order``: the
    last pushed line is at position 0."""
    ranked = running_count_desc_position(lines, order)
    return ranked.select(F.lit(list_key).alias("list_key"), F.col("position").cast("bigint"),
                         F.col("value"))


def lines_to_list_store(spark: SparkSession, folder: str) -> DataFrame:
    """Final content of list ``l_words`` after every line is pushed on its head."""
    return list_after_pushes(read_table(spark, folder, "text_lines"))


def word_count_update_records(occurrences: DataFrame, topic: str = "kafkaKV") -> DataFrame:
    """One queue record per word occurrence: key the word, value its running
    count as decimal text (the records the streaming job publishes, in
    order per word)."""
    return as_queue_records(occurrences, topic, F.col("count").cast("string"), F.col("word"))
