"""Words of text lines and their counts.

Lines are split with :func:`teleflow.functions.text.split_on_space`; every
piece is a word, the empty word included, and case and punctuation matter.
Counting is a hash aggregate with map-side combining, so frequent words are
reduced inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teleflow.functions.text import split_on_space
from teleflow.operators.aggregates import top_k_overall
from teleflow.operators.sequence import running_aggregate

SPLIT_WORDS_FUNCTION = "split_words"


def words_of(lines: DataFrame, value: str = "value", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per word: the ``keep`` columns, 0-based ``position`` and ``word``."""
    return lines.select(*keep, F.posexplode(split_on_space(value)).alias("position", "word"))


def word_count(words: DataFrame, out: str = "count") -> DataFrame:
    return words.groupBy("word").agg(F.count(F.lit(1)).alias(out))


def count_words(lines: DataFrame, value: str = "value", out: str = "count") -> DataFrame:
    return word_count(words_of(lines, value, keep=()), out)


def running_word_counts(words: DataFrame, order: Sequence[str] = ("line_id", "position"),
                        rows_per_chunk: int | None = None) -> DataFrame:
    """For every word occurrence, the occurrences of that word so far (this
    one included) in ``order``. A frequent word is split into chunks of
    ``order`` so no task holds all of its occurrences."""
    return running_aggregate(words, ["word"], list(order), F.lit(1), "count", "count",
                             rows_per_chunk=rows_per_chunk)


def top_words(counts: DataFrame, k: int = 100, count: str = "count", out: str = "est_count") -> DataFrame:
    """The ``k`` most frequent words, ranked by count then word."""
    top = top_k_overall(counts, k, [F.col(count).desc(), F.col("word").asc()])
    return top.select(F.col("rank"), "word", F.col(count).alias(out))


def register_split_words(spark: SparkSession, name: str = SPLIT_WORDS_FUNCTION) -> str:
    """Register the SQL table function ``name(line)`` returning rows
    ``(word, one)``, one per word of the line. It is defined in SQL, so Spark
    inlines it into the plan and no row leaves the JVM."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(line STRING)
        RETURNS TABLE (word STRING, one INT)
        RETURN SELECT w AS word, 1 AS one FROM (SELECT explode(
            CASE WHEN line = '' THEN array('')
                 WHEN rtrim(line) = '' THEN CAST(array() AS array<string>)
                 ELSE split(rtrim(line), ' ', -1) END) AS w)""")
    return name
