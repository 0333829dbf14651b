"""How far the vocabulary of each source departs from the others of its language.

One CountVectorizer finds the terms that enough documents of a language use and
turns documents into sparse count vectors; terms carry their language, so each
language has a vocabulary of its own. The vectors are added up per source, and
the sums become smoothed integer shares of a billion. Pairs of sources are
compared block by block of the vocabulary. All figures are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teleflow.llm.storage import stored
from teleflow.session import fresh_folder

#: What stands between terms: ASCII characters that are no letters.
BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

MIN_DOCUMENTS = 30
#: As many terms as an integer can count.
MOST_TERMS = 2 ** 31 - 1
#: Added to every count, so that a term a source never uses has a share too.
SMOOTHING = 5
SCALE = 1_000_000_000
TOP_TERMS = 50

#: Blocks that the vocabulary of a language is compared in.
BLOCKS = 64

#: Stand before language and term; no term holds them.
_LANG_MARK, _TERM_MARK = "\n", "\t"


def share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus one."""
    top = F.lit(SCALE).cast("decimal(20,0)") * (count + SMOOTHING).cast("decimal(18,0)")
    below = F.greatest(total + SMOOTHING * terms, F.lit(1)).cast("decimal(38,0)")
    return F.call_function("div", top, below) + 1


def source_terms(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """Occurrences of each kept term per source (``lang, source, term, count``),
    and every source that has documents (``lang, source``)."""
    spark = documents.sparkSession
    named = documents.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")])
    # Whatever stands before a term gives way to the language, which names its vocabulary.
    marked = F.regexp_replace(F.concat(F.lit(" "), F.translate("text", UPPER, LOWER)), F.lit(BETWEEN),
                              F.concat(F.lit(_LANG_MARK), F.hex("lang"), F.lit(_TERM_MARK)))
    words = stored(named.select("lang", "source", F.split(marked, _LANG_MARK).alias("terms")), "document-terms")
    # CountVectorizer refuses an empty vocabulary. Empty terms are left out below.
    blank = spark.range(min_documents).select(F.array(F.lit("")).alias("terms"))
    model = CountVectorizer(inputCol="terms", outputCol="counts", minDF=float(min_documents), vocabSize=MOST_TERMS).fit(
        words.select("terms").union(blank))
    folder = fresh_folder(spark, "document-vectors")
    model.transform(words).select("lang", "source", "counts").write.parquet(folder)
    vectors = spark.read.schema("lang string, source string, counts struct<indices: array<int>, values: array<double>>").parquet(folder)
    entries = vectors.select("lang", "source", F.explode(F.arrays_zip("counts.indices", "counts.values")).alias("entry"))
    sums = entries.groupBy("lang", "source", F.col("entry.indices").alias("place")).agg(F.sum("entry.values").cast("bigint").alias("count"))
    vocabulary = spark.createDataFrame(pa.table({"place": pa.array(range(len(model.vocabulary)), pa.int32()), "named": model.vocabulary}))
    terms = vocabulary.select("place", F.substring_index("named", _TERM_MARK, -1).alias("term")).where("term <> ''")
    return stored(sums.join(terms, "place"), "source-terms"), words.select("lang", "source").distinct()


def pair_sums(shares: DataFrame) -> DataFrame:
    """Sums of the differences between any two sources of one language and block.

    ``shares`` has a row ``lang, block, source, place, p`` per term that a source
    uses, and one without ``place`` per source and block with its share ``p`` of
    terms it does not use. The sparse rows of a block fill one matrix.
    """
    def compared(key: tuple, rows: pa.Table) -> pa.Table:
        names = rows.column("source").combine_chunks().dictionary_encode()
        source, sources = names.indices.to_numpy(), names.dictionary
        p, place = rows.column("p").to_numpy(), rows.column("place").fill_null(-1).to_numpy()
        used = place >= 0
        columns, column = np.unique(place[used], return_inverse=True)
        base = np.zeros(len(sources), dtype=np.int64)
        base[source[~used]] = p[~used]
        matrix = np.repeat(base[:, None], len(columns), axis=1)
        matrix[source[used], column] = p[used]
        found = []
        for at in range(len(sources)):
            sums = np.abs(matrix - matrix[at]).sum(axis=1)
            others = np.flatnonzero(np.arange(len(sources)) != at)
            found.append(pa.table({"lang": pa.array([key[0].as_py()] * len(others), pa.string()),
                                   "source": pa.array([sources[at].as_py()] * len(others), pa.string()),
                                   "item": sources.take(pa.array(others)), "value": sums[others]}))
        return pa.concat_tables(found)

    return (shares.groupBy("lang", "block").applyInArrow(compared, "lang string, source string, item string, value bigint")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Per source of each language: its distance to every other source (``part``
    ``pair``) and the terms that it uses more than its language does (``term``).

    ``documents`` has ``text, lang, source``; nulls count as empty text, and
    repeated rows count each. Columns: ``lang, source, part, item, value,
    rank``, largest value first, then by item. A source without terms is compared
    like any other. Distances are 0 where a language keeps no terms.
    """
    counts, sources = source_terms(documents, min_documents)
    by_lang = counts.groupBy("lang", "place").agg(F.sum("count").alias("lang_count"))
    langs = by_lang.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_count").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    facts = stored(sources.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").select(
        "lang", "source", *[F.coalesce(name, F.lit(0)).alias(name) for name in ("total", "terms", "lang_total")]), "sources")
    known = stored(counts.join(facts, ["lang", "source"]).join(by_lang, ["lang", "place"]).select(
        "lang", "source", "place", "term", share(F.col("count"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("lang_count"), F.col("lang_total"), F.col("terms")).alias("q")), "term-shares")

    unused = facts.select("lang", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block"), "source", F.lit(None).cast("int").alias("place"),
                          share(F.lit(0), F.col("total"), F.col("terms")).alias("p"))
    shares = known.select("lang", F.pmod(F.hash("place"), F.lit(BLOCKS)).alias("block"), "source", "place", "p").union(unused)
    pairs = pair_sums(shares).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    terms = known.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .union(terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)))
