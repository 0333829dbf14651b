"""SimHash fingerprints of documents and search within a Hamming radius.

Everything here is made of DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BITS = 64

#: Terms longer than this many characters weigh no more.
MOST_WEIGHT = 16

#: Documents count as near up to this many differing bits. Of 721 pairs of differing
#: documents with 75 % or more of their five-word shingles in common, 720 lie within
#: it; unrelated documents begin to appear a few bits beyond.
NEAR_BITS = 13


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """64-bit SimHash of each text, as a bigint column ``fingerprint`` beside ``keys``.

    Terms are pairs of neighbouring words (a single word stands alone). A term
    weighs its length, since long terms are rarer, and votes on every bit with
    the bits of its hash; a bit is set if over half of the weight votes for it.
    Votes for bits ``i`` and ``i + 32`` share one sum. Texts without words,
    null and empty ones included, get 0. Rows with equal keys are one text.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda word: word != "")
    pairs = (texts.select(*keys, words.alias("words"))
             .select(*keys, F.explode_outer(F.arrays_zip(
                 F.col("words").alias("first"),
                 F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))).alias("second"))).alias("pair")))
    single = F.col("pair.second").isNull()
    length = F.length("pair.first") + F.coalesce(F.length("pair.second"), F.lit(0))
    terms = pairs.select(*keys, F.xxhash64("pair.first", "pair.second").alias("hash"),
                         F.when(F.col("pair").isNull(), 0).when(single, 1)
                         .otherwise(F.least(length, F.lit(MOST_WEIGHT))).cast("bigint").alias("weight"))
    lanes = [F.sum(F.shiftrightunsigned("hash", bit).bitwiseAND(F.lit((1 << 32) + 1)) * F.col("weight")).alias(f"votes_{bit}")
             for bit in range(BITS // 2)]
    votes = terms.groupBy(*keys).agg(F.sum("weight").alias("total"), *lanes)
    value: Column = F.lit(0).cast("bigint")
    for bit in range(BITS // 2):
        low = F.col(f"votes_{bit}").bitwiseAND(F.lit((1 << 32) - 1))
        high = F.shiftrightunsigned(f"votes_{bit}", 32)
        for place, count in ((bit, low), (bit + 32, high)):
            flag = (1 << place) - (1 << 64 if place == 63 else 0)
            value = value.bitwiseOR(F.when(2 * count > F.col("total"), F.lit(flag)).otherwise(F.lit(0)).cast("bigint"))
    return votes.select(*keys, value.alias("fingerprint"))


def likeness(one: str, other: str) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(F.col(one).bitwiseXOR(F.col(other))) / BITS


def near_fingerprints(queries: DataFrame, table: DataFrame, radius: int = NEAR_BITS, blocks: int = 4) -> DataFrame:
    """All pairs of a query and a table fingerprint that differ in at most ``radius`` bits.

    Both inputs have a bigint column ``fingerprint``; repeated values count
    once and nulls match nothing. The differing bits spread over ``blocks``
    blocks, so at least one block holds no more than its share. Queries are
    entered under all values near each of their blocks, table fingerprints only under
    their own, and every pair meets by equality. A pair is returned from the
    first block that finds it.
    """
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    # A pair that exceeds the share of every block differs in over ``radius`` bits.
    shares = [(radius + 1 + i) // blocks - 1 for i in range(blocks)]

    def part(value: Column, i: int) -> Column:
        return F.shiftrightunsigned(value, edges[i]).bitwiseAND(F.lit((1 << edges[i + 1] - edges[i]) - 1))

    def split(frame: DataFrame, name: str) -> DataFrame:
        value = F.col("fingerprint")
        entries = F.array(*[F.struct(F.lit(i).alias("block"), part(value, i).alias("bits")) for i in range(blocks)])
        return (frame.select("fingerprint").where(value.isNotNull()).distinct()
                .select(value.alias(name), F.explode(entries).alias("entry")).select(name, "entry.*"))

    flips = reduce(DataFrame.union, [
        queries.sparkSession.range(1 << edges[i + 1] - edges[i]).where(F.bit_count("id") <= share)
        .select(F.lit(i).alias("block"), F.col("id").alias("flip")) for i, share in enumerate(shares)])
    left = (split(queries, "query").join(F.broadcast(flips), "block")
            .select("query", "block", F.col("bits").bitwiseXOR(F.col("flip")).alias("bits")).alias("q"))
    right = split(table, "match").alias("m")
    differing = F.col("query").bitwiseXOR(F.col("match"))
    first = F.coalesce(*[F.when(F.bit_count(part(differing, i)) <= share, F.lit(i)) for i, share in enumerate(shares)])
    return left.join(right, (F.col("q.block") == F.col("m.block")) & (F.col("q.bits") == F.col("m.bits"))
                     & (F.bit_count(differing) <= radius) & (first == F.col("q.block"))).select("query", "match")


def near_document_counts(documents: DataFrame, queries: Column, key: str = "doc_id", radius: int = NEAR_BITS) -> DataFrame:
    """For the documents that ``queries`` selects: how many others lie within
    ``radius`` bits (``near_documents``). ``documents`` has a key and a fingerprint."""
    sizes = documents.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("size"))
    asked = documents.where(queries)
    found = (near_fingerprints(asked, sizes, radius).join(sizes.withColumnRenamed("fingerprint", "match"), "match")
             .groupBy(F.col("query").alias("fingerprint")).agg((F.sum("size") - 1).alias("near_documents")))
    return asked.select(key, "fingerprint").join(found, "fingerprint").select(key, "near_documents")
