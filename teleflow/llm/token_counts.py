"""Token counts without token ids.

Every distinct word of the corpus is encoded once. Documents are then counted
from their word frequencies: each task holds the token counts of the most
frequent words, and the rest, rare words, meets the dictionary in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teleflow.llm import texts as tx
from teleflow.llm.storage import stored
from teleflow.llm.words import FREQUENT_WORDS, distinct_words, frequent, read_tokenizer, with_tokens


def token_counts(documents: DataFrame, tokenizer: str, limit: int = 2048, key: str = "doc_id", text: str = "text",
                 frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Bytes, tokens and whether the tokens exceed ``limit``, per document.

    ``tokenizer`` is the path of a tokenizer file that drops white space. Keys
    must be distinct and not null. A null or empty text has no bytes and no
    tokens; other columns are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    encoded = with_tokens(distinct_words(rows), read_tokenizer(tokenizer))
    pieces = stored(encoded.select("hash", "n", F.size("ids").alias("pieces")), "word-pieces")
    known = frequent(pieces, frequent_words).select("hash", "pieces").toArrow()
    hashes = known.column("hash").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    table = spark.sparkContext.broadcast((hashes[order], known.column("pieces").to_numpy()[order].astype(np.int64)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_hashes, known_pieces = table.value
        for batch in batches:
            for part in tx.slices(batch.column(1)):
                words = tx.word_spans(part)
                found = tx.span_hashes(part.data, words.starts, words.ends)
                place = np.searchsorted(known_hashes, found)
                place[place == len(known_hashes)] = 0
                hit = known_hashes[place] == found if len(known_hashes) else np.zeros(len(found), dtype=bool)
                tokens = np.zeros(len(found), dtype=np.int64)
                tokens[hit] = known_pieces[place[hit]]
                rare = tx.text_sums(~hit, words.firsts)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.first, len(part)), pa.array(np.diff(part.bounds)),
                    pa.array(tx.text_sums(tokens, words.firsts)),
                    pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(rare))), pa.int32()),
                                             pa.array(found[~hit].view(np.int64))),
                ], ["key", "n_bytes", "tokens", "rare"])

    kind = rows.schema["key"].dataType.simpleString()
    counts = stored(rows.mapInArrow(counted, f"key {kind}, n_bytes bigint, tokens bigint, rare array<bigint>"), "token-counts")
    rest = (counts.select("key", F.explode("rare").alias("hash")).groupBy("key", "hash").count()
            .join(pieces, "hash").groupBy("key").agg(F.sum(F.col("count") * F.col("pieces")).alias("more")))
    total = F.col("tokens") + F.coalesce("more", F.lit(0))
    return (counts.drop("rare").join(rest, "key", "left")
            .select(F.col("key").alias(key), "n_bytes", total.alias("n_tokens"), (total > limit).alias("over_limit")))
