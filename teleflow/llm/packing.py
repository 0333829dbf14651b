"""Packing tokenized documents into sequences of a fixed size by best-two-fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teleflow.llm import texts as tx
from teleflow.llm.storage import stored
from teleflow.llm.words import (FREQUENT_WORDS, WordTokens, distinct_words, encode_words, frequent, ranges,
                                read_tokenizer, with_tokens)

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

#: Pieces are packed in groups of about this many. Each group leaves at most
#: one sequence partly filled, which is under 0.1 % of its sequences.
GROUP_PIECES = 8000

PIECES_SCHEMA = "piece int, start bigint, length bigint, ids_crc32 bigint"


def document_pieces(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, key: str = "doc_id",
                    text: str = "text", frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Tokens of each document and an end mark, cut into pieces of at most ``size``.

    Words that repeat in the corpus are encoded once and looked up; the others
    are encoded where they stand. A null or empty text is the end mark alone.
    """
    definition = read_tokenizer(tokenizer)
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    counted = stored(distinct_words(rows).where("n > 1"), "repeated-words")
    known = with_tokens(frequent(counted, frequent_words), definition).select("hash", "ids").toArrow()
    table = documents.sparkSession.sparkContext.broadcast(WordTokens(known))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch.column(1)):
                ids, bounds = slice_ids(part, table.value, definition)
                owners, pieces = [], []
                for place, (first, last) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    for piece, start in enumerate(range(first, last, size)):
                        end = min(start + size, last)
                        owners.append(part.first + place)
                        pieces.append((piece, start - first, end - start, zlib.crc32(ids[start:end])))
                columns = [pa.array(column) for column in zip(*pieces)]
                columns[0] = columns[0].cast(pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners)), *columns],
                                                 ["key", "piece", "start", "length", "ids_crc32"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(cut, f"key {kind}, {PIECES_SCHEMA}")


def slice_ids(part: tx.Texts, known: WordTokens, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of a slice of texts, an end mark after each, and the texts' bounds in them."""
    words = tx.word_spans(part)
    hashes = tx.span_hashes(part.data, words.starts, words.ends)
    place, hit = known.find(hashes)
    missed = np.flatnonzero(~hit)
    _, at, which = np.unique(hashes[missed], return_index=True, return_inverse=True)
    chosen = missed[at]
    new_ids, new_sizes = encode_words(definition, tx.spans_of(part.data, words.starts[chosen], words.ends[chosen]))
    new_starts = np.cumsum(new_sizes) - new_sizes

    sizes, starts = np.zeros(len(hashes), dtype=np.int64), np.zeros(len(hashes), dtype=np.int64)
    sizes[hit], starts[hit] = known.sizes[place[hit]], known.starts[place[hit]]
    sizes[missed], starts[missed] = new_sizes[which], new_starts[which] + len(known.ids)
    lengths = tx.text_sums(sizes, words.firsts) + 1
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    ids = np.full(int(bounds[-1]), END_OF_DOCUMENT, dtype="<u4")
    body = np.ones(len(ids), dtype=bool)
    body[bounds[1:] - 1] = False
    source = ranges(starts, sizes)
    old = source < len(known.ids)
    values = np.empty(len(source), dtype=np.uint32)
    values[old] = known.ids[source[old]]
    values[~old] = new_ids[source[~old] - len(known.ids)]
    ids[body] = values
    return ids, bounds


def best_two_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length.

    A sequence is filled greedily with the longest pieces that fit. Then its
    shortest piece makes way for two unpacked ones if they fill the gap better.
    ``free`` has bit ``n`` set while a piece of length ``n`` is unpacked.
    """
    waiting: dict[int, list[int]] = {}
    for place in np.argsort(lengths, kind="stable")[::-1].tolist():
        waiting.setdefault(int(lengths[place]), []).append(place)
    free = sum(1 << length for length in waiting)
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)

    def longest(gap: int) -> int:
        return (free & ((2 << gap) - 1)).bit_length() - 1

    def take(length: int) -> int:
        nonlocal free
        place = waiting[length].pop()
        if not waiting[length]:
            free ^= 1 << length
        return place

    number = 0
    while free:
        content, gap = [], size
        while (length := longest(gap)) > 0:
            content.append(take(length))
            gap -= length
        if gap and free:
            smallest = content[-1]
            room, best = gap + int(lengths[smallest]), (int(lengths[smallest]), 0, 0)
            first = longest(room - 1)
            while first > 0 and 2 * first > best[0] and best[0] < room:
                second = longest(min(room - first, first))
                if second == first and len(waiting[first]) < 2:
                    second = longest(first - 1)
                if second > 0:
                    best = max(best, (first + second, first, second))
                first = longest(first - 1)
            if best[1]:
                content[-1:] = [take(best[1]), take(best[2])]
                waiting.setdefault(int(lengths[smallest]), []).append(smallest)
                free |= 1 << int(lengths[smallest])
        start = 0
        for place in content:
            sequence[place], offset[place] = number, start
            start += int(lengths[place])
        number += 1
    return sequence, offset


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` between 1 and ``size``.

    Rows are dealt into even groups by hash, and each group is packed by itself.
    """
    groups = max(1, round(pieces.count() / group_pieces))
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("key", "piece"), F.lit(groups)))

    def packed(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["key", "piece"], kind="stable")
        sequence, offset = best_two_fit(frame["length"].to_numpy(), size)
        frame["sequence_id"] = frame.pop("pack_group") + sequence * groups
        frame["offset"] = offset
        return frame

    kind = pieces.schema["key"].dataType.simpleString()
    return dealt.groupBy("pack_group").applyInPandas(packed, f"key {kind}, {PIECES_SCHEMA}, sequence_id bigint, offset bigint")


def packed_documents(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Tokenizes, cuts and packs ``documents``: one row per piece with its place.

    Only documents longer than ``size`` are cut. Keys must be distinct and not
    null; columns other than key and text are ignored.
    """
    pieces = stored(document_pieces(documents, tokenizer, size, key, text), "token-pieces")
    return pack(pieces, size).withColumnRenamed("key", key)
