"""A dictionary of the distinct words of a corpus and their tokens.

Works for tokenizers that drop white space, whose tokens of a text are the
tokens of its white-space separated words one after another.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teleflow.llm import texts as tx

#: Words whose tokens every task holds in memory, at most (about 24 bytes each).
FREQUENT_WORDS = 1_000_000

#: Words encoded in one call of the tokenizer.
_BATCH = 1000

#: Slices of text whose words are counted together before they are passed on.
_SLICES = 8

_tokenizers: dict[str, object] = {}


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON text, which travels with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_words(tokenizer_json: str, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words one after another, and how many each word has."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = _tokenizers.get(tokenizer_json)
    if tokenizer is None:
        _tokenizers.clear()
        tokenizer = _tokenizers[tokenizer_json] = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
    ids, sizes = [np.zeros(0, dtype=np.uint32)], np.zeros(len(words), dtype=np.int64)
    for first in range(0, len(words), _BATCH):
        found = tokenizer.encode(words[first:first + _BATCH], is_pretokenized=True, add_special_tokens=False)
        ids.append(np.array(found.ids, dtype=np.uint32))
        owners = np.array(found.word_ids, dtype=np.int64)
        sizes[first:first + _BATCH] = np.bincount(owners, minlength=len(words[first:first + _BATCH]))
    return np.concatenate(ids), sizes


def distinct_words(documents: DataFrame, text: str = "text") -> DataFrame:
    """Every distinct word with its hash and number of occurrences (``hash, word, n``).

    Each task counts its words before the shuffle.
    """
    return (documents.select(F.col(text).alias("text")).mapInArrow(count_words, "hash bigint, word string, n bigint")
            .groupBy("hash", "word").agg(F.sum("n").alias("n")))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``hash, word, n`` of the words in the first column, counted slice by slice,
    which takes little memory, and then over several slices."""
    for batch in batches:
        parts = tx.slices(batch.column(0))
        while some := [slice_words(part) for part in islice(parts, _SLICES)]:
            yield merged_words(some)


def slice_words(part: tx.Texts) -> tuple[np.ndarray, ...]:
    """The bytes of a slice, and hash, number, start and end of each distinct word."""
    words = tx.word_spans(part)
    hashes = tx.span_hashes(part.data, words.starts, words.ends)
    found, at, n = np.unique(hashes, return_index=True, return_counts=True)
    return part.data, found, n, words.starts[at], words.ends[at]


def merged_words(slices: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Hash, text and number of each distinct word of several slices."""
    hashes, n = [np.concatenate([part[column] for part in slices]) for column in (1, 2)]
    _, at, which = np.unique(hashes, return_index=True, return_inverse=True)
    total = np.bincount(which, weights=n, minlength=len(at)).astype(np.int64)
    order = np.argsort(at)
    at, names, first = at[order], [], 0
    for data, found, _, starts, ends in slices:
        own = at[np.searchsorted(at, first):np.searchsorted(at, first + len(found))] - first
        names += tx.spans_of(data, starts[own], ends[own])
        first += len(found)
    return pa.RecordBatch.from_pydict({"hash": hashes[at].view(np.int64), "word": pa.array(names, pa.string()), "n": total[order]})


def with_tokens(words: DataFrame, tokenizer_json: str) -> DataFrame:
    """Adds each word's token ids (``hash, n, ids``)."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = encode_words(tokenizer_json, batch.column(1).to_pylist())
            offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), lists], ["hash", "n", "ids"])

    return words.select("hash", "word", "n").mapInArrow(encoded, "hash bigint, n bigint, ids array<int>")


def frequent(words: DataFrame, most: int = FREQUENT_WORDS) -> DataFrame:
    """The most frequent words, all that occur at least so often that at most
    ``most`` words do."""
    level = F.floor(F.log2("n") * 8).cast("int")
    levels = words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    total, least = 0, None
    for row in levels:
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    return words.where(F.lit(False) if least is None else level >= least)


class WordTokens:
    """Token ids of known words, looked up by word hash.

    The hashes are in order, and ``opens`` says where those with the same
    leading bits begin. There are more such groups than words, so a lookup takes
    a step or two.
    """

    def __init__(self, table: pa.Table):
        hashes = table.column("hash").to_numpy().view(np.uint64)
        lists = table.column("ids").combine_chunks() if table.num_rows else pa.array([], pa.list_(pa.int32()))
        order = np.argsort(hashes)
        sizes = np.diff(lists.offsets.to_numpy())[order]
        starts = lists.offsets.to_numpy()[:-1][order]
        self.hashes, self.sizes = hashes[order], sizes
        self.starts = (np.cumsum(sizes) - sizes).astype(np.int32)
        self.ids = lists.values.to_numpy().view(np.uint32)[ranges(starts, sizes)]
        bits = len(hashes).bit_length() + 1
        self.shift = np.uint64(64 - bits)
        groups = np.bincount((self.hashes >> self.shift).astype(np.int64), minlength=1 << bits)
        self.opens = np.concatenate(([0], np.cumsum(groups))).astype(np.int32)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each hash in the table, and whether it is there."""
        group = (hashes >> self.shift).astype(np.int64)
        place, end = self.opens[group], self.opens[group + 1]
        hit = np.zeros(len(hashes), dtype=bool)
        left = np.flatnonzero(place < end)
        while len(left):
            same = self.hashes[place[left]] == hashes[left]
            hit[left[same]] = True
            left = left[~same]
            place[left] += 1
            left = left[place[left] < end[left]]
        return place, hit


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every range, one after another."""
    first = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - first, sizes)
