"""Removal of lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are compared in normal form: lower case, digits as 0, punctuation as
spaces. Near copies are found by MinHash over their words: for two lines that have
most words in common, some hash function has its smallest values at the same words,
in the same order and at about the same places. An edit distance then verifies each
pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from teleflow.llm import texts as tx
from teleflow.llm.bloom import build_filter
from teleflow.llm.linking import linked_groups
from teleflow.llm.storage import stored

#: Shorter lines are only compared for equality.
MIN_WORDS = 5
#: Edit distance of two linked lines, as a share of the longer one, at most.
MAX_DISTANCE = 0.25
#: Lines meet if, for one of so many hash functions, the same words have the smallest
#: values, in the same order. Of pairs with 60 % of their weighted words in common,
#: 99.7 % do. Lines at ``MAX_DISTANCE`` have about that much in common if whole words
#: differ, but less if letters differ in most words.
BANDS = 32
BAND_WORDS = 3
#: Lines of up to so many characters have few words in common when letters differ, so one word less
#: has to agree. Lines not much shorter are entered both ways, as they may be close to lines on either side.
SHORT_LINE = 120
#: Places of words are kept as shares of the line's length, in so many bits each.
PLACE_BITS = 10
#: Each byte of a word beyond ``LIGHT_BYTES`` doubles its weight, up to
#: ``MOST_DOUBLINGS`` times, since long words are rarer.
LIGHT_BYTES = 2
MOST_DOUBLINGS = 4

NORMAL = tx.ASCII_LOWER.copy()
NORMAL[[code for code in range(33, 127) if not chr(code).isalnum()]] = 0x20
NORMAL[ord("0"):ord("9") + 1] = ord("0")


def line_words(part: tx.Texts) -> tuple[np.ndarray, tx.Spans, tx.Spans, np.ndarray, np.ndarray]:
    """Normal form of a slice, its lines and words, and the numbers of lines
    with words and of the first word of each line."""
    lines = tx.line_spans(part)
    data = np.where(part.data == 0x0A, part.data, NORMAL[part.data])
    words = tx.word_spans(tx.Texts(part.first, data, part.bounds))
    first = np.searchsorted(words.starts, lines.starts)
    last = np.searchsorted(words.starts, lines.ends)
    return data, lines, words, np.flatnonzero(last > first), np.append(first, last[-1:])


def line_marks(part: tx.Texts) -> tuple[np.ndarray, ...]:
    """Text, number within the text, hash and length of every line with words."""
    data, lines, words, filled, first = line_words(part)
    hashes = tx.span_hashes(data, words.starts, words.ends)
    if not len(filled):
        return filled, filled, filled.astype(np.uint64), filled
    return line_facts(data, lines, filled, first, hashes)


def line_facts(data: np.ndarray, lines: tx.Spans, filled: np.ndarray, first: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    sizes = np.diff(first)[filled]
    place = np.arange(len(hashes)) - np.repeat(first[filled], sizes)
    whole = np.add.reduceat(hashes * tx.powers(int(sizes.max()))[place], first[filled])
    owners = lines.owners[filled]
    letters = tx.span_sums(tx.code_points(data) & tx.not_space(data), lines.starts[filled], lines.ends[filled])
    return owners, filled - lines.firsts[owners], tx.mix(whole), letters + sizes - 1


def distinct_words(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Ascending numbers of the words that are the first of their kind in their line."""
    keys = tx.mix(hashes + owners.astype(np.uint64) * tx.powers(2)[1])
    order = np.argsort(keys)
    opens = np.flatnonzero(np.concatenate(([True], keys[order[1:]] != keys[order[:-1]])))
    return np.sort(np.minimum.reduceat(order, opens))


def line_entries(part: tx.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lists in which the lines of a slice meet others: per line of ``MIN_WORDS``
    words or more and per band, a hash of the chosen words, the line's hash and
    the places of the words. Copies of a line are entered once."""
    data, lines, words, filled, first = line_words(part)
    hashes = tx.span_hashes(data, words.starts, words.ends)
    nothing = np.zeros(0, dtype=np.uint64)
    if not len(filled):
        return nothing, nothing, nothing.astype(np.int32)
    _, _, nodes, lengths = line_facts(data, lines, filled, first, hashes)
    sizes = np.diff(first)[filled]
    once = np.zeros(len(nodes), dtype=bool)
    once[np.unique(nodes, return_index=True)[1]] = True
    chosen = np.flatnonzero(once & (sizes >= MIN_WORDS))
    if not len(chosen):
        return nothing, nothing, nothing.astype(np.int32)
    rank_in_chosen = np.full(len(filled), -1)
    rank_in_chosen[chosen] = np.arange(len(chosen))
    owners = np.repeat(rank_in_chosen, sizes)
    at = np.flatnonzero(owners >= 0)
    at = at[distinct_words(hashes[at], owners[at])]
    owners = owners[at]
    opens = np.searchsorted(owners, np.arange(len(chosen)))
    before = np.concatenate(([0], np.cumsum(tx.code_points(data) & tx.not_space(data))))[words.starts[at]] + at
    places = ((before - before[opens][owners]) << PLACE_BITS) // (lengths[chosen][owners] + 1)
    hashes, weights = hashes[at], np.clip((words.ends - words.starts)[at] - LIGHT_BYTES, 0, MOST_DOUBLINGS).astype(np.uint32)
    short, numbers = (hashes >> np.uint64(32)).astype(np.uint32), np.arange(len(at), dtype=np.uint64)
    taken = np.uint64(0xFFFFFFFF << 32)
    short_lines = np.flatnonzero(lengths[chosen] <= SHORT_LINE)
    other_lines = np.flatnonzero(lengths[chosen] >= (1 - MAX_DISTANCE) * SHORT_LINE)
    entries, reaches = [], []
    for band, factor in enumerate(tx.mix(tx.powers(BANDS + 1)[1:]).astype(np.uint32) | np.uint32(1)):
        values = short * factor
        values ^= values >> np.uint32(15)
        values *= np.uint32(0x846CA68B)
        values >>= weights
        ranked = (values.astype(np.uint64) << np.uint64(32)) | numbers
        least = np.zeros((BAND_WORDS, len(chosen)), dtype=np.int64)
        for turn in range(BAND_WORDS):
            least[turn] = np.minimum.reduceat(ranked, opens) & np.uint64(0xFFFFFFFF)
            ranked[least[turn]] |= taken
        for some, n_words in ((short_lines, BAND_WORDS - 1), (other_lines, BAND_WORDS)):
            agreed = np.sort(least[:n_words, some], axis=0)
            entry, reach = np.full(len(some), BANDS * n_words + band, dtype=np.uint64), np.zeros(len(some), dtype=np.int32)
            for word in agreed:
                entry = tx.mix(entry * tx.powers(2)[1] + hashes[word])
            for word in [*agreed, agreed[-1]][:BAND_WORDS]:
                reach = (reach << PLACE_BITS) | places[word].astype(np.int32)
            entries.append(entry)
            reaches.append(reach)
    owners = np.tile(np.concatenate((short_lines, other_lines)), BANDS)
    return np.concatenate(entries), nodes[chosen][owners], np.concatenate(reaches)


def may_be_close() -> Column:
    """False if the stretches before, between and after the words on which two lines
    agree differ in length by more than the edit distance allows."""
    def stretches(side: str) -> list[Column]:
        size, reach = F.col(f"{side}_size"), F.col(f"{side}_reach")
        places = [F.shiftright(reach, PLACE_BITS * turn).bitwiseAND((1 << PLACE_BITS) - 1) * size / (1 << PLACE_BITS)
                  for turn in reversed(range(BAND_WORDS))]
        return [end - start for start, end in zip([F.lit(0), *places], [*places, size])]

    differences = [F.abs(x - y) for x, y in zip(stretches("x"), stretches("y"))]
    rounding = 2 * (BAND_WORDS + 1) / (1 << PLACE_BITS)
    return sum(differences[1:], differences[0]) <= (MAX_DISTANCE + rounding) * F.greatest("x_size", "y_size") + 1


def shared_entries(documents: DataFrame) -> DataFrame:
    """Entries of the lists with more than one line (``entry, node, reach``), and few others.

    Most lists hold one line. They are found by the numbers of their entries alone, and the
    others are then made again, which moves and stores far less than keeping all entries.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch.column(0)):
                yield pa.RecordBatch.from_pydict({"hash": line_entries(part)[0].view(np.int64)})

    texts = documents.select("text")
    repeated = stored(texts.mapInArrow(listed, "hash bigint").groupBy("hash").count().where("count > 1").select("hash"), "line-lists")
    known = documents.sparkSession.sparkContext.broadcast(build_filter(repeated))

    def entered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch.column(0)):
                entries, nodes, reaches = line_entries(part)
                hit = known.value.has(entries)
                yield pa.RecordBatch.from_pydict({"entry": entries[hit].view(np.int64), "node": nodes[hit].view(np.int64), "reach": reaches[hit]})

    return stored(texts.mapInArrow(entered, "entry bigint, node bigint, reach int"), "line-entries")


def normal_lines(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """Normal form of the lines whose hashes are in ``nodes`` (``node, line``)."""
    known = documents.sparkSession.sparkContext.broadcast(build_filter(nodes.select(F.col("node").alias("hash"))))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch.column(0)):
                owners, numbers, hashes, _ = line_marks(part)
                if len(hashes):
                    _, once = np.unique(hashes, return_index=True)
                    hit = once[known.value.has(hashes[once])]
                    data, lines, *_ = line_words(part)
                    at = np.sort(lines.firsts[owners[hit]] + numbers[hit])
                    hit = np.sort(hit)
                    texts = [" ".join(line.split()) for line in tx.spans_of(data, lines.starts[at], lines.ends[at])]
                    yield pa.RecordBatch.from_pydict({"node": hashes[hit].view(np.int64), "line": pa.array(texts, pa.string())})

    return (documents.select("text").mapInArrow(found, "node bigint, line string")
            .join(nodes, "node").dropDuplicates(["node"]))


def within_distance(one: str, other: str, most: int) -> bool:
    """Whether at most ``most`` edits of single characters turn one text into the other.

    Myers' bit-vector method: a whole column of the edit table is held in a few
    integers, which suits long lines. It ends as soon as the rest cannot help.
    """
    start = len(commonprefix([one, other]))
    one, other = one[start:][::-1], other[start:][::-1]
    start = len(commonprefix([one, other]))
    one, other = one[start:], other[start:]
    if not one or not other:
        return max(len(one), len(other)) <= most
    found, bit = {}, 1
    for letter in one:
        found[letter] = found.get(letter, 0) | bit
        bit <<= 1
    every, last = bit - 1, bit >> 1
    more, less, distance, left = every, 0, len(one), len(other)
    for letter in other:
        same = found.get(letter, 0)
        level = (((same & more) + more) ^ more) | same | less
        rises, falls = less | (every & ~(level | more)), more & level
        distance += bool(rises & last) - bool(falls & last)
        left -= 1
        if distance - left > most:
            return False
        rises, falls = (rises << 1 | 1) & every, falls << 1 & every
        more, less = falls | (every & ~(same | less | rises)), rises & (same | less)
    return distance <= most


@F.pandas_udf(BooleanType())
def are_close(one: pd.Series, other: pd.Series) -> pd.Series:
    return pd.Series([within_distance(a, b, int(MAX_DISTANCE * max(len(a), len(b)))) for a, b in zip(one, other)], dtype=bool)


def compare_lines(documents: DataFrame) -> Callable[[DataFrame], Callable[[DataFrame], DataFrame]]:
    def prepare(wanted: DataFrame) -> Callable[[DataFrame], DataFrame]:
        lines = stored(normal_lines(documents, wanted), "compared-lines")

        def linked(pairs: DataFrame) -> DataFrame:
            left, right = [lines.select(F.col("node").alias(side), F.col("line").alias(f"line_{side}")) for side in "ab"]
            return pairs.join(left, "a").join(right, "b").where(are_close("line_a", "line_b")).select("a", "b")

        return linked

    return prepare


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Numbers of the lines to remove per document (``key, removed``).

    Of each group of linked lines, the occurrence with the smallest key, and
    there the first one, stays.
    """
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch.column(1)):
                owners, numbers, hashes, lengths = line_marks(part)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(owners + part.first)), pa.array(numbers, pa.int32()),
                    pa.array(hashes.view(np.int64)), pa.array(lengths, pa.int32())], ["key", "number", "node", "length"])

    kind = documents.schema["key"].dataType.simpleString()
    schema = f"key {kind}, number int, node bigint, length int"
    lines = stored(documents.select("key", "text").mapInArrow(marked, schema), "lines")
    nodes = stored(lines.groupBy("node").agg(F.first("length").alias("size"), F.count(F.lit(1)).alias("weight")), "distinct-lines")
    groups = linked_groups(shared_entries(documents), nodes, compare_lines(documents), may_be_close())
    owned = lines.join(groups, "node", "left").select("key", "number", F.coalesce("component", "node").alias("line_group"))
    kept = (owned.groupBy("line_group").agg(F.min(F.struct("key", "number")).alias("kept"), F.count(F.lit(1)).alias("copies"))
            .where("copies > 1").select("line_group", "kept"))
    return (owned.join(kept, "line_group").where(F.struct("key", "number") != F.col("kept"))
            .groupBy("key").agg(F.collect_list("number").alias("removed")))


@F.pandas_udf(StringType())
def without_lines(texts: pd.Series, removed: pd.Series) -> pd.Series:
    def cut(text: str | None, numbers: np.ndarray | None) -> str | None:
        if text is None or numbers is None:
            return text
        gone = set(numbers.tolist())
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([cut(text, numbers) for text, numbers in zip(texts, removed)], dtype="object")


def deduplicate_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without repeated lines, and how many each lost (``removed_lines``).

    All other columns stay; only the text changes. Lines under five words count
    as repeated only if their normal forms are equal. Lines without letters or
    digits, such as blank ones, stay, and so do null and empty texts. A document
    that is a copy of others may be left empty. Keys must be distinct and not
    null.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    joined = documents.alias("d").join(repeated_lines(rows).alias("r"), F.col(f"d.{key}") == F.col("r.key"), "left")
    removed, old = F.col("r.removed"), F.col(f"d.{text}")
    changed = F.when(removed.isNull(), old).otherwise(without_lines(old, removed))
    columns = [(changed if name == text else F.col(f"d.{name}")).alias(name) for name in documents.columns if name != "removed_lines"]
    return joined.select(*columns, F.coalesce(F.size(removed), F.lit(0)).alias("removed_lines"))
