"""Similarity join of documents on the Jaccard index of their word shingles.

The join is size-aware. Two small sets that are similar enough share a subset
of two shingles, so small sets are entered under all such subsets of their
rarest shingles. Large sets have too many subsets and are entered in the lists
of their rarest shingles one by one. The boundary is where the two cost the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teleflow.llm import texts as tx
from teleflow.llm.bloom import build_filter, passes_filter
from teleflow.llm.linking import linked_groups
from teleflow.llm.storage import stored

SHINGLE_WORDS = 5
MIN_PERCENT = 75

#: A task reports the shingles that so many of its documents share.
LOCALLY_COMMON = 2
#: Common shingles that every task knows, at most (16 bytes each).
COMMON_SHINGLES = 1_000_000
#: Bytes of text over which a task counts shingles.
COUNT_BYTES = 24 << 20
#: Each set has a bitmap of 2**11 bits, kept as numbers of 64 bits.
MARK_BITS_LOG2 = 11
MARKS = (1 << MARK_BITS_LOG2) // 64


def shingle_sets(part: tx.Texts, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted hashes. Words are compared
    with A-Z in lower case; a text with fewer words is one shingle."""
    data = tx.ASCII_LOWER[part.data]
    words = tx.word_spans(part)
    hashes = tx.span_hashes(data, words.starts, words.ends)
    windows, at = tx.window_hashes(hashes, words.counts, size)
    bounds = np.searchsorted(at, words.firsts).tolist()
    firsts, counts = words.firsts.tolist(), words.counts.tolist()
    sets = []
    for i, count in enumerate(counts):
        if 0 < count < size:
            whole, _ = tx.window_hashes(hashes[firsts[i]:firsts[i] + count], np.array([count]), count)
            sets.append(tx.mix(whole + np.uint64(count)))
        else:
            sets.append(np.unique(windows[bounds[i]:bounds[i + 1]]))
    return sets


def set_marks(sets: list[np.ndarray]) -> np.ndarray:
    """A bitmap of each set's shingles, ``MARKS`` numbers one after another."""
    bits = np.zeros((len(sets), 1 << MARK_BITS_LOG2), dtype=bool)
    owners = np.repeat(np.arange(len(sets)), [len(found) for found in sets])
    bits[owners, tx.mix(np.concatenate(sets)) >> np.uint64(64 - MARK_BITS_LOG2)] = True
    return np.packbits(bits, axis=1).view(np.int64).ravel()


def most_shared(size: str, marks: str, other: str) -> Column:
    """How many shingles a set can share with another one at most: each bit that
    the other one lacks stands for at least one shingle that it lacks."""
    missing = [F.bit_count(F.col(marks)[i].bitwiseAND(F.bitwise_not(F.col(other)[i]))) for i in range(MARKS)]
    return F.col(size) - sum(missing[1:], missing[0])


def common_shingles(documents: DataFrame, most: int = COMMON_SHINGLES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of shingles that many documents share, ascending, and their counts.

    Tasks report what is common among their own documents. The result only
    orders shingles by rarity, so every choice gives the same links.
    """
    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def report() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(held), return_counts=True)
            common = counts >= LOCALLY_COMMON
            return pa.RecordBatch.from_pydict({"shingle": found[common].view(np.int64), "n": counts[common]})

        for batch in batches:
            for part in tx.slices(batch.column(0)):
                held += shingle_sets(part)
                size += len(part.data)
                if size > COUNT_BYTES:
                    yield report()
                    held, size = [], 0
        if held:
            yield report()

    counts = stored(documents.select("text").mapInArrow(reported, "shingle bigint, n bigint")
                    .groupBy("shingle").agg(F.sum("n").alias("n")), "common-shingles")
    total, least = 0, None
    level = F.floor(F.log2("n") * 8).cast("int")
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    chosen = counts.where(F.lit(False) if least is None else level >= least).toArrow()
    hashes = chosen.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], chosen.column("n").to_numpy()[order]


def prefix_size(size: int, shared: int = 1) -> int:
    """How many of the rarest shingles of a set must hold ``shared`` ones of any similar set."""
    return min(size, size - -(-size * MIN_PERCENT // 100) + shared)


def small_boundary(list_cost: float = 2.0) -> int:
    """The largest set size for which entering all pairs of shingles costs no
    more than entering single ones and scanning their lists."""
    size = 2
    while prefix_size(size + 1, 2) * (prefix_size(size + 1, 2) - 1) / 2 <= list_cost * prefix_size(size + 1):
        size += 1
    return size


def entries_of(shingles: np.ndarray, counts: np.ndarray, boundary: int) -> np.ndarray:
    """Lists that a set is entered in. ``counts`` orders its shingles by rarity, then hash.

    Lists of single shingles come first, from the rarest shingle on, then those
    of pairs. Sets near the boundary are entered both ways, as they may be
    similar to sets on either side. A set of one shingle is only similar to its
    copies.
    """
    size = len(shingles)
    if size < 2:
        return shingles[:0]
    ordered = shingles[np.argsort(counts, kind="stable")] if counts.any() else shingles
    found = []
    if 100 * size >= MIN_PERCENT * (boundary + 1):
        found.append(ordered[:prefix_size(size)])
    if size <= boundary:
        pairs = np.array(list(combinations(range(prefix_size(size, 2)), 2)))
        low, high = np.sort(ordered[pairs], axis=1).T
        found.append(tx.mix(low * np.uint64(3) + high))
    return np.concatenate(found)


def signatures(documents: DataFrame) -> DataFrame:
    """Per document: number of shingles, digest of the set (``node``) and the lists it is entered in."""
    common = documents.sparkSession.sparkContext.broadcast(common_shingles(documents))
    boundary = small_boundary()

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, totals = common.value
        for batch in batches:
            for part in tx.slices(batch.column(1)):
                sets = shingle_sets(part)
                sizes = np.array([len(found) for found in sets])
                bounds = np.concatenate(([0], np.cumsum(sizes)))
                flat = np.concatenate(sets)
                place = np.minimum(np.searchsorted(hashes, flat), max(len(hashes) - 1, 0))
                counts = np.where(hashes[place] == flat, totals[place], 0) if len(hashes) else np.zeros(len(flat), dtype=np.int64)
                sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(tx.mix(flat))))
                digests = tx.mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype(np.uint64))
                entered = [entries_of(flat[a:b], counts[a:b], boundary) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                offsets = np.concatenate(([0], np.cumsum([len(found) for found in entered])))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.first, len(part)), pa.array(sizes.astype(np.int64)), pa.array(digests.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(entered).view(np.int64))),
                ], ["key", "n_shingles", "node", "entries"])

    kind = documents.schema["key"].dataType.simpleString()
    return documents.mapInArrow(signed, f"key {kind}, n_shingles bigint, node bigint, entries array<bigint>")


def compare_sets(documents: DataFrame, nodes: DataFrame) -> Callable[[DataFrame], Callable[[DataFrame], DataFrame]]:
    """Exact comparison of the shingle sets of ``nodes`` (``node, key, size``)."""
    def prepare(wanted: DataFrame) -> Callable[[DataFrame], DataFrame]:
        chosen = stored(nodes.join(wanted, "node").select("node", "key", "size"), "compared")
        known = documents.sparkSession.sparkContext.broadcast(build_filter(chosen.select(F.xxhash64("key").alias("hash"))))

        def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.filter(pa.array(known.value.has(batch.column(2).to_numpy().view(np.uint64))))
                for part in tx.slices(batch.column(1)):
                    sets = shingle_sets(part)
                    offsets = np.concatenate(([0], np.cumsum([len(found) for found in sets])))
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).slice(part.first, len(part)),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * MARKS, pa.int32()), pa.array(set_marks(sets))),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(sets).view(np.int64))),
                    ], ["key", "marks", "shingles"])

        kind = documents.schema["key"].dataType.simpleString()
        built = documents.select("key", "text", F.xxhash64("key")).mapInArrow(build, f"key {kind}, marks array<bigint>, shingles array<bigint>")
        sets = stored(built, "shingle-sets")
        facts = stored(sets.select("key", "marks").join(chosen, "key"), "shingle-marks")

        def linked(pairs: DataFrame) -> DataFrame:
            # Bitmaps are a small part of the sets and rule out most pairs, so that few sets are moved.
            one, other = [facts.select(F.col("node").alias(side), *[F.col(name).alias(f"{name}_{side}") for name in ("key", "size", "marks")]) for side in "ab"]
            least = MIN_PERCENT * (F.col("size_a") + F.col("size_b"))
            most = F.least(most_shared("size_a", "marks_a", "marks_b"), most_shared("size_b", "marks_b", "marks_a"))
            likely = stored(pairs.join(one, "a").join(other, "b").where((100 + MIN_PERCENT) * most >= least)
                            .select("a", "b", "key_a", "key_b", "size_a", "size_b"), "likely-pairs")
            needed = likely.select(F.explode(F.array("key_a", "key_b")).alias("key"))
            some = sets.where(passes_filter(needed, "key")(F.col("key")))
            left, right = [some.select(F.col("key").alias(f"key_{side}"), F.col("shingles").alias(f"set_{side}")) for side in "ab"]
            common = F.size(F.array_intersect("set_a", "set_b"))
            return likely.join(left, "key_a").join(right, "key_b").where((100 + MIN_PERCENT) * common >= least).select("a", "b")

        return linked

    return prepare


def similar_documents(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Size of each document's shingle set and the smallest key of its group.

    Documents are linked if their sets have a Jaccard index of 0.75 or more; a
    group is everything reachable by links. Texts without words, null and empty
    ones included, have no shingles and are alone. Keys must be distinct and
    not null; columns other than key and text are ignored. Sets are told apart
    by 64-bit digests.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    signed = stored(signatures(rows), "signatures")
    filled = signed.where("n_shingles > 0")
    nodes = stored(filled.groupBy("node").agg(F.min("key").alias("key"), F.first("n_shingles").alias("size"),
                                              F.count(F.lit(1)).alias("weight")), "shingle-classes")
    # Shared shingles of two sets that meet in a list for the first time stand
    # no earlier than there, which bounds how many there can be.
    reach = F.when(F.col("n_shingles") > small_boundary(), F.col("n_shingles") - F.col("place")).otherwise(F.col("n_shingles"))
    entries = (filled.select("node", "n_shingles", F.posexplode("entries").alias("place", "entry"))
               .select("entry", "node", reach.alias("reach")))
    may_link = (100 + MIN_PERCENT) * F.least("x_reach", "y_reach") >= MIN_PERCENT * (F.col("x_size") + F.col("y_size"))
    groups = linked_groups(entries, nodes, compare_sets(rows, nodes), may_link)
    owner = F.coalesce("component", "node")
    named = nodes.join(groups, "node", "left").select("node", "key", owner.alias("component"))
    smallest = named.groupBy("component").agg(F.min("key").alias("component_id"))
    resolved = named.join(smallest, "component").select("node", "component_id")
    alone = signed.where("n_shingles = 0").select("key", "n_shingles", F.col("key").alias("component_id"))
    return (filled.select("key", "n_shingles", "node").join(resolved, "node").select("key", "n_shingles", "component_id")
            .union(alone).withColumnRenamed("key", key))


def one_per_group(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of similar documents, unchanged: the one with the smallest key.

    Keys may be null, which come last, or repeated. Documents without words are
    alone in their group and stay.
    """
    row = "row" + "_" * max(len(name) for name in documents.columns)
    numbered = stored(documents.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = similar_documents(numbered, row, text)
    kept = (groups.join(numbered.select(row, F.col(key).alias("key")), row).groupBy("component_id")
            .agg(F.min(F.struct(F.col("key").isNull().alias("last"), "key", F.col(row).alias("row"))).alias("kept")))
    return numbered.join(kept.select(F.col("kept.row").alias(row)), row, "left_semi").select(*documents.columns)
