"""Blocked Bloom filters: built by a grouped aggregate, probed in Arrow batches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A block has 8 words of 32 bits; a key sets one bit in each.
BLOCK_WORDS = 8

#: 2**18 blocks are 8 MB, the most a filter takes whatever the number of keys.
#: A fuller filter passes more keys on to the join behind it.
MOST_BLOCKS_LOG2 = 18

KEYS_PER_BLOCK = 16


@dataclass
class BlockedFilter:
    """Holds 64-bit hashes; ``has`` is true for all of them and few others."""

    blocks: np.ndarray

    def has(self, hashes: np.ndarray) -> np.ndarray:
        bits = len(self.blocks).bit_length() - 1
        block = self.blocks[(hashes >> np.uint64(64 - bits)).astype(np.int64)]
        shifts = np.arange(0, 5 * BLOCK_WORDS, 5, dtype=np.uint64)
        places = ((hashes[:, None] >> shifts) & np.uint64(31)).astype(np.uint32)
        return ((block >> places) & np.uint32(1)).all(axis=1)


def build_filter(hashes: DataFrame, most_blocks_log2: int = MOST_BLOCKS_LOG2) -> BlockedFilter:
    """Filter of the bigint column ``hash``, whose values must be well mixed."""
    bits = min(most_blocks_log2, max(4, (hashes.count() // KEYS_PER_BLOCK).bit_length()))
    word = [F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {5 * i}) & 31 as int))")).alias(f"word_{i}")
            for i in range(BLOCK_WORDS)]
    rows = hashes.groupBy(F.shiftrightunsigned("hash", 64 - bits).alias("block")).agg(*word).toArrow()
    blocks = np.zeros((1 << bits, BLOCK_WORDS), dtype=np.uint32)
    places = rows.column("block").to_numpy()
    for i in range(BLOCK_WORDS):
        blocks[places, i] = rows.column(f"word_{i}").to_numpy()
    return BlockedFilter(blocks)


def passes_filter(keys: DataFrame, column: str):
    """A function from a column to a boolean one that is true for every value of
    ``keys[column]`` and false for most others; null never passes."""
    hashes = keys.where(F.col(column).isNotNull()).select(F.xxhash64(column).alias("hash"))
    shared = keys.sparkSession.sparkContext.broadcast(build_filter(hashes))

    @F.pandas_udf("boolean")
    def probe(hashes: pd.Series) -> pd.Series:
        return pd.Series(shared.value.has(hashes.to_numpy().view(np.uint64)))

    def passes(value: Column) -> Column:
        return value.isNotNull() & probe(F.xxhash64(value))

    return passes
