"""A blocked Bloom filter that Spark builds and tasks probe with numpy.

Each key sets four bits inside one 64-bit block. The blocks of a filter are
combined by Spark, so the driver receives finished blocks and no keys. A filter
takes two bytes a key up to ``MAX_BLOCKS`` (32 MB); with more keys it only lets
more of the others through, and it never misses a key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_BLOCK = 4
MAX_BLOCKS = 1 << 22
SHARDS = 64
# The places of the 6-bit numbers within a key that name the bits it sets. The
# upper half of the key names the block. The lowest 24 bits are not used.
BIT_PLACES = (24, 30, 52, 58)


def block_mask(key: Column) -> Column:
    """The four bits of a key within its block."""
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(key, p).bitwiseAND(F.lit(63)).cast("int")) for p in BIT_PLACES]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


@dataclass(frozen=True)
class BloomFilter:
    """Blocks of all shards; shard ``s`` has ``sizes[s]`` of them from ``starts[s]`` on."""

    starts: np.ndarray
    sizes: np.ndarray
    blocks: np.ndarray

    def may_hold(self, shard: int, keys: np.ndarray) -> np.ndarray:
        """Whether each key (unsigned 64 bits) may be in the shard; never false for one that is."""
        size = int(self.sizes[shard])
        if not size:
            return np.zeros(keys.shape, bool)
        block = self.blocks[int(self.starts[shard]) + ((keys >> np.uint64(32)) % np.uint64(size)).astype(np.int64)]
        held = np.ones(keys.shape, bool)
        for place in BIT_PLACES:
            held &= (block >> (keys >> np.uint64(place) & np.uint64(63)) & np.uint64(1)).astype(bool)
        return held


def build_filter(keys: DataFrame, max_blocks: int = MAX_BLOCKS) -> BloomFilter:
    """The filter of ``shard`` (0 to 63) and ``key`` (a well-mixed long) rows. Both columns hold no nulls.

    The keys are read twice: for the size of each shard, and for its blocks.
    """
    counts = np.zeros(SHARDS, np.int64)
    for row in keys.groupBy("shard").count().collect():
        counts[row["shard"]] = row["count"]
    sizes = -(-counts // KEYS_PER_BLOCK)
    if sizes.sum() > max_blocks:
        sizes = np.where(counts > 0, np.maximum(1, sizes * (max_blocks - SHARDS) // sizes.sum()), 0)
    starts = np.cumsum(sizes) - sizes
    of_shard = lambda values: F.get(F.lit(values.tolist()), F.col("shard")).cast("long")
    block = of_shard(starts) + F.shiftrightunsigned("key", 32) % of_shard(sizes)
    found = keys.select(block.alias("block"), block_mask(F.col("key")).alias("mask")).groupBy("block").agg(F.bit_or("mask").alias("mask")).toArrow()
    blocks = np.zeros(int(sizes.sum()), np.uint64)
    blocks[found["block"].to_numpy()] = found["mask"].to_numpy().view(np.uint64)
    return BloomFilter(starts, sizes, blocks)
