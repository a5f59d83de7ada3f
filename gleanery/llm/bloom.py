"""A blocked Bloom filter built and probed using only DataFrame operations.

Each value sets bits in a single 256-bit block, two in each of four words (Putze, Sanders and
Singler, 2007). Each block is a row, so building is an aggregation and a probe is one lookup.
"""

import math
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from gleanery.runtime.frames import unique_column_name
from gleanery.runtime.scratch import stage

# 16 bits per value gives a false positive rate of about 1 in 700.
VALUES_PER_BLOCK = 16
# Caps the filter at 32 MB. The false positive rate rises beyond 16 million values.
MAX_BLOCKS = 2**20


def _bit_masks(hash_col: str) -> list[Column]:
    """Return a bit mask for each word of a block, derived from the upper 48 bits of the hash."""
    bits = [
        f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))"
        for shift in range(16, 64, 6)
    ]
    return [expr(f"{first} | {second}") for first, second in zip(bits[::2], bits[1::2])]


def _block_number(hash_col: str, n_blocks: int) -> Column:
    return pmod(xxhash64(hash_col), lit(n_blocks))


class BloomFilter(NamedTuple):
    """A filter of ``n_blocks`` blocks. ``blocks`` has a (number, words) row per non-empty block."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(
        cls, df: DataFrame, column: str, max_blocks: int = MAX_BLOCKS
    ) -> "BloomFilter":
        """Build a filter from the values in ``column``, sized by the row count."""
        n_blocks = min(max_blocks, max(1, math.ceil(df.count() / VALUES_PER_BLOCK)))
        words = array(*map(bit_or, _bit_masks("digest")))
        blocks = (
            df.select(xxhash64(column).alias("digest"))
            .groupBy(_block_number("digest", n_blocks).alias("number"))
            .agg(words.alias("words"))
        )
        return cls(stage(blocks), n_blocks)

    def mark(self, df: DataFrame, column: str, flag_col: str) -> DataFrame:
        """Add ``flag_col``, which is false only if the value is definitely not in the filter."""
        hash_col, block_col, words_col = (
            unique_column_name(name, df) for name in ("digest", "number", "words")
        )
        probes = df.withColumn(hash_col, xxhash64(column))
        probes = probes.withColumn(block_col, _block_number(hash_col, self.n_blocks))
        joined_df = probes.join(
            broadcast(self.blocks.toDF(block_col, words_col)), block_col, "left"
        )
        masks = enumerate(_bit_masks(hash_col))
        has_bits = (
            col(words_col)[i].bitwiseAND(mask).eqNullSafe(mask) for i, mask in masks
        )
        return joined_df.withColumn(flag_col, reduce(and_, has_bits)).drop(
            hash_col, block_col, words_col
        )
