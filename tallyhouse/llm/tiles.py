"""Helpers for distributing pairwise comparisons within a large group across tasks.

A group is hash-partitioned into blocks of bounded size. A tile is a pair of blocks, or one block
paired with itself, so each pair of rows is compared in exactly one tile and no task holds more
than two blocks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

TILE_KEY = ("low_block", "high_block")


def assign_block(key: Column | str, num_blocks: Column) -> Column:
    """Hash ``key`` to a zero-based block id."""
    return pmod(xxhash64(key, lit("block")), num_blocks)


def block_id_range(num_blocks: Column) -> Column:
    """Return the array of block ids ``0 .. num_blocks - 1``."""
    return sequence(lit(0), num_blocks - 1)


def explode_tiles(block: Column, paired_blocks: Column) -> Column:
    """Generate a row of `TILE_KEY` columns pairing ``block`` with each of ``paired_blocks``."""
    low_col, high_col = TILE_KEY
    return inline(
        transform(
            paired_blocks,
            lambda other: struct(
                least(block, other).alias(low_col),
                greatest(block, other).alias(high_col),
            ),
        )
    )
