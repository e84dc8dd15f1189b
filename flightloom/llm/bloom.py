"""A DataFrame-backed Bloom filter for discarding most non-matching rows before a shuffle join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter has at most 2^20 rows of 64 bits regardless of the key count, so it is safe to broadcast.
BLOCK_BITS = 20
BITS_PER_KEY = 3


def flag_possible_matches(
    df: DataFrame, hash_col: str, keys_df: DataFrame
) -> DataFrame:
    """Add the boolean column `possible`, which is false only if the 64-bit hash in `hash_col` is not in `keys_df`.

    The false positive rate is about 5% at ten million keys and nears 100% with far more. There are no false negatives.
    """
    blocks_df = keys_df.groupBy(_block_index(hash_col).alias("_block")).agg(
        F.bit_or(_bit_mask(hash_col)).alias("_bits")
    )
    might_match = F.col("_bits").isNotNull() & (
        F.col("_bits").bitwiseAND(_bit_mask(hash_col)) == _bit_mask(hash_col)
    )
    joined_df = df.join(
        F.broadcast(blocks_df), _block_index(hash_col) == F.col("_block"), "left"
    )
    return joined_df.withColumn("possible", might_match).drop("_block", "_bits")


def _block_index(hash_col: str) -> Column:
    return F.shiftrightunsigned(hash_col, 64 - BLOCK_BITS)


def _bit_mask(hash_col: str) -> Column:
    return F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_col}, {6 * n}) & 63))"
            for n in range(BITS_PER_KEY)
        )
    )
