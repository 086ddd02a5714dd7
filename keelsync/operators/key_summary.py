"""A distributed Bloom filter for testing key membership without reading the original table.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007) stored as an ordinary table with
one row per block. Spark's built-in Bloom filter is a single object that must fit on one machine;
this one is built with an aggregation and probed with a join, so it can be any size.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelsync.functions.arithmetic import bit_mask
from keelsync.functions.predicates import any_of

# Each key sets one bit in each 64-bit word of its block. At 16 bits per key, the false positive
# rate is about 0.1%.
_WORDS = [f"word_{index}" for index in range(8)]
_KEYS_PER_BLOCK = 32


def compute_block_count(key_count: int) -> int:
    return max(1, math.ceil(key_count / _KEYS_PER_BLOCK))


def build_bloom_filter(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    word_aggs = (
        F.bit_or(_bloom_bit_mask(key, index)).alias(word)
        for index, word in enumerate(_WORDS)
    )
    return df.groupBy(_block(key, num_blocks).alias("block")).agg(*word_aggs)


def filter_definitely_absent(
    df: DataFrame, key: str, bloom_df: DataFrame, num_blocks: int
) -> DataFrame:
    """Return rows whose key the Bloom filter rules out. Keys added to it are never returned."""
    has_unset_bit = any_of(
        F.zeroifnull(bloom_df[word]).bitwiseAND(_bloom_bit_mask(key, index)) == 0
        for index, word in enumerate(_WORDS)
    )
    joined_df = df.join(bloom_df, _block(key, num_blocks) == bloom_df["block"], "left")
    return joined_df.filter(has_unset_bit).select(df["*"])


def _block(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), key), F.lit(num_blocks))


def _bloom_bit_mask(key: str, word_index: int) -> Column:
    return bit_mask(F.shiftright(F.xxhash64(F.lit("bits"), key), 6 * word_index))
