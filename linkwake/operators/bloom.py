"""A distributed Bloom filter stored as a DataFrame, so it never has to fit in a single task or broadcast.

This is a split block Bloom filter (Putze, Sanders and Singler 2007): each value hashes to one row of eight 64-bit
words and sets one bit per word. At 24 values per row, it uses about three bytes per value and has a false positive
rate of about 0.02%.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
_VALUES_PER_BLOCK = 24
_BLOCKS_PER_FILE = 2_000_000


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter (block, word_0, ..., word_7, blocks) over `column`, sized by the row count."""
    num_blocks = max(1, math.ceil(df.count() / _VALUES_PER_BLOCK))
    word_aggs = (
        F.bit_or(_word_bit(column, i)).alias(word)
        for i, word in enumerate(_WORD_COLUMNS)
    )
    blocks = df.groupBy(_block_index(column, num_blocks)).agg(*word_aggs)
    return blocks.withColumn("blocks", F.lit(num_blocks)).repartition(
        math.ceil(num_blocks / _BLOCKS_PER_FILE), "block"
    )


def filter_definitely_new(
    df: DataFrame, column: str, bloom_filter: DataFrame
) -> DataFrame:
    """Return rows whose value is definitely not in the filter. Distinct values hash evenly across blocks."""
    metadata = bloom_filter.select("blocks").first()
    if metadata is None:
        return df
    probes = df.select("*", _block_index(column, metadata["blocks"]))
    bit_is_unset = [
        F.zeroifnull(word).bitwiseAND(_word_bit(column, i)) == 0
        for i, word in enumerate(_WORD_COLUMNS)
    ]
    return (
        probes.join(bloom_filter, "block", "left")
        .filter(F.greatest(*bit_is_unset))
        .select(*df.columns)
    )


def _block_index(column: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_blocks)).alias("block")


def _word_bit(column: str, word_index: int) -> Column:
    """Return the single-bit mask for a word. Each word uses a different 6-bit slice of a second hash."""
    bit_index = (
        F.shiftright(F.xxhash64(F.lit("bits"), column), 6 * word_index)
        .bitwiseAND(63)
        .cast("int")
    )
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
