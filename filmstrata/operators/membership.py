"""A bounded-size Bloom filter for pruning wide rows before a shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# Maximum filter size in 64-bit words. The false positive rate stays low up to ten million keys.
_BLOOM_FILTER_SIZE = 2**20


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` may be in ``keys_df``; an exact join must remove false positives.

    The keys are broadcast as a Bloom filter, so ``df`` is filtered without being shuffled.
    """
    key_hash = xxhash64(col(key).cast(df.schema[key].dataType))
    word_index = pmod(key_hash, lit(_BLOOM_FILTER_SIZE))
    bit_positions = [
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (32, 38, 44)
    ]
    one = lit(1).cast("long")
    mask = reduce(
        Column.bitwiseOR,
        [call_function("shiftleft", one, pos) for pos in bit_positions],
    )

    bloom_filter = keys_df.groupBy(word_index.alias("_cell")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_cell")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")
