"""Bloom filter for pre-filtering a large table by key without a shuffle.

The filter sets two bits per key in a single 64-bit word. It has at most ``2 ** SLOT_BITS`` words
regardless of the number of keys, so it is always safe to broadcast. There are no false negatives. The
false positive rate is low up to about ten million keys and rises beyond that, so the filter is always
followed by an exact join.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 20


def _slot_index(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - SLOT_BITS)


def _bit_mask(key: Column) -> Column:
    bit_positions = (
        key_bits.bitwiseAND(63).cast("int") for key_bits in (key, F.shiftright(key, 6))
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    return first_bit.bitwiseOR(second_bit)


class BloomFilter:
    """Bloom filter built from the values of ``key``, a 64-bit hash, in ``df``."""

    def __init__(self, df: DataFrame, key: Column):
        self.words = df.groupBy(_slot_index(key).alias("slot")).agg(
            F.bit_or(_bit_mask(key)).alias("bits")
        )

    def _join(self, df: DataFrame, key: Column, how: str) -> DataFrame:
        unique_prefix = "_" * max(map(len, df.columns))
        slot_col = f"{unique_prefix}slot"
        bits_col = f"{unique_prefix}bits"
        join_condition = (F.col(slot_col) == _slot_index(key)) & (
            F.col(bits_col).bitwiseAND(_bit_mask(key)) == _bit_mask(key)
        )
        return df.join(
            F.broadcast(self.words.toDF(slot_col, bits_col)), join_condition, how
        )

    def passing(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._join(df, key, "left_semi")

    def held_back(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._join(df, key, "left_anti")

    def for_arrays(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return an executor-side function that tests which keys in an int64 array may be in the filter."""
        populated_slots = self.words.toArrow()
        bitset = np.zeros(1 << SLOT_BITS, np.int64)
        bitset[populated_slots["slot"].to_numpy()] = populated_slots["bits"].to_numpy()
        broadcast_bitset = self.words.sparkSession.sparkContext.broadcast(bitset)

        def might_contain(keys: np.ndarray) -> np.ndarray:
            slot_words = broadcast_bitset.value[
                (keys >> (64 - SLOT_BITS)) & ((1 << SLOT_BITS) - 1)
            ]
            return (
                (slot_words >> (keys & 63)) & (slot_words >> ((keys >> 6) & 63)) & 1
            ).astype(bool)

        return might_contain
