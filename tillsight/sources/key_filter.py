"""Bloom filtering to look up a batch of keys in a large table without shuffling the whole table."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.sources.workspace import materialize

MAX_WORDS = 2**20
_KEYS_PER_WORD = 6
_BITS_PER_KEY = 4


class KeyBloomFilter:
    """A Bloom filter over the ``key`` values in ``rows``, stored as 64-bit words. ``rows`` should be cheap to re-read.

    Only the filter is broadcast. It is capped at ``MAX_WORDS`` words; a saturated filter passes more false positives
    to the exact join, but never changes the result.
    """

    def __init__(self, rows: DataFrame, key: str) -> None:
        self.key, self.keys = key, rows.select(key)
        num_words = min(
            max(math.ceil(self.keys.count() / _KEYS_PER_WORD), 1), MAX_WORDS
        )
        # Cast the key to string so equal int and bigint values hash the same.
        key_hash = F.xxhash64(F.lit("filter"), F.col(key).cast("string"))
        bit_positions = [
            F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        ]
        bit_masks = [
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        ]
        self._word = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
        self._bits = reduce(Column.bitwiseOR, bit_masks)
        self._words = materialize(
            self.keys.groupBy(self._word.alias("_word")).agg(
                F.bit_or(self._bits).alias("_bits")
            )
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return the rows that pass the Bloom filter, including false positives, without a shuffle."""
        might_contain = F.col("_bits").bitwiseAND(self._bits) == self._bits
        return rows.join(
            F.broadcast(self._words),
            (F.col("_word") == self._word) & might_contain,
            "left_semi",
        )

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return only the rows with a matching key, removing false positives with a semi join."""
        return self.candidates(rows).join(self.keys, self.key, "left_semi")
