"""Semi and anti joins that prefilter a large table with a Bloom filter, so that only candidate rows are shuffled."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from accessgov.scale.joins import fits_broadcast

# Each key sets a few bits in one 64-bit word of a Bloom filter. The filter is broadcast, so its size is capped. Over
# capacity, it passes more false positives to the exact join; the result stays the same.
BITS_PER_KEY = 4
KEYS_PER_WORD = 8
MAX_WORDS = 1 << 20


def match(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Perform a plain null-safe semi or anti join on all columns of ``keys``."""
    conditions = [col(name).eqNullSafe(col(f"_key_{name}")) for name in keys.columns]
    return rows.join(
        keys.toDF(*(f"_key_{name}" for name in keys.columns)), conditions, how
    )


class KeySet:
    """A set of single-column or composite keys with null-safe matching.

    Keys and rows are scanned at least twice, so materialize them first.
    """

    def __init__(self, keys: DataFrame):
        self._keys = keys

    def kept_in(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match a key (semi join)."""
        candidates = self._sifted(rows, True) if self._is_worth_sifting(rows) else rows
        return match(candidates, self._keys.distinct(), "left_semi")

    def candidates_in(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match a key, possibly with false positives, without shuffling a large table."""
        return (
            self._sifted(rows, True)
            if self._is_worth_sifting(rows)
            else self.kept_in(rows)
        )

    def dropped_from(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match no key (anti join)."""
        if not self._is_worth_sifting(rows):
            return match(rows, self._keys, "left_anti")
        return self._sifted(rows, False).union(
            match(self._sifted(rows, True), self._keys, "left_anti")
        )

    def _is_worth_sifting(self, rows: DataFrame) -> bool:
        key_types_match = set(self._keys.dtypes) <= set(rows.dtypes)
        return (
            key_types_match
            and not fits_broadcast(self._keys)
            and not fits_broadcast(rows)
        )

    def _sifted(self, rows: DataFrame, may_match: bool) -> DataFrame:
        bloom_df, word_index, bitmask = self._filter
        might_contain = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
        joined = rows.join(broadcast(bloom_df), word_index == col("_word"), "left")
        return joined.filter(might_contain if may_match else ~might_contain).drop(
            "_word", "_bits"
        )

    @cached_property
    def _filter(self) -> tuple[DataFrame, Column, Column]:
        """The Bloom filter's words, and expressions for the word index and bitmask of a row's key."""
        key_hash = xxhash64(*self._keys.columns)
        num_words = min(self._keys.count() // KEYS_PER_WORD + 1, MAX_WORDS)
        word_index = shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % num_words
        bit_positions = (
            shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(BITS_PER_KEY)
        )
        bitmask = lit(0)
        for position in bit_positions:
            bitmask = bitmask.bitwiseOR(
                call_function("shiftleft", expr("1L"), position)
            )
        return (
            self._keys.groupBy(word_index.alias("_word")).agg(
                bit_or(bitmask).alias("_bits")
            ),
            word_index,
            bitmask,
        )
