"""Prefilter wide rows so that only the small fraction that needs a shuffle is shuffled.

A prefilter is a Bloom filter of bounded size. It passes every row with a matching key, plus some
false positives that the exact operation downstream handles. More keys raise the false positive
rate but never cause false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import anti_join, lookup

# Cap the broadcast at 2**20 64-bit words, regardless of the number of keys.
_WORD_INDEX_BITS = 20
_BITS_PER_KEY = 4


class KeyPrefilter:
    """Bloom filter built from ``keys``, whose columns form the key. Null is treated as a value.

    Rows are probed with the SQL expressions in ``on``, which must match the key column types and
    default to the key columns themselves.
    """

    def __init__(self, keys: DataFrame, *on: str):
        word_index, mask = _place(keys.columns)
        words = keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        self._words = F.broadcast(words)
        word_index, mask = _place(on or keys.columns)
        self._is_set = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) == mask
        )

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows that may match a key, including false positives."""
        return rows.join(self._words, self._is_set, "left_semi")

    def failing(self, rows: DataFrame) -> DataFrame:
        """Return the rows that ``passing`` excludes, which definitely match no key."""
        return rows.join(self._words, self._is_set, "left_anti")


def build_duplicate_key_prefilter(keys: DataFrame) -> KeyPrefilter:
    """Build a prefilter for the keys that occur more than once."""
    return KeyPrefilter(
        keys.groupBy(keys.columns).count().filter("count > 1").drop("count")
    )


def approximate_anti_join(rows: DataFrame, other: DataFrame, on: str) -> DataFrame:
    """Return rows whose key is not in ``other``, plus false positives. Only keys are shuffled."""
    return KeyPrefilter(anti_join(rows.select(on), other, on)).passing(rows)


def sparse_lookup(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a left ``lookup`` on a table that matches few rows, shuffling only possible matches."""
    prefilter = KeyPrefilter(table.select(*on))
    joined = lookup(prefilter.passing(rows), table, on)
    return joined.unionByName(prefilter.failing(rows), allowMissingColumns=True)


def _place(key: Sequence[str]) -> tuple[Column, Column]:
    """Hash a key to its word index in the Bloom filter and its bit mask within that word."""
    hashed = f"xxhash64({', '.join(key)})"
    bits = (
        f"shiftleft(1L, int(shiftright({hashed}, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    return F.shiftrightunsigned(F.expr(hashed), 64 - _WORD_INDEX_BITS), F.expr(
        " | ".join(bits)
    )
