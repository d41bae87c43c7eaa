"""A split-block Bloom filter stored as a table, so it need not fit on a single machine.

A key hashes to one block of eight 32-bit words and sets one bit in each. The filter is built by
aggregating by block and probed by joining on it. At twelve keys per 40-byte block, it takes
3.4 bytes per key and has a false positive rate of about 1 in 3,000.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.common import any_of

KEYS_PER_BLOCK = 12
_WORD_COLUMNS = [f"word_{index}" for index in range(8)]


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter of the non-null keys. Every row stores the block count in ``blocks``."""
    num_blocks = F.lit(df.count() // KEYS_PER_BLOCK + 1).cast("bigint")
    return (
        df.filter(F.isnotnull(key))
        .groupBy(_block_index(key, num_blocks).alias("block"))
        .agg(*(F.bit_or(_bit_mask(key, word)).alias(word) for word in _WORD_COLUMNS))
        .withColumn("blocks", num_blocks)
    )


def probe_bloom_filter(
    df: DataFrame, key: str, bloom: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, which is false only if the key is definitely not in the filter."""
    first_block = bloom.select("blocks").first()
    with_block = df.withColumn(
        "block", _block_index(key, F.lit(first_block["blocks"] if first_block else 1))
    )
    bit_is_clear = (
        F.coalesce(word, F.lit(0)).bitwiseAND(_bit_mask(key, word)) == 0
        for word in _WORD_COLUMNS
    )
    probed = with_block.join(bloom, "block", "left")
    return probed.select(*df.columns, (~any_of(bit_is_clear)).alias(output_col))


def _block_index(key: str, num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(key), num_blocks)


def _bit_mask(key: str, word: str) -> Column:
    return F.expr(f"shiftleft(1, int(pmod(xxhash64('{word}', {key}), 32)))")
