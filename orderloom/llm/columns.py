"""Column expressions shared across operators."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text`` to avoid collisions with operator columns."""
    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], return_type: pa.DataType, text: Column | str
) -> Column:
    """Apply a function to Arrow batches of sanitized, non-null texts."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return func(texts)

    return F.arrow_udf(process_batch, from_arrow_type(return_type))(sanitize_text(text))


def map_texts(
    func: Callable[[bytes], object], return_type: pa.DataType, text: Column | str
) -> Column:
    """Apply a function to the UTF-8 bytes of each text."""
    return map_text_batches(
        lambda texts: pa.array(map(func, to_utf8_bytes(texts)), return_type),
        return_type,
        text,
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the raw UTF-8 bytes of each text in a batch, without decoding."""
    return texts.cast(pa.large_binary()).to_pylist()


def long_array_literal(values: Iterable[int]) -> Column:
    """Build an ``array<long>`` literal from a single string, avoiding one JVM call per element."""
    elements = F.split(F.lit(",".join(map(str, values))), ",")
    return F.array_remove(elements, "").cast("array<long>")


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def held_out() -> Column:
    """Check whether ``doc_id`` is in the 25% holdout set, which must be excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
