"""Skew-tolerant running totals, previous/next values, as-of joins and row numbers.

A standard window sorts all rows of a key in one task. Here rows are first range-partitioned by
(key, order) into *chunks* of roughly equal size, so a hot key spans many chunks. Windows run
within each chunk. When a key spans chunks, a carry row at the start of its window holds the
aggregate of the preceding chunks in scan order.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.sources.scratch import materialize

_CHUNK = "_chunk"
_PLACE = "_place"
_IS_ROW = "_is_row"
# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33


@dataclass(frozen=True)
class Scan(ABC):
    """A prefix scan of ``value`` over each key's rows, sorted in ``direction``."""

    value: Column
    direction = staticmethod(F.asc)

    @abstractmethod
    def aggregate(self, values: Column) -> Column:
        """Aggregate values or partial aggregates supplied in scan order."""

    def summary(self, position: Column) -> Column:
        """Aggregate a chunk's values, which may arrive in any order."""
        return self.aggregate(self.value)

    def result(self, preceding_agg: Column) -> Column:
        """Compute a row's result from the aggregate of the preceding rows in scan order."""
        return preceding_agg


class RunningSum(Scan):
    """The sum of a non-null value per key, up to and including the current row."""

    def aggregate(self, values: Column) -> Column:
        return F.sum(values)

    def result(self, preceding_agg: Column) -> Column:
        return F.coalesce(preceding_agg, F.lit(0)) + self.value


class RemainingSum(RunningSum):
    """The sum of a non-null value per key, over the current and all following rows."""

    direction = staticmethod(F.desc)


class PrecedingMax(Scan):
    """The maximum value among preceding rows with the same key."""

    def aggregate(self, values: Column) -> Column:
        return F.max(values)


class PreviousNonNull(Scan):
    """The last non-null value among preceding rows with the same key."""

    nearest = staticmethod(F.max_by)

    def aggregate(self, values: Column) -> Column:
        return F.last(values, ignorenulls=True)

    def summary(self, position: Column) -> Column:
        return self.nearest(self.value, F.when(self.value.isNotNull(), position))


class NextNonNull(PreviousNonNull):
    """The first non-null value among following rows with the same key."""

    direction = staticmethod(F.desc)
    nearest = staticmethod(F.min_by)


def scan(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, computed over each key's rows sorted ascending by ``order_by``.

    Keys must not be null, and ``order_by`` must uniquely identify rows within a key.
    """
    chunks = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _CHUNK, F.spark_partition_id()
        )
    )
    inputs = {f"_{name}": op.value for name, op in scans.items()}
    staged = chunks.withColumns(inputs | {_IS_ROW: F.lit(True)})
    if _has_multiple_chunks(chunks):
        carry_rows = _compute_chunk_carries(chunks, keys, order_by, scans).withColumn(
            _IS_ROW, F.lit(False)
        )
        staged = staged.unionByName(
            carry_rows, allowMissingColumns=True
        ).repartitionById(len(chunks.inputFiles()), _CHUNK)

    def build_result_column(name: str, op: Scan) -> Column:
        window = _preceding_rows_window(
            [_CHUNK, *keys], [_IS_ROW, *map(op.direction, order_by)]
        )
        return op.result(op.aggregate(F.col(f"_{name}")).over(window)).alias(name)

    result_columns = (build_result_column(name, op) for name, op in scans.items())
    return (
        staged.select(*df.columns, *result_columns, _IS_ROW)
        .filter(_IS_ROW)
        .drop(_IS_ROW)
    )


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _has_multiple_chunks(chunks: DataFrame) -> bool:
    return len(chunks.inputFiles()) > 1


def _compute_chunk_carries(
    chunks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: dict[str, Scan],
) -> DataFrame:
    """Compute carry rows for each chunk's first and last key; only these keys can span chunks."""
    key = F.struct(*keys)
    # Safe to broadcast: one row per shuffle partition, regardless of data volume.
    key_bounds = chunks.groupBy(_CHUNK).agg(
        F.min(key).alias("_first"), F.max(key).alias("_last")
    )
    summaries = (
        chunks.join(F.broadcast(key_bounds), _CHUNK)
        .filter((key == F.col("_first")) | (key == F.col("_last")))
        .groupBy(_CHUNK, *keys)
        .agg(
            *(op.summary(F.struct(*order_by)).alias(name) for name, op in scans.items())
        )
    )
    carry_columns = {
        f"_{name}": op.aggregate(F.col(name)).over(
            _preceding_rows_window(keys, [op.direction(_CHUNK)])
        )
        for name, op in scans.items()
    }
    return summaries.withColumns(carry_columns).drop(*scans)


def split_into_sorted_chunks(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition rows into sorted chunks. Materialize them before calling ``with_rank``."""
    local_row_number = F.monotonically_increasing_id() % _IDS_PER_PARTITION + 1
    return (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({_CHUNK: F.spark_partition_id(), _PLACE: local_row_number})
    )


def with_rank(chunks: DataFrame, output_column: str) -> DataFrame:
    """Add each row's 1-based global rank to materialized chunks as ``output_column``."""
    rank = F.col(_PLACE)
    if _has_multiple_chunks(chunks):
        # Only one count per shuffle partition is collected to the driver.
        sizes = dict(chunks.groupBy(_CHUNK).count().collect())
        offsets = accumulate(
            (sizes.get(chunk_id, 0) for chunk_id in range(max(sizes))), initial=0
        )
        rank += F.expr(
            f"array({', '.join(f'{offset}L' for offset in offsets)})[{_CHUNK}]"
        )
    return chunks.withColumn(output_column, rank).drop(_CHUNK, _PLACE)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a 1-based global row number ordered by ``order_by``, avoiding a single-partition sort."""
    return with_rank(materialize(split_into_sorted_chunks(df, order_by)), output_column)


def as_of_join_responses(
    df: DataFrame,
    responses: DataFrame,
    join_key: str,
    time_column: str,
    *,
    forward: bool = False,
) -> DataFrame:
    """Add ``response``: the ``fetched_at`` and ``seq`` of the nearest response for a row's key.

    Matches the latest response at or before ``time_column``, or with ``forward`` the earliest at
    or after it. Unmatched rows get null. Both inputs are unioned into one timeline per key to avoid
    a many-to-many join. Rows must have a unique ``seq`` and a non-null key and timestamp.
    """
    probes = df.withColumns({"_time": F.col(time_column), "_turn": F.lit(0)})
    events = responses.filter(F.isnotnull("call_key")).select(
        F.col("call_key").alias(join_key),
        F.col("fetched_at").alias("_time"),
        F.lit(1 if forward else -1).alias("_turn"),
        "seq",
    )
    event = F.when(
        F.col("_turn") != 0, F.struct(F.col("_time").alias("fetched_at"), "seq")
    )
    timeline = scan(
        probes.unionByName(events, allowMissingColumns=True),
        [join_key],
        ["_time", "_turn", "seq"],
        response=NextNonNull(event) if forward else PreviousNonNull(event),
    )
    return timeline.filter(F.col("_turn") == 0).drop("_time", "_turn")
