"""Surrogate ids that are dense, deterministic and independent of partitioning."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import union_all
from orderloom.operators.ordered import split_into_sorted_chunks, with_rank
from orderloom.sources.scratch import SaveFn, materialize


def get_max_id(*id_dfs: DataFrame) -> int:
    """Return the maximum id across single-column DataFrames, or 0 if there is none."""
    ids = union_all(df.toDF("id") for df in id_dfs)
    return ids.agg(F.max("id")).first()[0] or 0


def stored_id(last_id: int) -> Column:
    """Return a row's id if it is at or below the high-water mark ``last_id``, otherwise null."""
    return F.when(F.col("id") <= last_id, F.col("id")).alias("stored_id")


@dataclass(frozen=True)
class IdAllocator:
    """Allocates ids after ``last_id`` to a single set of rows, materializing them with ``save``."""

    last_id: int
    save: SaveFn = materialize
    label: str = "numbered"

    def assign(
        self, df: DataFrame, id_col: str, order_by: Sequence[Column | str]
    ) -> DataFrame:
        """Fill the nulls in ``id_col`` with sequential ids, ordered by ``order_by``."""
        chunks = self.save(
            split_into_sorted_chunks(df, [F.isnotnull(id_col), *order_by]), self.label
        )
        assigned_id = F.coalesce(id_col, F.col("_rank") + self.last_id)
        return with_rank(chunks, "_rank").withColumn(id_col, assigned_id).drop("_rank")
