"""Deterministic range partitioning of a corpus by ``doc_id``, based only on the data.

A *run* is an id range with a target size in bytes. Unlike Spark's sampled ranges, runs account for
document length and are stable across clusters, file layouts and retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.columns import long_array_literal
from orderloom.llm.tables import checkpoint_table
from orderloom.operators.ordered import RunningSum, scan

RUN_BYTES = 4 << 20
MAX_RUNS = 1 << 18


def compute_run_boundaries(texts: DataFrame, run_bytes: int = RUN_BYTES) -> list[int]:
    """Return the minimum ``doc_id`` of every run except the first, in ascending order.

    Runs grow beyond ``run_bytes`` if needed to stay within ``MAX_RUNS``, which bounds the result.
    """
    size = F.octet_length("text").cast("long") + 1
    doc_sizes = checkpoint_table(
        texts.groupBy("doc_id").agg(F.sum(size).alias("size")), "sizes"
    )
    total_bytes = doc_sizes.agg(F.sum("size")).first()[0] or 0
    run_bytes = max(run_bytes, total_bytes // MAX_RUNS + 1)
    if total_bytes <= run_bytes:
        return []
    corpus = doc_sizes.withColumn("corpus", F.lit(0))
    cumulative_sizes = scan(
        corpus, ["corpus"], ["doc_id"], through=RunningSum(F.col("size"))
    )
    runs = cumulative_sizes.groupBy(
        F.expr(f"(through - size) div {run_bytes}").alias("run")
    )
    boundaries = runs.agg(F.min("doc_id").alias("start")).filter("run > 0")
    return sorted(row["start"] for row in boundaries.collect())


def lookup_run_index(boundaries: Sequence[int]) -> Column:
    """Find the run index for each row's ``doc_id`` by binary search. Null ids map to run 0."""
    steps = long_array_literal(
        1 << bit for bit in reversed(range(len(boundaries).bit_length()))
    )

    def advance(run_index: Column, step: Column) -> Column:
        can_advance = F.get(
            long_array_literal(boundaries), (run_index + step - 1).cast("int")
        ) <= F.col("doc_id")
        return F.when(can_advance, run_index + step).otherwise(run_index)

    return F.aggregate(steps, F.lit(0).cast("long"), advance)


def repartition_by_fixed_ranges(
    df: DataFrame, index: Column, num_indices: int
) -> DataFrame:
    """Repartition into equal ranges of ``index`` over ``[0, num_indices)``, without sampling."""
    num_partitions = min(
        num_indices, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(
        num_partitions, F.floor(index * num_partitions / num_indices).cast("int")
    )
