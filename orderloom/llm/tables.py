"""Read tables from a corpus directory and checkpoint the operators' intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderloom.session import configure
from orderloom.sources.files import HadoopDirectory
from orderloom.sources.scratch import materialize

# Limits Python task memory to a small multiple of the batch size, regardless of text length.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", "8m"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_GROUP_BYTES = 128 << 20


def configure_session(spark: SparkSession) -> SparkSession:
    """Configure a running session with the settings the corpus operators are tuned for."""
    spark.conf.set(*_ARROW_BATCH_BYTES_CONF)
    return configure(spark)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``benchmark`` from ``<data_dir>/<name>.parquet``."""
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def read_partitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, partitioned so that all cores can scan it in parallel.

    A single file no larger than a row group is read by one task, so it is repartitioned first. Any
    other table is read in place.
    """
    docs = read_table(spark, data_dir, "documents")
    table_path = HadoopDirectory(spark, f"{data_dir}/documents.parquet")
    if not table_path.is_file() or table_path.size() > _ROW_GROUP_BYTES:
        return docs
    return checkpoint_table(
        docs.repartition(spark.sparkContext.defaultParallelism, "doc_id"), "documents"
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each write ends, without waiting for garbage collection."""
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "false"
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


def checkpoint_table(df: DataFrame, label: str) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint directory so it survives executor loss."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df, label)
