"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Writing Parquet there truncates lineage. The data survives executor loss, and downstream
stages get column pruning and accurate size statistics for choosing a join strategy.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.files import HadoopDirectory

# Writes a DataFrame under a label and reads it back, via ``materialize`` or a run's journal.
SaveFn = Callable[[DataFrame, str], DataFrame]

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only local mode may lack that."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get("spark.checkpoint.dir", None) or _get_local_temp_dir(spark)
        )
    return sc.getCheckpointDir()


def _get_local_temp_dir(spark: SparkSession) -> str:
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.mkdtemp(prefix="orderloom-")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside the checkpoint directory."""
    return f"{_temporary_folder.get() or checkpoint_dir(spark)}/{label}-{uuid4().hex}"


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Compute ``rows`` once by writing them to Parquet, and return a scan of the written files."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class AppendOnlyTable:
    """An intermediate table that a loop appends batches to. Each row is written once."""

    def __init__(self, initial_df: DataFrame):
        self._reader = initial_df.sparkSession.read.schema(initial_df.schema)
        self._path = new_scratch_path(initial_df.sparkSession, "growing")
        self.add(initial_df)

    def add(self, rows: DataFrame) -> None:
        """Append a batch. ``self.newest`` then scans that batch, and ``self.rows`` all batches."""
        batch_path = f"{self._path}/{uuid4().hex}"
        rows.write.parquet(batch_path)
        self.newest = self._reader.parquet(batch_path)
        self.rows = self._reader.parquet(self._path, recursiveFileLookup=True)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a temporary directory that is deleted on exit."""
    with HadoopDirectory(
        spark, checkpoint_dir(spark)
    ).temporary_subfolder() as temp_dir:
        token = _temporary_folder.set(temp_dir)
        try:
            yield
        finally:
            _temporary_folder.reset(token)
