"""Read landed responses as streams and run restart-safe streaming queries.

Responses can arrive arbitrarily late, so no watermark would be safe and no state could ever expire.
The streams therefore keep their state in store tables, committed together with their output. This
also limits skew from hot keys: a streaming ``dropDuplicates`` would send all rows for a key to one
task and disable adaptive query execution, which splits skewed joins.
"""

import math
import zlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.operators.joins import union_all
from orderloom.operators.responses import with_call_key
from orderloom.operators.trail import (
    build_payload_rejects,
    build_response_log_entries,
    get_new_audit_records,
)
from orderloom.plans.sync.run import require_no_unfinished_run
from orderloom.resources import Resource
from orderloom.schemas import RESPONSE_SCHEMA, to_ddl
from orderloom.settings import Settings
from orderloom.sources.files import HadoopDirectory
from orderloom.sources.inputs import InputTables
from orderloom.sources.pending import PendingTable
from orderloom.sources.scratch import temporary_scratch
from orderloom.sources.store import TableStore

BACKLOG_BATCHES = 3


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a stream.

    Attributes:
        every: A trigger interval such as ``"1 minute"``. If set, the stream runs until stopped;
            otherwise it drains the available input and returns.
        files_per_batch: Maximum number of files per batch. By default, a draining stream splits
            the backlog into three batches and a long-running stream reads all available files.
    """

    every: str | None = None
    files_per_batch: int | None = None

    def settings_for_batch(self, settings: Settings) -> Settings:
        """Return settings with ``run_time`` set to now if long-running, or unchanged if draining."""
        return replace(settings, run_time=datetime.now()) if self.every else settings


DRAIN_TRIGGER = Pace()


def build_batch_audit_tables(
    store: TableStore, resource: Resource, responses: DataFrame, parsed: DataFrame
) -> dict[str, DataFrame]:
    """Build the new log entries and rejects to append to the store for a batch of responses."""
    log = build_response_log_entries(responses, resource)
    rejects = build_payload_rejects(parsed, resource)
    return get_new_audit_records(store, [log], [rejects])


class StreamJob:
    """A named streaming job that reads an input directory and writes output and checkpoints to a store.

    Restarting with the same output directory resumes from the last checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        name: str,
        pace: Pace,
    ):
        self.inputs = InputTables(spark, data_dir)
        self.store = TableStore(spark, out_dir)
        self.name = name
        self._spark = spark
        self._pace = pace

    def responses(self, resource: Resource) -> DataFrame:
        """Read a resource's landing directory as a stream."""
        path = self.inputs.path(resource.table)
        if HadoopDirectory(self._spark, path).is_file():
            path = self._split_into_folder(resource)
        reader = self._spark.readStream.schema(to_ddl(RESPONSE_SCHEMA))
        max_files = self._pace.files_per_batch
        if max_files is None and self._pace.every is None:
            files = (
                self._spark.read.schema(to_ddl(RESPONSE_SCHEMA))
                .parquet(path)
                .inputFiles()
            )
            max_files = math.ceil(len(files) / BACKLOG_BATCHES)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return with_call_key(reader.parquet(path).select(*RESPONSE_SCHEMA))

    def pooled_responses(self, resources: Iterable[Resource]) -> DataFrame:
        """Union the streams of several resources, tagging each row with a ``resource`` column."""

        def read_tagged_stream(resource: Resource) -> DataFrame:
            return self.responses(resource).withColumn("resource", F.lit(resource.name))

        read_tasks = (partial(read_tagged_stream, resource) for resource in resources)
        return union_all(run_concurrently(self._spark, *read_tasks))

    def _split_into_folder(self, resource: Resource) -> str:
        """Split a single-file table into part files, since only directories can be streamed.

        A restart splits the file again only if it was replaced. Its old rows then arrive as duplicates.
        """
        table = f"{resource.table}_backlog"
        df = self.inputs.delivered(resource.table)
        repartitioned = df.repartition(
            BACKLOG_BATCHES * max(1, df.rdd.getNumPartitions())
        )
        version = zlib.crc32(self.inputs.delivery(resource.table).encode())
        self.store.commit(f"{table}-{version}", append={table: repartitioned})
        return f"{self.store.root}/{table}/*"

    def original(self, table: str) -> PendingTable:
        """Return a snapshot of a warehouse table from when this stream first started."""
        require_no_unfinished_run(self.store)
        prior_commits = list(
            takewhile(lambda commit: not self._owns(commit), self.store.commits)
        )
        return self.inputs.pending(
            table, self.store, prior_commits[-1] if prior_commits else None
        )

    def current(self, table: str) -> PendingTable:
        """Return a warehouse table as of the latest commit, for the next batch to modify."""
        return self.inputs.pending(table, self.store, self.store.last_commit)

    def _owns(self, commit: str) -> bool:
        return commit.startswith(f"{self.name}-")

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, str], None]
    ) -> None:
        """Call ``process_batch(batch, commit)`` on each micro-batch; it must commit under that name.

        Spark replays a batch if the query stopped before checkpointing its completion. Batches that
        are already committed are skipped, so each takes effect exactly once.
        """

        def process_if_uncommitted(batch: DataFrame, batch_id: int) -> None:
            commit = f"{self.name}-batch-{batch_id}"
            if commit not in self.store.commits:
                with temporary_scratch(self._spark):
                    process_batch(batch, commit)

        interval = self._pace.every
        query = (
            stream_df.writeStream.foreachBatch(process_if_uncommitted)
            .trigger(
                **{"processingTime": interval} if interval else {"availableNow": True}
            )
            .option("checkpointLocation", f"{self.store.root}/checkpoints/{self.name}")
            .start()
        )
        query.awaitTermination()
        if not any(
            commit.startswith(f"{self.name}-batch-") for commit in self.store.commits
        ):
            process_batch(
                self._spark.createDataFrame([], stream_df.schema),
                f"{self.name}-batch-none",
            )
