"""Checkpointed sync runs that can be resumed after an interruption at any point."""

import hashlib
from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.concurrency import run_concurrently
from orderloom.operators.ids import IdAllocator
from orderloom.operators.joins import semi_join
from orderloom.operators.payloads import parse_for_sync
from orderloom.operators.requests import build_requests
from orderloom.operators.screening import KeyPrefilter
from orderloom.operators.trail import (
    build_sync_log_entries,
    build_payload_rejects,
    get_new_audit_records,
)
from orderloom.plans.sync.work import ingest_delivered_work
from orderloom.resources import Resource
from orderloom.schemas import LINES, WAREHOUSE_TABLES
from orderloom.settings import Settings
from orderloom.sources.erp import LiveErp
from orderloom.sources.inputs import InputTables
from orderloom.sources.pending import PendingTable, last_used_ids
from orderloom.sources.store import Tables, TableStore

_FINAL_STEP = "done"


class UnfinishedRunError(RuntimeError):
    """An earlier run has published part of its work and must be finished first."""


def find_unfinished_runs(store: TableStore) -> set[str]:
    """Return the ids of runs that have commits (named ``<run>.<step>``) but no final commit."""
    run_steps = [commit.rsplit(".", 1) for commit in store.commits if "." in commit]
    return {run for run, _ in run_steps} - {
        run for run, step in run_steps if step == _FINAL_STEP
    }


def require_no_unfinished_run(store: TableStore) -> None:
    """Raise ``UnfinishedRunError`` if the store has an unfinished run."""
    if unfinished := find_unfinished_runs(store):
        raise UnfinishedRunError(
            f"Start {min(unfinished)} again, with its run time, first"
        )


def compute_run_id(
    job_name: str, inputs: InputTables, settings: Settings, *options: object
) -> str:
    """Return a deterministic id, so the same job, input path, settings and options resume a run."""
    digest = hashlib.sha256(
        repr((inputs.store.root, settings, options)).encode()
    ).hexdigest()[:8]
    return f"{job_name}-{settings.run_time:%Y%m%dT%H%M%S}-{digest}"


class SyncRun:
    """The state of one resumable sync run.

    A run starts from the tables last published to its store, or from the input directory if there
    are none. If the input lines are newer than the published ones, their worked quantities are
    ingested first. Each phase checkpoints only its affected rows to the run's journal, and a
    restart reads completed phases back instead of recomputing them. ``publish`` appends new rows
    and rewrites each changed bucket once, regardless of how many phases modified it.

    Attributes:
        items, headers, lines: The warehouse tables, or None for those the run does not cover.
    """

    def __init__(
        self,
        inputs: InputTables,
        store: TableStore,
        name: str,
        settings: Settings,
        *,
        tables: Sequence[str] = WAREHOUSE_TABLES,
        erp: LiveErp | None = None,
        parsed: TableStore | None = None,
    ):
        """``parsed`` may cache ``parse_for_sync`` output for full tables, bucketed by key."""
        self.inputs = inputs
        self.store = store
        self.name = name
        self.settings = settings
        self.spark = inputs.spark
        self._erp = erp
        self._parsed = parsed
        prior_commits = self._begin(takes_work=LINES in tables)
        self._base = prior_commits[-1] if prior_commits else None
        self._tables = {
            table: inputs.pending(table, store, self._base) for table in tables
        }
        self.items, self.headers, self.lines = map(self._tables.get, WAREHOUSE_TABLES)
        # If another run commits before this run's first commit, existing checkpoints are stale.
        # Including the commit count in the path forces a new journal in that case.
        self._journal = TableStore(
            self.spark, f"{store.root}/runs/{name}-{len(prior_commits)}"
        )
        self._log: list[DataFrame] = []
        self._rejects: list[DataFrame] = []

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        job_name: str,
        settings: Settings,
        *options: object,
        tables: Sequence[str] = WAREHOUSE_TABLES,
        erp: LiveErp | None = None,
    ) -> "SyncRun":
        """Start or resume the run for the given job, input, settings and options."""
        inputs = InputTables(spark, data_dir)
        store = TableStore(spark, out_dir)
        live_resources = (
            sorted(resource.name for resource in erp.resources) if erp else []
        )
        run_id = compute_run_id(job_name, inputs, settings, live_resources, *options)
        return cls(inputs, store, run_id, settings, tables=tables, erp=erp)

    def _begin(self, takes_work: bool) -> list[str]:
        """Prepare the store if the run has no commits yet; return the commits before the run."""
        run_ids = [commit.rpartition(".")[0] for commit in self.store.commits]
        if self.name in run_ids:
            return self.store.commits[: run_ids.index(self.name)]
        require_no_unfinished_run(self.store)
        if takes_work:
            ingest_delivered_work(self.inputs, self.store)
        return self.store.commits

    def found(self, table: str) -> DataFrame | None:
        """Return a table's snapshot from before the run, or ``None`` if it did not exist."""
        existed = self._base and self.store.folders(table, self._base)
        return self.store.read(table, self._base) if existed else None

    def save(self, df: DataFrame, phase: str) -> DataFrame:
        """Checkpoint ``df`` to the journal and read it back, reusing any existing checkpoint."""
        self._journal.commit(phase, replace={phase: df})
        return self._journal.read(phase)

    def requests(self, keys: Sequence[str] | None) -> DataFrame | None:
        """Build requests for the given keys. ``None`` means all landed keys."""
        if keys is None:
            return None
        keys_df = self.spark.createDataFrame([(key,) for key in keys], "key string")
        return build_requests(keys_df, "key")

    def call(self, resource: Resource, requests: DataFrame | None) -> DataFrame:
        """Return the responses to the requests, from the live ERP or the landed table."""
        if not self.calls_live(resource):
            responses = self.inputs.responses(resource)
            return (
                responses
                if requests is None
                else self._answers(resource, responses, requests)
            )
        if requests is None:
            raise ValueError(
                f"A live ERP must be told which {resource.name} keys to fetch"
            )
        commit = f"{self.name}.{resource.table}"
        return self._erp.land(
            resource, requests, self.inputs, self.store, commit, self._journal
        )

    def fetch(self, resource: Resource, requests: DataFrame | None) -> DataFrame:
        """Fetch and parse the latest successful response to each request; see ``take``."""
        if self._parsed is None or requests is None:
            use_prefilter = requests is None and self.inputs.is_large(resource.table)
            return self.take(resource, self.call(resource, requests), use_prefilter)
        candidates = self._parsed.around(resource.table, requests.select("call_key"))
        return self._keep(resource, self._answers(resource, candidates, requests))

    def _answers(
        self, resource: Resource, responses: DataFrame, requests: DataFrame
    ) -> DataFrame:
        """Semi-join responses to the requests, prefiltering large tables to reduce the shuffle."""
        if self.inputs.is_large(resource.table):
            responses = KeyPrefilter(requests.select("call_key")).passing(responses)
        return semi_join(responses, requests, "call_key")

    def take(
        self, resource: Resource, responses: DataFrame, use_prefilter: bool = False
    ) -> DataFrame:
        """Log responses and parse the current ones in one Spark job, rejecting invalid payloads."""
        return self._keep(resource, parse_for_sync(responses, resource, use_prefilter))

    def _keep(self, resource: Resource, df: DataFrame) -> DataFrame:
        checkpointed = self.save(df, f"{resource.name}_payloads")
        parsed = checkpointed.filter("NOT for_log").drop("for_log", "logged_body")
        self.log(build_sync_log_entries(checkpointed, resource))
        self.reject(build_payload_rejects(parsed, resource))
        return parsed

    def calls_live(self, resource: Resource) -> bool:
        """Return whether the resource is fetched from the live ERP instead of landed responses."""
        return self._erp is not None and resource in self._erp.resources

    def log(self, entries: DataFrame) -> None:
        """Buffer payload log entries to be written when the run finishes."""
        self._log.append(entries)

    def reject(self, rejects: DataFrame) -> None:
        """Buffer rejected records to be written when the run finishes."""
        self._rejects.append(rejects)

    @cached_property
    def last_stored_id(self) -> dict[str, int]:
        """Each table's maximum id before the run. All ids allocated by the run are greater."""
        max_id_tasks = (
            partial(getattr, table, "highest") for table in self._tables.values()
        )
        return last_used_ids(
            dict(zip(self._tables, run_concurrently(self.spark, *max_id_tasks)))
        )

    def fresh_ids(self, table: PendingTable, phase: str) -> IdAllocator:
        """Return an allocator that assigns new table ids and checkpoints the rows as ``phase``."""
        return IdAllocator(
            table.last_id(self.last_stored_id[table.name]), self.save, phase
        )

    def append_now(self, table: str, df: DataFrame) -> DataFrame:
        """Commit an idempotent append to a store table immediately and return the appended rows."""
        commit = f"{self.name}.{table}"
        self.store.commit(commit, append={table: df})
        return self.store.read_appended(table, commit)

    def publish_so_far(self, step: str) -> None:
        """Publish the current state of the warehouse tables, unless the run has finished."""
        if f"{self.name}.{_FINAL_STEP}" not in self.store.commits:
            self._publish(f"{self.name}.{step}", {}, {})

    def publish(self, **outputs: DataFrame) -> dict[str, DataFrame]:
        """Finish the run: commit tables, audit trail and ``outputs``; return the stored outputs."""
        commit = f"{self.name}.{_FINAL_STEP}"
        self._publish(
            commit, outputs, get_new_audit_records(self.store, self._log, self._rejects)
        )
        return {table: self.store.read(table, commit) for table in outputs}

    def _publish(self, commit: str, outputs: Tables, audit_records: Tables) -> None:
        # A snapshot includes all of the run's tables, but read-only runs do not create one.
        has_changed = any(table.has_changed for table in self._tables.values())
        to_publish = [
            table
            for table in self._tables.values()
            if has_changed and table.needs_publishing
        ]
        versions = run_concurrently(
            self.spark, *(table.next_version for table in to_publish)
        )
        tables = {table.name: version for table, version in zip(to_publish, versions)}
        self.store.commit(commit, {**outputs, **tables}, audit_records)
        for table in to_publish:
            table.mark_published(commit)
