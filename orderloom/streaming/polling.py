"""Streaming version of the full poll sync."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.documents import filter_unknown_documents
from orderloom.operators.payloads import parse_for_sync
from orderloom.operators.requests import build_requests
from orderloom.operators.screening import KeyPrefilter
from orderloom.plans.sync import steps
from orderloom.plans.sync.results import summarize_inserted_documents
from orderloom.plans.sync.run import SyncRun
from orderloom.resources import JOB, ORDER, RECIPE, REPORT
from orderloom.schemas import HEADERS
from orderloom.settings import DEFAULTS, Settings
from orderloom.sources.inputs import InputTables
from orderloom.sources.store import BucketedTable, TableStore
from orderloom.streaming.runner import DRAIN_TRIGGER, Pace, StreamJob


def stream_poll_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = DRAIN_TRIGGER,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Sync all items, then create the missing documents for each micro-batch of report pages.

    Each batch is a separate resumable run against the tables committed by earlier batches, so an
    order is retried every time it is reported until it has a header. Returns the orders and work
    orders that the stream inserted.
    """
    job = StreamJob(spark, data_dir, out_dir, "poll_stream", pace)
    item_run = SyncRun(job.inputs, job.store, f"{job.name}-items", settings)
    steps.sync_items(item_run, None)
    item_run.publish()
    parsed = (
        None
        if pace.every
        else _preparse_lookup_payloads(job.inputs, job.current(HEADERS).rows)
    )

    def process_batch(batch: DataFrame, commit: str) -> None:
        batch_settings = pace.settings_for_batch(settings)
        run = SyncRun(job.inputs, job.store, commit, batch_settings, parsed=parsed)
        requests = build_requests(steps.discover(run, batch), "reference")
        steps.sync_jobs_for_orders(
            run, steps.sync_orders(run, requests, with_items=False, all_new=True)
        )
        run.publish()

    job.for_each_batch(job.responses(REPORT), process_batch)
    return summarize_inserted_documents(
        job.store, item_run.last_stored_id[HEADERS]
    ).drop("id")


def _preparse_lookup_payloads(inputs: InputTables, headers: DataFrame) -> TableStore:
    """Parse the lookup payloads up front and store them bucketed by key.

    Use only when draining a backlog: a long-running stream must also see responses that land later.
    Batches never request orders already in ``headers``, so those response bodies need no parsing.
    """
    responses = {
        resource: inputs.responses(resource) for resource in (ORDER, JOB, RECIPE)
    }
    new_order_keys = filter_unknown_documents(
        responses[ORDER].select("call_key"), headers, "call_key"
    )
    responses[ORDER] = KeyPrefilter(new_order_keys).passing(responses[ORDER])
    parsed = TableStore(inputs.spark)
    tables = {
        resource.table: BucketedTable(
            parse_for_sync(df, resource), "call_key", inputs.size(resource.table)
        )
        for resource, df in responses.items()
    }
    parsed.commit("parsed", replace=tables)
    return parsed
