"""The end-to-end sync pipeline: report, orders, items, jobs and work orders in one run."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.text import fold
from orderloom.operators.joins import flag_key_exists, union_all
from orderloom.operators.outbox import find_lines_without_work_order
from orderloom.operators.requests import build_requests
from orderloom.plans.sync import steps
from orderloom.plans.sync.results import (
    get_order_outcomes,
    build_poll_summary,
    enrich_synced_lines,
    get_synced_table,
)
from orderloom.plans.sync.run import (
    SyncRun,
    require_no_unfinished_run,
    compute_run_id,
    find_unfinished_runs,
)
from orderloom.plans.sync.work import record_work
from orderloom.schemas import HEADERS, OUTBOX, WAREHOUSE_TABLES
from orderloom.session import configure
from orderloom.settings import DEFAULTS, Settings
from orderloom.sources.erp import LiveErp
from orderloom.sources.files import HadoopDirectory
from orderloom.sources.inputs import InputTables
from orderloom.sources.landing import load_response_files
from orderloom.sources.scratch import new_scratch_path
from orderloom.sources.store import TableStore


def discover_new_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    erp: LiveErp | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the orders on the open-order report that are not yet in the warehouse."""
    run = SyncRun.open(
        spark, data_dir, out_dir, "discover", settings, tables=[HEADERS], erp=erp
    )
    discovered = steps.discover(run, steps.fetch_report(run))
    return run.publish(orders_to_sync=discovered)["orders_to_sync"]


def sync_new_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    resync_known: bool = False,
    hold_jobs: bool = False,
    erp: LiveErp | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run one poll: sync the new orders on the report, send their jobs and build the work orders.

    Returns one row per order with its outcome (``unfetched``, ``rejected``, ``empty`` or
    ``created``) and counts of the resulting lines, jobs and work orders.

    ``resync_known`` also syncs existing orders on the report. ``hold_jobs`` publishes the orders,
    returns only their outcomes and stops before creating any jobs. To resume a run that stopped
    for any reason, rerun it with the same ``out_dir`` and settings.
    """
    run = SyncRun.open(
        spark, data_dir, out_dir, "poll", settings, resync_known, erp=erp
    )
    return _run_poll(run, not resync_known, hold_jobs)


def _run_poll(
    run: SyncRun, only_new: bool = True, hold_jobs: bool = False
) -> DataFrame:
    discovered = steps.discover(run, steps.fetch_report(run), only_new=only_new)
    orders = steps.sync_orders(
        run, build_requests(discovered, "reference"), all_new=only_new
    )
    if hold_jobs:
        run.publish_so_far("orders")
        return get_order_outcomes(run, discovered, orders)
    jobs = steps.create_jobs(run, orders)
    accepted = steps.build_accepted_job_requests(steps.send_jobs(run, jobs))
    work_orders = steps.sync_jobs(run, accepted)
    run.publish()
    return build_poll_summary(
        run, get_order_outcomes(run, discovered, orders), jobs, accepted, work_orders
    )


def sync_landed_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    landing_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest raw response files into ``out_dir``, then run a poll over all responses stored there.

    Only the warehouse tables are read from ``data_dir``. An unfinished poll is completed before
    new files are ingested. Returns the same summary as ``sync_new_orders``.
    """
    out_dir = TableStore(spark, out_dir).root

    def poll() -> DataFrame:
        inputs = InputTables(spark, data_dir, response_store=out_dir)
        run_id = compute_run_id(
            "poll",
            inputs,
            settings,
            HadoopDirectory(spark, f"{out_dir}/responses").fingerprint(),
        )
        return _run_poll(SyncRun(inputs, TableStore(spark, out_dir), run_id, settings))

    if find_unfinished_runs(TableStore(spark, out_dir)):
        poll()
    load_response_files(spark, landing_dir, out_dir)
    return poll()


def sync_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    fetched_before: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Sync all landed orders, then all landed jobs, to the warehouse without calling the ERP.

    If ``fetched_before`` is set, later responses are deferred to another run. Returns the full
    updated line table; ``stored_id`` is null for inserted lines.
    """
    inputs = InputTables(spark, data_dir, fetched_before=fetched_before)
    run_id = compute_run_id("documents", inputs, settings, fetched_before)
    run = SyncRun(inputs, TableStore(spark, out_dir), run_id, settings)
    steps.sync_orders(run, None)
    steps.sync_jobs(run, None)
    run.publish()
    return get_synced_table(run, run.lines)


def take_recorded_work(
    spark: SparkSession, records_path: str, out_dir: str
) -> DataFrame:
    """Update the worked quantities of published lines from a table of ``id`` and ``action_qty``.

    Later syncs will not overwrite those lines. Returns the lines that changed.
    """
    store = TableStore(configure(spark), out_dir)
    require_no_unfinished_run(store)
    return record_work(store, spark.read.parquet(records_path))


def sync_orders_to_work_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    keys: Sequence[str] | None = None,
    erp: LiveErp | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the full pipeline for all landed orders, or the order numbers in ``keys``.

    Unlike a poll, this reprocesses existing orders and ignores the report. Returns every resulting
    line of the synced work orders; ``stored_id`` is null for inserted lines.
    """
    run = SyncRun.open(spark, data_dir, out_dir, "cascade", settings, keys, erp=erp)
    work_orders = steps.sync_jobs_for_orders(
        run, steps.sync_orders(run, run.requests(keys))
    )
    run.publish()
    key_cols = ("job_key", "stored_id", "line_number", "line_type", "item_key")
    lines = enrich_synced_lines(
        run, work_orders.lines, work_orders.documents, "job_key"
    )
    return lines.select(
        *key_cols, "qty", "action_qty", "uom", "from_location", "to_location"
    )


def repair_missing_work_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    erp: LiveErp | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rerun the pipeline for released orders that are missing a work order.

    Polls skip existing orders, so use this to retry jobs that the ERP rejected or that could not
    be read back. Returns the lines that were missing a work order, with a ``still_missing`` flag.
    """
    run = SyncRun.open(spark, data_dir, out_dir, "repair", settings, erp=erp)

    def find_lines_to_repair() -> DataFrame:
        return find_lines_without_work_order(
            run.headers.rows, run.lines.rows, run.items.rows, settings
        )

    lines_to_repair = run.save(
        find_lines_to_repair().select("line_id", "doc_number", "job_key"),
        "lines_to_repair",
    )
    steps.sync_jobs_for_orders(
        run, steps.sync_orders(run, build_requests(lines_to_repair, "doc_number"))
    )
    run.publish()
    return flag_key_exists(
        lines_to_repair, find_lines_to_repair(), "line_id", "still_missing"
    )


def resume_stopped_sync(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Simulate a recovery: stop a poll after publishing its orders, then resume it from storage.

    The two attempts share no state other than a dedicated scratch output directory.
    Returns each table's row count before the run, at the stop and at the end, and its final count
    of distinct ids (job numbers, for the outbox).
    """
    out_dir = new_scratch_path(spark, "rehearsal")
    sync_new_orders(spark, data_dir, out_dir, hold_jobs=True, settings=settings)
    store_at_stop = TableStore(spark, out_dir)
    sync_new_orders(spark, data_dir, out_dir, settings=settings)
    final_store = TableStore(spark, out_dir)

    inputs = InputTables(spark, data_dir)
    count_dfs = []
    for table in (*WAREHOUSE_TABLES, OUTBOX):
        final_df = final_store.read(table)
        dfs_by_metric = {
            "rows_before": None if table == OUTBOX else inputs.table(table),
            "rows_at_stop": store_at_stop.get(table),
            "rows_after": final_df,
            "distinct_ids": final_df.select(
                fold("job_no") if table == OUTBOX else "id"
            ).distinct(),
        }
        count_dfs += [
            df.selectExpr(
                f"'{table}' AS table_name",
                f"'{metric}' AS measure",
                "count(*) AS tally",
            )
            for metric, df in dfs_by_metric.items()
            if df is not None
        ]
    by_table = union_all(count_dfs).groupBy("table_name")
    return by_table.pivot("measure", list(dfs_by_metric)).sum("tally").fillna(0)
