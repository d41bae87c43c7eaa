"""Work-order syncs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.text import is_distinct_from
from orderloom.operators.headers import WorkOrderHeaderUpsert
from orderloom.operators.joins import replace_rows
from orderloom.operators.payloads import valid
from orderloom.operators.work_order_lines import update_component_lines
from orderloom.plans.sync import steps
from orderloom.plans.sync.results import enrich_synced_lines, get_synced_table
from orderloom.plans.sync.run import SyncRun
from orderloom.resources import JOB
from orderloom.schemas import HEADERS
from orderloom.settings import DEFAULTS, Settings
from orderloom.sources.erp import LiveErp

_LINE_KEY_COLUMNS = ("job_key", "stored_id", "line_number", "line_type", "item_id")


def sync_work_order_headers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the header of every current job, preserving the status of existing headers.

    Returns the full updated header table. ``stored_id`` is null on inserted headers.
    """
    run = SyncRun.open(
        spark, data_dir, out_dir, "work_order_headers", settings, tables=[HEADERS]
    )
    steps.sync_headers(
        run, valid(run.fetch(JOB, None)), WorkOrderHeaderUpsert(settings)
    )
    run.publish()
    return get_synced_table(run, run.headers)


def sync_work_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    keys: Sequence[str] | None = None,
    erp: LiveErp | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Expand recipes into work orders for all landed jobs, or for the job numbers in ``keys``.

    Returns all resulting lines of the jobs that have a recipe; ``stored_id`` is null on
    inserted lines.
    """
    run = SyncRun.open(spark, data_dir, out_dir, "work_orders", settings, keys, erp=erp)
    synced = steps.sync_jobs(run, run.requests(keys))
    run.publish()
    value_columns = ("qty", "action_qty", "uom", "from_location", "to_location")
    lines = enrich_synced_lines(run, synced.lines, synced.documents, "job_key")
    return lines.select(*_LINE_KEY_COLUMNS, *value_columns, "audit_date", "audit_user")


def settle_work_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Sync work orders to a fixed point, where another sync would be a no-op.

    The first sync inserts all missing lines, but without units of measure. A second sync can only
    update components, and that update is idempotent. One extra update therefore reaches the
    fixed point without iterating.

    Returns the final lines; ``changed_later`` flags those changed by the extra update.
    """
    run = SyncRun.open(spark, data_dir, out_dir, "settle_work_orders", settings)
    first_sync = steps.sync_jobs(run, None)
    value_columns = ("qty", "uom", "from_location", "to_location")
    with_first_values = first_sync.lines.withColumn(
        "first_values", F.struct(*value_columns)
    )
    updated_lines = update_component_lines(
        with_first_values, first_sync.components, settings
    )
    has_changed = is_distinct_from("first_values", F.struct(*value_columns)).alias(
        "changed_later"
    )
    converged_lines = run.save(
        updated_lines.select(*first_sync.lines.columns, has_changed), "settled_lines"
    )
    final_lines = converged_lines.drop("changed_later")
    existing_jobs = first_sync.jobs.filter("NOT is_new")
    run.lines.rewrite(
        replace_rows(run.lines.before, final_lines, "document_id", existing_jobs)
    )
    run.headers.rewrite(
        WorkOrderHeaderUpsert(settings).update(run.headers.rows, first_sync.jobs)
    )
    run.publish()
    lines = enrich_synced_lines(run, converged_lines, first_sync.documents, "job_key")
    return lines.select(*_LINE_KEY_COLUMNS, *value_columns, "changed_later")
