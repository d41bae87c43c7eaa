"""Sync sales orders, and create and deliver their manufacturing jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import outbox
from orderloom.operators.headers import OrderHeaderUpsert
from orderloom.operators.joins import anti_join, lookup, anti_join_history
from orderloom.operators.payloads import valid
from orderloom.operators.trail import build_request_log_entries
from orderloom.plans.sync import steps
from orderloom.plans.sync.results import (
    ORDER_LINE_COLUMNS,
    enrich_synced_lines,
    get_synced_table,
)
from orderloom.plans.sync.run import SyncRun
from orderloom.resources import ORDER
from orderloom.schemas import HEADERS
from orderloom.settings import DEFAULTS, Settings
from orderloom.sources.erp import LiveErp


def sync_order_headers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the header of every current order that has lines, without modifying the lines.

    Returns the full updated header table. ``stored_id`` is null for inserted headers.
    """
    run = SyncRun.open(
        spark, data_dir, out_dir, "order_headers", settings, tables=[HEADERS]
    )
    steps.sync_headers(run, valid(run.fetch(ORDER, None)), OrderHeaderUpsert(settings))
    run.publish()
    return get_synced_table(run, run.headers)


def sync_sales_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    keys: Sequence[str] | None = None,
    erp: LiveErp | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Sync the items, headers and lines of all landed orders, or the order numbers in ``keys``.

    Lines with recorded work are left unchanged. Returns every resulting line of these orders;
    ``stored_id`` is null for inserted lines.
    """
    run = SyncRun.open(
        spark, data_dir, out_dir, "sales_orders", settings, keys, erp=erp
    )
    orders = steps.sync_orders(run, run.requests(keys))
    run.publish()
    lines = enrich_synced_lines(
        run, orders.flagged_lines, orders.documents, "order_key"
    )
    return lines.select("order_key", *ORDER_LINE_COLUMNS, "audit_date", "audit_user")


def create_jobs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    keys: Sequence[str] | None = None,
    erp: LiveErp | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Sync the orders and enqueue one outbox job per manufactured line, without sending it.

    Returns this run's jobs, each with its fields and its JSON body.
    """
    run = SyncRun.open(spark, data_dir, out_dir, "create_jobs", settings, keys, erp=erp)
    jobs = steps.create_jobs(run, steps.sync_orders(run, run.requests(keys)))
    run.publish()
    return jobs.select(*outbox.JOB_COLUMNS)


def deliver_job_outbox(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    keys: Sequence[str] | None = None,
    erp: LiveErp | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Create and send the orders' jobs, then reconcile them with the ERP's acknowledgements.

    Jobs queued in ``jobs_to_resend`` by earlier runs are retried, unless this run creates a job
    with the same number. A job stays in that table until it is acknowledged, and its number is
    then appended to ``acknowledged_jobs``, ready for a work-order sync. Returns the delivery state
    of each job number sent.
    """
    run = SyncRun.open(
        spark, data_dir, out_dir, "deliver_jobs", settings, keys, erp=erp
    )
    created_jobs = steps.create_jobs(run, steps.sync_orders(run, run.requests(keys)))
    jobs = outbox.with_job_key(created_jobs.select("job_no", "body"))
    if (queued_jobs := run.found("jobs_to_resend")) is not None:
        retry_jobs = anti_join(outbox.with_job_key(queued_jobs), jobs, "job_key")
        run.log(build_request_log_entries(retry_jobs, settings))
        jobs = jobs.unionByName(retry_jobs)
    delivery_states = run.save(
        outbox.resolve_delivery_states(jobs, steps.send_jobs(run, jobs)), "settlement"
    )
    acknowledged = delivery_states.filter("state = 'acknowledged'").select("job_key")
    newly_acknowledged = anti_join_history(
        acknowledged, run.found("acknowledged_jobs"), "job_key"
    )
    run.append_now("acknowledged_jobs", newly_acknowledged)
    run.publish(
        jobs_to_resend=lookup(jobs, acknowledged, "job_key", "left_anti").drop(
            "job_key"
        )
    )
    return delivery_states
