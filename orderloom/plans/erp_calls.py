"""Build ERP requests, send them, and look up their responses."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.text import job_number
from orderloom.operators.documents import (
    get_stored_order_lines,
    filter_unknown_documents,
)
from orderloom.operators.items import filter_manufactured_lines
from orderloom.operators.joins import union_all
from orderloom.operators.payloads import explode_lines
from orderloom.operators.reports import get_reported_orders
from orderloom.operators.requests import build_request_table, build_requests
from orderloom.operators.responses import join_latest_responses
from orderloom.plans.sync.orders import deliver_job_outbox
from orderloom.plans.sync.run import compute_run_id
from orderloom.plans.sync.steps import build_accepted_job_requests
from orderloom.resources import ITEM, JOB, JOB_PUT, ORDER, RECIPE, REPORT
from orderloom.settings import DEFAULTS, Settings
from orderloom.sources.erp import LiveErp
from orderloom.sources.inputs import InputTables
from orderloom.sources.store import TableStore, write_table


def build_new_order_requests(inputs: InputTables) -> DataFrame:
    """Build a request for each reported order that is not yet stored in the warehouse."""
    reported_orders = get_reported_orders(inputs.versions(REPORT))
    return build_requests(
        filter_unknown_documents(reported_orders, inputs.headers, "order_key"),
        "reference",
    )


def build_erp_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the ERP requests required by the current inputs, one per resource and distinct key."""
    inputs = InputTables(spark, data_dir)
    order_lines = get_stored_order_lines(inputs.headers, inputs.lines)
    manufactured_lines = filter_manufactured_lines(order_lines, inputs.items, settings)
    requests_by_resource = {
        REPORT: build_requests(spark.range(1, numPartitions=1), F.lit("")),
        ORDER: build_new_order_requests(inputs),
        ITEM: build_requests(explode_lines(inputs.current(ORDER)), "stock_code"),
        JOB_PUT: build_requests(
            manufactured_lines, job_number("doc_number", "line_number")
        ),
        JOB: build_accepted_job_requests(inputs.responses(JOB_PUT)),
        RECIPE: build_requests(inputs.current(JOB), "stock_code"),
    }
    calls = union_all(
        build_request_table(requests, resource)
        for resource, requests in requests_by_resource.items()
    )
    return write_table(out_dir, "erp_requests", calls)


def fetch_reported_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Look up the latest landed response for each reported order and route it by status.

    The output is partitioned into ``route=ok`` and ``route=failed``.
    """
    inputs = InputTables(spark, data_dir)
    keys = get_reported_orders(inputs.versions(REPORT)).select(
        F.col("order_key").alias("call_key")
    )
    latest_responses = join_latest_responses(
        keys, inputs.responses(ORDER)
    ).withColumnRenamed("call_key", "order_key")
    return write_table(out_dir, "order_answers", latest_responses, ["route"])


def fetch_live_responses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    erp: LiveErp,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Call the ERP for every reported order not yet stored, and land each attempt.

    Attempts are appended to the ``order_responses`` table; a rerun does not repeat any calls.
    Returns each order's latest status and body, attempt count and route.
    """
    inputs = InputTables(spark, data_dir)
    store = TableStore(spark, out_dir)
    run_id = compute_run_id("fetch_orders", inputs, settings)
    journal = TableStore(spark, f"{store.root}/runs/{run_id}-calls")
    responses = erp.land(
        ORDER, build_new_order_requests(inputs), inputs, store, run_id, journal
    )
    store.commit(f"{run_id}.done")
    latest_responses = join_latest_responses(
        responses.select("call_key").distinct(), responses
    )
    return latest_responses.drop("seq").withColumnRenamed("call_key", "order_key")


def deliver_jobs_live(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    erp: LiveErp,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Sync the landed orders and send their jobs to the ERP with at-least-once delivery.

    The outbox is committed before anything is sent, and the acknowledgements are committed to
    the ``job_acks`` table before they are used. Returns the delivery state of each job number.
    """
    job_client = replace(erp, resources=(JOB_PUT,))
    return deliver_job_outbox(
        spark, data_dir, out_dir, erp=job_client, settings=settings
    )
