"""Previews of ERP requests and responses, and of storage reads and writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.rules import route
from orderloom.operators.documents import lines_of, with_document_id
from orderloom.operators.joins import union_all
from orderloom.operators.outbox import resolve_delivery_states, with_job_fields
from orderloom.operators.payloads import explode_lines
from orderloom.operators.reports import ReportFilter
from orderloom.operators.requests import build_request_table, build_requests
from orderloom.operators.responses import join_latest_responses
from orderloom.operators.trail import (
    build_request_log_entries,
    build_response_log_entries,
)
from orderloom.plans.previews.staged import StagedPayloads
from orderloom.resources import ITEM, JOB_PUT, ORDER, REPORT, RESOURCES
from orderloom.schemas import HEADERS, LINES
from orderloom.settings import DEFAULTS
from orderloom.sources.inputs import InputTables
from orderloom.sources.store import write_table


def stored_lines_in_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored lines of every document referenced by an order response."""
    inputs = InputTables(spark, data_dir)
    order_keys = inputs.responses(ORDER).select("call_key").distinct()
    documents = with_document_id(order_keys, inputs.around(HEADERS, order_keys))
    return lines_of(
        inputs.around(LINES, documents.select("document_id")), documents, "call_key"
    )


def landed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the requests needed to refetch all landed responses."""
    inputs = InputTables(spark, data_dir)
    return union_all(
        build_request_table(
            build_requests(
                inputs.responses(resource),
                F.lit("") if resource is REPORT else "request_key",
            ),
            resource,
        )
        for resource in RESOURCES
    )


def ordered_item_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest response, if any, for each item code on a current order."""
    inputs = InputTables(spark, data_dir)
    item_requests = build_requests(explode_lines(inputs.current(ORDER)), "stock_code")
    return join_latest_responses(
        item_requests.select("call_key").distinct(), inputs.responses(ITEM)
    )


def response_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether each response is routed to parsing or treated as a failure."""
    responses = InputTables(spark, data_dir).pooled_responses(RESOURCES)
    return responses.select(
        "resource", "seq", "http_status", route().alias("route")
    ).distinct()


def expected_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows expected in the ERP's open-order report for each current order."""
    lines = ReportFilter().lines(InputTables(spark, data_dir).current(ORDER))
    return lines.groupBy("call_key").agg(F.count("*").alias("report_rows"))


def job_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON job request body for each stored manufactured line of a current order."""
    return with_job_fields(
        StagedPayloads(spark, data_dir).job_candidates, DEFAULTS
    ).select("job_no", "body")


def stored_line_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``job_bodies`` to a scratch outbox and resolve delivery states from acknowledgements."""
    outbox = write_table(None, "outbox", job_bodies(spark, data_dir))
    return resolve_delivery_states(
        outbox, InputTables(spark, data_dir).responses(JOB_PUT)
    )


def traffic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log all landed responses and ``job_bodies`` to a scratch table, and read it back."""
    inputs = InputTables(spark, data_dir)
    response_entries = [
        build_response_log_entries(inputs.responses(resource), resource)
        for resource in RESOURCES
    ]
    request_entries = build_request_log_entries(job_bodies(spark, data_dir), DEFAULTS)
    return write_table(None, "log", union_all([*response_entries, request_entries]))
