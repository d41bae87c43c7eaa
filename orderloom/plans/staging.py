"""Staging jobs that parse landed responses into typed tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.rules import (
    is_successful,
    item_is_active,
    job_status,
    order_status,
)
from orderloom.functions.text import fold
from orderloom.operators.joins import union_all
from orderloom.operators.order_lines import payload_lines
from orderloom.operators.payloads import parse_responses, parse_all, valid
from orderloom.operators.reports import ReportFilter, report_rows
from orderloom.operators.responses import (
    get_latest_per_key,
    flag_current_responses,
    deduplicate_responses,
)
from orderloom.operators.trail import build_payload_rejects
from orderloom.operators.work_order_lines import recipe_lines
from orderloom.resources import (
    ITEM,
    JOB,
    ORDER,
    PARSED_RESOURCES,
    RECIPE,
    REPORT,
    Resource,
)
from orderloom.schemas import QUANTITY_TYPE, RESPONSE_SCHEMA
from orderloom.settings import DEFAULTS, Settings
from orderloom.sources.inputs import InputTables
from orderloom.sources.scratch import materialize
from orderloom.sources.store import write_table, write_tables


def _parsed(spark: SparkSession, data_dir: str, resource: Resource) -> DataFrame:
    """Parse and materialize successful responses, for reuse by the staged and reject tables."""
    return materialize(
        parse_all(InputTables(spark, data_dir).responses(resource), resource)
    )


def _write_staged_table(
    out_dir: str | None, resource: Resource, parsed: DataFrame, staged: DataFrame
) -> DataFrame:
    table_name = f"staged_{resource.name}s"
    rejects = {f"rejected_{resource.name}s": build_payload_rejects(parsed, resource)}
    return write_tables(out_dir, {table_name: staged} | rejects).read(table_name)


def stage_report_references(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the order references from each valid report page, regardless of its wrapper name."""
    staged = (
        report_rows(InputTables(spark, data_dir).versions(REPORT))
        .groupBy("seq", "order_key", "fetched_at", "wrapper_name")
        .agg(F.min("reference").alias("reference"), F.count("*").alias("report_rows"))
    )
    return write_table(out_dir, "staged_reports", staged)


def stage_order_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Flatten every valid order version into lines, with warehouse statuses and locations."""
    parsed = _parsed(spark, data_dir, ORDER)
    staged = payload_lines(valid(flag_current_responses(parsed)), settings).select(
        "seq",
        "pos",
        F.col("call_key").alias("order_key"),
        "is_current",
        "customer_account_code",
        "customer_name",
        "customer_branch_code",
        order_status("status").alias("status"),
        "warehouse_code",
        "due_date",
        "line_no",
        "stock_code",
        "measure",
        "ordered",
        "line_comment",
        "from_location",
    )
    return _write_staged_table(out_dir, ORDER, parsed, staged)


def stage_stock_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage valid item payloads, flagging whether the returned stock code matches the request."""
    parsed = _parsed(spark, data_dir, ITEM)
    staged = valid(parsed).select(
        "seq",
        "call_key",
        "fetched_at",
        "stock_code",
        "stock_description",
        "measure",
        item_is_active("active").alias("is_active"),
        "stock_category",
        "product_group",
        F.col("id").alias("erp_identification"),
        F.equal_null(fold("stock_code"), "call_key").alias("code_matches"),
    )
    return _write_staged_table(out_dir, ITEM, parsed, staged)


def stage_job_headers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage valid job payloads, with the status that a new work order would be assigned."""
    parsed = _parsed(spark, data_dir, JOB)
    staged = valid(flag_current_responses(parsed)).select(
        "seq",
        F.col("call_key").alias("job_key"),
        "is_current",
        "job_no",
        "job_description",
        "date_created",
        "date_last_modified",
        "active",
        job_status(F.col("active")).alias("status"),
        "warehouse_code",
        "stock_code",
        "quantity",
        "delivery_details",
    )
    return _write_staged_table(out_dir, JOB, parsed, staged)


def stage_recipe_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten each product's current recipe into a bill of materials, without aggregating."""
    parsed = _parsed(spark, data_dir, RECIPE)
    staged = recipe_lines(valid(get_latest_per_key(parsed, "call_key"))).select(
        "product_key", "pos", "seq", "recipe_yield", "stock_code", "quantity_required"
    )
    return _write_staged_table(out_dir, RECIPE, parsed, staged)


def quarantine_invalid_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every successful response and return the invalid ones with the rejection reason.

    All of them are written with their raw bodies to ``checked_responses`` in a single pass: valid
    ones to the ``verdict=valid`` partition, invalid ones to ``verdict=quarantined``.
    """
    inputs = InputTables(spark, data_dir)
    verdict = (
        F.when(F.isnull("reason"), "valid").otherwise("quarantined").alias("verdict")
    )
    validated = union_all(
        parse_responses(
            deduplicate_responses(inputs.responses(resource).filter(is_successful())),
            resource,
        ).select(
            F.lit(resource.name).alias("resource"),
            *RESPONSE_SCHEMA,
            "call_key",
            "reason",
            verdict,
        )
        for resource in PARSED_RESOURCES
    )
    written = write_table(out_dir, "checked_responses", validated, ["verdict"])
    return written.filter("verdict = 'quarantined'").select(
        "resource", "seq", "call_key", "reason"
    )


def open_order_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    entered_from: date | None = None,
    entered_to: date | None = None,
    include_zero_lines: bool = False,
    include_completed: bool = False,
    include_cancelled: bool = False,
) -> DataFrame:
    """Rebuild the ERP's open-order report from the current orders.

    Completed orders, cancelled orders and lines without a quantity are excluded by default. The
    document date bounds are inclusive; setting either one excludes orders with a null date.
    """
    report_filter = ReportFilter(
        entered_from,
        entered_to,
        include_zero_lines,
        include_completed,
        include_cancelled,
    )
    report = report_filter.lines(InputTables(spark, data_dir).current(ORDER)).select(
        F.col("call_key").alias("order_key"),
        "pos",
        "line_no",
        "stock_code",
        F.col("ordered").cast(QUANTITY_TYPE).alias("ordered"),
        "customer_account_code",
        "document_date",
        "due_date",
    )
    return write_table(out_dir, "open_order_report", report)
