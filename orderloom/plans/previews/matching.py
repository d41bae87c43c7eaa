"""Previews of how payloads are matched to stored items, documents and lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators import order_lines, work_order_lines
from orderloom.operators.documents import (
    build_document_index,
    filter_known_documents,
    filter_unknown_documents,
    with_line_ids,
    with_line_no,
)
from orderloom.operators.ids import IdAllocator, get_max_id
from orderloom.operators.items import resolve_items
from orderloom.operators.joins import lookup, null_aware_anti_join, union_all
from orderloom.operators.payloads import explode_lines
from orderloom.operators.reports import get_reported_orders
from orderloom.plans.previews.staged import StagedPayloads
from orderloom.resources import JOB, ORDER, RECIPE, REPORT
from orderloom.settings import DEFAULTS
from orderloom.sources.inputs import InputTables


def distinct_reported_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported orders, deduplicated by normalized order number."""
    return get_reported_orders(InputTables(spark, data_dir).versions(REPORT))


def known_reported_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported orders that a poll skips because they are already stored."""
    inputs = InputTables(spark, data_dir)
    return filter_known_documents(
        get_reported_orders(inputs.versions(REPORT)), inputs.headers, "order_key"
    )


def unstored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current orders and jobs whose number matches no stored document."""
    inputs = InputTables(spark, data_dir)
    payloads = union_all(
        inputs.current(resource).select(
            F.lit(resource.name).alias("resource"), "call_key", "seq"
        )
        for resource in (ORDER, JOB)
    )
    return filter_unknown_documents(payloads, inputs.headers, "call_key")


def order_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored header ID, if any, for each current order."""
    inputs = InputTables(spark, data_dir)
    orders = inputs.current(ORDER).select("call_key", "seq")
    return lookup(orders, build_document_index(inputs.headers, "call_key"), "call_key")


def resolved_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join current order lines to stored items by stock code, dropping unmatched lines."""
    staged = StagedPayloads(spark, data_dir)
    lines = resolve_items(explode_lines(staged.current(ORDER)), staged.catalog)
    resolved_lines = lines.filter("item_id IS NOT NULL")
    return resolved_lines.select("call_key", "pos", "stock_code", "item_id", "item_uom")


def matched_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored order lines to the payload lines that would supply their updated values."""
    staged = StagedPayloads(spark, data_dir)
    joined = order_lines.match_payload_lines(staged.lines, staged.incoming_lines)
    payload_columns = ("sent.pos", "sent.item_id AS sent_item_id", "sent.ordered")
    return joined.filter("sent IS NOT NULL").selectExpr(
        "id", "line_no", "item_id", "qty", *payload_columns
    )


def lines_absent_from_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored order lines missing from their current payload, using a null-aware anti join."""
    staged = StagedPayloads(spark, data_dir)
    stored_lines = with_line_no(staged.order_lines)
    unmatched_lines = null_aware_anti_join(
        stored_lines, staged.incoming_lines, *order_lines.LINE_KEY
    )
    return unmatched_lines.select("id", "document_id", "line_number", "action_qty")


def stored_job_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored manufactured lines of current orders, with their item and updated header."""
    return StagedPayloads(spark, data_dir).job_candidates


def recipe_lines_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipe line with the product, quantity and warehouse of every job that uses it."""
    inputs = InputTables(spark, data_dir)
    lines = work_order_lines.recipe_lines(inputs.current(RECIPE))
    job_key = F.col("call_key").alias("job_key")
    return work_order_lines.compute_job_components(
        inputs.current(JOB), lines, job_key
    ).select(
        "job_key", "product_key", "quantity", "warehouse_code", "pos", "stock_code"
    )


def items_repeated_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that appear on multiple lines of the same stored document."""
    return order_lines.find_duplicate_items(InputTables(spark, data_dir).lines)


def last_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored document's maximum line number, after which new lines are numbered."""
    return work_order_lines.get_max_line_numbers(InputTables(spark, data_dir).lines)


def next_work_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line numbers that would be assigned to new lines of stored work orders."""
    lines = StagedPayloads(spark, data_dir).new_job_lines
    return lines.select("document_id", "line_type", "item_id", "pos", "line_number")


def next_order_line_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs that would be assigned to new lines of stored orders."""
    staged = StagedPayloads(spark, data_dir)
    new_lines = order_lines.new_order_lines(
        staged.order_lines, staged.incoming_lines, DEFAULTS
    )
    lines_with_ids = with_line_ids(
        new_lines, IdAllocator(get_max_id(staged.lines.select("id")))
    )
    return lines_with_ids.select("id", "document_id", "line_number", "item_id")
