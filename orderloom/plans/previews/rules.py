"""Previews of row-level rules, showing each rule's input and result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions import rules
from orderloom.functions.text import cut, job_number, line_value
from orderloom.operators.documents import get_stored_order_lines
from orderloom.operators.headers import OrderHeaderUpsert
from orderloom.operators.items import filter_manufactured_items
from orderloom.operators.joins import lookup
from orderloom.operators.order_lines import payload_lines
from orderloom.operators.outbox import TEXT_WIDTH
from orderloom.operators.work_order_lines import ITEM_KEY, get_last_recipe_lines
from orderloom.plans.previews.staged import StagedPayloads
from orderloom.resources import ITEM, JOB, ORDER
from orderloom.settings import DEFAULTS
from orderloom.sources.inputs import InputTables


def made_to_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored items whose order lines require a manufacturing job."""
    items = filter_manufactured_items(InputTables(spark, data_dir).items, DEFAULTS)
    return items.select("id", "code", "category")


def line_protection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether an order sync may delete or update each line, given its recorded work."""
    return InputTables(spark, data_dir).lines.select(
        "id",
        "action_qty",
        rules.is_deletable().alias("deletable"),
        rules.is_updatable().alias("updatable"),
    )


def order_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each current order's ERP status to its warehouse status."""
    orders = InputTables(spark, data_dir).current(ORDER)
    return orders.select(
        "call_key", "status", rules.order_status("status").alias("mapped_status")
    )


def job_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial work order status for each current job."""
    jobs = InputTables(spark, data_dir).current(JOB)
    return jobs.select(
        "call_key", "active", rules.job_status(F.col("active")).alias("status")
    )


def item_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each current item payload is considered active."""
    items = InputTables(spark, data_dir).current(ITEM)
    return items.select(
        "call_key", "active", rules.item_is_active("active").alias("is_active")
    )


def picking_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the picking warehouse for each current order line."""
    lines = payload_lines(InputTables(spark, data_dir).current(ORDER), DEFAULTS)
    return lines.select(
        "call_key", "pos", "warehouse_code", "warehouse", "from_location"
    )


def cut_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each current line's description and customer name to their target field widths."""
    lines = payload_lines(InputTables(spark, data_dir).current(ORDER), DEFAULTS)
    job_customer_name = cut("customer_name", TEXT_WIDTH).alias("job_customer_name")
    return lines.select(
        "call_key",
        "pos",
        "description",
        "line_comment",
        "customer_name",
        job_customer_name,
    )


def job_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the job number for each stored order line."""
    inputs = InputTables(spark, data_dir)
    job_no = job_number("doc_number", "line_number").alias("job_no")
    lines = get_stored_order_lines(inputs.headers, inputs.lines)
    return lines.select("line_id", "doc_number", "line_number", job_no)


def converted_line_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored order line's number to int, and its quantity and due date to job format."""
    inputs = InputTables(spark, data_dir)
    return get_stored_order_lines(inputs.headers, inputs.lines).select(
        "line_id",
        "line_number",
        line_value("line_number").alias("line_no"),
        "qty",
        rules.job_quantity(F.col("qty")).alias("job_quantity"),
        F.col("due_date").cast("string").alias("job_due_date"),
    )


def header_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored header's audit columns before and after an order sync."""
    inputs = InputTables(spark, data_dir)
    updated_headers = OrderHeaderUpsert(DEFAULTS).update(
        inputs.headers, inputs.current(ORDER)
    )
    stored_headers = inputs.headers.selectExpr(
        "id", "audit_date AS old_date", "audit_user AS old_user"
    )
    return stored_headers.join(
        updated_headers.select("id", "audit_date", "audit_user"), "id"
    )


def work_order_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored work order's demand for stored components from its current recipe."""
    return StagedPayloads(spark, data_dir).components


def guarded_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored component line's new quantity, accounting for its worked quantity."""
    staged = StagedPayloads(spark, data_dir)
    matched_lines = lookup(
        staged.lines, get_last_recipe_lines(staged.components), ITEM_KEY, "inner"
    )
    next_qty = rules.guarded_quantity(F.col("needed.demand")).alias("next_qty")
    return matched_lines.select("id", "qty", "action_qty", "needed.demand", next_qty)
