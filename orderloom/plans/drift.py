"""Reconciliation reports that detect drift between the warehouse and the ERP."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.common import all_true_names, first_true_name, total
from orderloom.functions.rules import is_updatable, order_status, truncate_quantity
from orderloom.functions.text import cut, is_distinct_from, fold, matches
from orderloom.operators import work_order_lines
from orderloom.operators.documents import (
    build_document_index,
    lines_of,
    get_stored_order_lines,
    with_document_id,
    with_line_no,
)
from orderloom.operators.items import (
    build_item_catalog,
    filter_manufactured_lines,
    resolve_items,
)
from orderloom.operators.joins import lookup
from orderloom.operators.order_lines import LINE_KEY, incoming_lines
from orderloom.operators.outbox import WAREHOUSE_WIDTH
from orderloom.operators.payloads import has_lines
from orderloom.resources import JOB, ORDER, RECIPE
from orderloom.schemas import CANCELLED, INPUT
from orderloom.settings import DEFAULTS, Settings
from orderloom.sources.inputs import InputTables
from orderloom.sources.scratch import materialize


def order_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header fields that differ from the ERP, since polling never refetches stored orders.

    ``fixed_by_sync`` indicates whether resyncing the order would correct the field.
    """
    inputs = InputTables(spark, data_dir)
    erp_fields = {
        "trading_partner_code": F.col("customer_account_code"),
        "trading_partner_description": F.col("customer_name"),
        "status": order_status("status"),
        "erp_location": F.col("warehouse_code"),
        "due_date": F.col("due_date"),
    }
    orders = inputs.current(ORDER).select(
        F.col("call_key").alias("order_key"),
        has_lines().alias("has_lines"),
        F.struct(*(value.alias(name) for name, value in erp_fields.items())).alias(
            "erp"
        ),
    )

    def build_field_comparison(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("field"),
            F.col(name).cast("string").alias("stored_value"),
            F.col(f"erp.{name}").cast("string").alias("erp_value"),
        )

    fixed_by_sync = (F.col("has_lines") & (F.col("field") != "erp_location")).alias(
        "fixed_by_sync"
    )
    return (
        orders.join(
            build_document_index(inputs.headers, "order_key", *erp_fields), "order_key"
        )
        .select("*", F.inline(F.array(*map(build_field_comparison, erp_fields))))
        .filter(is_distinct_from(fold("stored_value"), fold("erp_value")))
        .select(
            "order_key",
            "field",
            "document_id",
            "stored_value",
            "erp_value",
            fixed_by_sync,
        )
    )


def blocked_order_changes(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the ERP changes that a sync will not apply because work on the line has started."""
    inputs = InputTables(spark, data_dir)
    orders = materialize(with_document_id(inputs.current(ORDER), inputs.headers))
    erp_lines = (
        incoming_lines(orders, build_item_catalog(inputs.items), settings)
        .groupBy(LINE_KEY)
        .agg(F.max_by(F.struct("stock_code", "item_id", "ordered"), "pos").alias("erp"))
    )
    worked_lines = lines_of(
        inputs.lines.filter(~is_updatable()), orders, "call_key", "status"
    )
    qty_changed = F.col("erp.ordered") != F.col("qty")
    reason = first_true_name(
        order_cancelled=matches("status", CANCELLED),
        line_removed=F.isnull("erp"),
        item_changed=F.isnotnull("erp.item_id")
        & is_distinct_from("erp.item_id", "item_id"),
        below_worked=qty_changed & (F.col("erp.ordered") < F.col("action_qty")),
        qty_changed=qty_changed,
    )
    conflicts = lookup(with_line_no(worked_lines), erp_lines, LINE_KEY).select(
        F.col("id").alias("line_id"),
        F.col("call_key").alias("order_key"),
        reason.alias("reason"),
        "qty",
        "action_qty",
        F.col("erp.stock_code").alias("erp_stock_code"),
        "erp.ordered",
    )
    return conflicts.filter("reason IS NOT NULL")


def work_order_recipe_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored work order components that are missing, obsolete or have the wrong quantity."""
    inputs = InputTables(spark, data_dir)
    catalog = build_item_catalog(inputs.items)
    recipes = materialize(inputs.current(RECIPE))
    stored_jobs = with_document_id(inputs.current(JOB), inputs.headers)
    jobs = materialize(work_order_lines.buildable_jobs(stored_jobs, recipes, catalog))
    recipe_lines = resolve_items(work_order_lines.recipe_lines(recipes), catalog)
    required_components = work_order_lines.compute_work_order_components(
        jobs, recipe_lines
    )
    component_lines = inputs.lines.filter(
        matches("line_type", INPUT) & F.isnotnull("item_id")
    )
    stored_components = lines_of(component_lines, jobs)
    component_totals = (
        required_components.unionByName(stored_components, allowMissingColumns=True)
        .groupBy(work_order_lines.ITEM_KEY)
        .agg(
            F.count("pos").alias("recipe_lines"),
            F.count("id").alias("stored_lines"),
            total("demand").alias("demand"),
            total("qty").alias("stored_qty"),
            total("action_qty").alias("worked_qty"),
        )
    )
    qty_differs = F.col("demand") != F.col("stored_qty")
    finding = first_true_name(
        missing=F.col("stored_lines") == 0,
        dropped=F.col("recipe_lines") == 0,
        below_worked=qty_differs & (F.col("demand") < F.col("worked_qty")),
        qty_differs=qty_differs,
    )
    findings = component_totals.withColumn("finding", finding).filter(
        "finding IS NOT NULL"
    )
    return lines_of(findings, jobs, "call_key").selectExpr(
        "call_key AS job_key",
        "item_id",
        "finding",
        "demand",
        "stored_qty",
        "worked_qty",
    )


def job_readback_mismatches(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the jobs read back from the ERP with their source order lines.

    ``fraction_lost`` flags a job whose quantity matches what was sent but is less than was
    ordered, because job quantities are truncated to whole units.
    """
    inputs = InputTables(spark, data_dir)
    order_lines = get_stored_order_lines(inputs.headers, inputs.lines)
    manufactured_lines = filter_manufactured_lines(order_lines, inputs.items, settings)
    jobs = inputs.current(JOB).selectExpr(
        "call_key AS job_key",
        "stock_code AS job_stock_code",
        "warehouse_code AS job_warehouse",
        "quantity AS job_quantity",
    )
    qty_differs = is_distinct_from("job_quantity", truncate_quantity(F.col("qty")))
    findings = all_true_names(
        item=is_distinct_from(fold("job_stock_code"), fold("code")),
        warehouse=is_distinct_from(
            fold("job_warehouse"), fold(cut("from_location", WAREHOUSE_WIDTH))
        ),
        quantity=qty_differs,
        fraction_lost=~qty_differs & is_distinct_from("job_quantity", "qty"),
    )
    return lookup(manufactured_lines, jobs, "job_key", "inner").select(
        "line_id",
        F.explode(findings).alias("finding"),
        "job_key",
        "code",
        "job_stock_code",
        "from_location",
        "job_warehouse",
        "qty",
        "job_quantity",
    )
