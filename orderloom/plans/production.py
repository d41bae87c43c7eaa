"""Reports on production demand, outstanding picks and fulfilment progress."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.common import total, week_start
from orderloom.functions.rules import (
    component_demand,
    is_manufactured,
    order_status,
    truncate_quantity,
    worked_quantity,
)
from orderloom.functions.text import normalize_or_empty, matches
from orderloom.operators.documents import (
    build_document_index,
    filter_documents_by_type,
    lines_of,
    get_stored_order_lines,
)
from orderloom.operators.items import (
    build_item_catalog,
    filter_manufactured_lines,
    resolve_items,
)
from orderloom.operators.joins import fan_out_join, lookup
from orderloom.operators.order_lines import payload_lines
from orderloom.operators.ordered import RunningSum, scan
from orderloom.operators.work_order_lines import compute_job_components, recipe_lines
from orderloom.resources import JOB, ORDER, RECIPE
from orderloom.schemas import (
    INPUT,
    OUTPUT,
    RELEASED,
    SALES_ORDER,
    TOTAL_TYPE,
    WORK_ORDER,
)
from orderloom.settings import DEFAULTS, Settings
from orderloom.sources.inputs import InputTables
from orderloom.sources.scratch import materialize


def job_component_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute single-level component demand by scaling each current job's recipe lines to its quantity."""
    inputs = InputTables(spark, data_dir)
    recipes = materialize(inputs.current(RECIPE))
    lines = resolve_items(recipe_lines(recipes), build_item_catalog(inputs.items))
    return compute_job_components(
        inputs.current(JOB), lines, F.col("call_key").alias("job_key")
    ).select(
        "job_key",
        "pos",
        "product_key",
        "component_key",
        "item_id",
        "warehouse_code",
        "demand",
    )


def weekly_component_requirements(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate component requirements for the ERP's open orders by warehouse and due week."""
    inputs = InputTables(spark, data_dir)
    orders = inputs.current(ORDER).filter(order_status("status") == RELEASED)
    lines = payload_lines(orders.filter("due_date IS NOT NULL"), settings)
    manufactured_lines = (
        resolve_items(lines.filter("ordered >= 1"), build_item_catalog(inputs.items))
        .filter(is_manufactured("item_category", settings))
        .select(
            F.col("call_key").alias("order_key"),
            F.col("item_key").alias("product_key"),
            normalize_or_empty("from_location").alias("warehouse_key"),
            week_start("due_date").alias("due_week"),
            truncate_quantity(F.col("ordered")).alias("quantity"),
        )
    )
    weekly_demand = (
        fan_out_join(
            manufactured_lines,
            recipe_lines(materialize(inputs.current(RECIPE))),
            "product_key",
        )
        .withColumn("demand", component_demand("quantity"))
        .filter("component_key IS NOT NULL AND demand IS NOT NULL")
        .groupBy("component_key", "warehouse_key", "due_week")
        .agg(
            total("demand").alias("required_qty"),
            F.count_distinct("order_key").alias("orders"),
        )
    )
    # Each window partition has at most one row per calendar week, regardless of order volume.
    cumulative_window = Window.partitionBy("component_key", "warehouse_key").orderBy(
        "due_week"
    )
    return weekly_demand.withColumn(
        "cumulative_qty", F.sum("required_qty").over(cumulative_window)
    )


def outstanding_component_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank outstanding picks for released work orders, oldest first, per item and warehouse.

    ``cumulative_qty`` is the running total of stock needed up to and including each line.
    """
    inputs = InputTables(spark, data_dir)
    released_headers = filter_documents_by_type(inputs.headers, WORK_ORDER).filter(
        matches("status", RELEASED)
    )
    components = inputs.lines.filter(
        matches("line_type", INPUT) & F.isnotnull("item_id")
    )
    picks = lines_of(components, released_headers, "create_date").select(
        F.col("id").alias("line_id"),
        F.col("document_id").alias("work_order_id"),
        "item_id",
        normalize_or_empty("from_location").alias("warehouse_key"),
        (F.col("qty") - worked_quantity()).cast(TOTAL_TYPE).alias("outstanding_qty"),
        F.isnull("create_date").alias("undated"),
        "create_date",
    )
    ranked_picks = scan(
        picks.filter("outstanding_qty > 0"),
        ["item_id", "warehouse_key"],
        ["undated", "create_date", "line_id"],
        queue_position=RunningSum(F.lit(1)),
        cumulative_qty=RunningSum(F.col("outstanding_qty")),
    )
    return ranked_picks.drop("undated", "create_date")


def order_fulfilment_progress(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report fulfilment progress and days overdue for each released sales order.

    Worked quantity is capped at each line's ordered quantity, so over-picking cannot mask a shortfall.
    """
    inputs = InputTables(spark, data_dir)
    capped_worked_qty = F.least(F.greatest(worked_quantity(), F.lit(0)), "qty")
    document_totals = (
        inputs.lines.filter("qty > 0")
        .groupBy("document_id")
        .agg(
            F.count("*").alias("line_count"),
            total("qty").alias("ordered_qty"),
            total(capped_worked_qty).alias("worked_qty"),
        )
    )
    orders = (
        filter_documents_by_type(inputs.headers, SALES_ORDER)
        .filter(matches("status", RELEASED))
        .select("document_id", "doc_number", "trading_partner_code", "due_date")
    )
    progress = (
        F.when(F.col("line_count") == 0, "empty")
        .when(F.col("worked_qty") == 0, "not_started")
        .when(F.col("worked_qty") == F.col("ordered_qty"), "done")
        .otherwise("started")
    )
    days_since_due = F.datediff(F.lit(settings.run_time.date()), "due_date")
    days_overdue = F.when(days_since_due < 0, 0).otherwise(days_since_due)
    orders_with_totals = orders.join(document_totals, "document_id", "left").fillna(0)
    return orders_with_totals.withColumns(
        {"progress": progress, "days_overdue": days_overdue}
    )


def order_production_trace(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Trace each manufactured order line to its work order's output and picked inputs."""
    inputs = InputTables(spark, data_dir)
    headers, lines = inputs.headers, inputs.lines
    manufactured_lines = filter_manufactured_lines(
        get_stored_order_lines(headers, lines), inputs.items, settings
    )
    output_totals = (
        lines.filter(matches("line_type", OUTPUT))
        .groupBy("document_id", "item_id")
        .agg(
            total("qty").alias("planned_qty"), total("action_qty").alias("produced_qty")
        )
    )
    input_counts = (
        lines.filter(matches("line_type", INPUT))
        .groupBy("document_id")
        .agg(
            F.count("*").alias("input_lines"),
            F.count_if(F.col("action_qty") >= F.col("qty")).alias("inputs_picked"),
        )
    )
    work_orders = build_document_index(headers, "job_key", "status")
    joined = lookup(
        manufactured_lines.drop("document_id", "status"), work_orders, "job_key"
    )
    joined = lookup(
        lookup(joined, input_counts, "document_id"),
        output_totals,
        ["document_id", "item_id"],
    )
    metric_columns = ["planned_qty", "produced_qty", "input_lines", "inputs_picked"]
    return joined.fillna(0, metric_columns).select(
        "line_id",
        "doc_number",
        "due_date",
        F.col("qty").alias("ordered_qty"),
        F.col("document_id").alias("work_order_id"),
        F.col("status").alias("work_status"),
        *metric_columns,
    )
