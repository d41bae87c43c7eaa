"""Expand jobs and their recipes into the OUTPUT and INPUT lines of work orders.

Work-order lines are matched by item, not by line number, and are never deleted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.rules import audit_columns, component_demand, guarded_quantity
from orderloom.functions.text import fold, line_value, matches
from orderloom.operators.documents import as_new_lines, with_line_ids
from orderloom.operators.ids import IdAllocator
from orderloom.operators.items import resolve_items
from orderloom.operators.joins import (
    fan_out_join,
    lookup,
    update_where,
    null_aware_anti_join,
)
from orderloom.operators.payloads import explode_lines
from orderloom.schemas import INPUT, OUTPUT
from orderloom.settings import Settings
from orderloom.sources.scratch import SaveFn, materialize

OUTPUT_LINE_NO = 0
ITEM_KEY = ["document_id", "item_id"]


def recipe_lines(recipes: DataFrame) -> DataFrame:
    """Return one row per recipe line. The product key comes from the request key, not the body."""
    keys = {"product_key": F.col("call_key"), "component_key": fold("stock_code")}
    return explode_lines(recipes).withColumns(keys)


def with_product_key(jobs: DataFrame) -> DataFrame:
    """Add ``product_key``, the normalized stock code of a job's finished good."""
    return jobs.withColumn("product_key", fold("stock_code"))


def buildable_jobs(
    jobs: DataFrame, recipes: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the jobs that have a recipe, even an empty one, with their finished good resolved."""
    products = recipes.select(F.col("call_key").alias("product_key"))
    jobs_with_recipe = lookup(with_product_key(jobs), products, "product_key", "inner")
    return resolve_items(jobs_with_recipe, catalog)


def compute_job_components(
    jobs: DataFrame, lines: DataFrame, *columns: Column | str
) -> DataFrame:
    """Join jobs to recipe ``lines`` and add ``demand``, keeping the warehouse and ``columns``."""
    quantities = with_product_key(jobs).select(
        "product_key", "quantity", "warehouse_code", *columns
    )
    joined = fan_out_join(quantities, lines, "product_key")
    return joined.withColumn("demand", component_demand("quantity"))


def compute_work_order_components(
    jobs: DataFrame, resolved_lines: DataFrame
) -> DataFrame:
    """Return the components each work order consumes, skipping any that match no stored item."""
    components = compute_job_components(
        jobs, resolved_lines.filter("item_id IS NOT NULL"), "document_id"
    )
    is_product = (F.col("component_key") == F.col("product_key")).alias("is_product")
    return components.select(
        *ITEM_KEY, "pos", "item_uom", "demand", "warehouse_code", is_product
    )


def get_last_recipe_lines(components: DataFrame) -> DataFrame:
    """Return the last recipe line for each work order and item, as the ``needed`` struct."""
    last_line = F.max_by(F.struct("demand", "item_uom", "warehouse_code"), "pos").alias(
        "needed"
    )
    return components.groupBy(ITEM_KEY).agg(last_line)


def update_component_lines(
    lines: DataFrame, components: DataFrame, settings: Settings
) -> DataFrame:
    """Return all lines, updating those that match a component from its last recipe line.

    Worked lines are updated too, but a quantity is never reduced below the worked quantity.
    """
    joined = lookup(lines, get_last_recipe_lines(components), ITEM_KEY)
    updates = {
        "qty": guarded_quantity(F.col("needed.demand")),
        "uom": F.col("needed.item_uom"),
        "from_location": F.col("needed.warehouse_code"),
        **audit_columns(settings),
    }
    return update_where(joined, F.isnotnull("needed"), updates).select(lines.columns)


def update_output_locations(lines: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return all lines, setting ``to_location`` on each job's OUTPUT line to its warehouse."""
    warehouses = jobs.select("document_id", F.struct("warehouse_code").alias("job"))
    is_output = matches("line_type", OUTPUT) & matches(
        "line_number", str(OUTPUT_LINE_NO)
    )
    updated = update_where(
        lookup(lines, warehouses, "document_id"),
        is_output & F.isnotnull("job"),
        {"to_location": F.col("job.warehouse_code")},
    )
    return updated.select(lines.columns)


def build_expected_lines(jobs: DataFrame, components: DataFrame) -> DataFrame:
    """Build each work order's expected lines: one OUTPUT, and one INPUT per recipe line.

    A product that is its own component gets the OUTPUT line only.
    """
    outputs = jobs.filter("item_id IS NOT NULL").selectExpr(
        *ITEM_KEY,
        f"'{OUTPUT}' AS line_type",
        "quantity AS qty",
        "warehouse_code AS to_location",
    )
    inputs = components.filter("NOT is_product").selectExpr(
        *ITEM_KEY,
        f"'{INPUT}' AS line_type",
        "demand AS qty",
        "warehouse_code AS from_location",
        "pos",
    )
    return outputs.unionByName(inputs, allowMissingColumns=True)


def get_max_line_numbers(lines: DataFrame) -> DataFrame:
    """Return each document's highest numeric line number as ``last_line_no``."""
    return lines.groupBy("document_id").agg(
        F.max(line_value("line_number")).alias("last_line_no")
    )


def assign_line_numbers(missing: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``line_number``: 0 for OUTPUT lines, the next available numbers by item id for INPUT.

    Each window partition is bounded by the size of one recipe, which arrived as a single row.
    """
    is_input = F.col("line_type") == INPUT
    window = Window.partitionBy("document_id").orderBy(is_input, "item_id", "pos")
    output_number = F.max(F.when(~is_input, OUTPUT_LINE_NO)).over(window)
    offset = F.coalesce(F.greatest("last_line_no", output_number), F.lit(0))
    number = F.when(is_input, offset + F.count_if(is_input).over(window)).otherwise(
        OUTPUT_LINE_NO
    )
    joined = lookup(missing, get_max_line_numbers(stored), "document_id")
    return joined.withColumn("line_number", number)


def build_new_work_order_lines(
    stored: DataFrame, jobs: DataFrame, components: DataFrame, settings: Settings
) -> DataFrame:
    """Build the expected lines whose item is missing from ``stored``, using a null-aware anti join.

    The lines have no ids yet, and no unit of measure until the next sync updates them.
    """
    missing = null_aware_anti_join(
        build_expected_lines(jobs, components), stored, *ITEM_KEY
    )
    return as_new_lines(assign_line_numbers(missing, stored), settings)


def reconcile_work_order_lines(
    stored: DataFrame,
    jobs: DataFrame,
    components: DataFrame,
    ids: IdAllocator,
    settings: Settings,
    save: SaveFn = materialize,
) -> DataFrame:
    """Upsert work-order lines: update output locations and components, then add missing lines."""
    updated = update_component_lines(
        update_output_locations(stored, jobs), components, settings
    )
    existing = save(updated, "kept_job_lines")
    new_lines = build_new_work_order_lines(existing, jobs, components, settings)
    return existing.unionByName(with_line_ids(new_lines, ids))
