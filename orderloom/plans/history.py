"""Rebuild the change history that the sync overwrites, using all landed versions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.rules import component_demand, order_status
from orderloom.functions.text import is_distinct_from, fold
from orderloom.operators.history import (
    change_type,
    build_validity_periods,
    get_revised_lines,
)
from orderloom.operators.items import extract_item_values
from orderloom.operators.joins import fan_out_join
from orderloom.operators.ordered import as_of_join_responses
from orderloom.operators.work_order_lines import recipe_lines, with_product_key
from orderloom.resources import ITEM, JOB, ORDER, RECIPE
from orderloom.schemas import RELEASED
from orderloom.sources.inputs import InputTables
from orderloom.sources.scratch import materialize
from orderloom.sources.store import write_table


def item_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 item dimension with contiguous, non-overlapping validity periods."""
    versions = extract_item_values(InputTables(spark, data_dir).versions(ITEM))
    tracked_columns = ("description", "uom", "category", "item_type", "is_active")
    history = build_validity_periods(
        versions, "item_key", tracked_columns
    ).withColumnRenamed("period_no", "version_no")
    return write_table(out_dir, "item_history", history.drop("previous"))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's status and due date history, including date slippage and reopenings."""
    versions = InputTables(spark, data_dir).versions(ORDER)
    keyed_versions = versions.withColumnRenamed("call_key", "order_key")
    mapped_versions = keyed_versions.withColumn("status", order_status("status"))
    is_reopened = (F.col("status") == RELEASED) & (F.col("previous.status") != RELEASED)
    change_columns = {
        "slip_days": F.datediff("due_date", "previous.due_date"),
        "reopened": F.coalesce(is_reopened, F.lit(False)),
    }
    history = build_validity_periods(
        mapped_versions, "order_key", ("status", "due_date")
    )
    return history.withColumns(change_columns).drop("responses", "previous")


def order_revision_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines added, removed or changed between consecutive versions of each order.

    Lines are matched by line number. For duplicate numbers, the last occurrence is used.
    """

    def normalize_line(line: Column) -> Column:
        values = F.struct(
            fold(line["stock_code"]).alias("item_key"),
            fold(line["warehouse"]).alias("warehouse_key"),
            line["ordered"].cast("decimal(19,5)").alias("ordered"),
        )
        return F.struct(line["line_no"].alias("line_no"), values.alias("values"))

    def get_last_values(condition: Column) -> Column:
        return F.max_by("line.values", F.when(condition, F.col("pos")))

    versions = InputTables(spark, data_dir).versions(ORDER)
    return (
        get_revised_lines(
            versions.withColumn("lines", F.transform("lines", normalize_line))
        )
        .filter("line.line_no IS NOT NULL")
        .groupBy(
            "seq",
            "line.line_no",
            "call_key",
            F.col("previous.seq").alias("previous_seq"),
        )
        .agg(
            get_last_values(~F.col("is_new")).alias("old"),
            get_last_values(F.col("is_new")).alias("new"),
        )
        .filter(is_distinct_from("old", "new"))
        .select(
            "seq",
            "line_no",
            F.col("call_key").alias("order_key"),
            "previous_seq",
            change_type("old", "new").alias("change_type"),
            *(
                F.col(f"{side}.{name}").alias(f"{side}_{name}")
                for name in ("item_key", "warehouse_key", "ordered")
                for side in ("old", "new")
            ),
        )
    )


def recipe_revision_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the components added, removed or changed between consecutive versions of each recipe.

    Quantities are summed across a component's lines. A yield change affects every component.
    """

    def sum_quantity(condition: Column) -> Column:
        quantity = F.when(condition, F.coalesce("line.quantity_required", F.lit(0)))
        return F.sum(quantity).cast("decimal(38,3)")

    return (
        get_revised_lines(InputTables(spark, data_dir).versions(RECIPE), "recipe_yield")
        .filter("line.stock_code IS NOT NULL")
        .groupBy(
            "seq",
            fold("line.stock_code").alias("component_key"),
            F.col("call_key").alias("product_key"),
            "fetched_at",
            F.col("previous.recipe_yield").alias("old_yield"),
            F.col("recipe_yield").alias("new_yield"),
        )
        .agg(
            sum_quantity(~F.col("is_new")).alias("old_quantity"),
            sum_quantity(F.col("is_new")).alias("new_quantity"),
        )
        .filter(
            is_distinct_from("old_quantity", "new_quantity")
            | is_distinct_from("old_yield", "new_yield")
        )
        .select(
            "seq",
            "component_key",
            "product_key",
            "fetched_at",
            change_type("old_quantity", "new_quantity").alias("change_type"),
            "old_quantity",
            "new_quantity",
            "old_yield",
            "new_yield",
        )
    )


def job_demand_at_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current job's demand from the latest valid recipe fetched before its creation."""
    inputs = InputTables(spark, data_dir)
    recipes = materialize(inputs.versions(RECIPE))
    jobs = materialize(
        with_product_key(inputs.current(JOB))
        .filter("product_key IS NOT NULL AND date_created IS NOT NULL")
        .selectExpr(
            "call_key AS job_key", "seq", "product_key", "date_created", "quantity"
        )
    )
    jobs_with_recipe = (
        as_of_join_responses(jobs, recipes, "product_key", "date_created")
        .filter("response IS NOT NULL")
        .selectExpr("job_key", "quantity", "response.seq AS recipe_seq")
    )
    lines = recipe_lines(recipes).withColumnRenamed("seq", "recipe_seq")
    demand = component_demand("quantity").alias("demand")
    job_components = fan_out_join(jobs_with_recipe, lines, "recipe_seq")
    return job_components.select(
        "job_key", "pos", "recipe_seq", "component_key", demand
    )
