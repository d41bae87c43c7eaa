"""Multi-level bill of materials (BOM) analysis of recipes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.common import total
from orderloom.operators import recipe_graph
from orderloom.operators.items import build_item_catalog
from orderloom.operators.joins import lookup, union_all
from orderloom.operators.recipe_graph import COMPONENT, PRODUCT, build_recipe_edges
from orderloom.operators.work_order_lines import recipe_lines, with_product_key
from orderloom.resources import JOB, RECIPE
from orderloom.sources.inputs import InputTables
from orderloom.sources.scratch import materialize


def explode_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each product through its sub-assemblies into the raw materials for one unit.

    Only lines with a positive quantity and yield are used. Products that depend on a cycle cannot
    be resolved and produce no rows; use ``recipe_cycles`` to find the cycles.
    """
    lines = recipe_lines(InputTables(spark, data_dir).current(RECIPE))
    valid_lines = lines.filter(
        f"{COMPONENT} IS NOT NULL AND quantity_required > 0 AND recipe_yield > 0"
    )
    factor = F.col("quantity_required").cast("double") / F.col("recipe_yield").cast(
        "double"
    )
    edges = materialize(valid_lines.select(PRODUCT, COMPONENT, factor.alias("factor")))
    return recipe_graph.compute_raw_materials(edges)


def recipe_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product and component a planning level greater than that of all its parents.

    Items with no parent have level 0. Items in or downstream of a cycle have a null level.
    """
    recipes = materialize(InputTables(spark, data_dir).current(RECIPE))
    edges = materialize(build_recipe_edges(recipes))
    degree_contributions = [
        recipes.selectExpr("call_key AS item_key", "0 AS used_by", "0 AS components"),
        edges.selectExpr(f"{COMPONENT} AS item_key", "1 AS used_by", "0 AS components"),
        edges.selectExpr(f"{PRODUCT} AS item_key", "0 AS used_by", "1 AS components"),
    ]
    degrees = (
        union_all(degree_contributions)
        .groupBy("item_key")
        .agg(F.sum("used_by").alias("used_by"), F.sum("components").alias("components"))
    )
    levels = recipe_graph.compute_planning_levels(edges).withColumnRenamed(
        COMPONENT, "item_key"
    )
    level = (
        F.when(F.col("used_by") == 0, 0)
        .otherwise(F.col("plan_level"))
        .alias("plan_level")
    )
    joined = degrees.join(levels, "item_key", "left")
    return joined.select("item_key", level, "used_by", "components")


def recipe_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the item codes in recipe cycles, grouping those that must be fixed together."""
    edges = materialize(
        build_recipe_edges(InputTables(spark, data_dir).current(RECIPE))
    )
    return recipe_graph.find_codes_in_cycles(edges)


def inactive_component_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products that depend on each inactive component, with their active jobs."""
    inputs = InputTables(spark, data_dir)
    edges = materialize(build_recipe_edges(inputs.current(RECIPE)))
    inactive = build_item_catalog(inputs.items).filter("NOT item_is_active")
    dependents = recipe_graph.find_dependents(
        edges, inactive.withColumnRenamed("item_key", COMPONENT)
    )
    job_totals = (
        with_product_key(inputs.current(JOB).filter("active"))
        .groupBy(PRODUCT)
        .agg(F.count("*").alias("active_jobs"), total("quantity").alias("job_quantity"))
    )
    impact = lookup(dependents, job_totals, PRODUCT).fillna(0)
    return impact.select(COMPONENT, PRODUCT, "depth", "active_jobs", "job_quantity")
