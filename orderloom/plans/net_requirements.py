"""Net demand against open work orders across all recipe levels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.common import first_true_name, total
from orderloom.functions.rules import component_demand, worked_quantity
from orderloom.functions.text import normalize_or_empty, matches
from orderloom.operators.documents import lines_of
from orderloom.operators.items import lookup_item_key
from orderloom.operators.joins import anti_join, lookup, flag_key_exists
from orderloom.operators.recipe_graph import (
    COMPONENT,
    PRODUCT,
    find_codes_in_cycles,
    compute_planning_levels,
    build_recipe_edges,
)
from orderloom.operators.work_order_lines import recipe_lines
from orderloom.resources import RECIPE
from orderloom.schemas import (
    INPUT,
    OUTPUT,
    QUANTITY_TYPE,
    RELEASED,
    SALES_ORDER,
    TOTAL_TYPE,
    WORK_ORDER,
)
from orderloom.sources.inputs import InputTables
from orderloom.sources.scratch import AppendOnlyTable, materialize

_ITEM_WAREHOUSE_KEY = ["item_key", "warehouse_key"]
_QUANTITY_COLUMNS = ["direct_qty", "dependent_qty", "supply_qty"]


def plan_net_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quantity to make or buy per item and warehouse, ignoring stock on hand.

    Open quantities on released order lines and work-order inputs are direct demand; open quantities
    on released work-order outputs are supply. Any shortfall becomes dependent demand for the item's
    components in the same warehouse. Cyclic recipes (state ``loop``) do not propagate demand.
    """
    inputs = InputTables(spark, data_dir)
    recipes = materialize(inputs.current(RECIPE))
    cyclic_keys = find_codes_in_cycles(
        materialize(build_recipe_edges(recipes))
    ).selectExpr("item_key AS call_key")
    cyclic_keys = materialize(cyclic_keys)
    acyclic_recipes = anti_join(recipes, cyclic_keys, "call_key")
    levels = compute_planning_levels(
        build_recipe_edges(acyclic_recipes)
    ).withColumnRenamed(COMPONENT, "item_key")
    requirements = _net_by_level(
        _get_open_quantities(inputs), recipe_lines(acyclic_recipes), materialize(levels)
    )
    recipe_states = flag_key_exists(
        recipes, cyclic_keys, "call_key", "on_loop"
    ).selectExpr(
        "call_key AS item_key", "if(on_loop, 'loop', 'usable') AS recipe_state"
    )
    with_state = lookup(requirements, recipe_states, "item_key").fillna(
        "none", "recipe_state"
    )
    return with_state.select(
        *_ITEM_WAREHOUSE_KEY, "recipe_state", *_QUANTITY_COLUMNS, "net_qty"
    )


def _get_open_quantities(inputs: InputTables) -> DataFrame:
    """Sum the open ``qty`` on released documents by item, warehouse and ``counts_as`` category."""
    released_headers = inputs.headers.filter(matches("status", RELEASED))
    lines = lines_of(
        inputs.lines,
        released_headers.withColumnRenamed("id", "document_id"),
        "doc_type",
    )
    is_work_order = matches("doc_type", WORK_ORDER)
    is_supply = is_work_order & matches("line_type", OUTPUT)
    is_demand = matches("doc_type", SALES_ORDER) | (
        is_work_order & matches("line_type", INPUT)
    )
    location = F.when(is_supply, F.col("to_location")).otherwise(F.col("from_location"))
    open_qty = F.col("qty") - worked_quantity()
    return (
        lookup_item_key(
            lines.filter((open_qty > 0) & (is_supply | is_demand)), inputs.items
        )
        .filter("item_key IS NOT NULL")
        .groupBy(
            "item_key",
            normalize_or_empty(location).alias("warehouse_key"),
            first_true_name(supply_qty=is_supply, direct_qty=is_demand).alias(
                "counts_as"
            ),
        )
        .agg(total(open_qty).alias("qty"))
    )


def _net_by_level(
    quantities: DataFrame, lines: DataFrame, levels: DataFrame
) -> DataFrame:
    """Net each item once, after all its parent items. ``lines`` must come from acyclic recipes."""

    def with_plan_level(df: DataFrame) -> DataFrame:
        return lookup(df, levels, "item_key").fillna(0, "plan_level")

    def compute_net_quantities(level: int) -> DataFrame:
        aggregations = (
            total(F.when(F.col("counts_as") == name, F.col("qty"))).alias(name)
            for name in _QUANTITY_COLUMNS
        )
        totals = (
            entries.rows.filter(F.col("plan_level") == level)
            .groupBy(_ITEM_WAREHOUSE_KEY)
            .agg(*aggregations)
        )
        shortfall = F.expr("greatest(direct_qty + dependent_qty - supply_qty, 0)")
        return totals.withColumn("net_qty", shortfall.cast(TOTAL_TYPE))

    components = lines.select(
        PRODUCT, COMPONENT, "quantity_required", "recipe_yield"
    ).dropna()
    components = materialize(
        with_plan_level(components.withColumnRenamed(COMPONENT, "item_key"))
    )
    entries = AppendOnlyTable(with_plan_level(quantities))
    requirements = AppendOnlyTable(compute_net_quantities(0))
    for level in range(levels.agg(F.max("plan_level")).first()[0] or 0):
        shortfalls = requirements.newest.filter("net_qty > 0").select(
            F.col("item_key").alias(PRODUCT),
            "warehouse_key",
            F.col("net_qty").try_cast(QUANTITY_TYPE),
        )
        dependent_demand = lookup(shortfalls, components, PRODUCT, "inner").withColumns(
            {
                "counts_as": F.lit("dependent_qty"),
                "qty": component_demand("net_qty").cast(TOTAL_TYPE),
            }
        )
        entries.add(dependent_demand.filter("qty > 0").select(entries.rows.columns))
        requirements.add(compute_net_quantities(level + 1))
    return requirements.rows
