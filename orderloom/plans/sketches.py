"""Approximate queries using sketches and other compact summaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.text import fold, matches
from orderloom.operators.bloom import build_bloom_filter, probe_bloom_filter
from orderloom.operators.documents import (
    filter_documents_by_type,
    lines_of,
    with_number_key,
)
from orderloom.operators.joins import lookup
from orderloom.operators.ordered import RunningSum, scan
from orderloom.operators.reports import get_reported_orders
from orderloom.resources import ITEM, RECIPE, REPORT
from orderloom.schemas import INPUT, OUTPUT, SALES_ORDER
from orderloom.sources.inputs import InputTables
from orderloom.sources.scratch import materialize
from orderloom.sources.store import write_table

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LOG2_REGISTERS = 14

PERCENTILES = {"p50": 50, "p90": 90, "p99": 99}

# Midpoint between the share of calls for a hot key (1%) and for a definitely cold key (0.5%).
HOT_KEY_SHARE = 0.0075
# Tracking this many keys keeps the count error below 0.1% of total calls.
HOT_KEYS_TRACKED = 4096


def approx_customers_per_item(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers and orders per item, by month and overall (period ``all``).

    The monthly HyperLogLog sketches are written to ``item_reach_sketches`` and merged for the
    overall estimates. ``estimate_item_reach`` can also merge them with those of later months.
    """
    inputs = InputTables(spark, data_dir)
    orders = filter_documents_by_type(
        inputs.headers.filter("create_date IS NOT NULL"), SALES_ORDER
    ).select(
        "document_id",
        F.date_format(F.to_date("create_date"), "yyyy-MM").alias("period"),
        # Hash the code because the sketch ignores empty strings, which are valid customer codes.
        F.when(
            F.isnotnull("trading_partner_code"),
            F.xxhash64(fold("trading_partner_code")),
        ).alias("customer"),
    )
    monthly_sketches = (
        lines_of(
            inputs.lines.filter("item_id IS NOT NULL"), orders, "period", "customer"
        )
        .groupBy("item_id", "period")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customer", HLL_LOG2_REGISTERS).alias("customers"),
            F.hll_sketch_agg("document_id", HLL_LOG2_REGISTERS).alias("orders"),
        )
    )
    return estimate_item_reach(
        write_table(out_dir, "item_reach_sketches", monthly_sketches)
    )


def estimate_item_reach(sketches: DataFrame) -> DataFrame:
    """Merge sketches from one or more runs into distinct count estimates per item and period."""

    def estimate_distinct_count(col_name: str) -> Column:
        # Merging a full sketch with itself drops its running estimate, which depends on row order.
        merged = F.hll_union_agg(col_name)
        return F.hll_sketch_estimate(F.hll_union(merged, merged)).alias(col_name)

    period_sketches = sketches.withColumn(
        "period", F.explode(F.array("period", F.lit("all")))
    )
    return period_sketches.groupBy("item_id", "period").agg(
        F.sum("line_count").alias("line_count"),
        estimate_distinct_count("customers"),
        estimate_distinct_count("orders"),
    )


def approx_line_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, max and percentile line quantities per item, for use as outlier thresholds.

    Uses a count per distinct quantity, since Spark's quantile sketch would round decimals to
    doubles. Each percentile is therefore an observed quantity at the exact rank.
    """

    def quantile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("reached") * 100 >= F.col("line_count") * percent, F.col("qty")
            )
        )

    line_kind = F.when(
        matches("line_type", OUTPUT, INPUT), F.upper(F.rtrim("line_type"))
    )
    lines = (
        InputTables(spark, data_dir)
        .lines.filter("item_id IS NOT NULL AND qty > 0")
        .select("item_id", line_kind.otherwise(SALES_ORDER).alias("line_kind"), "qty")
    )
    group_cols = ["item_id", "line_kind"]
    histogram = materialize(lines.groupBy(*group_cols, "qty").count())
    group_sizes = histogram.groupBy(group_cols).agg(F.sum("count").alias("line_count"))
    cumulative = lookup(
        scan(histogram, group_cols, ["qty"], reached=RunningSum(F.col("count"))),
        group_sizes,
        group_cols,
    )
    return cumulative.groupBy(*group_cols, "line_count").agg(
        F.min("qty").alias("min_qty"),
        F.max("qty").alias("max_qty"),
        *(quantile(percent).alias(name) for name, percent in PERCENTILES.items()),
    )


def approx_hot_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item and recipe keys that account for at least 1% of calls, as caching candidates."""
    top_k = int(1 / HOT_KEY_SHARE) * 2
    return (
        InputTables(spark, data_dir)
        .pooled_responses([ITEM, RECIPE])
        .filter("call_key IS NOT NULL")
        .select("resource", "seq", "call_key")
        .distinct()
        .groupBy("resource")
        .agg(
            F.expr(f"approx_top_k(call_key, {top_k}, {HOT_KEYS_TRACKED})").alias(
                "frequent"
            ),
            F.count("*").alias("total_calls"),
        )
        .selectExpr(
            "resource", "inline(frequent) AS (call_key, estimated_calls)", "total_calls"
        )
        .filter(F.col("estimated_calls") >= F.col("total_calls") * HOT_KEY_SHARE)
    )


def approx_known_order_screen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check reported orders against a Bloom filter of the stored document numbers.

    ``maybe_known`` can have false positives but no false negatives. The filter is written to
    ``known_number_filter`` for later polls.
    """
    inputs = InputTables(spark, data_dir)
    bloom_filter = build_bloom_filter(
        with_number_key(inputs.headers, "order_key"), "order_key"
    )
    stored_filter = write_table(out_dir, "known_number_filter", bloom_filter)
    reported_keys = get_reported_orders(inputs.versions(REPORT)).select("order_key")
    return probe_bloom_filter(reported_keys, "order_key", stored_filter, "maybe_known")
