"""Forecast weekly demand for manufactured items."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.common import total, week_start
from orderloom.operators.documents import filter_documents_by_type, lines_of
from orderloom.operators.items import filter_manufactured_lines
from orderloom.operators.joins import lookup
from orderloom.schemas import SALES_ORDER
from orderloom.settings import DEFAULTS, Settings
from orderloom.sources.inputs import InputTables
from orderloom.sources.scratch import materialize
from orderloom.sources.store import write_tables

# Minimum total weekly forecast, as a fraction of the mean weekly volume.
MIN_VOLUME_SHARE = 0.9


def forecast_manufactured_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_week: date = date(2024, 12, 30),
    weeks: int = 4,
    max_week_volume: float = 1.25,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast each manufactured item's ordered quantity for ``weeks`` from Monday ``first_week``.

    Demand is intermittent for most items, so the weekly median minimizes absolute error but
    underestimates total volume, while the mean preserves it. The forecast blends the two,
    weighting the median as heavily as ``MIN_VOLUME_SHARE`` allows. Its error is written to
    ``forecast_error``, along with that of a naive baseline that repeats the last week.

    Each historical week is capped at ``max_week_volume`` times the median weekly volume, so that
    a one-off bulk order does not inflate the forecast. Pass infinity to disable the cap.
    """
    if first_week.weekday() != 0:
        raise ValueError(f"{first_week} is not a Monday")
    weekly_demand = _aggregate_weekly_demand(
        InputTables(spark, data_dir), first_week, weeks, settings
    )
    item_stats = materialize(
        _compute_item_demand_stats(weekly_demand, weeks, max_week_volume)
    )
    mean_volume, median_volume = (
        item_stats.agg(F.sum("mean"), F.sum("median")).fillna(0).first()
    )
    max_shortfall = (1 - MIN_VOLUME_SHARE) * mean_volume
    shortfall = mean_volume - median_volume
    median_weight = 1.0 if shortfall <= max_shortfall else max_shortfall / shortfall

    forecasts = item_stats.select(
        "*", F.posexplode("actuals").alias("week", "actual_qty")
    ).select(
        "item_id",
        F.date_add(F.lit(first_week), F.col("week") * 7).alias("week_start"),
        "actual_qty",
        "last_week_qty",
        (F.col("median") * median_weight + F.col("mean") * (1 - median_weight)).alias(
            "forecast_qty"
        ),
    )
    error_metrics = forecasts.selectExpr(
        "sum(abs(forecast_qty - actual_qty)) AS absolute_error",
        "double(sum(abs(last_week_qty - actual_qty))) AS baseline_absolute_error",
        "sum(forecast_qty) AS forecast_total",
        "double(sum(actual_qty)) AS actual_total",
    )
    tables = {"forecasts": forecasts, "forecast_error": error_metrics}
    return write_tables(out_dir, tables).read("forecasts")


def _aggregate_weekly_demand(
    inputs: InputTables, first_week: date, weeks: int, settings: Settings
) -> DataFrame:
    """Sum quantity by item and ``week``, an offset from ``first_week`` (negative for history)."""
    in_range = F.to_date("create_date") < first_week + timedelta(weeks=weeks)
    orders = filter_documents_by_type(inputs.headers.filter(in_range), SALES_ORDER)
    lines = lines_of(inputs.lines.filter("qty > 0"), orders, "create_date")
    week_offset = (
        (F.datediff(week_start("create_date"), F.lit(first_week)) / 7)
        .cast("int")
        .alias("week")
    )
    manufactured_lines = filter_manufactured_lines(lines, inputs.items, settings)
    return materialize(
        manufactured_lines.groupBy("item_id", week_offset).agg(
            total("qty").alias("qty")
        )
    )


def _compute_item_demand_stats(
    weekly_demand: DataFrame, weeks: int, max_week_volume: float
) -> DataFrame:
    """Compute each item's historical mean and median demand, and its forecast-period actuals.

    Historical weeks with no orders for any manufactured item are excluded.
    """

    def sum_week_quantity(week_offset: int) -> Column:
        return total(F.when(F.col("week") == week_offset, F.col("qty")))

    volume = F.sum("qty").cast("double").alias("volume")
    weekly_volumes = weekly_demand.filter("week < 0").groupBy("week").agg(volume)
    history_weeks, median_weekly_volume = (
        weekly_volumes.agg(F.count("*"), F.median("volume")).fillna(0).first()
    )
    scale_factor = F.least(
        F.lit(1.0), max_week_volume * median_weekly_volume / F.col("volume")
    )
    capped_qty = F.when(F.col("week") < 0, F.col("qty") * scale_factor)
    # The collected list is bounded to one value per calendar week. Missing weeks count as zero.
    median = F.get(
        F.sort_array(F.collect_list(capped_qty), asc=False), history_weeks // 2
    )
    return (
        lookup(weekly_demand, weekly_volumes, "week")
        .groupBy("item_id")
        .agg(
            F.try_divide(F.sum(capped_qty), F.lit(history_weeks)).alias("mean"),
            F.coalesce(median, F.lit(0.0)).alias("median"),
            sum_week_quantity(-1).alias("last_week_qty"),
            F.array(*map(sum_week_quantity, range(weeks))).alias("actuals"),
        )
        .filter("mean IS NOT NULL")
    )
