"""Monitor ERP API health and order ingestion latency."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.common import (
    first_true_name,
    timestamp_ntz_literal,
    seconds_between,
    whole_second,
)
from orderloom.functions.rules import is_successful
from orderloom.functions.text import is_distinct_from
from orderloom.operators.documents import build_document_index, with_number_key
from orderloom.operators.joins import lookup, flag_key_exists
from orderloom.operators.ordered import RemainingSum, scan
from orderloom.operators.reports import report_rows
from orderloom.operators.responses import RESPONSE_ORDER, latest_value
from orderloom.resources import KEYED_RESOURCES, ORDER, REPORT, RESOURCES
from orderloom.settings import DEFAULTS, Settings
from orderloom.sources.inputs import InputTables
from orderloom.sources.scratch import materialize
from orderloom.sources.store import write_table

OUTAGE_SLOT = "10 minutes"
OUTAGE_MIN_DOWN_CALLS = 2


def _status_between(low: int, high: int) -> Column:
    return F.col("http_status").between(low, high)


def erp_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls, failures by type, duplicates and distinct keys per resource and day."""
    responses = (
        InputTables(spark, data_dir)
        .pooled_responses(RESOURCES)
        .withColumns(
            {"fetch_date": F.to_date("fetched_at"), "body_chars": F.length("body")}
        )
        .groupBy(
            "resource", "seq", "fetch_date", "call_key", "http_status", "body_chars"
        )
        .count()
    )
    return responses.groupBy("resource", "fetch_date").agg(
        F.count("*").alias("calls"),
        F.sum(F.col("count") - 1).alias("copies"),
        F.count_if(is_successful()).alias("successful"),
        F.count_if(F.isnull("http_status")).alias("timeouts"),
        F.count_if(_status_between(400, 499)).alias("client_errors"),
        F.count_if(_status_between(500, 599)).alias("server_errors"),
        F.count_if(~is_successful() & ~_status_between(400, 599)).alias(
            "other_failures"
        ),
        F.count_distinct("call_key").alias("distinct_keys"),
        F.max("body_chars").alias("max_body_chars"),
    )


def erp_outage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive ten-minute slots in which most calls timed out or returned a server error."""
    responses = (
        InputTables(spark, data_dir)
        .pooled_responses(RESOURCES)
        .withColumn("down", F.isnull("http_status") | _status_between(500, 599))
        .withColumn("slot", F.window("fetched_at", OUTAGE_SLOT))
        .select("resource", "seq", "call_key", "down", "slot.start", "slot.end")
    )
    unhealthy_slots = (
        responses.drop("call_key")
        .distinct()
        .groupBy("start", "end")
        .agg(F.count("*").alias("calls"), F.count_if("down").alias("down_calls"))
        .filter(f"down_calls >= {OUTAGE_MIN_DOWN_CALLS} AND down_calls * 2 > calls")
    )
    # An unpartitioned window is safe: at most 144 slots per day, regardless of call volume.
    slot_window = Window.orderBy("start")
    new_outage_start = F.when(
        is_distinct_from("start", F.lag("end").over(slot_window)), F.col("start")
    )
    outage_slots = materialize(
        unhealthy_slots.withColumn(
            "outage_start", F.max(new_outage_start).over(slot_window)
        )
    )
    affected_key_counts = (
        lookup(
            responses.filter("down"),
            outage_slots.select("start", "outage_start"),
            "start",
            "inner",
        )
        .groupBy("outage_start")
        .agg(F.count_distinct("resource", "call_key").alias("keys_hit"))
    )
    outages = outage_slots.groupBy("outage_start").agg(
        F.max("end").alias("outage_end"),
        F.sum("calls").alias("calls"),
        F.sum("down_calls").alias("down_calls"),
    )
    return outages.join(affected_key_counts, "outage_start")


def fetch_retry_episodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group each key's consecutive failed calls into episodes and compute the time to recovery.

    Keys that are still failing are written to ``keys_to_retry``.
    """
    key_columns = ["resource", "call_key"]
    calls = (
        InputTables(spark, data_dir)
        .pooled_responses(KEYED_RESOURCES)
        .filter("call_key IS NOT NULL")
        .select(*key_columns, *RESPONSE_ORDER, "http_status")
        .distinct()
    )
    # An episode's failures and the success that ends it share the same remaining success count.
    calls_with_episode = scan(
        calls,
        key_columns,
        RESPONSE_ORDER,
        episode=RemainingSum(is_successful().cast("int")),
    )
    episodes = materialize(
        calls_with_episode.groupBy(*key_columns, "episode")
        .agg(
            F.min_by("seq", F.struct(*RESPONSE_ORDER)).alias("first_seq"),
            F.min("fetched_at").alias("started_at"),
            F.count_if(~is_successful()).alias("failures"),
            latest_value("http_status", ~is_successful()).alias("last_status"),
            F.max(F.when(is_successful(), F.col("fetched_at"))).alias("recovered_at"),
        )
        .filter("failures > 0")
        .select(
            "resource",
            "first_seq",
            "call_key",
            "started_at",
            "failures",
            "last_status",
            "recovered_at",
            seconds_between(F.col("started_at"), F.col("recovered_at")).alias(
                "recovery_seconds"
            ),
        )
    )
    open_episodes = episodes.filter("recovered_at IS NULL").drop(
        "recovered_at", "recovery_seconds"
    )
    write_table(out_dir, "keys_to_retry", open_episodes)
    return episodes


def order_discovery_lag(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure each reported order's ingestion lag, up to the run time if it is not yet stored."""
    inputs = InputTables(spark, data_dir)
    reported_orders = (
        report_rows(inputs.versions(REPORT))
        .groupBy("order_key")
        .agg(
            F.min("fetched_at").alias("first_reported"),
            F.count_distinct(F.to_date("fetched_at")).alias("days_reported"),
        )
    )
    fetched_orders = (
        inputs.responses(ORDER)
        .filter(is_successful())
        .groupBy(F.col("call_key").alias("order_key"))
        .agg(F.min("fetched_at").alias("first_fetched"))
    )
    stored_orders = build_document_index(inputs.headers, "order_key", "create_date")
    is_stored = F.isnotnull("document_id")
    stage = first_true_name(
        stored=is_stored, fetched=F.isnotnull("first_fetched"), reported=F.lit(True)
    )
    end_time = F.when(is_stored, F.col("stored_at")).otherwise(
        timestamp_ntz_literal(settings.run_time)
    )
    lag_seconds = seconds_between(
        whole_second(F.col("first_reported")), whole_second(end_time)
    )
    return (
        reported_orders.join(fetched_orders, "order_key", "left")
        .join(
            stored_orders.withColumnRenamed("create_date", "stored_at"),
            "order_key",
            "left",
        )
        .withColumns({"stage": stage, "lag_seconds": lag_seconds})
        .drop("document_id")
    )


def report_daily_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that enter, return to and leave the open-order report on each report date.

    ``departed_unstored`` counts orders that left without ever being stored in the warehouse.
    """
    inputs = InputTables(spark, data_dir)
    reports = materialize(inputs.versions(REPORT))
    report_date = F.to_date("fetched_at").alias("report_date")
    # Partitions of both windows are bounded to one row per calendar day.
    date_window = Window.orderBy("report_date")
    order_window = Window.partitionBy("order_key").orderBy("report_date")
    report_dates = reports.select(report_date).distinct()
    calendar = report_dates.withColumns(
        {
            "day_before": F.lag("report_date").over(date_window),
            "day_after": F.lead("report_date").over(date_window),
        }
    )
    reported_orders = report_rows(reports).select("order_key", report_date).distinct()
    adjacent_dates = {
        "last_listed": F.lag("report_date").over(order_window),
        "next_listed": F.lead("report_date").over(order_window),
    }
    keyed_headers = with_number_key(inputs.headers, "order_key")
    flagged_orders = flag_key_exists(
        reported_orders.withColumns(adjacent_dates),
        keyed_headers,
        "order_key",
        "stored",
    )
    is_entry = F.isnull("last_listed") | is_distinct_from("last_listed", "day_before")
    is_departure = is_distinct_from("next_listed", "day_after")
    daily_counts = (
        lookup(flagged_orders, calendar, "report_date")
        .groupBy("report_date")
        .agg(
            F.count("*").alias("open_orders"),
            F.count_if(is_entry).alias("entered"),
            F.count_if(is_entry & F.isnotnull("last_listed")).alias("returned"),
            F.count_if(is_departure).alias("departed"),
            F.count_if(is_departure & ~F.col("stored")).alias("departed_unstored"),
        )
    )
    # Attribute each departure to the report date after the order's last appearance.
    lagged_departures = {
        name: F.lag(name).over(date_window)
        for name in ("departed", "departed_unstored")
    }
    return (
        report_dates.join(daily_counts, "report_date", "left")
        .withColumns(lagged_departures)
        .fillna(0)
    )
