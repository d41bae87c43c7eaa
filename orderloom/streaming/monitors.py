"""Streaming jobs that monitor ERP failures, job confirmations and open demand."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.common import total
from orderloom.functions.rules import is_successful, order_status, picking_location
from orderloom.functions.text import fold, normalize_or_empty
from orderloom.operators.joins import lookup, semi_join, replace_rows, union_all
from orderloom.operators.ordered import as_of_join_responses
from orderloom.operators.payloads import explode_lines, parse_all, valid
from orderloom.operators.responses import (
    RESPONSE_ORDER,
    get_latest_per_key,
    get_latest_unapplied,
)
from orderloom.operators.trail import filter_unrecorded
from orderloom.resources import JOB, JOB_PUT, KEYED_RESOURCES, ORDER
from orderloom.schemas import CONFIRMATIONS, RELEASED
from orderloom.settings import DEFAULTS, Settings
from orderloom.sources.pending import PendingTable, build_bucketed_table
from orderloom.sources.scratch import materialize
from orderloom.streaming.runner import DRAIN_TRIGGER, Pace, StreamJob

ALERT_WINDOW, ALERT_SLIDE = "1 hour", "15 minutes"
ALERT_MIN_FAILURES = 3
CONFIRMATION_TIMEOUT = "INTERVAL 10 MINUTES"

_DEMAND_KEY = ["item_key", "warehouse_key", "due_date"]


def stream_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = DRAIN_TRIGGER,
) -> DataFrame:
    """Maintain ``failure_alerts``: one-hour sliding windows where at least half of a resource's calls fail.

    Each micro-batch adds previously uncounted responses to their window totals. A late response can
    retract an alert, so all windows are retained; their number depends only on the time range covered.
    """
    job = StreamJob(spark, data_dir, out_dir, "failure_alerts", pace)
    store = job.store

    def process_batch(batch: DataFrame, commit: str) -> None:
        new_calls = materialize(
            filter_unrecorded(batch.distinct(), store.get("counted_calls"))
        )
        new_counts = _count_calls_by_window(new_calls)
        counts = new_counts.unionByName(store.get("call_windows", new_counts.limit(0)))
        sums = (F.sum(name).alias(name) for name in ("calls", "failures", "timeouts"))
        windows = counts.groupBy("resource", "window_start").agg(*sums)
        alerts = windows.filter(
            f"failures >= {ALERT_MIN_FAILURES} AND failures * 2 >= calls"
        )
        tables = {"call_windows": windows, "failure_alerts": alerts}
        store.commit(commit, replace=tables, append={"counted_calls": new_calls})

    responses = job.pooled_responses(KEYED_RESOURCES)
    job.for_each_batch(
        responses.select("resource", *RESPONSE_ORDER, "http_status"), process_batch
    )
    return store.read("failure_alerts")


def _count_calls_by_window(responses: DataFrame) -> DataFrame:
    return (
        responses.groupBy("resource", F.window("fetched_at", ALERT_WINDOW, ALERT_SLIDE))
        .agg(
            F.count("*").alias("calls"),
            F.count_if(~is_successful()).alias("failures"),
            F.count_if(F.isnull("http_status")).alias("timeouts"),
        )
        .selectExpr(
            "resource", "window.start AS window_start", "calls", "failures", "timeouts"
        )
    )


def stream_job_confirmations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = DRAIN_TRIGGER,
) -> DataFrame:
    """Maintain ``job_confirmations``: whether each accepted job was read back within ten minutes.

    Acknowledgements and read-backs can arrive late or out of order, so all events are retained and
    each micro-batch re-evaluates the acknowledgements for the job keys it contains.
    """
    job = StreamJob(spark, data_dir, out_dir, "job_confirmations", pace)
    store = job.store

    def process_batch(batch: DataFrame, commit: str) -> None:
        stored = store.get("job_events")
        new = materialize(filter_unrecorded(batch.distinct(), stored))
        events = (
            new
            if stored is None
            else new.unionByName(semi_join(stored, new, "call_key"))
        )
        batch_keys = new.selectExpr("call_key AS job_key").distinct()
        updates = _match_acks_to_read_backs(events)
        empty_table = build_bucketed_table(CONFIRMATIONS, updates.limit(0))
        table = PendingTable(
            CONFIRMATIONS, store, store.last_commit, lambda: empty_table
        )
        existing_keys = semi_join(
            table.around(batch_keys), batch_keys, "job_key"
        ).select("job_key")
        table.upsert(
            lambda df: replace_rows(df, updates, "job_key", batch_keys), existing_keys
        )
        store.commit(
            commit, {CONFIRMATIONS: table.next_version()}, append={"job_events": new}
        )

    responses = job.pooled_responses([JOB_PUT, JOB])
    successes = responses.filter(is_successful() & F.isnotnull("call_key"))
    job.for_each_batch(
        successes.select("resource", "seq", "fetched_at", "call_key"), process_batch
    )
    return store.read(CONFIRMATIONS)


def _match_acks_to_read_backs(events: DataFrame) -> DataFrame:
    acks, read_backs = (
        events.filter(F.col("resource") == resource.name) for resource in (JOB_PUT, JOB)
    )
    within_timeout = F.expr(
        f"response.fetched_at - fetched_at <= {CONFIRMATION_TIMEOUT}"
    )
    confirmation = F.when(within_timeout, F.col("response"))
    return as_of_join_responses(
        acks, read_backs, "call_key", "fetched_at", forward=True
    ).select(
        F.col("seq").alias("ack_seq"),
        F.col("call_key").alias("job_key"),
        F.col("fetched_at").alias("acknowledged_at"),
        confirmation.isNotNull().alias("confirmed"),
        confirmation["seq"].alias("confirmed_seq"),
        confirmation["fetched_at"].alias("confirmed_at"),
    )


def stream_open_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = DRAIN_TRIGGER,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain ``open_demand``: the open ordered quantity per item and warehouse.

    Only the latest valid payload of each order is counted. A micro-batch subtracts the contribution
    of superseded order versions and adds that of the new ones. Running totals are stored per due
    date because the earliest date is the only aggregate that cannot be retracted by subtraction.
    """
    job = StreamJob(spark, data_dir, out_dir, "open_demand", pace)
    store = job.store

    def process_batch(batch: DataFrame, commit: str) -> None:
        counted = store.get("counted_orders")
        incoming = materialize(
            _filter_open_lines(valid(parse_all(batch, ORDER)), settings)
        )
        updates = materialize(get_latest_unapplied(incoming, counted, "call_key"))
        parts = [_compute_demand_deltas(updates, sign=1)]
        if counted is not None:
            superseded = get_latest_per_key(
                lookup(counted, updates, "call_key", "left_semi"), "call_key"
            )
            parts += [
                _compute_demand_deltas(superseded, sign=-1),
                store.read("demand_by_due_date"),
            ]
        sums = (F.sum(name).alias(name) for name in ("qty", "lines", "orders"))
        by_date = materialize(
            union_all(parts).groupBy(_DEMAND_KEY).agg(*sums).filter("orders > 0")
        )
        totals = by_date.groupBy("item_key", "warehouse_key").agg(
            total("qty").alias("open_qty"),
            F.sum("lines").alias("open_lines"),
            F.sum("orders").alias("open_orders"),
            F.min("due_date").alias("next_due"),
        )
        tables = {"demand_by_due_date": by_date, "open_demand": totals}
        store.commit(commit, replace=tables, append={"counted_orders": updates})

    job.for_each_batch(job.responses(ORDER), process_batch)
    return store.read("open_demand")


def _filter_open_lines(orders: DataFrame, settings: Settings) -> DataFrame:
    """Filter each order's ``lines`` to those that count as demand; a closed order has none."""

    def is_demand_line(line: Column) -> Column:
        return line["stock_code"].isNotNull() & (line["ordered"] > 0)

    def to_demand_struct(line: Column) -> Column:
        return F.struct(
            fold(line["stock_code"]).alias("item_key"),
            normalize_or_empty(picking_location(line["warehouse"], settings)).alias(
                "warehouse_key"
            ),
            line["ordered"].alias("ordered"),
        )

    demand = F.transform(F.filter("lines", is_demand_line), to_demand_struct)
    lines = F.when(order_status("status") == RELEASED, demand).alias("lines")
    return orders.select("call_key", *RESPONSE_ORDER, "due_date", lines)


def _compute_demand_deltas(orders: DataFrame, sign: int) -> DataFrame:
    """Compute each order's contribution to the running totals; a ``sign`` of -1 retracts it."""
    return (
        explode_lines(orders)
        .groupBy("call_key", *_DEMAND_KEY)
        .agg(
            total(F.col("ordered") * sign).alias("qty"),
            (F.count("*") * sign).alias("lines"),
        )
        .select(*_DEMAND_KEY, "qty", "lines", F.lit(sign).alias("orders"))
    )
