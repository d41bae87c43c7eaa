"""Append to the payload log, compact it and recover orders from it."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.functions.rules import order_status
from orderloom.operators.documents import build_document_index, with_line_no
from orderloom.operators.joins import lookup, anti_join_history, union_all
from orderloom.operators.order_lines import LINE_KEY
from orderloom.operators.ordered import number_rows
from orderloom.operators.payloads import parse_responses, repartition_for_parsing
from orderloom.operators.responses import with_call_key
from orderloom.operators.trail import filter_unrecorded, build_response_log_entries
from orderloom.plans.sync.run import compute_run_id
from orderloom.resources import ORDER, RESOURCES
from orderloom.schemas import (
    LOG_SCHEMA,
    PAYLOAD_LOG,
    RESPONSE_SCHEMA,
    conform_to_schema,
)
from orderloom.settings import DEFAULTS, Settings
from orderloom.sources.inputs import InputTables
from orderloom.sources.store import TableStore, write_table, write_tables


class LogMismatchError(RuntimeError):
    """Raised when the log rebuilt from the compacted tables differs from the original."""


def append_payload_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append the landed responses that must be retained to the log, and return the full log.

    Reports, orders and job acknowledgements are always logged; items, jobs and recipes only when
    the call failed. The first run copies the existing log to the output directory. Appended entries
    reference their source response, so reruns do not create duplicates.
    """
    inputs = InputTables(spark, data_dir)
    store = TableStore(spark, out_dir)
    entries = union_all(
        build_response_log_entries(inputs.responses(resource), resource)
        for resource in RESOURCES
    )
    new_entries = filter_unrecorded(entries, store.get(PAYLOAD_LOG))
    initial_log = conform_to_schema(
        inputs.starting_table(PAYLOAD_LOG, store), dict(entries.dtypes)
    )
    store.commit("earlier_log", append={PAYLOAD_LOG: initial_log})
    # Use a new commit ID for every run, as responses may have landed since the previous one.
    commit_id = compute_run_id("log", inputs, settings, len(store.commits))
    store.commit(commit_id, append={PAYLOAD_LOG: new_entries})
    return store.read(PAYLOAD_LOG).select(*LOG_SCHEMA)


def compact_payload_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write deduplicated payloads and date-partitioned log entries that reference them by hash.

    Raises ``LogMismatchError`` if the two tables do not reproduce the log. Returns one row per
    label and payload with its size, entry count, and first and last log timestamps.
    """
    log = InputTables(spark, data_dir).table(PAYLOAD_LOG)
    hashed_log = log.withColumns(
        {
            "payload_sha256": F.coalesce(F.sha2("payload", 256), F.lit("")),
            "payload_bytes": F.coalesce(F.octet_length("payload"), F.lit(0)).cast(
                "bigint"
            ),
            "log_date": F.to_date("logged_at"),
        }
    )
    tables = {
        "log_payloads": hashed_log.select("payload_sha256", "payload").distinct(),
        "log_entries": hashed_log.drop("payload").hint("rebalance", "log_date"),
    }
    store = write_tables(out_dir, tables, partition_by={"log_entries": ["log_date"]})
    original_fingerprint, rebuilt_fingerprint = run_concurrently(
        spark,
        lambda: _compute_fingerprint(log),
        lambda: _compute_fingerprint(rebuild_payload_log(store)),
    )
    if original_fingerprint != rebuilt_fingerprint:
        raise LogMismatchError(
            f"The log is {original_fingerprint}, but {store.root} gives {rebuilt_fingerprint}"
        )
    return (
        store.read("log_entries")
        .groupBy("log_label", "payload_sha256", "payload_bytes")
        .agg(
            F.count("*").alias("entries"),
            F.min("logged_at").alias("first_logged"),
            F.max("logged_at").alias("last_logged"),
        )
    )


def rebuild_payload_log(store: TableStore) -> DataFrame:
    """Rebuild the full log by joining the compacted entries to their payloads."""
    entries = lookup(
        store.read("log_entries"), store.read("log_payloads"), "payload_sha256"
    )
    return entries.select(*LOG_SCHEMA)


def _compute_fingerprint(log: DataFrame) -> Row:
    """Return the log's row count and an order-independent checksum."""
    checksum = F.sum(F.xxhash64(*LOG_SCHEMA).cast("decimal(38,0)"))
    return log.agg(F.count("*").alias("entries"), checksum.alias("checksum")).first()


def recover_orders_from_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover each logged order's latest valid payload, and count its lines that were never stored.

    The payloads are written to ``recovered_orders`` as order responses, ready to be synced.
    """
    inputs = InputTables(spark, data_dir)
    logged_orders = _summarize_logged_orders(inputs.table(PAYLOAD_LOG))
    resolved_orders = lookup(
        logged_orders, build_document_index(inputs.headers, "order_key"), "order_key"
    )
    orders = number_rows(resolved_orders, ["order_key"], "seq")
    responses = orders.filter("logged_at IS NOT NULL").selectExpr(
        "seq", "request_key", "200 AS http_status", "body", "logged_at AS fetched_at"
    )
    write_table(
        out_dir, "recovered_orders", conform_to_schema(responses, RESPONSE_SCHEMA)
    )

    line_no = F.explode(F.array_distinct(F.array_compact("line_numbers"))).alias(
        "line_no"
    )
    payload_lines = orders.select("order_key", "document_id", line_no)
    missing_counts = (
        anti_join_history(payload_lines, with_line_no(inputs.lines), LINE_KEY)
        .groupBy("order_key")
        .count()
    )
    return orders.join(missing_counts, "order_key", "left").select(
        "order_key",
        "entries",
        "valid_entries",
        "logged_at",
        "status",
        F.array_size("line_numbers").cast("bigint").alias("payload_lines"),
        "document_id",
        F.when(F.isnotnull("logged_at"), F.coalesce("count", F.lit(0))).alias(
            "missing_lines"
        ),
    )


def _summarize_logged_orders(log: DataFrame) -> DataFrame:
    """Return the entry counts and latest valid entry, if any, for each logged order number."""
    entries = log.filter(F.col("log_label").startswith(ORDER.log_label)).select(
        "logged_at",
        F.substr("log_label", F.lit(len(ORDER.log_label) + 1)).alias("request_key"),
        F.col("payload").alias("body"),
    )
    entry_struct = F.struct(
        "logged_at",
        "body",
        "request_key",
        order_status("status").alias("status"),
        F.col("lines.line_no").alias("line_numbers"),
    )
    return (
        parse_responses(repartition_for_parsing(with_call_key(entries)), ORDER)
        .groupBy(F.col("call_key").alias("order_key"))
        .agg(
            F.count("*").alias("entries"),
            F.count_if(F.isnull("reason")).alias("valid_entries"),
            F.max(F.when(F.isnull("reason"), entry_struct)).alias("last_valid"),
        )
        .select("order_key", "entries", "valid_entries", "last_valid.*")
    )
