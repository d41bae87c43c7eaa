"""Build the result DataFrames of sync jobs from the data their runs have written."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.common import total
from orderloom.operators.documents import (
    build_document_index,
    filter_headers_by_keys,
    lines_of,
    with_number_key,
)
from orderloom.operators.ids import stored_id
from orderloom.operators.items import lookup_item_key
from orderloom.operators.joins import lookup
from orderloom.operators.outbox import with_job_key
from orderloom.operators.payloads import has_lines
from orderloom.plans.sync.run import SyncRun
from orderloom.plans.sync.steps import SyncedJobs, SyncedOrders
from orderloom.schemas import HEADERS, INPUT, LINES
from orderloom.sources.pending import PendingTable
from orderloom.sources.store import TableStore

ORDER_LINE_COLUMNS = (
    "stored_id",
    "line_number",
    "item_key",
    "qty",
    "action_qty",
    "uom",
    "line_comment",
    "from_location",
    "multiple_entries",
)


def get_synced_table(run: SyncRun, table: PendingTable) -> DataFrame:
    """Return the full table after the run, with a ``stored_id`` that is null for inserted rows."""
    columns = [name for name in table.rows.columns if name != "id"]
    return table.rows.select("id", stored_id(run.last_stored_id[table.name]), *columns)


def enrich_synced_lines(
    run: SyncRun, lines: DataFrame, documents: DataFrame, key_col: str
) -> DataFrame:
    """Add ``stored_id``, ``item_key`` and the normalized document number (as ``key_col``)."""
    keyed_lines = lines_of(lines, documents, "call_key").withColumnRenamed(
        "call_key", key_col
    )
    enriched_lines = lookup_item_key(keyed_lines, run.items.rows)
    return enriched_lines.select("*", stored_id(run.last_stored_id[LINES]))


def get_order_outcomes(
    run: SyncRun, discovered: DataFrame, orders: SyncedOrders
) -> DataFrame:
    """Return the sync outcome and current line count of each discovered order."""
    outcome = (
        F.when(F.isnotnull("reason"), "rejected")
        .when(has_lines(), "created")
        .otherwise("empty")
    )
    keys = discovered.select(F.col("order_key").alias("call_key"))
    if orders.all_new:
        documents = orders.documents
    else:
        documents = build_document_index(
            filter_headers_by_keys(run.headers.around(keys), keys), "call_key"
        )
    lines = lines_of(
        run.lines.around(documents.select("document_id")), documents, "call_key"
    )
    return (
        keys.join(
            orders.fetched.select("call_key", outcome.alias("outcome")),
            "call_key",
            "left",
        )
        .join(
            lines.groupBy("call_key").agg(F.count("*").alias("order_lines")),
            "call_key",
            "left",
        )
        .select(F.col("call_key").alias("order_key"), "outcome", "order_lines")
        .fillna({"outcome": "unfetched", "order_lines": 0})
    )


def build_poll_summary(
    run: SyncRun,
    outcomes: DataFrame,
    outbox: DataFrame,
    accepted: DataFrame,
    synced: SyncedJobs,
) -> DataFrame:
    """Add job progress counts and totals of inserted INPUT lines to each order's outcome."""
    inserted_inputs = synced.lines.filter(
        (F.col("id") > run.last_stored_id[LINES]) & (F.col("line_type") == INPUT)
    )
    input_totals = (
        lines_of(inserted_inputs, synced.documents, "call_key")
        .groupBy("call_key")
        .agg(F.count("*").alias("input_lines"), total("qty").alias("input_qty"))
    )
    job_progress = (
        accepted.select("call_key", F.lit(True).alias("accepted"))
        .distinct()
        .join(synced.jobs.select("call_key", "seq"), "call_key", "left")
        .join(input_totals, "call_key", "left")
        .withColumnRenamed("call_key", "job_key")
    )
    jobs = with_job_key(outbox).select("order_key", "job_key").distinct()
    order_totals = (
        lookup(jobs, job_progress, "job_key")
        .groupBy("order_key")
        .agg(
            F.count("*").alias("jobs"),
            F.count("accepted").alias("acknowledged"),
            F.count("seq").alias("work_orders"),
            F.sum("input_lines").alias("input_lines"),
            total("input_qty").alias("input_qty"),
        )
    )
    return outcomes.join(order_totals, "order_key", "left").fillna(0)


def summarize_inserted_documents(store: TableStore, last_stored_id: int) -> DataFrame:
    """Return published headers with ``id > last_stored_id``, with line and quantity totals."""
    line_totals = (
        store.read(LINES)
        .filter(F.col("document_id") > last_stored_id)
        .groupBy(F.col("document_id").alias("id"))
        .agg(F.count("*").alias("line_count"), total("qty").alias("total_qty"))
    )
    return (
        with_number_key(
            store.read(HEADERS).filter(F.col("id") > last_stored_id), "document_key"
        )
        .join(line_totals, "id", "left")
        .select("id", "document_key", "doc_type", "status", "line_count", "total_qty")
        .fillna(0)
    )
