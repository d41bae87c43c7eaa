"""Maintenance tasks for the warehouse tables between syncs."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.text import is_distinct_from
from orderloom.operators.documents import (
    build_document_index,
    filter_documents_by_type,
    lines_of,
    with_number_key,
)
from orderloom.operators.ids import IdAllocator, get_max_id
from orderloom.operators.joins import lookup, semi_join, replace_rows, union_all
from orderloom.operators.order_lines import flag_multiple_entries
from orderloom.operators.payloads import has_lines
from orderloom.plans.sync.run import SyncRun
from orderloom.resources import JOB, ORDER
from orderloom.schemas import (
    HEADERS,
    ITEMS,
    LINE_SCHEMA,
    LINES,
    SALES_ORDER,
    WAREHOUSE_TABLES,
    WORK_ORDER,
)
from orderloom.settings import DEFAULTS, Settings
from orderloom.sources.inputs import InputTables
from orderloom.sources.pending import build_bucketed_table
from orderloom.sources.store import TableStore


def publish_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the input directory's items, headers and lines, unchanged, as one new version.

    Returns each table's row count and id range, read back from the store.
    """
    inputs = InputTables(spark, data_dir)
    store = TableStore(spark, out_dir)
    tables = {
        name: build_bucketed_table(
            name, inputs.table(name), inputs.size(name), inputs.delivery(name)
        )
        for name in WAREHOUSE_TABLES
    }
    store.commit(uuid4().hex, replace=tables)
    summary_exprs = (
        "count(*) AS row_count",
        "min(id) AS first_id",
        "max(id) AS last_id",
    )
    return union_all(
        store.read(table).selectExpr(f"'{table}' AS table_name", *summary_exprs)
        for table in WAREHOUSE_TABLES
    )


def read_documents(store: TableStore, keys: DataFrame) -> DataFrame:
    """Read the latest complete snapshot's lines for all headers with a ``call_key`` in ``keys``."""
    headers = with_number_key(store.around(HEADERS, keys.select("call_key")))
    documents = semi_join(headers, keys, "call_key").withColumnRenamed(
        "id", "document_id"
    )
    candidate_lines = store.around(LINES, documents.select("document_id"))
    lines = lines_of(candidate_lines, documents, "doc_number", "status")
    item_codes = store.read(ITEMS).select(F.col("id").alias("item_id"), "code")
    return lookup(lines, item_codes, "item_id").select(
        "id",
        "document_id",
        "doc_number",
        "status",
        "line_number",
        "code",
        "qty",
        "action_qty",
        "audit_date",
    )


def assign_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each current job and non-empty order its existing id or the next available one.

    New ids are assigned in order of normalized document number, regardless of input order or
    partitioning.
    """
    inputs = InputTables(spark, data_dir)
    orders = (
        inputs.current(ORDER)
        .filter(has_lines())
        .selectExpr("call_key", "true AS is_order")
    )
    jobs = inputs.current(JOB).selectExpr("call_key", "false AS is_order")
    incoming = (
        orders.unionByName(jobs)
        .groupBy(F.col("call_key").alias("document_key"))
        .agg(
            F.when(F.bool_or("is_order"), SALES_ORDER)
            .otherwise(WORK_ORDER)
            .alias("doc_type")
        )
    )
    resolved = incoming.join(
        build_document_index(inputs.headers, "document_key"), "document_key", "left"
    )
    documents = resolved.selectExpr(
        "document_key", "doc_type", "document_id IS NULL AS is_new", "document_id AS id"
    )
    id_allocator = IdAllocator(get_max_id(inputs.headers.select("id")))
    return id_allocator.assign(documents, "id", ["document_key"])


def refresh_multiple_entries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recompute the repeated-item flag on all sales orders, including those no longer synced.

    Publishes the line table with no other changes and returns each order line's flag.
    """
    run = SyncRun.open(
        spark, data_dir, out_dir, "multiple_entries", settings, tables=[LINES]
    )
    orders = filter_documents_by_type(
        run.store.get(HEADERS, run.inputs.headers), SALES_ORDER
    )
    lines = lines_of(run.lines.rows, orders).withColumn(
        "was", F.col("multiple_entries")
    )
    flag_changed = is_distinct_from("was", "multiple_entries")
    flagged_lines = run.save(
        flag_multiple_entries(lines).withColumn("changed", flag_changed),
        "flagged_lines",
    )
    updates = flagged_lines.filter("changed").select(*LINE_SCHEMA)
    affected_document_ids = updates.select("document_id")
    run.lines.upsert(
        lambda existing_lines: replace_rows(existing_lines, updates, "id"),
        affected_document_ids,
    )
    run.publish()
    return flagged_lines.select(
        "id", "document_id", "item_id", "item_lines", "multiple_entries", "changed"
    )
