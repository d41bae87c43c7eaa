"""Sync sales orders and work orders from payloads that may arrive out of order.

A document always equals its original rows with its latest valid payload applied once. When a newer
payload arrives, that document is rebuilt from the original tables, so superseded payloads have no
effect and the result does not depend on micro-batch boundaries.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.common import total
from orderloom.functions.text import is_distinct_from, matches
from orderloom.operators import order_lines, work_order_lines
from orderloom.operators.documents import (
    build_document_index,
    filter_headers_by_keys,
    lines_of,
    with_document_id,
    with_number_key,
)
from orderloom.operators.headers import (
    HeaderUpsert,
    OrderHeaderUpsert,
    WorkOrderHeaderUpsert,
)
from orderloom.operators.ids import IdAllocator, stored_id
from orderloom.operators.items import build_item_catalog, resolve_items, lookup_item_key
from orderloom.operators.joins import anti_join, lookup, semi_join, replace_rows
from orderloom.operators.payloads import parse_all, valid
from orderloom.operators.responses import (
    get_latest_per_key,
    get_latest_unapplied,
    select_response_positions,
)
from orderloom.plans.sync.results import ORDER_LINE_COLUMNS
from orderloom.plans.sync.work import has_recorded_work, ingest_delivered_work
from orderloom.resources import RECIPE
from orderloom.schemas import HEADERS, INPUT, ITEMS, LINES, OUTPUT
from orderloom.settings import DEFAULTS, Settings
from orderloom.sources.pending import PendingTable, last_used_ids
from orderloom.sources.scratch import materialize
from orderloom.streaming.runner import (
    DRAIN_TRIGGER,
    Pace,
    StreamJob,
    build_batch_audit_tables,
)

# Builds all lines of the given documents from the original line table and their payloads.
ReconcileFn = Callable[[DataFrame, DataFrame, IdAllocator, Settings], DataFrame]


class _DocumentStream:
    """Applies a stream of one document type to the header and line tables.

    State is kept in one table, to which each batch appends the positions of its applied responses.
    """

    def __init__(
        self, job: StreamJob, kind: type[HeaderUpsert], reconcile: ReconcileFn
    ):
        self._job = job
        self._kind = kind
        self._reconcile = reconcile
        self._state = f"applied_{kind.resource.name}s"
        self._original = {table: job.original(table) for table in (HEADERS, LINES)}
        self.last_original_id = _get_last_ids(self._original)

    def run(self, pace: Pace, settings: Settings) -> DataFrame:
        """Run the stream, and return each key's ``applied_seq`` and ``document_id``."""
        self._job.for_each_batch(
            self._job.responses(self._kind.resource),
            lambda batch_df, commit: self._apply(
                batch_df, commit, pace.settings_for_batch(settings)
            ),
        )
        applied_df = get_latest_per_key(self._job.store.read(self._state), "call_key")
        keys = applied_df.selectExpr("call_key", "seq AS applied_seq")
        return with_document_id(keys, self._job.store.read(HEADERS))

    def _apply(self, batch_df: DataFrame, commit: str, settings: Settings) -> None:
        store = self._job.store
        resource = self._kind.resource
        ingest_delivered_work(self._job.inputs, store)
        tables = {table: self._job.current(table) for table in self._original}
        parsed_df = materialize(parse_all(batch_df, resource))
        latest_df = get_latest_unapplied(
            valid(parsed_df), store.get(self._state), "call_key"
        )
        latest_df = materialize(latest_df)
        stored_headers = filter_headers_by_keys(
            tables[HEADERS].around(latest_df.select("call_key")), latest_df
        )
        existing_docs = materialize(build_document_index(stored_headers, "call_key"))
        headers, lines = self._rebuild(latest_df, existing_docs, tables, settings)

        def with_rebuilt_headers(df: DataFrame) -> DataFrame:
            unchanged_df = lookup(
                with_number_key(df), existing_docs, "call_key", "left_anti"
            )
            return unchanged_df.drop("call_key").unionByName(headers)

        document_ids = existing_docs.select("document_id")
        tables[HEADERS].upsert(with_rebuilt_headers, existing_docs.select("call_key"))
        tables[LINES].upsert(
            lambda df: replace_rows(df, lines, "document_id", document_ids),
            document_ids,
        )
        appends = build_batch_audit_tables(store, resource, batch_df, parsed_df)
        appends[self._state] = select_response_positions(latest_df, "call_key")
        store.commit(
            commit,
            {name: table.next_version() for name, table in tables.items()},
            appends,
        )

    def _rebuild(
        self,
        latest_df: DataFrame,
        existing_docs: DataFrame,
        current_tables: dict[str, PendingTable],
        settings: Settings,
    ) -> tuple[DataFrame, DataFrame]:
        """Rebuild headers and lines for the documents in ``latest_df`` from the original rows.

        A header inserted by an earlier batch is recreated with its existing id, unless the latest
        payload is an order without lines, in which case it is omitted. Once work is recorded on a
        line, that line and its header are treated as original.
        """
        header_upsert = self._kind(settings)
        id_allocators = {
            table: IdAllocator(max(last_id, self.last_original_id[table]))
            for table, last_id in _get_last_ids(current_tables).items()
        }
        keys = latest_df.select("call_key")
        document_ids = existing_docs.select("document_id")
        headers = self._original[HEADERS].around(keys)
        lines = self._original[LINES].around(document_ids)
        if has_recorded_work(self._job.store):
            stored_lines = lines_of(
                current_tables[LINES].around(document_ids), existing_docs
            )
            worked_lines = materialize(
                _get_lines_with_changed_work(stored_lines, lines)
            )
            lines = replace_rows(lines, worked_lines, "id")
            parent_ids = worked_lines.selectExpr("document_id AS id")
            parent_headers = semi_join(
                current_tables[HEADERS].around(keys), parent_ids, "id"
            )
            headers = headers.unionByName(anti_join(parent_headers, headers, "id"))
        documents = header_upsert.identify(
            latest_df, headers, id_allocators[HEADERS], reserved=existing_docs
        )
        stored_headers = filter_headers_by_keys(headers, documents.filter("NOT is_new"))
        rebuilt_lines = self._reconcile(
            lines, documents, id_allocators[LINES], settings
        )
        return header_upsert.upsert(stored_headers, documents), rebuilt_lines


def _get_last_ids(tables: dict[str, PendingTable]) -> dict[str, int]:
    return last_used_ids({name: table.highest for name, table in tables.items()})


def _get_lines_with_changed_work(
    lines: DataFrame, original_lines: DataFrame
) -> DataFrame:
    """Return lines whose ``action_qty`` differs from the original, or from 0 for inserted lines."""
    baseline_df = original_lines.select("id", F.struct("action_qty").alias("original"))
    baseline_qty = F.when(F.isnull("original"), 0).otherwise(
        F.col("original.action_qty")
    )
    return (
        lines.join(baseline_df, "id", "left")
        .filter(is_distinct_from("action_qty", baseline_qty))
        .drop("original")
    )


def stream_order_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = DRAIN_TRIGGER,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Sync sales orders from incoming payloads, publishing a snapshot every batch.

    Stored items are used as is. Returns the final lines of the processed orders.
    """
    job = StreamJob(spark, data_dir, out_dir, "order_sync", pace)
    items = job.original(ITEMS).rows
    catalog = materialize(build_item_catalog(items))

    def reconcile(
        lines: DataFrame,
        orders: DataFrame,
        id_allocator: IdAllocator,
        batch_settings: Settings,
    ) -> DataFrame:
        incoming_df = materialize(
            order_lines.incoming_lines(orders, catalog, batch_settings)
        )
        reconciled_df = order_lines.reconcile_order_lines(
            lines, orders, incoming_df, id_allocator, batch_settings
        )
        return order_lines.flag_multiple_entries(reconciled_df).drop("item_lines")

    stream = _DocumentStream(job, OrderHeaderUpsert, reconcile)
    applied_df = stream.run(pace, settings).withColumnRenamed("call_key", "order_key")
    lines = lines_of(job.store.read(LINES), applied_df, "order_key", "applied_seq")
    original_id = stored_id(stream.last_original_id[LINES])
    enriched_df = lookup_item_key(lines, items).select("*", original_id)
    return enriched_df.select("order_key", "applied_seq", *ORDER_LINE_COLUMNS)


def stream_work_order_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = DRAIN_TRIGGER,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Sync work orders from incoming jobs, publishing a snapshot every batch.

    Recipes and items are fixed when the stream starts. Returns a summary of each job's work order.
    """
    job = StreamJob(spark, data_dir, out_dir, "work_order_sync", pace)
    catalog = materialize(build_item_catalog(job.original(ITEMS).rows))
    recipes = materialize(job.inputs.current(RECIPE))
    recipe_lines = materialize(
        resolve_items(work_order_lines.recipe_lines(recipes), catalog)
    )

    def reconcile(
        lines: DataFrame,
        jobs: DataFrame,
        id_allocator: IdAllocator,
        batch_settings: Settings,
    ) -> DataFrame:
        buildable_df = work_order_lines.buildable_jobs(jobs, recipes, catalog)
        components = work_order_lines.compute_work_order_components(jobs, recipe_lines)
        stored_lines = lines_of(lines, jobs.filter("NOT is_new"))
        return work_order_lines.reconcile_work_order_lines(
            stored_lines, buildable_df, components, id_allocator, batch_settings
        )

    applied_df = _DocumentStream(job, WorkOrderHeaderUpsert, reconcile).run(
        pace, settings
    )
    is_input = matches("line_type", INPUT)
    line_totals = (
        job.store.read(LINES)
        .groupBy("document_id")
        .agg(
            F.count_if(matches("line_type", OUTPUT)).alias("output_lines"),
            F.count_if(is_input).alias("input_lines"),
            total(F.when(is_input, F.col("qty"))).alias("input_qty"),
        )
    )
    return (
        applied_df.join(
            job.store.read(HEADERS).withColumnRenamed("id", "document_id"),
            "document_id",
        )
        .join(line_totals, "document_id", "left")
        .select(
            F.col("call_key").alias("job_key"),
            "applied_seq",
            "status",
            "erp_location",
            "trading_partner_code",
            "output_lines",
            "input_lines",
            "input_qty",
        )
        .fillna(0)
    )
