"""Pipeline steps from the report to work orders. Each step processes all keys of a run in bulk."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from orderloom.concurrency import run_concurrently
from orderloom.functions.rules import is_successful
from orderloom.operators import items as item_ops
from orderloom.operators import order_lines, outbox, work_order_lines
from orderloom.operators.documents import lines_of, with_number_key
from orderloom.operators.headers import (
    HeaderUpsert,
    OrderHeaderUpsert,
    WorkOrderHeaderUpsert,
)
from orderloom.operators.joins import anti_join_history, replace_rows
from orderloom.operators.payloads import explode_lines, valid
from orderloom.operators.reports import get_reported_orders
from orderloom.operators.requests import build_requests
from orderloom.operators.trail import (
    build_line_rejects,
    build_request_log_entries,
    build_response_log_entries,
)
from orderloom.plans.sync.run import SyncRun
from orderloom.resources import ITEM, JOB, JOB_PUT, ORDER, RECIPE, REPORT
from orderloom.schemas import OUTBOX

# Job columns required to build or reject a work order's lines.
_BUILD_COLUMNS = (
    "document_id",
    "call_key",
    "seq",
    "stock_code",
    "quantity",
    "warehouse_code",
)


@dataclass(frozen=True)
class SyncedOrders:
    """The result of an order sync.

    Attributes:
        fetched: The latest successful response for each order, valid or not.
        documents: The valid orders that have a header, with its ``document_id``.
        lines: All lines of those documents after the sync, before ``multiple_entries`` is computed.
        all_new: Whether the orders were known in advance to have no existing header.
        screened: Whether the lines come from a table large enough to need prefiltering.
    """

    fetched: DataFrame
    documents: DataFrame
    lines: DataFrame
    all_new: bool
    screened: bool = False

    @property
    def flagged_lines(self) -> DataFrame:
        """The lines to publish, with the ``multiple_entries`` flag computed."""
        return order_lines.flag_multiple_entries(self.lines, self.screened).drop(
            "item_lines"
        )


@dataclass(frozen=True)
class SyncedJobs:
    """The result of a work-order sync.

    Attributes:
        jobs: The valid job payloads, each with the ``document_id`` of its header.
        documents: The jobs that also have a recipe, with only the columns needed to build lines.
        components: The components consumed by each of those work orders.
        lines: All lines of the jobs after the sync.
    """

    jobs: DataFrame
    documents: DataFrame
    components: DataFrame
    lines: DataFrame


def fetch_report(run: SyncRun) -> DataFrame:
    """Return the report responses from one new call if the run is live, else all landed pages."""
    return run.call(REPORT, run.requests([""]) if run.calls_live(REPORT) else None)


def discover(run: SyncRun, responses: DataFrame, *, only_new: bool = True) -> DataFrame:
    """Return the reported orders to sync. A restart reuses them, even if new data has landed."""
    orders = get_reported_orders(valid(run.take(REPORT, responses)))
    if only_new:
        headers = run.headers.around(orders.select("order_key"))
        orders = anti_join_history(
            orders, with_number_key(headers, "order_key"), "order_key"
        )
    return run.save(orders, "orders_to_sync")


def sync_items(run: SyncRun, requests: DataFrame | None) -> None:
    """Fetch the requested items and upsert them."""
    incoming = item_ops.get_latest_incoming_items(valid(run.fetch(ITEM, requests)))
    existing = run.items.around(incoming.select("item_key"))
    items_with_ids = item_ops.assign_item_ids(
        incoming, existing, run.fresh_ids(run.items, "items")
    )
    run.items.upsert(
        lambda target: item_ops.upsert_items(target, items_with_ids, run.settings),
        revisited=item_ops.find_changed_item_keys(existing, items_with_ids),
        written=item_ops.build_new_items(items_with_ids, run.settings),
    )


def catalog(run: SyncRun) -> DataFrame:
    """Return the run's item catalog. Items must be synced before the first call."""
    return run.save(item_ops.build_item_catalog(run.items.rows), "catalog")


def sync_headers(
    run: SyncRun, payloads: DataFrame, strategy: HeaderUpsert, all_new: bool = False
) -> DataFrame:
    """Upsert headers from valid payloads and return the payloads that have a header, with its ID."""
    headers = (
        run.headers.rows if all_new else run.headers.around(payloads.select("call_key"))
    )
    ids = run.fresh_ids(run.headers, f"{strategy.resource.name}_documents")
    few_new = run.headers.is_long_history and not all_new
    documents = strategy.identify(
        payloads, headers, ids, all_new=all_new, few_new=few_new
    )
    run.headers.upsert(
        lambda target: strategy.upsert(target, documents),
        revisited=documents.filter("NOT is_new").select("call_key"),
        written=strategy.new_headers(documents),
    )
    return documents


def _get_existing_document_ids(documents: DataFrame) -> DataFrame:
    return documents.filter("NOT is_new").select("document_id")


def replace_lines(run: SyncRun, documents: DataFrame, lines: DataFrame) -> None:
    """Replace all lines of the given documents with ``lines``."""
    existing_ids = _get_existing_document_ids(documents)
    run.lines.upsert(
        lambda target: replace_rows(target, lines, "document_id", existing_ids),
        existing_ids,
        lines,
    )


def sync_orders(
    run: SyncRun,
    requests: DataFrame | None,
    *,
    with_items: bool = True,
    all_new: bool = False,
) -> SyncedOrders:
    """Fetch the requested orders, sync their items and headers, then sync their lines.

    If ``all_new`` is set, skip the lookup of existing headers and lines.
    """
    fetched = run.fetch(ORDER, requests)
    orders = valid(fetched)

    def prepare_catalog() -> DataFrame:
        if with_items:
            sync_items(run, build_requests(explode_lines(orders), "stock_code"))
        return catalog(run)

    def sync_order_headers() -> DataFrame:
        return sync_headers(run, orders, OrderHeaderUpsert(run.settings), all_new)

    items, documents = run_concurrently(run.spark, prepare_catalog, sync_order_headers)
    incoming = order_lines.incoming_lines(documents, items, run.settings)
    incoming = run.save(incoming, "incoming_lines")
    run.reject(build_line_rejects(incoming, ORDER))
    ids = run.fresh_ids(run.lines, "new_order_lines")
    existing = run.lines.around(_get_existing_document_ids(documents))
    save = (lambda df, _: df.limit(0)) if all_new else run.save
    lines = order_lines.reconcile_order_lines(
        existing, documents, incoming, ids, run.settings, save
    )
    synced = SyncedOrders(fetched, documents, lines, all_new, run.lines.is_long_history)
    replace_lines(run, documents, synced.flagged_lines)
    return synced


def create_jobs(run: SyncRun, orders: SyncedOrders) -> DataFrame:
    """Commit a job to the outbox for each manufactured line, before any request is sent."""
    candidates = outbox.job_candidates(
        orders.lines, orders.documents, run.items.rows, run.settings
    )
    jobs = outbox.with_job_fields(candidates, run.settings).select(
        "order_key", *outbox.JOB_COLUMNS
    )
    committed_jobs = run.append_now(OUTBOX, jobs)
    run.log(build_request_log_entries(committed_jobs, run.settings))
    return committed_jobs


def send_jobs(run: SyncRun, jobs: DataFrame) -> DataFrame:
    """Send the outbox jobs and return the ERP's acknowledgements."""
    acks = run.call(JOB_PUT, build_requests(jobs, "job_no", "body"))
    run.log(build_response_log_entries(acks, JOB_PUT))
    return acks


def build_accepted_job_requests(acks: DataFrame) -> DataFrame:
    """Build requests to read back the jobs that the ERP accepted."""
    return build_requests(acks.filter(is_successful()), "request_key")


def sync_jobs(run: SyncRun, requests: DataFrame | None) -> SyncedJobs:
    """Fetch the requested jobs and their recipes, and sync their work orders.

    A job without a usable recipe only gets a header. Components are never fetched as items.
    """
    valid_jobs = valid(run.fetch(JOB, requests))
    jobs, recipes, items = run_concurrently(
        run.spark,
        lambda: sync_headers(run, valid_jobs, WorkOrderHeaderUpsert(run.settings)),
        lambda: valid(run.fetch(RECIPE, build_requests(valid_jobs, "stock_code"))),
        lambda: catalog(run),
    )
    recipe_lines = item_ops.resolve_items(work_order_lines.recipe_lines(recipes), items)
    buildable = work_order_lines.buildable_jobs(
        jobs.select(*_BUILD_COLUMNS), recipes, items
    )
    documents, components = run_concurrently(
        run.spark,
        lambda: run.save(
            buildable.select(*_BUILD_COLUMNS, "item_id"), "buildable_jobs"
        ),
        lambda: run.save(
            work_order_lines.compute_work_order_components(jobs, recipe_lines),
            "components",
        ),
    )
    run.reject(build_line_rejects(documents, JOB))
    run.reject(build_line_rejects(recipe_lines, RECIPE))
    existing = lines_of(
        run.lines.around(_get_existing_document_ids(jobs)),
        _get_existing_document_ids(jobs),
    )
    ids = run.fresh_ids(run.lines, "new_job_lines")
    lines = work_order_lines.reconcile_work_order_lines(
        existing, documents, components, ids, run.settings, run.save
    )
    replace_lines(run, jobs, lines)
    return SyncedJobs(jobs, documents, components, lines)


def sync_jobs_for_orders(run: SyncRun, orders: SyncedOrders) -> SyncedJobs:
    """Create and send jobs for the orders, then sync work orders for the jobs the ERP accepts."""
    return sync_jobs(
        run, build_accepted_job_requests(send_jobs(run, create_jobs(run, orders)))
    )
