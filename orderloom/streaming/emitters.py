"""Streams that emit each record once, using their append-only output table as their only state."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.rules import is_manufactured
from orderloom.functions.text import fold, job_number
from orderloom.operators.documents import filter_unknown_documents
from orderloom.operators.items import build_item_catalog, resolve_items
from orderloom.operators.joins import anti_join_history
from orderloom.operators.order_lines import payload_lines
from orderloom.operators.outbox import with_job_fields
from orderloom.operators.payloads import parse_all, valid
from orderloom.operators.reports import report_rows
from orderloom.operators.responses import RESPONSE_ORDER, get_first_per_key
from orderloom.resources import ORDER, REPORT, Resource
from orderloom.settings import DEFAULTS, Settings
from orderloom.sources.scratch import materialize
from orderloom.streaming.runner import DRAIN_TRIGGER, Pace, StreamJob

_JOB_DEDUP_KEY = (
    "job_key",
    "item_id",
    "quantity",
    "warehouse_key",
    "due_date",
    "customer_key",
)


def _emit_deduplicated(
    job: StreamJob,
    resource: Resource,
    build_candidates: Callable[[DataFrame], DataFrame],
    dedup_columns: Sequence[str],
) -> DataFrame:
    """Build rows from valid payloads and append the first per dedup key to the job's table."""

    def with_dedup_key(df: DataFrame) -> DataFrame:
        # Wrap the columns in a struct to make the comparison null-safe.
        return df.withColumn("identity", F.struct(*dedup_columns))

    def process_batch(batch_df: DataFrame, commit: str) -> None:
        candidates_df = build_candidates(valid(parse_all(batch_df, resource)))
        new_df = get_first_per_key(
            candidates_df, dedup_columns, [*RESPONSE_ORDER, "pos"]
        ).drop("pos")
        emitted_df = job.store.get(job.name)
        if emitted_df is not None:
            unmatched_df = anti_join_history(
                with_dedup_key(materialize(new_df)),
                with_dedup_key(emitted_df),
                "identity",
            )
            new_df = unmatched_df.drop("identity")
        job.store.commit(commit, append={job.name: new_df})

    job.for_each_batch(job.responses(resource), process_batch)
    return job.store.read(job.name)


def stream_new_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = DRAIN_TRIGGER,
) -> DataFrame:
    """Append each reported order number that has no header to ``new_orders``, exactly once."""
    job = StreamJob(spark, data_dir, out_dir, "new_orders", pace)
    headers = job.inputs.headers

    def find_new_orders(reports: DataFrame) -> DataFrame:
        return filter_unknown_documents(
            report_rows(reports).drop("wrapper_name"), headers, "order_key"
        )

    return _emit_deduplicated(job, REPORT, find_new_orders, ["order_key"]).select(
        "order_key", "reference", "seq"
    )


def stream_job_outbox(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = DRAIN_TRIGGER,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append a job to ``streamed_jobs`` for each incoming order line with a manufactured item.

    A job is re-emitted only for a combination of item, quantity, warehouse, due date and customer
    not yet emitted for it. The written rows also include the JSON body and the fetch timestamp.
    """
    job = StreamJob(spark, data_dir, out_dir, "streamed_jobs", pace)
    manufactured_items = build_item_catalog(job.inputs.items).filter(
        is_manufactured("item_category", settings)
    )
    products = materialize(manufactured_items)

    def build_jobs(orders: DataFrame) -> DataFrame:
        resolved_df = resolve_items(payload_lines(orders, settings), products)
        lines = resolved_df.filter("item_id IS NOT NULL")
        stored_schema_columns = {
            "doc_number": F.rtrim("request_key"),
            "line_number": F.col("line_no"),
            "code": F.col("item_code"),
            "qty": F.col("ordered"),
        }
        key_columns = {
            "job_key": job_number("call_key", "line_no"),
            "warehouse_key": fold("from_location"),
            "customer_key": fold("customer_account_code"),
        }
        candidates_df = with_job_fields(
            lines.withColumns(stored_schema_columns | key_columns), settings
        )
        return candidates_df.select(
            *_JOB_DEDUP_KEY, *RESPONSE_ORDER, "pos", "job_no", "body"
        )

    return _emit_deduplicated(job, ORDER, build_jobs, _JOB_DEDUP_KEY).select(
        *_JOB_DEDUP_KEY, "seq"
    )
