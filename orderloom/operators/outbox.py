"""Build manufacturing jobs for the ERP outbox and track their delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rules import is_successful, job_quantity
from orderloom.functions.text import cut, fold, job_number, matches
from orderloom.operators.documents import (
    build_document_index,
    lines_of,
    get_stored_order_lines,
)
from orderloom.operators.items import filter_manufactured_lines
from orderloom.operators.joins import anti_join, lookup
from orderloom.operators.payloads import has_lines
from orderloom.operators.responses import latest_value, deduplicate_responses
from orderloom.schemas import RELEASED
from orderloom.settings import Settings

# Maximum lengths of a job's text fields in the ERP.
TEXT_WIDTH, WAREHOUSE_WIDTH = 50, 10
CUSTOMER_FIELDS = ("customer_name", "customer_branch_code", "customer_account_code")
JOB_COLUMNS = (
    "job_no",
    "stock_code",
    *CUSTOMER_FIELDS,
    "progress_date_3",
    "warehouse_code",
    "quantity",
    "body",
)


def job_candidates(
    lines: DataFrame, orders: DataFrame, items: DataFrame, settings: Settings
) -> DataFrame:
    """Return the manufactured lines of synced orders, with the columns needed to build jobs.

    Every such line is included in every sync, even if work has started or the order is cancelled;
    the ERP treats a repeated job number as the same job. ``orders`` are identified payloads. For a
    payload without lines, customer fields are null and the stored header's due date is used.
    """
    customer_columns = (
        F.when(has_lines(), F.col(name)).alias(name) for name in CUSTOMER_FIELDS
    )
    due_date = F.when(has_lines(), F.col("due_date")).otherwise(
        F.col("stored_due_date")
    )
    documents = orders.select(
        "document_id",
        F.col("call_key").alias("order_key"),
        F.coalesce("stored_number", F.rtrim("request_key")).alias("doc_number"),
        due_date.alias("due_date"),
        *customer_columns,
    )
    attributes = ("order_key", "doc_number", "due_date", *CUSTOMER_FIELDS)
    manufactured = filter_manufactured_lines(
        lines_of(lines, documents, *attributes), items, settings
    )
    return manufactured.select(
        *attributes, "line_number", "code", "qty", "from_location"
    )


def with_job_fields(candidates: DataFrame, settings: Settings) -> DataFrame:
    """Add each candidate's job fields, truncated to the ERP's limits, and its JSON ``body``."""
    fields = {
        "job_no": cut(job_number("doc_number", "line_number"), TEXT_WIDTH),
        "stock_code": cut("code", TEXT_WIDTH),
        **{name: cut(name, TEXT_WIDTH) for name in CUSTOMER_FIELDS},
        "progress_date_3": F.col("due_date").cast("string"),
        "warehouse_code": cut("from_location", WAREHOUSE_WIDTH),
        "quantity": job_quantity(F.col("qty")),
    }
    return candidates.withColumns(fields).withColumn("body", _job_body(settings))


def _job_body(settings: Settings) -> Column:
    job = F.struct(
        "job_no",
        F.col("stock_code").alias("job_description"),
        F.lit(settings.job_category).alias("job_category"),
        *CUSTOMER_FIELDS,
        "progress_date_3",
        F.lit(settings.invoice_method).alias("invoice_method"),
        "stock_code",
        "warehouse_code",
        "quantity",
        F.lit(True).alias("active"),
    )
    return F.to_json(F.struct(job.alias("job")), {"ignoreNullFields": "true"})


def find_lines_without_work_order(
    headers: DataFrame, lines: DataFrame, items: DataFrame, settings: Settings
) -> DataFrame:
    """Return released manufactured order lines whose work order is missing or has no lines.

    Each row includes its ``job_key`` and, if an empty work order exists, its ``work_order_id``.
    """
    released = get_stored_order_lines(
        headers.filter(matches("status", RELEASED)), lines
    )
    manufactured = filter_manufactured_lines(released, items, settings).drop(
        "document_id"
    )
    joined = lookup(manufactured, build_document_index(headers, "job_key"), "job_key")
    unmatched = anti_join(joined, lines, "document_id")
    return unmatched.withColumnRenamed("document_id", "work_order_id")


def with_job_key(outbox: DataFrame) -> DataFrame:
    """Add ``job_key``, the normalized job number."""
    return outbox.withColumn("job_key", fold("job_no"))


def resolve_delivery_states(outbox: DataFrame, acks: DataFrame) -> DataFrame:
    """Return the delivery ``state`` of each job number: acknowledged, failed or pending.

    A job stays acknowledged after any successful attempt, even if a later attempt fails.
    """
    sent = with_job_key(outbox).groupBy("job_key").agg(F.count("*").alias("payloads"))
    ack_stats = (
        deduplicate_responses(acks)
        .groupBy(F.col("call_key").alias("job_key"))
        .agg(
            F.count("*").alias("attempts"),
            latest_value("http_status").alias("last_status"),
            F.min(F.when(is_successful(), F.col("fetched_at"))).alias(
                "acknowledged_at"
            ),
        )
    )
    state = (
        F.when(F.isnotnull("acknowledged_at"), "acknowledged")
        .when(F.isnull("attempts"), "pending")
        .otherwise("failed")
    )
    return (
        sent.join(ack_stats, "job_key", "left")
        .withColumn("state", state)
        .fillna(0, "attempts")
    )
