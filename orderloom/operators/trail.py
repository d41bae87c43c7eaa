"""Build the audit trail for a sync: payload log entries and reject records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.common import timestamp_ntz_literal
from orderloom.functions.rules import is_successful
from orderloom.operators.joins import anti_join_history, union_all
from orderloom.operators.responses import deduplicate_responses
from orderloom.resources import JOB_PUT, ORDER, Resource
from orderloom.schemas import PAYLOAD_LOG, REJECT_SCHEMA, REJECTS, conform_to_schema
from orderloom.settings import Settings
from orderloom.sources.store import TableStore

JOB_REQUEST_LABEL = "job_request"
UNRESOLVED_ITEM = "unresolved_item"


def build_response_log_entries(responses: DataFrame, resource: Resource) -> DataFrame:
    """Build an entry for each response that must be logged, keyed by ``resource`` and ``seq``."""
    to_log = responses if resource.always_logged else responses.filter(~is_successful())
    return _build_log_entries(deduplicate_responses(to_log), resource, "body")


def build_sync_log_entries(parsed: DataFrame, resource: Resource) -> DataFrame:
    """Build response log entries from the output of ``parse_for_sync``."""
    return _build_log_entries(parsed.filter("for_log"), resource, "logged_body")


def _build_log_entries(
    responses: DataFrame, resource: Resource, body_column: str
) -> DataFrame:
    label = F.lit(resource.log_label)
    if resource is ORDER:
        label = F.concat_ws("", label, "request_key")
    return responses.select(
        F.col("fetched_at").alias("logged_at"),
        F.col(body_column).alias("payload"),
        label.alias("log_label"),
        F.lit(resource.name).alias("resource"),
        "seq",
    )


def build_request_log_entries(outbox: DataFrame, settings: Settings) -> DataFrame:
    """Build a log entry for each outgoing job request. Requests have no ``seq``."""
    return outbox.select(
        timestamp_ntz_literal(settings.run_time).alias("logged_at"),
        F.col("body").alias("payload"),
        F.lit(JOB_REQUEST_LABEL).alias("log_label"),
        F.lit(JOB_PUT.name).alias("resource"),
        F.lit(None).cast("bigint").alias("seq"),
    )


def build_payload_rejects(parsed: DataFrame, resource: Resource) -> DataFrame:
    """Build a reject record for each invalid payload."""
    invalid = parsed.filter("reason IS NOT NULL").select("seq", "call_key", "reason")
    return conform_to_schema(
        invalid.withColumn("resource", F.lit(resource.name)), REJECT_SCHEMA
    )


def build_line_rejects(resolved: DataFrame, resource: Resource) -> DataFrame:
    """Build a reject record for each payload line skipped because its code matches no item."""
    labels = {"resource": F.lit(resource.name), "reason": F.lit(UNRESOLVED_ITEM)}
    return conform_to_schema(
        resolved.filter("item_id IS NULL").withColumns(labels), REJECT_SCHEMA
    )


def filter_unrecorded(entries: DataFrame, recorded: DataFrame | None) -> DataFrame:
    """Return the log entries or rejects for responses that are not yet in ``recorded``."""
    return anti_join_history(entries, recorded, ["resource", "seq"])


def get_new_audit_records(
    store: TableStore, log_entries: Sequence[DataFrame], rejects: Sequence[DataFrame]
) -> dict[str, DataFrame]:
    """Return the log entries and rejects to append, by table, skipping recorded responses."""
    return {
        table: filter_unrecorded(union_all(dfs), store.get(table))
        for table, dfs in ((PAYLOAD_LOG, log_entries), (REJECTS, rejects))
        if dfs
    }
