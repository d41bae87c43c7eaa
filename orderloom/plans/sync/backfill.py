"""Backfill sales orders from their full version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.documents import lines_of
from orderloom.operators.headers import OrderHeaderUpsert
from orderloom.operators.joins import lookup
from orderloom.operators.order_lines import flag_multiple_entries
from orderloom.operators.payloads import has_lines, parse_all, valid
from orderloom.operators.replay import replay_order_lines
from orderloom.operators.responses import (
    RESPONSE_ORDER,
    get_first_per_key,
    get_latest_per_key,
)
from orderloom.operators.trail import build_payload_rejects
from orderloom.plans.sync import steps
from orderloom.plans.sync.results import ORDER_LINE_COLUMNS, enrich_synced_lines
from orderloom.plans.sync.run import SyncRun
from orderloom.resources import ORDER
from orderloom.schemas import LINE_SCHEMA
from orderloom.settings import DEFAULTS, Settings


def replay_order_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill the warehouse as if every valid order version had been synced sequentially.

    Items are not synced. Returns the final lines of these orders, each with the ``seq`` of the
    response that last wrote it. The number of passes does not grow with the history length.
    """
    run = SyncRun.open(spark, data_dir, out_dir, "replay", settings)
    parsed = run.save(parse_all(run.inputs.responses(ORDER), ORDER), "versions")
    run.reject(build_payload_rejects(parsed, ORDER))
    versions = valid(parsed)
    header_upsert = OrderHeaderUpsert(settings)

    # Headers depend only on whether lines exist, so prune the array to one line number.
    header_versions = versions.withColumn("lines", F.slice("lines.line_no", 1, 1))
    # Create each header from the first version with lines, then update it from the latest one.
    first_versions = get_first_per_key(
        header_versions, ["call_key"], [~has_lines(), *RESPONSE_ORDER]
    )
    documents = steps.sync_headers(run, first_versions, header_upsert)
    latest_versions = get_latest_per_key(
        header_versions.filter(has_lines()), "call_key"
    )
    existing_docs = documents.filter("NOT is_new")
    run.headers.upsert(
        lambda df: header_upsert.update(df, latest_versions),
        existing_docs.select("call_key"),
    )

    replayed = replay_order_lines(
        lines_of(run.lines.around(existing_docs.select("document_id")), existing_docs),
        lookup(
            versions, documents.select("call_key", "document_id"), "call_key", "inner"
        ),
        steps.catalog(run),
        run.fresh_ids(run.lines, "new_order_lines"),
        settings,
    )
    lines = flag_multiple_entries(
        run.save(replayed, "replayed_lines"), run.lines.is_long_history
    )
    steps.replace_lines(run, documents, lines.select(*LINE_SCHEMA))
    run.publish()
    enriched_lines = enrich_synced_lines(run, lines, documents, "order_key")
    return enriched_lines.select("order_key", *ORDER_LINE_COLUMNS, "written_seq")
