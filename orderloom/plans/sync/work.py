"""Merge warehouse work quantities into the published lines. Lines with work are protected."""

from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import is_distinct_from
from orderloom.operators.joins import replace_rows
from orderloom.operators.screening import KeyPrefilter
from orderloom.schemas import LINE_SCHEMA, LINES, QUANTITY_TYPE
from orderloom.sources.inputs import InputTables
from orderloom.sources.pending import PendingTable
from orderloom.sources.scratch import materialize
from orderloom.sources.store import BucketedTable, TableStore

_COMMIT_PREFIX = "recorded_work-"


def record_work(
    store: TableStore, records: DataFrame, source: str | None = None
) -> DataFrame:
    """Update ``action_qty`` on the published lines from ``records``, matching on ``id``.

    Other columns are unchanged. If ``records`` has a ``document_id`` column, it is part of the
    join key. Unmatched records are ignored, and multiple records for a line resolve to the maximum
    quantity. Returns the changed lines, so reapplying the same records returns no rows.
    """

    def raise_not_published() -> BucketedTable:
        raise ValueError(f"{store.root} has no published lines to record work on")

    lines = PendingTable(LINES, store, store.last_commit, raise_not_published)
    key_columns = [name for name in ("id", "document_id") if name in records.columns]
    join_key = F.struct(
        *(F.col(name).cast("bigint").alias(name) for name in key_columns)
    ).alias("line")
    quantities = records.groupBy(join_key).agg(
        F.max("action_qty").cast(QUANTITY_TYPE).alias("worked")
    )
    candidates = lines.rows
    if lines.is_long_history:
        candidates = KeyPrefilter(records.select(F.col("id").cast("bigint"))).passing(
            candidates
        )
    stale = (
        candidates.select("*", join_key)
        .join(quantities, "line")
        .filter(is_distinct_from("action_qty", "worked"))
    )
    changed = materialize(
        stale.withColumn("action_qty", F.col("worked")).select(*LINE_SCHEMA)
    )
    lines.upsert(
        lambda target: replace_rows(target, changed, "id"),
        changed.select("document_id"),
    )
    version = replace(lines.next_version(), source=source)
    store.commit(f"{_COMMIT_PREFIX}{uuid4().hex}", replace={LINES: version})
    return changed


def ingest_delivered_work(inputs: InputTables, store: TableStore) -> None:
    """Record work from the input folder's lines if their files changed since the last ingestion.

    An already ingested delivery is skipped, so it never overwrites work recorded later.
    """
    fingerprint = inputs.delivery(LINES) if store.folders(LINES) else None
    if fingerprint and fingerprint != store.source(LINES):
        record_work(store, inputs.delivered(LINES), fingerprint)


def has_recorded_work(store: TableStore) -> bool:
    """Return whether work has ever been recorded on the store's lines."""
    return any(commit.startswith(_COMMIT_PREFIX) for commit in store.commits)
