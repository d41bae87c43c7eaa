"""Sync the item master from a stream of stock item payloads."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import items as item_ops
from orderloom.operators.ids import IdAllocator, stored_id
from orderloom.operators.joins import lookup
from orderloom.operators.payloads import parse_all, valid
from orderloom.operators.responses import (
    get_latest_per_key,
    get_latest_unapplied,
    select_response_positions,
)
from orderloom.resources import ITEM
from orderloom.schemas import ITEMS
from orderloom.settings import DEFAULTS, Settings
from orderloom.sources.scratch import materialize
from orderloom.streaming.runner import (
    DRAIN_TRIGGER,
    Pace,
    StreamJob,
    build_batch_audit_tables,
)

_APPLIED_ITEMS_TABLE = "applied_items"


def stream_item_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = DRAIN_TRIGGER,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert each item's latest valid payload, however late it arrives, publishing every batch.

    Returns the final items, each with the sequence number of its last applied response.
    """
    job = StreamJob(spark, data_dir, out_dir, "item_sync", pace)
    store = job.store
    original_items = job.original(ITEMS)

    def process_batch(batch_df: DataFrame, commit: str) -> None:
        items = job.current(ITEMS)
        batch_settings = pace.settings_for_batch(settings)
        parsed_df = materialize(parse_all(batch_df, ITEM))
        item_values = item_ops.extract_item_values(valid(parsed_df))
        latest_df = get_latest_unapplied(
            item_values, store.get(_APPLIED_ITEMS_TABLE), "item_key"
        )
        stored_items = items.around(item_values.select("item_key"))
        updates_df = item_ops.assign_item_ids(
            latest_df, stored_items, IdAllocator(items.highest["id"])
        )
        changed_keys = item_ops.find_changed_item_keys(stored_items, updates_df)
        items.upsert(
            lambda df: item_ops.upsert_items(df, updates_df, batch_settings),
            changed_keys,
        )
        appends = build_batch_audit_tables(store, ITEM, batch_df, parsed_df) | {
            _APPLIED_ITEMS_TABLE: select_response_positions(updates_df, "item_key")
        }
        store.commit(commit, replace={ITEMS: items.next_version()}, append=appends)

    job.for_each_batch(job.responses(ITEM), process_batch)
    applied_df = get_latest_per_key(
        store.read(_APPLIED_ITEMS_TABLE), "item_key"
    ).selectExpr("item_key", "seq AS applied_seq")
    items = lookup(item_ops.with_item_key(store.read(ITEMS)), applied_df, "item_key")
    original_id = stored_id(original_items.highest["id"])
    return items.select(original_id, *item_ops.SYNCED_COLUMNS, "applied_seq")
