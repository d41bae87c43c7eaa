"""Change feeds that preview a sync, for review or for merging into tables with row updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.common import any_of
from orderloom.functions.text import is_distinct_from
from orderloom.operators import items as item_ops
from orderloom.operators import order_lines
from orderloom.operators.documents import lines_of
from orderloom.operators.joins import anti_join, lookup, replace_rows
from orderloom.plans.sync import steps
from orderloom.plans.sync.run import SyncRun
from orderloom.resources import ITEM
from orderloom.schemas import LINE_SCHEMA
from orderloom.settings import DEFAULTS, Settings
from orderloom.sources.inputs import InputTables
from orderloom.sources.store import write_table


def item_change_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the field-level changes an item sync would make, since it leaves no audit trail."""
    inputs = InputTables(spark, data_dir)
    fields = F.lit(list(item_ops.SYNCED_COLUMNS))
    values = F.array(*(F.col(name).cast("string") for name in item_ops.SYNCED_COLUMNS))
    incoming = item_ops.get_latest_incoming_items(inputs.current(ITEM)).select(
        "item_key", "seq", values.alias("new_value")
    )
    stored = item_ops.with_item_key(inputs.items).select(
        "item_key", F.col("id").alias("stored_id"), values.alias("old_value")
    )
    joined = lookup(stored, incoming, "item_key", "inner").unionByName(
        anti_join(incoming, stored, "item_key"), allowMissingColumns=True
    )
    feed = joined.select("*", F.posexplode(fields).alias("pos", "field")).select(
        "item_key",
        "stored_id",
        F.when(F.isnull("stored_id"), "insert")
        .otherwise("update")
        .alias("change_type"),
        "field",
        F.get("old_value", "pos").alias("old_value"),
        F.get("new_value", "pos").alias("new_value"),
        "seq",
    )
    return write_table(
        out_dir, "item_changes", feed.filter(is_distinct_from("old_value", "new_value"))
    )


def order_line_change_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the net inserts, updates and deletes of a sales order sync, without publishing it.

    Changes to audit columns alone are ignored. The output table ``order_line_changes`` also holds
    each change's ``id`` and full ``new_row``, which ``merge_line_changes`` requires.
    """
    run = SyncRun.open(spark, data_dir, out_dir, "line_changes", settings)
    synced = steps.sync_orders(run, None)

    def build_row_images(lines: DataFrame, prefix: str) -> DataFrame:
        return item_ops.lookup_item_key(lines, run.items.rows).select(
            "id",
            "document_id",
            F.struct(*LINE_SCHEMA).alias(f"{prefix}_row"),
            F.col("item_key").alias(f"{prefix}_item_key"),
        )

    before = build_row_images(lines_of(run.lines.before, synced.documents), "old")
    compare_columns = (*order_lines.SYNCED_COLUMNS, "id", "qty", "multiple_entries")
    changed = before.join(
        build_row_images(synced.flagged_lines, "new"), ["id", "document_id"], "full"
    ).filter(
        any_of(
            is_distinct_from(f"old_row.{name}", f"new_row.{name}")
            for name in compare_columns
        )
    )
    change_type = (
        F.when(F.isnull("old_row"), "insert")
        .when(F.isnull("new_row"), "delete")
        .otherwise("update")
    )
    feed = lines_of(changed, synced.documents, "call_key").select(
        F.col("call_key").alias("order_key"),
        change_type.alias("change_type"),
        F.col("old_row.id").alias("stored_id"),
        F.coalesce("new_row", "old_row")["line_number"].alias("line_number"),
        "old_item_key",
        "new_item_key",
        F.col("old_row.qty").alias("old_qty"),
        F.col("new_row.qty").alias("new_qty"),
        F.col("old_row.from_location").alias("old_from_location"),
        F.col("new_row.from_location").alias("new_from_location"),
        "id",
        "new_row",
    )
    return write_table(run.store.root, "order_line_changes", feed).drop("id", "new_row")


def merge_line_changes(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a persisted order line change feed into the line table and return the result."""
    upserts = changes.filter("new_row IS NOT NULL").select("new_row.*")
    return replace_rows(lines, upserts, "id", changes)
