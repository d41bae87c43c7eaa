"""Resolve codes against the item master and upsert ERP stock items into it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rules import audit_columns, is_manufactured, item_is_active
from orderloom.functions.text import fold
from orderloom.operators.ids import IdAllocator
from orderloom.operators.joins import lookup, update_matching
from orderloom.operators.responses import get_latest_per_key
from orderloom.schemas import ITEM_SCHEMA, conform_to_schema
from orderloom.settings import Settings

# The ERP is the source of truth for these columns. A sync overwrites them, even with nulls.
SYNCED_COLUMNS = ("code", "description", "uom", "category", "item_type", "is_active")


def with_item_key(items: DataFrame) -> DataFrame:
    """Add ``item_key``, the normalized code, to stored items."""
    return items.withColumn("item_key", fold("code"))


def build_item_catalog(items: DataFrame) -> DataFrame:
    """Build a lookup table with one item per ``item_key``, keeping the lowest id."""
    attributes = ("code", "uom", "category", "is_active")
    return (
        with_item_key(items.filter("code IS NOT NULL"))
        .groupBy("item_key")
        .agg(
            F.min("id").alias("item_id"),
            *(F.min_by(name, "id").alias(f"item_{name}") for name in attributes),
        )
    )


def resolve_items(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the catalog's columns for each line's ``stock_code``, null if no item matches."""
    return lookup(lines.withColumn("item_key", fold("stock_code")), catalog, "item_key")


def lookup_item_key(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``item_key`` for each line's ``item_id``, null if no item matches."""
    keys = items.select(F.col("id").alias("item_id"), fold("code").alias("item_key"))
    return lookup(lines, keys, "item_id")


def filter_manufactured_items(items: DataFrame, settings: Settings) -> DataFrame:
    """Return the made-to-order items."""
    return items.filter(is_manufactured("category", settings))


def filter_manufactured_lines(
    lines: DataFrame, items: DataFrame, settings: Settings
) -> DataFrame:
    """Return the lines for made-to-order items, adding the item's ``code``."""
    manufactured = filter_manufactured_items(items, settings).select(
        F.col("id").alias("item_id"), "code"
    )
    return lookup(lines, manufactured, "item_id", "inner")


def extract_item_values(payloads: DataFrame) -> DataFrame:
    """Map item payloads to the item master's column names.

    An item is identified by the code in the payload, regardless of which code was requested.
    Payloads without a code are dropped.
    """
    return payloads.filter("stock_code IS NOT NULL").select(
        fold("stock_code").alias("item_key"),
        "seq",
        "fetched_at",
        F.col("stock_code").alias("code"),
        F.col("stock_description").alias("description"),
        F.col("measure").alias("uom"),
        F.col("stock_category").alias("category"),
        F.col("product_group").alias("item_type"),
        item_is_active("active").alias("is_active"),
        F.col("id").alias("erp_identification"),
    )


def get_latest_incoming_items(payloads: DataFrame) -> DataFrame:
    """Return the latest values for each item in the payloads."""
    return get_latest_per_key(extract_item_values(payloads), "item_key")


def assign_item_ids(
    incoming: DataFrame, items: DataFrame, id_allocator: IdAllocator
) -> DataFrame:
    """Add ``is_new`` and ``item_id`` to incoming items. New ids follow ``item_key`` order."""
    resolved = incoming.join(
        build_item_catalog(items).select("item_key", "item_id"), "item_key", "left"
    )
    return id_allocator.assign(
        resolved.withColumn("is_new", F.isnull("item_id")), "item_id", ["item_key"]
    )


def update_items(items: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return all stored items, updating those with an incoming code. Audit columns are unchanged."""
    values = {name: F.col(name) for name in SYNCED_COLUMNS}
    return update_matching(with_item_key(items), incoming, "item_key", values).drop(
        "item_key"
    )


def find_changed_item_keys(items: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``item_key`` of each stored item whose values ``update_items`` would change."""
    values = F.struct(*SYNCED_COLUMNS)
    updates = incoming.select("item_key", values.alias("new"))
    joined = lookup(with_item_key(items), updates, "item_key", "inner")
    return joined.filter(F.col("new") != values).select("item_key")


def build_new_items(resolved: DataFrame, settings: Settings) -> DataFrame:
    """Build an item row for each incoming code that is not yet stored."""
    values = {
        "id": F.col("item_id"),
        "formatted_code": F.col("code"),
        **audit_columns(settings),
    }
    return conform_to_schema(resolved.filter("is_new").withColumns(values), ITEM_SCHEMA)


def upsert_items(
    items: DataFrame, resolved: DataFrame, settings: Settings
) -> DataFrame:
    """Return the item table with updates and inserts applied."""
    return update_items(items, resolved).unionByName(
        build_new_items(resolved, settings)
    )
