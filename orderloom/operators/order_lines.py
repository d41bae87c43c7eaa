"""Reconcile stored sales order lines with the ERP, preserving lines where work has started.

Logically, four steps run in sequence for each order: delete lines removed from the ERP, insert
missing lines, update unworked lines, and flag duplicate items. Throughout this module, ``orders``
are valid payloads identified by ``headers``, and ``incoming`` are their lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.rules import (
    audit_columns,
    guarded_quantity,
    is_deletable,
    is_updatable,
    picking_location,
)
from orderloom.functions.text import cut
from orderloom.operators.documents import (
    as_new_lines,
    lines_of,
    with_line_ids,
    with_line_no,
)
from orderloom.operators.ids import IdAllocator
from orderloom.operators.items import resolve_items
from orderloom.operators.joins import lookup, update_where, null_aware_anti_join
from orderloom.operators.payloads import explode_lines, has_lines
from orderloom.operators.screening import sparse_lookup
from orderloom.schemas import QUANTITY_TYPE
from orderloom.settings import Settings
from orderloom.sources.scratch import SaveFn, materialize

COMMENT_WIDTH = 50
LINE_KEY = ["document_id", "line_no"]
# Columns copied directly from the payload line. Quantity goes through ``guarded_quantity`` first.
SYNCED_COLUMNS = ("item_id", "uom", "line_comment", "from_location")


def payload_lines(orders: DataFrame, settings: Settings) -> DataFrame:
    """Explode orders into lines, adding the unit, comment and location in their stored format."""
    return explode_lines(orders).withColumns(
        {
            "ordered": F.col("ordered").cast(QUANTITY_TYPE),
            "uom": F.col("measure"),
            "line_comment": cut("description", COMMENT_WIDTH),
            "from_location": picking_location("warehouse", settings),
        }
    )


def incoming_lines(
    orders: DataFrame, catalog: DataFrame, settings: Settings, *extra_columns: str
) -> DataFrame:
    """Return payload lines with items resolved where possible, keeping ``extra_columns``."""
    resolved = resolve_items(payload_lines(orders, settings), catalog)
    source_columns = ("call_key", "seq", "pos", "stock_code")
    return resolved.select(
        *LINE_KEY, *source_columns, "ordered", *SYNCED_COLUMNS, *extra_columns
    )


def is_fully_numbered() -> Column:
    """Check that every order line has a number. An unnumbered line could match any stored line."""
    return F.forall("lines.line_no", lambda line_no: line_no.isNotNull())


def match_payload_lines(lines: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add each line's payload match count (``times_sent``) and last resolved match (``sent``)."""
    resolved_pos = F.when(F.isnotnull("item_id"), F.col("pos"))
    incoming_by_key = incoming.groupBy(LINE_KEY).agg(
        F.count("*").alias("times_sent"),
        F.max_by(F.struct("pos", "ordered", *SYNCED_COLUMNS), resolved_pos).alias(
            "sent"
        ),
    )
    return lookup(with_line_no(lines), incoming_by_key, LINE_KEY)


def get_retained_lines(
    lines: DataFrame, orders: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Match the orders' stored lines and drop deletable lines that the ERP definitely removed."""
    flags = {"has_lines": has_lines(), "is_fully_numbered": is_fully_numbered()}
    matched = match_payload_lines(
        lines_of(lines, orders.withColumns(flags), *flags), incoming
    )
    is_omitted = (
        F.col("is_fully_numbered") & F.isnotnull("line_no") & F.isnull("times_sent")
    )
    return matched.filter(~(is_deletable() & (is_omitted | ~F.col("has_lines"))))


def update_unworked_lines(matched: DataFrame, settings: Settings) -> DataFrame:
    """Update matched lines from ``sent`` where work has not started."""
    updates = {name: F.col(f"sent.{name}") for name in SYNCED_COLUMNS}
    updates |= {
        "qty": guarded_quantity(F.col("sent.ordered")),
        **audit_columns(settings),
    }
    return update_where(matched, F.isnotnull("sent") & is_updatable(), updates)


def as_order_lines(
    incoming: DataFrame, settings: Settings, *extra_columns: str
) -> DataFrame:
    """Convert payload lines to new stored lines, keeping ``extra_columns``."""
    column_mapping = {"line_number": F.col("line_no"), "qty": F.col("ordered")}
    return as_new_lines(incoming.withColumns(column_mapping), settings, *extra_columns)


def new_order_lines(
    stored: DataFrame, incoming: DataFrame, settings: Settings
) -> DataFrame:
    """Build rows to insert, without IDs, for resolved payload lines that are definitely new."""
    resolved = incoming.filter("item_id IS NOT NULL")
    return as_order_lines(
        null_aware_anti_join(resolved, with_line_no(stored), *LINE_KEY), settings
    )


def find_duplicate_items(lines: DataFrame) -> DataFrame:
    """Return items on multiple lines of a document, with the line count as ``item_lines``."""
    grouped = lines.dropna(subset=["document_id", "item_id"]).groupBy(
        "document_id", "item_id"
    )
    return grouped.agg(F.count("*").alias("item_lines")).filter("item_lines > 1")


def flag_multiple_entries(lines: DataFrame, use_prefilter: bool = False) -> DataFrame:
    """Set ``multiple_entries`` and add ``item_lines``. Lines without an item keep their flag.

    ``use_prefilter`` adds a scan to avoid shuffling lines whose item is not duplicated.
    """
    join_fn = sparse_lookup if use_prefilter else lookup
    counted = join_fn(lines, find_duplicate_items(lines), ["document_id", "item_id"])
    updates = {
        "multiple_entries": F.isnotnull("item_lines"),
        "item_lines": F.coalesce("item_lines", F.lit(1)),
    }
    return update_where(counted, F.isnotnull("item_id"), updates).select(
        *lines.columns, "item_lines"
    )


def reconcile_order_lines(
    lines: DataFrame,
    orders: DataFrame,
    incoming: DataFrame,
    id_allocator: IdAllocator,
    settings: Settings,
    save: SaveFn = materialize,
) -> DataFrame:
    """Apply deletes, inserts and updates to the orders' lines, without flagging duplicate items.

    Updates never change a line number, so deletes and updates share a single pass. This is the
    only full scan of the line table.
    """
    retained = get_retained_lines(lines, orders.filter("NOT is_new"), incoming)
    updated = update_unworked_lines(retained, settings)
    existing = save(updated.select(lines.columns), "kept_order_lines")
    inserts = _update_duplicate_lines(
        new_order_lines(existing, incoming, settings), settings
    )
    return existing.unionByName(with_line_ids(inserts, id_allocator))


def _update_duplicate_lines(new_lines: DataFrame, settings: Settings) -> DataFrame:
    """Update each new line from the last line with the same line number.

    Each window partition is bounded by the size of a single payload.
    """
    window = Window.partitionBy("document_id", "line_number").orderBy(F.desc("pos"))
    last_line = F.first(F.struct(F.col("qty").alias("ordered"), *SYNCED_COLUMNS)).over(
        window
    )
    matched = with_line_no(new_lines).withColumn(
        "sent", F.when(F.isnotnull("line_no"), last_line)
    )
    return update_unworked_lines(matched, settings).select(new_lines.columns)
