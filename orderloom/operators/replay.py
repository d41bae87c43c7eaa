"""Compute the order lines that result from syncing every order version in sequence, without a loop.

Applying versions one by one requires either a Spark pass per version or an order's full history
in a single task. Neither is needed, because the rules in ``order_lines`` have this structure:

* A version with no null line numbers is a *full snapshot* (``is_sweep``): it deletes the
  untouched lines whose number it omits. Other versions delete nothing.
* The versions containing a line number are grouped into *lifetimes*, separated by full snapshots
  that omit it. Its lines are inserted by the first version in a lifetime that resolves to an
  item, and only a lifetime that no full snapshot has ended contributes to the result.
* Updates are last-write-wins. The quantity comes from the latest update with a valid quantity.
* A stored line without a parseable number *blocks* its document: no further lines are inserted
  until an empty version deletes that line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rules import is_deletable, is_updatable
from orderloom.functions.text import line_value
from orderloom.operators import order_lines
from orderloom.operators.documents import with_line_ids, with_line_no
from orderloom.operators.ids import IdAllocator
from orderloom.operators.joins import (
    lookup,
    semi_join,
    update_where,
    null_aware_anti_join,
)
from orderloom.operators.order_lines import LINE_KEY, SYNCED_COLUMNS
from orderloom.operators.ordered import PrecedingMax, RunningSum, scan
from orderloom.operators.payloads import has_lines
from orderloom.operators.responses import RESPONSE_ORDER
from orderloom.schemas import LINE_SCHEMA
from orderloom.settings import Settings
from orderloom.sources.scratch import materialize


def replay_order_lines(
    stored: DataFrame,
    versions: DataFrame,
    catalog: DataFrame,
    ids: IdAllocator,
    settings: Settings,
) -> DataFrame:
    """Return each document's final lines after replaying ``versions`` (valid order payloads).

    ``stored`` must hold the lines of exactly those documents. The result has the line table's
    columns plus ``written_seq``, the response that last inserted or updated the line. The lines
    are not flagged yet.
    """
    flags = {
        "is_sweep": order_lines.is_fully_numbered().cast("int"),
        "has_lines": has_lines(),
    }
    sequenced = scan(
        versions.select(
            "document_id", "call_key", *RESPONSE_ORDER, "lines"
        ).withColumns(flags),
        ["document_id"],
        RESPONSE_ORDER,
        version=RunningSum(F.lit(1)),
        sweeps=RunningSum(F.col("is_sweep")),
    )
    totals = sequenced.groupBy("document_id").agg(
        F.max("sweeps").alias("all_sweeps"),
        F.max(F.when(F.col("has_lines"), 0).otherwise(F.col("version"))).alias(
            "emptied_at"
        ),
    )
    totals = materialize(totals)
    incoming = materialize(
        order_lines.incoming_lines(
            sequenced, catalog, settings, "version", "sweeps", "is_sweep"
        )
    )
    lifetimes = materialize(_compute_line_lifetimes(incoming))
    existing = materialize(_with_last_sweep(stored, lifetimes, totals))
    retained = existing.filter("last_sweep = all_sweeps")

    inserted = null_aware_anti_join(
        _get_retained_inserts(incoming, lifetimes, existing, totals),
        retained,
        *LINE_KEY
    )
    lineage = {"born": F.col("version"), "written_seq": F.col("seq")}
    new_lines = order_lines.as_order_lines(
        inserted.withColumns(lineage), settings, *lineage
    )
    lines = retained.select(*LINE_SCHEMA, F.lit(0).alias("born")).unionByName(
        with_line_ids(new_lines, ids), allowMissingColumns=True
    )
    return _apply_latest_updates(lines, incoming, lifetimes, settings)


def _has_parseable_line_number() -> Column:
    """Check whether a payload line's number can be parsed after being stored as a string."""
    return line_value(F.col("line_no").cast("string")).isNotNull()


def _compute_line_lifetimes(incoming: DataFrame) -> DataFrame:
    """Return one row per lifetime of a line number.

    ``life`` is the number of earlier full snapshots that omitted the line number.
    """
    resolved_pos = F.when(F.isnotnull("item_id"), F.col("pos"))
    last_resolved = F.max_by(F.struct("version", "ordered"), resolved_pos)
    line_versions = (
        incoming.filter(_has_parseable_line_number())
        .groupBy(*LINE_KEY, "version", "sweeps", "is_sweep")
        .agg(last_resolved.alias("sent"))
    )
    return (
        scan(
            line_versions, LINE_KEY, ["version"], survived=RunningSum(F.col("is_sweep"))
        )
        .groupBy(*LINE_KEY, (F.col("sweeps") - F.col("survived")).alias("life"))
        .agg(
            F.min("sent.version").alias("born"),
            F.max("sweeps").alias("last_sweep"),
            F.max(F.when(F.col("sent.ordered") >= 0, F.col("sent"))).alias("sized"),
        )
    )


def _with_last_sweep(
    stored: DataFrame, lifetimes: DataFrame, totals: DataFrame
) -> DataFrame:
    """Add the last full snapshot that retains each stored line, and its document's ``all_sweeps``.

    Only an empty version deletes an unnumbered line. Nothing before the last empty version can
    affect the result, so ``last_sweep`` is 0 for any line deleted this way.
    """
    first_lifetimes = lifetimes.filter("life = 0").select(*LINE_KEY, "last_sweep")
    joined = lookup(
        lookup(with_line_no(stored), totals, "document_id"), first_lifetimes, LINE_KEY
    )
    never_deleted = ~is_deletable() | (F.isnull("line_no") & (F.col("emptied_at") == 0))
    last_snapshot = F.when(never_deleted, F.col("all_sweeps")).otherwise(
        F.coalesce("last_sweep", F.lit(0))
    )
    return joined.withColumn("last_sweep", last_snapshot)


def _find_blocking_versions(
    resolved: DataFrame, lifetimes: DataFrame, existing: DataFrame
) -> DataFrame:
    """Find the version that permanently blocks each document, and whether the document was empty.

    A line without a number is inserted only into an empty document. A line whose number is too
    long to parse is inserted whenever it appears in a payload.
    """
    candidates = resolved.filter(~_has_parseable_line_number()).select(
        "document_id", "version", "sweeps", F.isnotnull("line_no").alias("always")
    )
    stored_intervals = existing.groupBy("document_id").agg(
        F.max("last_sweep").alias("last_sweep")
    )
    validity_intervals = (
        lifetimes.filter("born IS NOT NULL")
        .select("document_id", F.col("born").alias("version"), "last_sweep")
        .unionByName(stored_intervals.withColumn("version", F.lit(0)))
    )
    events = (
        semi_join(validity_intervals, candidates, "document_id")
        .unionByName(candidates, allowMissingColumns=True)
        .groupBy("document_id", "version")
        .agg(*(F.max(name).alias(name) for name in ("last_sweep", "sweeps", "always")))
    )
    timeline = scan(
        events, ["document_id"], ["version"], held=PrecedingMax(F.col("last_sweep"))
    )
    was_empty = F.coalesce("held", F.lit(-1)) < F.col("sweeps")
    return (
        timeline.filter(F.col("always") | was_empty)
        .groupBy("document_id")
        .agg(
            F.min("version").alias("blocked_at"),
            F.min_by(was_empty, "version").alias("was_empty"),
        )
    )


def _get_retained_inserts(
    incoming: DataFrame, lifetimes: DataFrame, existing: DataFrame, totals: DataFrame
) -> DataFrame:
    """Return the payload lines to insert that no later version deletes.

    A retained stored line may still prevent the insert; the caller checks for that.
    """
    resolved = lookup(
        incoming.filter("item_id IS NOT NULL"), totals, "document_id"
    ).filter("version > emptied_at")
    insert_versions = lifetimes.select(
        *LINE_KEY, F.col("born").alias("version"), "last_sweep"
    )
    candidates = lookup(
        lookup(resolved, insert_versions, [*LINE_KEY, "version"]),
        _find_blocking_versions(resolved, lifetimes, existing),
        "document_id",
    )
    is_retained = F.expr(
        "last_sweep = all_sweeps AND (blocked_at IS NULL OR version <= blocked_at)"
    )
    is_blocking = F.expr("version = blocked_at AND (line_no IS NOT NULL OR was_empty)")
    return candidates.filter(
        F.when(_has_parseable_line_number(), is_retained).otherwise(is_blocking)
    )


def _apply_latest_updates(
    lines: DataFrame, incoming: DataFrame, lifetimes: DataFrame, settings: Settings
) -> DataFrame:
    """Update each line from the latest matching payload line.

    Text columns are read from ``incoming`` to avoid carrying them through ``lifetimes``.
    """
    payload = F.struct("version", "pos", "seq", *SYNCED_COLUMNS).alias("sent")
    line_versions = incoming.filter(
        _has_parseable_line_number() & F.isnotnull("item_id")
    ).select(*LINE_KEY, payload)
    updates = line_versions.unionByName(
        lifetimes.select(*LINE_KEY, "sized"), allowMissingColumns=True
    )
    latest = updates.groupBy(LINE_KEY).agg(
        F.max("sent").alias("sent"), F.max("sized").alias("sized")
    )
    matched = update_where(
        lookup(with_line_no(lines), latest, LINE_KEY),
        F.isnotnull("sent") & is_updatable(),
        {"written_seq": F.col("sent.seq")},
    )
    ordered_qty = F.when(
        F.col("sized.version") >= F.col("born"), F.col("sized.ordered")
    )
    combined = matched.withColumn(
        "sent", F.col("sent").withField("ordered", ordered_qty)
    )
    return order_lines.update_unworked_lines(combined, settings).select(
        *LINE_SCHEMA, "written_seq"
    )
