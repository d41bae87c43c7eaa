"""Row-level business rules for the ERP sync."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.common import timestamp_ntz_literal
from orderloom.functions.text import ColumnOrName, matches
from orderloom.schemas import CANCELLED, COMPLETE, QUANTITY_TYPE, RELEASED
from orderloom.settings import Settings


def is_successful(http_status: ColumnOrName = "http_status") -> Column:
    """Check for HTTP 200. Anything else, including 201 or a timeout (null), is a failure."""
    return F.equal_null(http_status, F.lit(200))


def route(http_status: ColumnOrName = "http_status") -> Column:
    """Route a response to ``ok`` for parsing or ``failed`` for retry."""
    return F.when(is_successful(http_status), "ok").otherwise("failed")


def order_status(erp_status: ColumnOrName) -> Column:
    """Map an ERP order status to a warehouse status: released unless cancelled or complete."""
    is_closed = matches(erp_status, CANCELLED, COMPLETE)
    return F.when(is_closed, F.upper(F.rtrim(erp_status))).otherwise(RELEASED)


def job_status(active: Column) -> Column:
    """Map an ERP job's active flag to a warehouse status: released if true, otherwise complete."""
    return F.when(active, RELEASED).otherwise(COMPLETE)


def item_is_active(active: ColumnOrName) -> Column:
    """Check whether an item's active flag matches ``true``; ``1``, ``yes`` and null do not."""
    return matches(active, "true")


def is_manufactured(category: ColumnOrName, settings: Settings) -> Column:
    """Check whether items in this category are made to order."""
    return matches(category, *settings.manufactured_categories)


def picking_location(warehouse: ColumnOrName, settings: Settings) -> Column:
    """Resolve an order line's picking warehouse. Aliases do not apply to headers or jobs."""
    aliases = (
        F.when(matches(warehouse, old), new) for old, new in settings.warehouse_aliases
    )
    return F.coalesce(*aliases, warehouse)


def is_deletable(action_qty: ColumnOrName = "action_qty") -> Column:
    """Check whether a line can be deleted: its worked quantity must be 0, not unknown (null)."""
    return F.equal_null(action_qty, F.lit(0))


def worked_quantity(action_qty: ColumnOrName = "action_qty") -> Column:
    """Return the quantity already worked on a line, defaulting to 0."""
    return F.coalesce(action_qty, F.lit(0))


def is_updatable(action_qty: ColumnOrName = "action_qty") -> Column:
    """Check whether an order line can be updated: it must have no recorded work."""
    return worked_quantity(action_qty) == 0


def guarded_quantity(new_qty: Column) -> Column:
    """Return ``new_qty``, falling back to ``qty`` if it is null or below the worked quantity."""
    return F.when(new_qty >= worked_quantity(), new_qty).otherwise(F.col("qty"))


def truncate_quantity(quantity: Column) -> Column:
    """Truncate a quantity toward zero."""
    return (quantity - quantity % 1).cast(QUANTITY_TYPE)


def job_quantity(quantity: Column) -> Column:
    """Truncate a job quantity to an int (2.9 becomes 2), returning null on 32-bit overflow."""
    return truncate_quantity(quantity).try_cast("int")


def component_demand(quantity: ColumnOrName) -> Column:
    """Compute how much of a recipe line's component is needed for ``quantity`` of the product.

    The decimal types round the ratio to 19 places, the product to 6 and the result to 5, so
    the order of operations matters. Returns null on overflow.
    """
    per_unit = F.try_divide("quantity_required", "recipe_yield")
    return F.try_multiply(per_unit, quantity).try_cast(QUANTITY_TYPE)


def audit_columns(settings: Settings) -> dict[str, Column]:
    """Return the audit columns for rows written by this run."""
    return {
        "audit_date": timestamp_ntz_literal(settings.run_time),
        "audit_user": F.lit(settings.audit_user),
    }
