"""Filter lines for the ERP's open-order report and extract order numbers from it."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import fold, matches
from orderloom.operators.payloads import explode_lines
from orderloom.schemas import CANCELLED, COMPLETE


@dataclass(frozen=True)
class ReportFilter:
    """Filter criteria for the report's order lines. The defaults match those used for polling."""

    entered_from: date | None = None
    entered_to: date | None = None
    include_zero_lines: bool = False
    include_completed: bool = False
    include_cancelled: bool = False

    def lines(self, orders: DataFrame) -> DataFrame:
        """Return the order payload lines that match this filter."""
        if self.entered_from is not None:
            orders = orders.filter(F.col("document_date") >= self.entered_from)
        if self.entered_to is not None:
            orders = orders.filter(F.col("document_date") <= self.entered_to)
        if not self.include_completed:
            orders = orders.filter(~matches("status", COMPLETE))
        if not self.include_cancelled:
            orders = orders.filter(~matches("status", CANCELLED))
        lines = explode_lines(orders)
        return lines if self.include_zero_lines else lines.filter("ordered != 0")


def report_rows(reports: DataFrame) -> DataFrame:
    """Return report lines that reference an order, with its normalized number as ``order_key``."""
    order_refs = explode_lines(reports).filter("reference IS NOT NULL")
    return order_refs.select(
        "seq",
        "pos",
        "fetched_at",
        "wrapper_name",
        "reference",
        fold("reference").alias("order_key"),
    )


def get_reported_orders(reports: DataFrame) -> DataFrame:
    """Return one row per reported order, with a reference, row count and first/last seen times."""
    return (
        report_rows(reports)
        .groupBy("order_key")
        .agg(
            F.min("reference").alias("reference"),
            F.count("*").alias("report_rows"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
