"""Previews of how the sync parses payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.payloads import explode_lines, has_lines, parse_all
from orderloom.operators.reports import report_rows
from orderloom.resources import ITEM, JOB, ORDER, RECIPE, REPORT
from orderloom.sources.inputs import InputTables


def unwrapped_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that have an order number from all valid report pages."""
    return report_rows(InputTables(spark, data_dir).versions(REPORT))


def item_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed fields of each current item payload."""
    return (
        InputTables(spark, data_dir)
        .current(ITEM)
        .select("call_key", "seq", *ITEM.fields)
    )


def job_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed fields of each current job."""
    return (
        InputTables(spark, data_dir).current(JOB).select("call_key", "seq", *JOB.fields)
    )


def order_header_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header fields of each order's current payload, skipping payloads without lines."""
    orders = InputTables(spark, data_dir).current(ORDER).filter(has_lines())
    return orders.select("call_key", "seq", *ORDER.fields)


def order_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode current orders into one row per line, including the header fields."""
    lines = explode_lines(InputTables(spark, data_dir).current(ORDER))
    return lines.select("call_key", "pos", *ORDER.fields, *ORDER.line_fields)


def recipe_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all valid recipe versions into one row per line, including the recipe yield."""
    lines = explode_lines(InputTables(spark, data_dir).versions(RECIPE))
    return lines.select("call_key", "seq", "pos", *RECIPE.fields, *RECIPE.line_fields)


def order_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each successful order response with its typed fields or its rejection reason."""
    parsed = parse_all(InputTables(spark, data_dir).responses(ORDER), ORDER)
    fields = (
        F.when(F.isnull("reason"), F.col(name)).alias(name) for name in ORDER.fields
    )
    return parsed.select("call_key", "seq", "reason", *fields)
