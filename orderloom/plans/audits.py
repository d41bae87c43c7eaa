"""Data quality audits for skipped records, incomplete syncs and integrity violations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.common import all_true_names, first_true_name
from orderloom.functions.rules import is_manufactured, is_successful
from orderloom.functions.text import fold, matches
from orderloom.operators.documents import (
    filter_documents_by_type,
    get_stored_order_lines,
    with_line_no,
    with_number_key,
)
from orderloom.operators.items import (
    build_item_catalog,
    extract_item_values,
    with_item_key,
)
from orderloom.operators.joins import anti_join, lookup, flag_key_exists, union_all
from orderloom.operators.near_codes import find_one_edit_neighbours
from orderloom.operators.order_lines import LINE_KEY
from orderloom.operators.outbox import find_lines_without_work_order
from orderloom.operators.payloads import explode_lines
from orderloom.operators.work_order_lines import with_product_key
from orderloom.resources import ITEM, JOB, JOB_PUT, ORDER, RECIPE
from orderloom.schemas import (
    CANCELLED,
    HEADERS,
    INPUT,
    ITEMS,
    LINES,
    OUTPUT,
    RELEASED,
    WORK_ORDER,
)
from orderloom.settings import DEFAULTS, Settings
from orderloom.sources.inputs import InputTables
from orderloom.sources.scratch import materialize
from orderloom.sources.store import write_table, write_tables


def unresolved_item_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the order lines, jobs and recipe lines whose stock code matches no warehouse item.

    The cause is ``no_code``, ``not_synced`` if an item sync would add the item, or ``unknown``.
    """
    inputs = InputTables(spark, data_dir)
    lines_by_resource = {
        ORDER: explode_lines(inputs.current(ORDER)),
        JOB: inputs.current(JOB).withColumn("pos", F.lit(0)),
        RECIPE: explode_lines(inputs.current(RECIPE)),
    }
    item_refs = union_all(
        df.select(
            F.lit(resource.name).alias("resource"), "call_key", "pos", "stock_code"
        )
        for resource, df in lines_by_resource.items()
    ).withColumn("item_key", fold("stock_code"))
    unresolved = anti_join(item_refs, with_item_key(inputs.items), "item_key")
    flagged = flag_key_exists(
        unresolved, extract_item_values(inputs.current(ITEM)), "item_key", "in_erp"
    )
    cause = first_true_name(
        no_code=F.isnull("stock_code"), not_synced=F.col("in_erp"), unknown=F.lit(True)
    )
    rejects = flagged.select(
        "resource",
        F.col("call_key").alias("source_key"),
        "pos",
        "stock_code",
        cause.alias("cause"),
    )
    return write_table(out_dir, "rejected_item_lines", rejects)


def suggest_item_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a stored item at edit distance 1 for each unknown code on a current order."""
    inputs = InputTables(spark, data_dir)
    catalog = build_item_catalog(inputs.items)
    line_counts = (
        explode_lines(inputs.current(ORDER))
        .filter("stock_code IS NOT NULL")
        .groupBy(fold("stock_code").alias("item_key"))
        .agg(F.count("*").alias("line_count"))
    )
    unknown = materialize(line_counts.join(catalog, "item_key", "left_anti"))
    return unknown.join(
        find_one_edit_neighbours(unknown, catalog), "item_key", "left"
    ).select(
        "item_key",
        "line_count",
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.col("smallest.item_key").alias("suggested_key"),
        F.col("smallest.item_id").alias("suggested_id"),
    )


def missing_work_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Find released manufactured lines without a usable work order, and report which step failed.

    Their job numbers are written to ``jobs_to_retry``.
    """
    inputs = InputTables(spark, data_dir)
    missing = find_lines_without_work_order(
        inputs.headers, inputs.lines, inputs.items, settings
    )
    acks = (
        inputs.responses(JOB_PUT)
        .groupBy(F.col("call_key").alias("job_key"))
        .agg(F.bool_or(is_successful()).alias("accepted"))
    )
    products = inputs.current(RECIPE).selectExpr("call_key AS product_key")
    jobs = with_product_key(inputs.current(JOB))
    jobs = flag_key_exists(jobs, products, "product_key", "has_recipe")
    fetched_jobs = jobs.selectExpr("call_key AS job_key", "has_recipe")
    cause = first_true_name(
        no_ack=F.isnull("accepted"),
        put_failed=~F.col("accepted"),
        no_job=F.isnull("has_recipe"),
        no_recipe=~F.col("has_recipe"),
        not_synced=F.lit(True),
    )
    findings = materialize(
        lookup(lookup(missing, acks, "job_key"), fetched_jobs, "job_key").select(
            "line_id",
            "doc_number",
            "job_key",
            "work_order_id",
            "item_id",
            "qty",
            cause.alias("cause"),
        )
    )
    write_table(
        out_dir, "jobs_to_retry", findings.select("job_key", "cause").distinct()
    )
    return findings


def orphan_work_orders(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find released work orders whose order line is missing, cancelled or no longer manufactured.

    Make-to-stock jobs have no underscore in their number and are excluded.
    """
    inputs = InputTables(spark, data_dir)
    headers, lines = inputs.headers, inputs.lines
    categories = inputs.items.select(F.col("id").alias("item_id"), "category")
    order_line_flags = (
        lookup(get_stored_order_lines(headers, lines), categories, "item_id")
        .groupBy("job_key")
        .agg(
            F.bool_and(matches("status", CANCELLED)).alias("all_cancelled"),
            F.bool_or(is_manufactured("category", settings)).alias("any_manufactured"),
        )
    )
    work_orders = filter_documents_by_type(headers, WORK_ORDER).filter(
        matches("status", RELEASED) & F.col("doc_number").contains("_")
    )
    reason = first_true_name(
        no_order_line=F.isnull("all_cancelled"),
        order_cancelled=F.col("all_cancelled"),
        not_manufactured=~F.col("any_manufactured"),
    )
    orphans = (
        lookup(with_number_key(work_orders, "job_key"), order_line_flags, "job_key")
        .select("document_id", "doc_number", reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )
    progress = lines.groupBy("document_id").agg(
        F.count_if(matches("line_type", INPUT)).alias("input_lines"),
        F.bool_or(F.col("action_qty") > 0).alias("started"),
    )
    return (
        orphans.join(progress, "document_id", "left")
        .fillna({"input_lines": 0, "started": False})
        .withColumnRenamed("document_id", "work_order_id")
    )


def warehouse_integrity_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the warehouse table rows that violate an integrity constraint the sync relies on.

    Writes the findings and their count per rule.
    """
    inputs = InputTables(spark, data_dir)
    items = inputs.items
    headers = inputs.headers
    lines = inputs.lines
    violations = _audit_items(items), _audit_headers(headers, lines)
    findings = materialize(
        union_all([*violations, _audit_lines(lines, headers, items)])
    )
    counts = findings.groupBy("table_name", "rule_name").agg(
        F.count("*").alias("findings")
    )
    store = write_tables(out_dir, {"audit_findings": findings, "audit_counts": counts})
    return store.read("audit_findings")


def _audit_items(items: DataFrame) -> DataFrame:
    return _find_rule_violations(
        _flag_duplicates(with_item_key(items), ["item_key"]),
        ITEMS,
        null_code=F.isnull("code"),
        repeated_code=F.col("repeated"),
    )


def _audit_headers(headers: DataFrame, lines: DataFrame) -> DataFrame:
    output_count = F.count_if(matches("line_type", OUTPUT)).alias("outputs")
    counts = lines.groupBy(F.col("document_id").alias("id")).agg(output_count)
    return _find_rule_violations(
        _flag_duplicates(with_number_key(headers), ["call_key"]).join(
            counts, "id", "left"
        ),
        HEADERS,
        null_number=F.isnull("doc_number"),
        repeated_number=F.col("repeated"),
        no_lines=F.isnull("outputs"),
        output_count=matches("doc_type", WORK_ORDER) & (F.col("outputs") != 1),
    )


def _audit_lines(lines: DataFrame, headers: DataFrame, items: DataFrame) -> DataFrame:
    flagged = _flag_duplicates(with_line_no(lines), LINE_KEY)
    flagged = lookup(
        flagged, headers.selectExpr("id AS document_id", "id AS header"), "document_id"
    )
    flagged = lookup(
        flagged, items.selectExpr("id AS item_id", "id AS item"), "item_id"
    )
    return _find_rule_violations(
        flagged,
        LINES,
        no_header=F.isnull("header"),
        no_item=F.isnull("item"),
        bad_line_number=F.isnull("line_no"),
        repeated_line=F.col("repeated"),
        over_worked=(F.col("action_qty") > 0) & (F.col("action_qty") > F.col("qty")),
    )


def _flag_duplicates(df: DataFrame, keys: list[str]) -> DataFrame:
    return flag_key_exists(
        df, df.groupBy(keys).count().filter("count > 1"), keys, "repeated"
    )


def _find_rule_violations(df: DataFrame, table_name: str, **rules: Column) -> DataFrame:
    return df.select(
        F.explode(all_true_names(**rules)).alias("rule_name"),
        F.col("id").alias("row_id"),
        F.lit(table_name).alias("table_name"),
    )
