"""Previews of each sync insert, update and delete in isolation.

Insert previews return the new rows. Update and delete previews return the table, or the lines of
the affected documents, after applying only that step.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators import items, order_lines, work_order_lines
from orderloom.operators.headers import (
    HeaderUpsert,
    OrderHeaderUpsert,
    WorkOrderHeaderUpsert,
)
from orderloom.operators.ids import IdAllocator, get_max_id
from orderloom.plans.previews.staged import StagedPayloads
from orderloom.resources import ITEM, JOB, ORDER
from orderloom.schemas import INPUT, LINE_SCHEMA, OUTPUT
from orderloom.settings import DEFAULTS
from orderloom.sources.inputs import InputTables
from orderloom.sources.scratch import materialize


def items_after_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored items, updated from their current payloads."""
    inputs = InputTables(spark, data_dir)
    return items.update_items(
        inputs.items, items.get_latest_incoming_items(inputs.current(ITEM))
    )


def items_to_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items in current payloads that are not yet stored in the warehouse."""
    inputs = InputTables(spark, data_dir)
    incoming_items = items.get_latest_incoming_items(inputs.current(ITEM))
    items_with_ids = items.assign_item_ids(
        incoming_items, inputs.items, _create_id_allocator(inputs.items)
    )
    return items.build_new_items(items_with_ids, DEFAULTS)


def order_headers_after_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored headers, updated from the current orders."""
    inputs = InputTables(spark, data_dir)
    return OrderHeaderUpsert(DEFAULTS).update(inputs.headers, inputs.current(ORDER))


def order_headers_to_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new headers for current orders that have no stored header."""
    return _build_new_headers(InputTables(spark, data_dir), OrderHeaderUpsert(DEFAULTS))


def work_headers_after_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored headers, updated from the current jobs."""
    inputs = InputTables(spark, data_dir)
    return WorkOrderHeaderUpsert(DEFAULTS).update(inputs.headers, inputs.current(JOB))


def work_headers_to_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new headers for current jobs that have no stored header."""
    return _build_new_headers(
        InputTables(spark, data_dir), WorkOrderHeaderUpsert(DEFAULTS)
    )


def order_lines_after_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored order lines, excluding unworked lines that were deleted in the ERP."""
    staged = StagedPayloads(spark, data_dir)
    retained_lines = order_lines.get_retained_lines(
        staged.lines, staged.orders, staged.incoming_lines
    )
    return retained_lines.select(*LINE_SCHEMA)


def order_lines_to_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines missing from stored orders."""
    staged = StagedPayloads(spark, data_dir)
    new_lines = order_lines.new_order_lines(
        staged.order_lines, staged.incoming_lines, DEFAULTS
    )
    return new_lines.drop("id")


def order_lines_after_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored order lines, with unworked lines updated from the ERP payloads."""
    staged = StagedPayloads(spark, data_dir)
    joined = order_lines.match_payload_lines(staged.order_lines, staged.incoming_lines)
    return order_lines.update_unworked_lines(joined, DEFAULTS).select(*LINE_SCHEMA)


def order_lines_after_flagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored order lines, with the duplicate-item flag recomputed."""
    return order_lines.flag_multiple_entries(
        StagedPayloads(spark, data_dir).order_lines
    ).drop("item_lines")


def work_lines_after_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored work order lines, with component lines updated from the current recipe."""
    staged = StagedPayloads(spark, data_dir)
    return work_order_lines.update_component_lines(
        staged.job_lines, staged.components, DEFAULTS
    )


def work_lines_after_relocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored work order lines, with the output location set to the job's warehouse."""
    staged = StagedPayloads(spark, data_dir)
    return work_order_lines.update_output_locations(staged.job_lines, staged.jobs)


def output_lines_to_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OUTPUT lines missing from stored work orders."""
    return (
        StagedPayloads(spark, data_dir)
        .new_job_lines.filter(F.col("line_type") == OUTPUT)
        .drop("pos")
    )


def input_lines_to_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the INPUT lines missing from stored work orders once their OUTPUT line exists."""
    return StagedPayloads(spark, data_dir).new_job_lines.filter(
        F.col("line_type") == INPUT
    )


def _create_id_allocator(table: DataFrame) -> IdAllocator:
    return IdAllocator(get_max_id(table.select("id")))


def _build_new_headers(inputs: InputTables, upsert: HeaderUpsert) -> DataFrame:
    payloads = materialize(inputs.current(upsert.resource))
    return upsert.new_headers(
        upsert.identify(payloads, inputs.headers, _create_id_allocator(inputs.headers))
    )
