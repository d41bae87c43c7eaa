"""Stored document lookups. Sales orders and work orders share one document number namespace."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rules import audit_columns
from orderloom.functions.text import fold, job_number, line_value, matches
from orderloom.operators.ids import IdAllocator
from orderloom.operators.joins import anti_join, lookup, semi_join
from orderloom.schemas import LINE_SCHEMA, SALES_ORDER, conform_to_schema
from orderloom.settings import Settings


def with_number_key(headers: DataFrame, key: str = "call_key") -> DataFrame:
    """Add the normalized document number to headers as column ``key``."""
    return headers.withColumn(key, fold("doc_number"))


def build_document_index(headers: DataFrame, key: str, *columns: str) -> DataFrame:
    """Deduplicate headers by normalized document number, keeping the lowest id.

    Returns the number as column ``key``, the ``document_id`` and that header's ``columns``.
    """
    return (
        with_number_key(headers.filter("doc_number IS NOT NULL"), key)
        .groupBy(key)
        .agg(
            F.min("id").alias("document_id"),
            *(F.min_by(name, "id").alias(name) for name in columns),
        )
    )


def with_document_id(payloads: DataFrame, headers: DataFrame) -> DataFrame:
    """Add the stored ``document_id`` to payloads with distinct keys, dropping unmatched ones."""
    return payloads.join(build_document_index(headers, "call_key"), "call_key")


def filter_unknown_documents(df: DataFrame, headers: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` matches no stored document number, regardless of type."""
    return anti_join(df, with_number_key(headers, key), key)


def filter_known_documents(df: DataFrame, headers: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` matches a stored document number, regardless of type."""
    return semi_join(df, with_number_key(headers, key), key)


def filter_headers_by_keys(headers: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all headers whose number is in ``keys``, which must have one row per ``call_key``.

    Filtering before indexing avoids shuffling the full header table when there are few keys.
    """
    return lookup(with_number_key(headers), keys, "call_key", "left_semi").drop(
        "call_key"
    )


def lines_of(lines: DataFrame, documents: DataFrame, *columns: str) -> DataFrame:
    """Inner-join lines to ``documents`` (one row per ``document_id``), adding their ``columns``."""
    return lookup(
        lines, documents.select("document_id", *columns), "document_id", "inner"
    )


def filter_documents_by_type(headers: DataFrame, doc_type: str) -> DataFrame:
    """Return the headers of one type, with ``id`` renamed to ``document_id``."""
    return headers.filter(matches("doc_type", doc_type)).withColumnRenamed(
        "id", "document_id"
    )


def get_stored_order_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return sales order lines with a ``job_key`` and their order's number, status and due date."""
    orders = filter_documents_by_type(headers, SALES_ORDER)
    joined = lines_of(lines, orders, "doc_number", "status", "due_date")
    job_key = fold(job_number("doc_number", "line_number"))
    return joined.withColumnRenamed("id", "line_id").withColumn("job_key", job_key)


def with_line_no(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, the stored line number as an integer join key for payload lines."""
    return lines.withColumn("line_no", line_value("line_number"))


def as_new_lines(df: DataFrame, settings: Settings, *columns: str) -> DataFrame:
    """Build unfulfilled lines with audit columns and no ids, keeping ``pos`` and ``columns``."""
    initial_values = {
        "action_qty": F.lit(0),
        "completed": F.lit(False),
        **audit_columns(settings),
    }
    return conform_to_schema(
        df.withColumns(initial_values), LINE_SCHEMA, "pos", *columns
    )


def with_line_ids(new_lines: DataFrame, id_allocator: IdAllocator) -> DataFrame:
    """Assign ids to new lines, ordered by document, line number and payload position."""
    order_by = ["document_id", F.col("line_number").cast("bigint"), "pos"]
    return id_allocator.assign(new_lines, "id", order_by).drop("pos")
