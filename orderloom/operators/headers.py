"""Upsert document headers from ERP order and job payloads."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.common import timestamp_ntz_literal
from orderloom.functions.rules import audit_columns, job_status, order_status
from orderloom.operators.documents import (
    build_document_index,
    filter_headers_by_keys,
    with_number_key,
)
from orderloom.operators.ids import IdAllocator
from orderloom.operators.joins import lookup, update_matching
from orderloom.operators.payloads import has_lines
from orderloom.operators.screening import approximate_anti_join
from orderloom.resources import JOB, ORDER, Resource
from orderloom.schemas import HEADER_SCHEMA, SALES_ORDER, WORK_ORDER, conform_to_schema
from orderloom.settings import Settings


def join_stored_headers(payloads: DataFrame, headers: DataFrame) -> DataFrame:
    """Inner-join materialized payloads to headers, adding the stored id, number and due date."""
    index = build_document_index(
        filter_headers_by_keys(headers, payloads), "call_key", "doc_number", "due_date"
    )
    stored = index.toDF("call_key", "document_id", "stored_number", "stored_due_date")
    return lookup(payloads, stored, "call_key", "inner")


class HeaderUpsert(ABC):
    """Base class for upserting headers from a ``resource``'s valid payloads, one per key."""

    resource: Resource

    def __init__(self, settings: Settings):
        self.settings = settings

    @abstractmethod
    def applies(self) -> Column:
        """Return the condition under which a payload inserts or updates a header."""

    @abstractmethod
    def updated_values(self) -> dict[str, Column]:
        """Return the values to set on every stored header that matches a payload's number."""

    @abstractmethod
    def inserted_values(self) -> dict[str, Column]:
        """Return the values that extend or override ``updated_values`` on insert."""

    def identify(
        self,
        payloads: DataFrame,
        headers: DataFrame,
        id_allocator: IdAllocator,
        reserved: DataFrame | None = None,
        all_new: bool = False,
        few_new: bool = False,
    ) -> DataFrame:
        """Return the payloads that match or create a header, with ``document_id`` and ``is_new``.

        ``payloads`` should be materialized. A new header uses the ``document_id`` that is
        ``reserved`` for its key, or else a newly allocated one. Stored and new documents are
        materialized separately: only the stored ones are later joined to the large tables, and
        this lets Spark see how few they are before planning those joins. Set ``all_new`` if no
        payload has a stored header, so Spark prunes those joins entirely. Set ``few_new`` if few
        inserts are expected, to avoid shuffling the matched payloads a second time.
        """
        stored = join_stored_headers(payloads, headers)
        stored = (
            stored.limit(0)
            if all_new
            else id_allocator.save(stored, f"stored_{id_allocator.label}")
        )
        candidates = (
            approximate_anti_join(payloads, stored, "call_key") if few_new else payloads
        )
        unmatched = lookup(
            candidates.filter(self.applies()), stored, "call_key", "left_anti"
        )
        if reserved is None:
            unmatched = unmatched.withColumn("document_id", F.lit(None).cast("bigint"))
        else:
            unmatched = lookup(unmatched, reserved, "call_key")
        inserts = id_allocator.assign(
            unmatched, "document_id", ["call_key"]
        ).withColumn("is_new", F.lit(True))
        return stored.withColumn("is_new", F.lit(False)).unionByName(
            inserts, allowMissingColumns=True
        )

    def update(self, headers: DataFrame, payloads: DataFrame) -> DataFrame:
        """Return all stored headers, updating those of any type that match a payload's number."""
        incoming = payloads.filter(self.applies())
        keyed = with_number_key(headers)
        return update_matching(keyed, incoming, "call_key", self.updated_values()).drop(
            "call_key"
        )

    def new_headers(self, resolved: DataFrame) -> DataFrame:
        """Build a header for each payload flagged ``is_new``."""
        values = (
            self.updated_values()
            | self.inserted_values()
            | {"id": F.col("document_id")}
        )
        inserts = resolved.filter("is_new").withColumns(values)
        return conform_to_schema(inserts.select(*values), HEADER_SCHEMA)

    def upsert(self, headers: DataFrame, resolved: DataFrame) -> DataFrame:
        """Return the header table with updates and inserts applied."""
        updated = self.update(headers, resolved.filter("NOT is_new"))
        return updated.unionByName(self.new_headers(resolved))


class OrderHeaderUpsert(HeaderUpsert):
    """Upserts customer, status and due date for orders with lines. The warehouse is insert-only."""

    resource = ORDER

    def applies(self) -> Column:
        return has_lines()

    def updated_values(self) -> dict[str, Column]:
        return {
            "description": F.col("customer_account_code"),
            "trading_partner_code": F.col("customer_account_code"),
            "trading_partner_description": F.col("customer_name"),
            "status": order_status("status"),
            "due_date": F.col("due_date"),
            **audit_columns(self.settings),
        }

    def inserted_values(self) -> dict[str, Column]:
        return {
            "doc_number": F.rtrim("request_key"),
            "doc_type": F.lit(SALES_ORDER),
            "erp_location": F.col("warehouse_code"),
            "create_date": timestamp_ntz_literal(self.settings.run_time),
        }


class WorkOrderHeaderUpsert(HeaderUpsert):
    """Upserts a work order's delivery details and warehouse from its job.

    The status is insert-only, because the warehouse then decides when the work order is complete.
    """

    resource = JOB

    def applies(self) -> Column:
        return F.lit(True)

    def updated_values(self) -> dict[str, Column]:
        return {
            "trading_partner_code": F.col("delivery_details"),
            "erp_location": F.col("warehouse_code"),
            "audit_date": timestamp_ntz_literal(self.settings.run_time),
        }

    def inserted_values(self) -> dict[str, Column]:
        return {
            "doc_number": F.col("job_no"),
            "doc_type": F.lit(WORK_ORDER),
            "description": F.col("job_description"),
            "status": job_status(F.col("active")),
            "create_date": F.col("date_created"),
            "audit_date": F.col("date_last_modified"),
            "audit_user": F.lit(self.settings.audit_user),
        }
