"""Table names, schemas and enumerated column values."""

from pyspark.sql import DataFrame

Schema = dict[str, str]

ITEMS = "master_item"
HEADERS = "document_header"
LINES = "document_detail"
WAREHOUSE_TABLES = (ITEMS, HEADERS, LINES)
PAYLOAD_LOG = "payload_log"
OUTBOX = "job_outbox"
REJECTS = "rejects"
CONFIRMATIONS = "job_confirmations"

# Mutable tables are bucketed by their lookup keys.
BUCKET_KEYS = {
    ITEMS: "lower(rtrim(code))",
    HEADERS: "lower(rtrim(doc_number))",
    LINES: "document_id",
    CONFIRMATIONS: "job_key",
}
# Foreign keys from the lines table to the item and header tables.
LINE_FOREIGN_KEYS = {ITEMS: "item_id", HEADERS: "document_id"}
ID_COLUMNS = {
    ITEMS: ["id"],
    HEADERS: ["id"],
    LINES: ["id", *LINE_FOREIGN_KEYS.values()],
}

# Document statuses, document types and work-order line types.
RELEASED = "RELEASED"
COMPLETE = "COMPLETE"
CANCELLED = "CANCELLED"
SALES_ORDER, WORK_ORDER = "ORDER", "WORKORDER"
OUTPUT, INPUT = "OUTPUT", "INPUT"

QUANTITY_TYPE = "decimal(19,5)"
TOTAL_TYPE = "decimal(38,5)"

ITEM_SCHEMA: Schema = {
    "id": "bigint",
    "code": "string",
    "formatted_code": "string",
    "description": "string",
    "uom": "string",
    "is_active": "boolean",
    "category": "string",
    "item_type": "string",
    "erp_identification": "string",
    "audit_date": "timestamp_ntz",
    "audit_user": "string",
}

HEADER_SCHEMA: Schema = {
    "id": "bigint",
    "doc_number": "string",
    "description": "string",
    "trading_partner_code": "string",
    "trading_partner_description": "string",
    "create_date": "timestamp_ntz",
    "status": "string",
    "doc_type": "string",
    "erp_location": "string",
    "due_date": "date",
    "audit_date": "timestamp_ntz",
    "audit_user": "string",
}

LINE_SCHEMA: Schema = {
    "id": "bigint",
    "document_id": "bigint",
    "line_number": "string",
    "item_id": "bigint",
    "qty": QUANTITY_TYPE,
    "action_qty": QUANTITY_TYPE,
    "uom": "string",
    "completed": "boolean",
    "line_comment": "string",
    "from_location": "string",
    "to_location": "string",
    "line_type": "string",
    "multiple_entries": "boolean",
    "audit_date": "timestamp_ntz",
    "audit_user": "string",
}

LOG_SCHEMA: Schema = {
    "logged_at": "timestamp_ntz",
    "payload": "string",
    "log_label": "string",
}

RESPONSE_SCHEMA: Schema = {
    "seq": "bigint",
    "request_key": "string",
    "http_status": "int",
    "status_text": "string",
    "body": "string",
    "fetched_at": "timestamp_ntz",
}

# ``pos`` and ``stock_code`` are null when a whole payload is rejected.
REJECT_SCHEMA: Schema = {
    "resource": "string",
    "seq": "bigint",
    "call_key": "string",
    "pos": "int",
    "stock_code": "string",
    "reason": "string",
}

TABLE_SCHEMAS: dict[str, Schema] = {
    ITEMS: ITEM_SCHEMA,
    HEADERS: HEADER_SCHEMA,
    LINES: LINE_SCHEMA,
    PAYLOAD_LOG: LOG_SCHEMA,
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema, *extra_columns: str) -> DataFrame:
    """Select and cast the schema's columns in order (null if missing), then ``extra_columns``."""
    existing_columns = set(df.columns)
    cast_exprs = (
        f"CAST({name if name in existing_columns else 'NULL'} AS {data_type}) AS {name}"
        for name, data_type in schema.items()
    )
    return df.selectExpr(*cast_exprs, *extra_columns)
