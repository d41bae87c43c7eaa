"""Row-by-row builder for test input directories. All names and payloads are synthetic."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderloom.schemas import QUANTITY_TYPE, RESPONSE_SCHEMA, TABLE_SCHEMAS
from tests.support.rows import INPUT_TABLES

START_TIME = datetime(2025, 1, 6)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    QUANTITY_TYPE: pa.decimal128(19, 5),
}


def write_rows(path, table, rows):
    """Write rows to a single Parquet file, filling missing columns with nulls."""

    def coerce_value(value, data_type):
        return (
            Decimal(str(value))
            if data_type == QUANTITY_TYPE and value is not None
            else value
        )

    columns = {
        name: pa.array(
            [coerce_value(row.get(name), data_type) for row in rows],
            _ARROW_TYPES[data_type],
        )
        for name, data_type in TABLE_SCHEMAS.get(table, RESPONSE_SCHEMA).items()
    }
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def make_order_line(line_no, stock_code, ordered=1, **fields):
    return {"line_no": line_no, "stock_code": stock_code, "ordered": ordered, **fields}


class World:
    """Test data builder for warehouse tables and raw ERP responses."""

    def __init__(self):
        self.tables = {table: [] for table in INPUT_TABLES}

    def _store(self, table, row):
        rows = self.tables[table]
        rows.append({"id": 2 * len(rows) + 1, "audit_user": "SEED", **row})
        return rows[-1]["id"]

    def item(self, code, category=None, **columns):
        return self._store(
            "master_item", {"code": code, "category": category, **columns}
        )

    def header(self, doc_number, doc_type="ORDER", **columns):
        row = {
            "doc_number": doc_number,
            "doc_type": doc_type,
            "status": "RELEASED",
            **columns,
        }
        return self._store("document_header", row)

    def line(self, document_id, line_number, item_id, qty=1, action_qty=0, **columns):
        row = {
            "document_id": document_id,
            "line_number": line_number,
            "item_id": item_id,
        }
        quantities = {"qty": qty, "action_qty": action_qty}
        return self._store("document_detail", row | quantities | columns)

    def response(self, table, request_key, body, http_status=200, at=None):
        """Append and return a response row. Default fetch times advance one minute per row."""
        rows = self.tables[table]
        rows.append(
            {
                "seq": len(rows) + 1,
                "request_key": request_key,
                "http_status": http_status,
                "body": json.dumps(body) if isinstance(body, dict) else body,
                "fetched_at": at or START_TIME + timedelta(minutes=len(rows)),
            }
        )
        return rows[-1]

    def report(self, *order_numbers, at=None):
        rows = [{"reference": order_number} for order_number in order_numbers]
        return self.response("report_responses", "page", {"open": rows}, at=at)

    def order(self, order_number, *lines, at=None, **fields):
        body = {"order": {**fields, "order_lines": list(lines)}}
        return self.response("order_responses", order_number, body, at=at)

    def stock_item(self, code, at=None, **fields):
        body = {"stockitem": {"stock_code": code, **fields}}
        return self.response("item_responses", code, body, at=at)

    def ack(self, job_number, http_status=200, at=None):
        return self.response("job_acks", job_number, "{}", http_status, at)

    def job(self, job_number, stock_code, quantity=1, at=None, **fields):
        job = {
            "job_no": job_number,
            "stock_code": stock_code,
            "quantity": quantity,
            **fields,
        }
        return self.response("job_responses", job_number, {"job": job}, at=at)

    def recipe(self, code, *components, recipe_yield=1, at=None):
        lines = [
            {"stock_code": stock_code, "quantity_required": qty}
            for stock_code, qty in components
        ]
        body = {"stock_recipe": {"recipe_yield": recipe_yield, "recipe_lines": lines}}
        return self.response("recipe_responses", code, body, at=at)

    def write(self, data_dir, without=()):
        """Write all tables except those in ``without`` to ``data_dir`` and return its path."""
        for table, rows in self.tables.items():
            if table not in without:
                write_rows(f"{data_dir}/{table}.parquet", table, rows)
        return str(data_dir)
