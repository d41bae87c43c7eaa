"""Pure-Python reference for payload validation, written independently of the Spark expressions."""

import json
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation

DECIMAL_CONTEXT = Context(prec=100, rounding=ROUND_HALF_UP)

# A field type is a maximum string length, a decimal's (precision, scale), or a type name.
# A negative length rejects overlong strings instead of only truncating them.
PAYLOAD_SCHEMAS = {
    "report": (None, {}, "rows", {"reference": 50}),
    "order": (
        "order",
        {
            "customer_account_code": -30,
            "customer_name": -100,
            "customer_branch_code": 10,
            "document_date": "date",
            "status": 50,
            "warehouse_code": -4,
            "due_date": "date",
        },
        "order_lines",
        {
            "line_no": "int",
            "warehouse": -4,
            "measure": -5,
            "stock_code": -25,
            "description": -60,
            "ordered": (18, 5),
        },
    ),
    "item": (
        "stockitem",
        {
            "stock_code": 50,
            "stock_description": 150,
            "measure": 20,
            "active": 10,
            "stock_category": 20,
            "product_group": 30,
            "id": 50,
        },
        None,
        {},
    ),
    "job": (
        "job",
        {
            "job_no": -30,
            "job_description": -100,
            "date_created": "time",
            "date_last_modified": "time",
            "active": "flag",
            "warehouse_code": 10,
            "stock_code": -25,
            "quantity": (19, 5),
            "delivery_details": 50,
        },
        None,
        {},
    ),
    "recipe": (
        "stock_recipe",
        {"recipe_yield": (19, 3)},
        "recipe_lines",
        {"stock_code": -25, "quantity_required": (19, 3)},
    ),
}


def fold(text):
    return None if text is None else text.rstrip(" ").lower()


def round_to_places(number, places):
    return DECIMAL_CONTEXT.quantize(number, Decimal(1).scaleb(-places))


class _UnquotedFloat(str):
    """The source text of an unquoted JSON number with a decimal point or exponent."""


def _read_field(field_type, raw, errors):
    if raw is None:
        return None
    if (
        isinstance(raw, list | dict)
        or isinstance(raw, _UnquotedFloat)
        and isinstance(field_type, int)
    ):
        raise ValueError(raw)
    text = json.dumps(raw) if isinstance(raw, bool) else raw
    if isinstance(field_type, int):
        if field_type < 0 and len(text.rstrip(" ")) > -field_type:
            errors.append("too_long")
        return text[: abs(field_type)]
    if isinstance(field_type, tuple):
        number = round_to_places(Decimal(text), field_type[1])
        if abs(number) >= 10 ** (field_type[0] - field_type[1]):
            raise ValueError(text)
        return number
    if field_type == "int":
        if not -(2**31) <= int(text) < 2**31:
            raise ValueError(text)
        return int(text)
    if field_type == "flag":
        return ["false", "true", "0", "1"].index(text) % 2 == 1
    if text == "":
        return None
    if field_type == "date" and re.match(r"\d{4}-\d\d-\d\d", text):
        return date.fromisoformat(text[:10])
    if field_type == "time" and re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?", text
    ):
        return datetime.fromisoformat(text)
    raise ValueError(text)


def _reject_json_constant(constant):
    raise ValueError(constant)


def parse(resource, request_key, body):
    """Parse a successful response into ``(None, payload)``, or ``(reason, None)`` if invalid."""
    root_name, fields, array_name, line_fields = PAYLOAD_SCHEMAS[resource]
    if request_key is None and resource != "report":
        return "no_key", None
    try:
        document = json.loads(
            body,
            parse_int=str,
            parse_float=_UnquotedFloat,
            parse_constant=_reject_json_constant,
        )
    except (TypeError, ValueError):
        return "malformed", None
    if not isinstance(document, dict):
        return "bad_shape", None
    if root_name:
        root = document.get(root_name)
    else:
        values = list(document.values())
        root = (
            {array_name: values[0]}
            if len(values) == 1 and values[0] is not None
            else None
        )
    if not isinstance(root, dict):
        return "bad_shape", None
    lines = [] if root.get(array_name) is None else root[array_name]
    if not isinstance(lines, list) or not all(isinstance(line, dict) for line in lines):
        return "bad_shape", None

    errors = []

    def read_fields(schema, record):
        return {
            name: _read_field(field_type, record.get(name), errors)
            for name, field_type in schema.items()
        }

    try:
        payload = read_fields(fields, root) | {
            "lines": [read_fields(line_fields, line) for line in lines]
        }
    except (ValueError, InvalidOperation):
        return "bad_value", None
    if resource == "order" and len(request_key.rstrip(" ")) > 15:
        errors.append("too_long")
    if resource == "job" and fold(payload["job_no"]) != fold(request_key):
        errors.append("wrong_job")
    if resource == "recipe" and payload["recipe_yield"] == 0:
        errors.append("zero_yield")
    return (errors[0], None) if errors else (None, payload)


def successful(resource, rows):
    """Return deduplicated HTTP 200 responses in fetch order, with ``key``, ``reason`` and typed fields."""
    rows_by_seq = {row["seq"]: row for row in rows if row["http_status"] == 200}
    parsed = []
    for row in sorted(
        rows_by_seq.values(), key=lambda row: (row["fetched_at"], row["seq"])
    ):
        reason, payload = parse(resource, row["request_key"], row["body"])
        parsed.append(
            row | {"key": fold(row["request_key"]), "reason": reason} | (payload or {})
        )
    return parsed


def versions(resource, rows):
    return [
        response for response in successful(resource, rows) if not response["reason"]
    ]


def latest_valid(resource, rows):
    return {response["key"]: response for response in versions(resource, rows)}


def current(resource, rows):
    latest = {response["key"]: response for response in successful(resource, rows)}
    return {key: response for key, response in latest.items() if not response["reason"]}
