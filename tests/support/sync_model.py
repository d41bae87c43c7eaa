"""Pure-Python reference model of the sync, updating rows in place one document at a time."""

from decimal import Decimal

from orderloom.schemas import TABLE_SCHEMAS
from orderloom.settings import DEFAULTS
from tests.support import payload_model
from tests.support.payload_model import DECIMAL_CONTEXT, fold, round_to_places
from tests.support.rows import group_rows, read_rows

AUDIT_FIELDS = {"audit_date": DEFAULTS.run_time, "audit_user": "INTEGRATION"}


def line_value(line):
    digits = (line["line_number"] or "").strip(" ").removeprefix("-")
    return int(line["line_number"]) if digits.isdigit() and len(digits) <= 9 else None


def is_definitely_absent(value, candidates):
    return not candidates or (
        value is not None and None not in candidates and value not in candidates
    )


def cut(text, max_length):
    return None if text is None else text[:max_length]


def mapped_status(order):
    status = fold(order["status"])
    return status.upper() if status in ("cancelled", "complete") else "RELEASED"


def get_picking_location(line):
    return "CPTB" if fold(line["warehouse"]) == "cptm" else line["warehouse"]


def job_quantity(qty):
    return None if qty is None or not -(2**31) <= int(qty) < 2**31 else int(qty)


def is_made(item):
    return item is not None and fold(item["category"]) in ("matt", "base")


def demand(quantity_required, recipe_yield, quantity):
    if None in (quantity_required, recipe_yield, quantity):
        return None
    per_unit = round_to_places(
        DECIMAL_CONTEXT.divide(quantity_required, recipe_yield), 19
    )
    demand_qty = round_to_places(
        round_to_places(DECIMAL_CONTEXT.multiply(per_unit, quantity), 6), 5
    )
    return demand_qty if abs(demand_qty) < 10**14 else None


class SyncModel:
    """In-memory warehouse tables. Each row's ``stored_id`` is its input ID, or None for new rows."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        items, headers, lines = (
            sorted(
                (row | {"stored_id": row["id"]} for row in read_rows(data_dir, table)),
                key=lambda row: row["id"],
            )
            for table in ("master_item", "document_header", "document_detail")
        )
        self.item_by_id = {item["id"]: item for item in items}
        self.items = group_rows(items, lambda item: fold(item["code"]))
        self.headers = group_rows(headers, lambda header: fold(header["doc_number"]))
        self.lines = group_rows(lines, "document_id")
        self._last_id = 10**15

    def responses(self, resource):
        return read_rows(self.data_dir, f"{resource}_responses")

    def current(self, resource):
        return payload_model.current(resource, self.responses(resource))

    def requested(self, resource, keys):
        """Return the current payloads for ``keys``, or all of them if ``keys`` is None."""
        return [
            payload
            for key, payload in self.current(resource).items()
            if keys is None or key in keys
        ]

    def versions(self, resource):
        return payload_model.versions(resource, self.responses(resource))

    def latest_valid(self, resource):
        return payload_model.latest_valid(resource, self.responses(resource))

    def item(self, code):
        return (
            self.items[fold(code)][0]
            if code is not None and self.items[fold(code)]
            else None
        )

    def lines_of(self, key):
        """Return a document's mutable line list, or a detached empty list if it has no header."""
        return self.lines[self.headers[key][0]["id"]] if self.headers[key] else []

    def described_lines(self, keys, key_column):
        return [
            {"written_seq": None}
            | line
            | {key_column: key}
            | {"item_key": fold(self.item_by_id.get(line["item_id"], {}).get("code"))}
            for key in keys
            for line in self.lines_of(key)
        ]

    def _new(self, table, values):
        self._last_id += 1
        null_row = dict.fromkeys([*TABLE_SCHEMAS[table], "stored_id"])
        return null_row | {"id": self._last_id} | values

    def _new_line(self, values):
        defaults = {"action_qty": Decimal(0), "completed": False}
        return self._new("document_detail", defaults | AUDIT_FIELDS | values)

    def sync_items(self, keys=None):
        payloads = self.requested("item", keys)
        payloads.sort(key=lambda payload: (payload["fetched_at"], payload["seq"]))
        latest_by_key = {fold(payload["stock_code"]): payload for payload in payloads}
        for key in sorted(set(latest_by_key) - {None}):
            payload = latest_by_key[key]
            if not self.items[key]:
                insert_fields = {
                    "formatted_code": payload["stock_code"],
                    "erp_identification": payload["id"],
                }
                self.items[key].append(
                    self._new("master_item", insert_fields | AUDIT_FIELDS)
                )
                self.item_by_id[self._last_id] = self.items[key][0]
            for item in self.items[key]:
                item.update(
                    code=payload["stock_code"],
                    description=payload["stock_description"],
                    uom=payload["measure"],
                    category=payload["stock_category"],
                    item_type=payload["product_group"],
                    is_active=fold(payload["active"]) == "true",
                )

    def sync_order(self, order):
        headers = self.headers[order["key"]]
        if order["lines"]:
            if not headers:
                insert_fields = {
                    "doc_number": order["request_key"].rstrip(" "),
                    "doc_type": "ORDER",
                    "erp_location": order["warehouse_code"],
                    "create_date": DEFAULTS.run_time,
                }
                headers.append(self._new("document_header", insert_fields))
            for header in headers:
                header.update(
                    AUDIT_FIELDS,
                    description=order["customer_account_code"],
                    trading_partner_code=order["customer_account_code"],
                    trading_partner_description=order["customer_name"],
                    status=mapped_status(order),
                    due_date=order["due_date"],
                )
        self._sync_order_lines(order, self.lines_of(order["key"]))

    def _sync_order_lines(self, order, lines):
        def build_upsert_fields(source_line):
            return AUDIT_FIELDS | {
                "item_id": self.item(source_line["stock_code"])["id"],
                "uom": source_line["measure"],
                "line_comment": cut(source_line["description"], 50),
                "from_location": get_picking_location(source_line),
                "written_seq": order["seq"],
            }

        source_numbers = {source_line["line_no"] for source_line in order["lines"]}
        lines[:] = [
            line
            for line in lines
            if not (
                line["action_qty"] == 0
                and is_definitely_absent(line_value(line), source_numbers)
            )
        ]
        resolved = [
            source_line
            for source_line in order["lines"]
            if self.item(source_line["stock_code"])
        ]
        existing_numbers = {line_value(line) for line in lines}
        for source_line in resolved:
            if is_definitely_absent(source_line["line_no"], existing_numbers):
                line_number = (
                    None
                    if source_line["line_no"] is None
                    else str(source_line["line_no"])
                )
                insert_fields = {
                    "line_number": line_number,
                    "qty": source_line["ordered"],
                }
                lines.append(
                    self._new_line(insert_fields | build_upsert_fields(source_line))
                )
        last_by_number = {
            line["line_no"]: line for line in resolved if line["line_no"] is not None
        }
        for line in lines:
            source_line = last_by_number.get(line_value(line))
            if source_line and not line["action_qty"]:
                line.update(build_upsert_fields(source_line))
                if source_line["ordered"] is not None and source_line["ordered"] >= 0:
                    line["qty"] = source_line["ordered"]
        for item_id, item_lines in group_rows(lines, "item_id").items():
            for line in item_lines if item_id is not None else []:
                line["multiple_entries"] = len(item_lines) > 1

    def sync_orders(self, keys=None, with_items=True):
        """Sync and return the current orders, optionally filtered by ``keys``."""
        orders = self.requested("order", keys)
        if with_items:
            self.sync_items(
                {
                    fold(line["stock_code"])
                    for payload in orders
                    for line in payload["lines"]
                }
            )
        for order in orders:
            self.sync_order(order)
        return orders

    def jobs_for(self, orders):
        jobs = []
        for order in orders:
            for line in self.lines_of(order["key"]):
                header = self.headers[order["key"]][0]
                item = self.item_by_id.get(line["item_id"])
                if not is_made(item):
                    continue
                customer_fields = (
                    "customer_name",
                    "customer_branch_code",
                    "customer_account_code",
                )
                jobs.append(
                    {
                        name: cut(order[name], 50) if order["lines"] else None
                        for name in customer_fields
                    }
                    | {
                        "order_key": order["key"],
                        "job_no": f"{header['doc_number']}_{line['line_number'] or ''}"[
                            :50
                        ],
                        "stock_code": cut(item["code"], 50),
                        "progress_date_3": header["due_date"]
                        and header["due_date"].isoformat(),
                        "warehouse_code": cut(line["from_location"], 10),
                        "quantity": job_quantity(line["qty"]),
                    }
                )
        return jobs

    def acknowledged(self, jobs):
        acks = read_rows(self.data_dir, "job_acks")
        acked_keys = {
            fold(ack["request_key"]) for ack in acks if ack["http_status"] == 200
        }
        return {fold(job["job_no"]) for job in jobs} & acked_keys

    def sync_job(self, job, recipe):
        delivery_fields = {
            "trading_partner_code": job["delivery_details"],
            "erp_location": job["warehouse_code"],
        }
        headers = self.headers[job["key"]]
        for header in headers:
            header.update(delivery_fields, audit_date=DEFAULTS.run_time)
        if not headers:
            insert_fields = {
                "doc_number": job["job_no"],
                "doc_type": "WORKORDER",
                "description": job["job_description"],
                "status": "RELEASED" if job["active"] else "COMPLETE",
                "create_date": job["date_created"],
                "audit_date": job["date_last_modified"],
            }
            headers.append(
                self._new(
                    "document_header", AUDIT_FIELDS | delivery_fields | insert_fields
                )
            )
        if recipe:
            self._sync_job_lines(job, recipe, self.lines_of(job["key"]))

    def _sync_job_lines(self, job, recipe, lines):
        warehouse = job["warehouse_code"]
        requirements = [
            (
                item,
                demand(
                    line["quantity_required"], recipe["recipe_yield"], job["quantity"]
                ),
            )
            for line in recipe["lines"]
            if (item := self.item(line["stock_code"]))
        ]
        last_by_item_id = {item["id"]: (item, qty) for item, qty in requirements}
        for line in lines:
            if line["item_id"] in last_by_item_id:
                item, qty = last_by_item_id[line["item_id"]]
                line.update(AUDIT_FIELDS, uom=item["uom"], from_location=warehouse)
                if qty is not None and qty >= (line["action_qty"] or 0):
                    line["qty"] = qty
            if fold(line["line_type"]) == "output" and fold(line["line_number"]) == "0":
                line["to_location"] = warehouse
        product = self.item(job["stock_code"])
        if product and is_definitely_absent(
            product["id"], {line["item_id"] for line in lines}
        ):
            output_fields = {
                "line_number": "0",
                "line_type": "OUTPUT",
                "to_location": warehouse,
            }
            product_fields = {"item_id": product["id"], "qty": job["quantity"]}
            lines.append(self._new_line(output_fields | product_fields))
        existing_item_ids = {line["item_id"] for line in lines}
        line_number = max({line_value(line) for line in lines} - {None}, default=0)
        for item, qty in sorted(
            requirements, key=lambda requirement: requirement[0]["id"]
        ):
            if is_definitely_absent(item["id"], existing_item_ids):
                line_number += 1
                input_fields = {
                    "line_number": str(line_number),
                    "line_type": "INPUT",
                    "from_location": warehouse,
                }
                lines.append(
                    self._new_line(input_fields | {"item_id": item["id"], "qty": qty})
                )

    def sync_jobs(self, jobs):
        """Sync the given job payloads and return the keys of those that have a recipe."""
        recipes = self.current("recipe")
        for job in jobs:
            self.sync_job(job, recipes.get(fold(job["stock_code"])))
        return [job["key"] for job in jobs if fold(job["stock_code"]) in recipes]

    def sync_acknowledged(self, jobs):
        acked_keys = self.acknowledged(jobs)
        return self.sync_jobs(
            [job for key, job in self.current("job").items() if key in acked_keys]
        )

    def reported(self):
        pages = self.versions("report")
        return {fold(row["reference"]) for page in pages for row in page["lines"]} - {
            None
        }

    def discover(self):
        return {key for key in self.reported() if not self.headers[key]}

    def tables(self):
        """Return all items, headers and lines."""
        headers = [header for group in self.headers.values() for header in group]
        lines = [
            line | {"document_id": doc_id}
            for doc_id, group in self.lines.items()
            for line in group
        ]
        return list(self.item_by_id.values()), headers, lines
