"""Randomized edge-case scenarios. All data, including the malformed payloads, is synthetic."""

import random
from datetime import date, timedelta

from tests.support.world import START_TIME, World, make_order_line

CODES = ["BED", "Béd", "COT", "FOAM", "WIRE", "BAG", "A B/C", " PAD", ""]
UNSTORED_CODES = ["NEW1", "NEW2", "GHOST", "BAD", "COAT"]
WAREHOUSES = ["CPTM", "cptm", "CPTB", "WH1 ", "", None]
QUANTITIES = [1, 1, 2, 2.9, 0.4, 7, 0, -1.5, None]
LINE_NUMBERS = ["1", "2", "3", "4", "001", " 2 ", "-3"] * 4 + [
    "7A",
    "+1",
    "1234567890",
    None,
]
MALFORMED_BODIES = [
    None,
    "",
    "<html></html>",
    '{"message": "locked"}',
    '{"order": {"status": "Op',
]


class _EdgeCaseScenario(World):
    def __init__(self, seed):
        super().__init__()
        self.random = random.Random(seed)
        self.item_ids = []

    def pick(self, *choices):
        return self.random.choice(choices)

    def times(self, *counts):
        return range(self.pick(*counts))

    def moment(self):
        """Return a random coarse-grained timestamp, so that ties are common."""
        day = self.pick(0, 1, 3, 4)
        minute = self.random.randrange(8) * 5
        return START_TIME + timedelta(
            days=day, minutes=minute, microseconds=self.pick(0, 0, 500001)
        )

    def spelled(self, text):
        return self.pick(text, text, text.lower(), f"{text}  ")

    def code(self):
        code = self.pick(*CODES, *CODES, *UNSTORED_CODES, None)
        return None if code is None else self.spelled(code)

    def response(self, table, key, body, http_status=200, at=None):
        """Record a response, randomly injecting errors, key variants and duplicates."""
        random_value = self.random.random()
        if random_value < 0.10:
            http_status = self.pick(None, 201, 404, 500, 503)
        elif random_value < 0.14:
            body = self.pick(*MALFORMED_BODIES)
        key = None if random_value > 0.99 else self.spelled(key)
        row = super().response(table, key, body, http_status, at or self.moment())
        self.tables[table] += [dict(row) for _ in self.times(0, 0, 0, 0, 0, 2)]
        return row

    def add_items(self):
        categories = ["MATT", "base ", "MATT", "RAW", None]
        for code in [*CODES, "BED", None]:
            code_variant = None if code is None else self.spelled(code)
            columns = {
                "uom": self.pick("EA", "KG", None),
                "is_active": self.pick(True, False, None),
            }
            self.item_ids.append(
                self.item(code_variant, self.pick(*categories), **columns)
            )
        for code in CODES[:5] + UNSTORED_CODES[:2]:
            for _ in self.times(1, 3, 6):
                self.stock_item(
                    code,
                    stock_code=self.pick(code, code, code, code.lower(), self.code()),
                    stock_category=self.pick(*categories),
                    measure=self.pick("EA", "EA", "BOX"),
                    active=self.pick(True, True, "True ", 1, None),
                    id=self.pick(7, "E7"),
                )

    def add_recipes(self):
        for code in CODES[:7] + UNSTORED_CODES[:3]:
            for _ in self.times(1, 2, 4):
                quantities = [*QUANTITIES, "0.0015"]
                components = [
                    (self.code(), self.pick(*quantities)) for _ in self.times(0, 2, 5)
                ]
                self.recipe(
                    code,
                    *components,
                    recipe_yield=self.pick(1, 1, 3, 3, "7", -2, 0, None),
                )

    def add_stored_document(self, doc_number, doc_type, line_numbers, line_types):
        header = self.header(
            self.pick(*[self.spelled(doc_number)] * 30, None),
            self.pick(*[self.spelled(doc_type)] * 10, None),
            status=self.pick(
                "RELEASED", "released ", "RELEASED", "CANCELLED", "COMPLETE", None
            ),
            trading_partner_code=self.pick("C1", "c1 ", "C2", "", None),
            erp_location=self.pick(*WAREHOUSES),
            create_date=self.pick(
                self.moment(), self.moment() - timedelta(days=90), None
            ),
            due_date=self.pick(date(2025, 2, 1), date(2025, 4, 1), None),
        )
        for _ in self.times(0, 1, 2, 5):
            self.line(
                header,
                self.pick(*line_numbers),
                self.pick(*self.item_ids, *self.item_ids, max(self.item_ids) + 1, None),
                self.pick(*QUANTITIES, 3_000_000_000),
                self.pick(0, 0, 0, 0, None, 1, 5, -1),
                line_type=self.pick(*line_types),
                from_location=self.pick(*WAREHOUSES, "A VERY LONG NAME"),
                multiple_entries=self.pick(True, False, None),
            )

    def add_order(self, order_number):
        for _ in self.times(0, 0, 0, 1, 1, 1, 2):
            self.add_stored_document(order_number, "ORDER", LINE_NUMBERS, [None])
        lines = []
        for _ in self.times(0, 1, 1, 2, 4, 9):
            revised_lines = [self.payload_line() for _ in self.times(0, 1, 2, 3, 4)]
            lines = self.pick(lines, *[revised_lines] * 5)
            self.order(
                order_number,
                *lines,
                customer_account_code=self.pick("C1", "C1", "c1", None),
                customer_name=self.pick("Nap & Co", 'The "寝具" Shop ' * 5, None),
                status=self.pick(
                    *["Open"] * 3, "cancelled ", "Complete", "Completed", None
                ),
                warehouse_code=self.pick(*WAREHOUSES),
                due_date=self.pick(
                    "2025-02-01", "2025-02-01", "2024-09-08T10:00:00", "", None
                ),
            )
        for line_no in ("1", "2", "3", ""):
            self.add_job(f"{order_number}_{line_no}")

    def payload_line(self):
        return make_order_line(
            self.pick(*[1, 1, 2, 2, "3", 4] * 4, None, None, None, 2_000_000_000),
            self.code(),
            self.pick(*QUANTITIES, "3", 3_000_000_000),
            warehouse=self.pick(*WAREHOUSES),
            measure=self.pick("EA", "SET", None),
            description=self.pick("short", "x" * 60, None),
        )

    def add_job(self, job_number):
        for _ in self.times(0, 0, 0, 0, 1, 1, 2):
            line_numbers = [*LINE_NUMBERS, *["0", "0 ", "00"] * 5]
            line_types = ["INPUT", "input ", "Output", None]
            self.add_stored_document(job_number, "WORKORDER", line_numbers, line_types)
        for _ in self.times(0, 1, 1, 3):
            self.ack(job_number)
        for _ in self.times(0, 1, 1, 3):
            self.job(
                job_number,
                self.code(),
                self.pick(*QUANTITIES),
                job_no=self.pick(*[self.spelled(job_number)] * 20, "OTHER", None),
                active=self.pick(True, "1", 0, None),
                date_created=self.pick(
                    self.moment().isoformat(), self.moment().isoformat(), ""
                ),
                warehouse_code=self.pick(*WAREHOUSES),
                delivery_details=self.pick("Dock 1", None),
            )

    def add_outage(self):
        for minute in range(0, 40, 2):
            self.ack(
                f"DOWN_{minute % 3}",
                503,
                at=START_TIME + timedelta(days=7, minutes=minute - 20),
            )

    def add_log(self):
        for response in self.random.sample(self.tables["order_responses"], 80):
            label = self.pick(
                *[f"order {response['request_key'] or ''}"] * 8, "report", "Order X"
            )
            entry = {"logged_at": response["fetched_at"], "payload": response["body"]}
            self.tables["payload_log"] += [entry | {"log_label": label}] * self.pick(
                1, 1, 2
            )


def make_edge_case_scenario(seed, orders=150):
    """Build a scenario of many small orders that together cover every sync rule."""
    scenario = _EdgeCaseScenario(seed)
    scenario.add_items()
    scenario.add_recipes()
    order_numbers = [f"SÖ{index}" for index in range(orders)]
    for number in order_numbers:
        scenario.add_order(number)
    for _ in range(30):
        references = [
            scenario.spelled(number)
            for number in scenario.random.choices(order_numbers, k=10)
        ]
        scenario.report(
            *scenario.pick(references, references, [*references, None, ""], [])
        )
    scenario.report(at=START_TIME + timedelta(days=2))
    # Add orphan lines, including some that reference the next header ids to be assigned.
    next_header_id = scenario.tables["document_header"][-1]["id"] + 1
    for document_id in (next_header_id, next_header_id + 1, None, None):
        scenario.line(document_id, "1", scenario.item_ids[0])
    scenario.add_outage()
    scenario.add_log()
    return scenario
