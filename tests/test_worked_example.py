"""End-to-end sync of one order from payload to work order, with hand-computed expected values."""

import json
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from orderloom import TableStore
from orderloom.plans.sync.items import sync_items
from orderloom.plans.sync.poll import sync_orders_to_work_orders
from orderloom.plans.sync.work_orders import sync_work_orders
from orderloom.settings import DEFAULTS
from tests.support.rows import values
from tests.support.world import World, make_order_line

BED, PILLOW, FOAM, SPRING = 1, 3, 5, 7


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    scenario = World()
    scenario.item("BED", "MATT")
    scenario.item("PILLOW", "ACC")
    scenario.item("FOAM", "RAW", uom="KG")
    scenario.item("SPRING", "RAW", uom="EA")
    order = scenario.header("SO1", erp_location="OLD")
    scenario.line(order, "1", BED, qty=1, action_qty=0)
    scenario.line(order, "2", PILLOW, qty=5, action_qty=2)
    scenario.line(order, "3", PILLOW, qty=1, action_qty=0)
    scenario.line(order, "4", FOAM, qty=1, action_qty=None)
    scenario.order(
        "SO1",
        make_order_line(1, "bed", 2.9, warehouse="CPTM"),
        make_order_line(2, "PILLOW", 9, warehouse="WH01"),
        make_order_line(5, "PILLOW", 4, warehouse="WH01"),
        make_order_line(6, "GHOST", 1, warehouse="WH01"),
        status="Open",
        customer_account_code="C1",
        customer_name="Example Shop",
        warehouse_code="CPTM",
        due_date="2025-03-15",
    )
    scenario.order("NOT ASKED FOR", make_order_line(1, "COT"))
    scenario.stock_item("COT")
    scenario.stock_item("BUNK")
    scenario.response("item_responses", "GHOST", "No such item", http_status=404)
    scenario.ack("SO1_1")
    scenario.job(
        "SO1_1",
        "BED",
        quantity=2,
        active=True,
        warehouse_code="CPTB",
        delivery_details="Dock 1",
        date_last_modified="2025-02-28T09:00:00",
    )
    scenario.recipe("BED", ("SPRING", 6), ("FOAM", 1), ("GLUE", 1), recipe_yield=3)
    return scenario.write(tmp_path_factory.mktemp("example"))


@pytest.fixture(scope="module")
def store(spark, example_dir, tmp_path_factory):
    """Run the initial order sync and return a store for its output tables."""
    out_dir = str(tmp_path_factory.mktemp("synced"))
    sync_orders_to_work_orders(spark, example_dir, out_dir, keys=["so1 "])
    return TableStore(spark, out_dir)


def test_order_lines(store):
    lines = store.read("document_detail").filter("line_type IS NULL")
    assert values(
        lines, "line_number", "item_id", "qty", "from_location", "multiple_entries"
    ) == [
        ("1", BED, Decimal("2.9"), "CPTB", False),
        ("2", PILLOW, 5, None, True),
        ("4", FOAM, 1, None, False),
        ("5", PILLOW, 4, "WH01", True),
    ]


def test_document_headers(store):
    columns = (
        "doc_number",
        "trading_partner_code",
        "erp_location",
        "due_date",
        "audit_date",
    )
    assert values(store.read("document_header"), *columns) == [
        ("SO1", "C1", "OLD", date(2025, 3, 15), DEFAULTS.run_time),
        ("SO1_1", "Dock 1", "CPTB", None, datetime(2025, 2, 28, 9)),
    ]


def test_job_outbox_payload(store):
    ((body,),) = values(store.read("job_outbox"), "body")
    assert json.loads(body)["job"] == {
        "job_no": "SO1_1",
        "job_description": "BED",
        "job_category": "MAN",
        "customer_name": "Example Shop",
        "customer_account_code": "C1",
        "progress_date_3": "2025-03-15",
        "invoice_method": "Manufacture",
        "stock_code": "BED",
        "warehouse_code": "CPTB",
        "quantity": 2,
        "active": True,
    }


def test_work_order_lines(store):
    lines = store.read("document_detail").filter("line_type IS NOT NULL")
    assert values(
        lines, "line_number", "line_type", "item_id", "qty", "uom", "to_location"
    ) == [
        ("0", "OUTPUT", BED, 2, None, "CPTB"),
        ("1", "INPUT", FOAM, Decimal("0.66667"), None, None),
        ("2", "INPUT", SPRING, 4, None, None),
    ]


def test_payload_log_and_rejects(store):
    labels = [label for (label,) in values(store.read("payload_log"), "log_label")]
    assert labels == ["item_failed", "job_request", "job_response", "order SO1"]
    assert values(
        store.read("rejects"), "resource", "call_key", "pos", "stock_code", "reason"
    ) == [
        ("order", "so1", 3, "GHOST", "unresolved_item"),
        ("recipe", "bed", 2, "GLUE", "unresolved_item"),
    ]


def test_second_sync_populates_uom_on_input_lines(spark, example_dir, store):
    next_day = replace(DEFAULTS, run_time=datetime(2025, 3, 2))
    lines = sync_work_orders(
        spark, example_dir, store.root, keys=["SO1_1"], settings=next_day
    )
    assert values(lines, "line_number", "uom") == [
        ("0", None),
        ("1", "KG"),
        ("2", "EA"),
    ]


def test_sync_items_inserts_only_requested_keys(spark, example_dir):
    items = sync_items(spark, example_dir, keys=["bunk"])
    assert values(items.filter("stored_id IS NULL"), "id", "code") == [
        (SPRING + 1, "BUNK")
    ]
