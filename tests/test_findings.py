"""Tests for each report, audit and history finding, with manually computed expected rows."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from orderloom.plans import audits, drift, history, monitoring, production, profile
from orderloom.plans.net_requirements import plan_net_requirements
from tests.support.rows import values
from tests.support.world import START_TIME, World, make_order_line


@pytest.fixture
def world():
    return World()


@pytest.fixture
def found(spark, world, tmp_path):
    return lambda job, *columns: values(job(spark, world.write(tmp_path)), *columns)


def timestamp_at_minute(minute):
    return START_TIME + timedelta(minutes=minute)


def test_order_header_drift(world, found):
    stored_fields = {
        "trading_partner_code": "a ",
        "erp_location": "CPTB",
        "due_date": date(2025, 1, 1),
    }
    for doc_number in ("SAME", "MOVED"):
        world.header(doc_number, **stored_fields)
    world.header("EMPTY")
    world.order(
        "same", customer_account_code="A", warehouse_code="cptb", due_date="2025-01-01"
    )
    changed_fields = {
        "customer_account_code": "B",
        "customer_name": "Bee",
        "warehouse_code": "CPTM",
    }
    world.order("MOVED", make_order_line(1, "BED"), status="complete", **changed_fields)
    world.order("EMPTY", status="Cancelled")
    world.order("UNSTORED", status="Cancelled")
    columns = "order_key", "field", "stored_value", "erp_value", "fixed_by_sync"
    assert found(drift.order_header_drift, *columns) == [
        ("empty", "status", "RELEASED", "CANCELLED", False),
        ("moved", "due_date", "2025-01-01", None, True),
        ("moved", "erp_location", "CPTB", "CPTM", False),
        ("moved", "status", "RELEASED", "COMPLETE", True),
        ("moved", "trading_partner_code", "a ", "B", True),
        ("moved", "trading_partner_description", None, "Bee", True),
    ]


def test_blocked_order_changes(world, found):
    bed = world.item("BED")
    _ = world.item("COT")
    order = world.header("SO1")
    line_ids = [world.line(order, f"0{line_no}", bed, 5, 3) for line_no in range(1, 7)]
    world.line(order, "9", bed, 5, 0)
    cancelled_line = world.line(world.header("SO2"), "1", bed, 5, 3)
    source_lines = [
        (2, "COT", 1),
        (3, "BED", 2),
        (4, "BED", 5),
        (4, "BED", 3),
        (5, "bed", 5),
    ]
    world.order(
        "SO1",
        *(make_order_line(*line) for line in source_lines),
        make_order_line(6, "UNKNOWN", None),
    )
    world.order("SO2", make_order_line(1, "BED", 5), status="Cancelled")
    assert found(drift.blocked_order_changes, "line_id", "reason", "ordered") == [
        (line_ids[0], "line_removed", None),
        (line_ids[1], "item_changed", 1),
        (line_ids[2], "below_worked", 2),
        (line_ids[3], "qty_changed", 3),
        (cancelled_line, "order_cancelled", 5),
    ]


def test_work_order_recipe_drift(world, found):
    item_ids = {code: world.item(code) for code in "ABCDE"}
    job = world.header("J1", "WORKORDER")
    for code, qty, action_qty in [("B", 1, 0), ("C", 9, 5), ("D", 9, 4), ("E", 8, 0)]:
        world.line(job, "1", item_ids[code], qty, action_qty, line_type="input")
    world.job("J1", "BED", 2)
    world.recipe("BED", *((code, 2) for code in "ACDEE?"))
    assert found(
        drift.work_order_recipe_drift, "item_id", "finding", "demand", "stored_qty"
    ) == [
        (item_ids["A"], "missing", 4, 0),
        (item_ids["B"], "dropped", 0, 1),
        (item_ids["C"], "below_worked", 4, 9),
        (item_ids["D"], "qty_differs", 4, 9),
    ]


def test_job_readback_mismatches(world, found):
    bed = world.item("BED", "MATT")
    order = world.header("SO1")
    for line_no, qty in enumerate([2, 2, 2.9]):
        world.line(order, str(line_no), bed, qty, from_location="WAREHOUSE-1")
    world.job("SO1_0", "bed ", 2, warehouse_code="warehouse-")
    world.job("SO1_1", "COT", 3)
    world.job("SO1_2", "BED", 2, warehouse_code="WAREHOUSE-")
    assert found(drift.job_readback_mismatches, "job_key", "finding") == [
        ("so1_1", "item"),
        ("so1_1", "quantity"),
        ("so1_1", "warehouse"),
        ("so1_2", "fraction_lost"),
    ]


def test_integrity_rules(world, found):
    bed = world.item("BED")
    duplicate_item = world.item("bed ")
    null_code_item = world.item(None)
    order = world.header("SO1")
    empty_order = world.header("so1")
    job = world.header(None, "WORKORDER")
    first_line = world.line(order, "7", bed)
    duplicate_line = world.line(order, " 007", bed, -1, 0)
    invalid_line = world.line(job, "7A", bed, 1, 2)
    orphan_line = world.line(99, "1", None)
    assert found(audits.warehouse_integrity_audit, "rule_name", "row_id") == [
        ("bad_line_number", invalid_line),
        ("no_header", orphan_line),
        ("no_item", orphan_line),
        ("no_lines", empty_order),
        ("null_code", null_code_item),
        ("null_number", job),
        ("output_count", job),
        ("over_worked", invalid_line),
        *(("repeated_code", item) for item in (bed, duplicate_item)),
        *(("repeated_line", line) for line in (first_line, duplicate_line)),
        *(("repeated_number", header) for header in (order, empty_order)),
    ]


def test_missing_work_order_causes(world, found):
    bed = world.item("BED", "MATT")
    order = world.header("S")
    for line_no in range(6):
        world.line(order, str(line_no), bed)
        if line_no:
            world.ack(f"S_{line_no}", 201 if line_no == 1 else 200)
    world.job("S_3", "COT")
    world.job("S_4", "BED")
    world.recipe("BED")
    world.line(world.header("s_5", "WORKORDER"), "0", bed)
    causes = ["no_ack", "put_failed", "no_job", "no_recipe", "not_synced"]
    expected = [(f"s_{line_no}", cause) for line_no, cause in enumerate(causes)]
    assert found(audits.missing_work_orders, "job_key", "cause") == expected


def test_orphan_work_orders(world, found):
    bed = world.item("BED", "MATT")
    pillow = world.item("PILLOW")
    world.line(world.header("B", status="CANCELLED"), "1", bed)
    world.line(world.header("C"), "1", pillow)
    world.line(world.header("D"), "1", bed)
    first_job, *_ = [
        world.header(job_no, "WORKORDER") for job_no in "A_1 B_1 C_1 D_1 JB1".split()
    ]
    world.line(first_job, "1", pillow, 2, 1, line_type="INPUT")
    assert found(
        audits.orphan_work_orders, "doc_number", "reason", "input_lines", "started"
    ) == [
        ("A_1", "no_order_line", 1, True),
        ("B_1", "order_cancelled", 0, False),
        ("C_1", "not_manufactured", 0, False),
    ]


def test_unresolved_item_codes(world, found):
    world.item("BED")
    world.stock_item("cot")
    world.order("SO1", make_order_line(1, "bed "), make_order_line(2, None))
    world.job("J1", "COT")
    world.recipe("BED", (" BED", 1))
    assert found(audits.unresolved_item_lines, "resource", "pos", "cause") == [
        ("job", 0, "not_synced"),
        ("order", 1, "no_code"),
        ("recipe", 0, "unknown"),
    ]


def test_payload_field_profile(world, found):
    world.order(
        "SO1", {"ordered": 1}, {"ordered": 2.5e30}, {"ordered": "3"}, Status={"deep": 1}
    )
    world.order("SO2", {"ordered": 1}, due_date=None, rush=True)
    world.response("order_responses", "SO3", '{"order":{"smuggled":1}}],"x":[1')
    columns = (
        "field_path",
        "json_type",
        "occurrences",
        "responses",
        "last_seen",
        "declared",
    )
    assert found(profile.payload_field_profile, *columns) == [
        ("Status", "object", 1, 1, timestamp_at_minute(0), False),
        ("due_date", "null", 1, 1, timestamp_at_minute(1), True),
        ("order_lines", "array", 2, 2, timestamp_at_minute(1), True),
        ("order_lines.ordered", "number", 3, 2, timestamp_at_minute(1), True),
        ("order_lines.ordered", "string", 1, 1, timestamp_at_minute(0), True),
        ("rush", "boolean", 1, 1, timestamp_at_minute(1), False),
    ]


def test_item_history_versions(world, found):
    for minute, uom in [(3, "EA"), (0, "EA"), (2, "ea"), (1, "EA")]:
        world.stock_item("BED", at=timestamp_at_minute(minute), measure=uom)
    assert found(
        history.item_history, "version_no", "uom", "valid_to", "responses"
    ) == [
        (1, "EA", timestamp_at_minute(2), 2),
        (2, "ea", timestamp_at_minute(3), 1),
        (3, "EA", None, 1),
    ]


def test_order_status_history(world, found):
    for status, day in [("Open", 10), ("Completed", 10), ("cancelled", 10), (None, 17)]:
        world.order("SO1", status=status, due_date=f"2025-02-{day}")
    assert found(
        history.order_status_history, "valid_from", "status", "slip_days", "reopened"
    ) == [
        (timestamp_at_minute(0), "RELEASED", None, False),
        (timestamp_at_minute(2), "CANCELLED", 0, False),
        (timestamp_at_minute(3), "RELEASED", 7, True),
    ]


def test_order_and_recipe_revision_diffs(world, found):
    world.order(
        "SO1", make_order_line(1, "A"), make_order_line(2, "B"), make_order_line(3, "C")
    )
    world.order(
        "so1",
        make_order_line(2, "b "),
        make_order_line(3, "C", 2),
        make_order_line(4, "D"),
    )
    world.recipe("BED", ("A", 1), ("B", 2), ("C", 1))
    world.recipe("BED", ("b", 1), ("B", 1), ("C", 2), ("D", 1))
    changes = [("removed", 1, None), ("changed", 1, 2), ("added", None, 1)]
    columns = "line_no", "change_type", "old_ordered", "new_ordered"
    expected = [(line_no, *change) for line_no, change in zip([1, 3, 4], changes)]
    assert found(history.order_revision_diffs, *columns) == expected
    columns = "component_key", "change_type", "old_quantity", "new_quantity"
    expected = [(code, *change) for code, change in zip("acd", changes)]
    assert found(history.recipe_revision_diffs, *columns) == expected


def test_demand_uses_recipe_as_of_job_creation(world, found):
    for required_qty in (1, 2, 3):
        world.recipe("BED", ("FOAM", required_qty))
    for job_no, minute in [("EARLY", -1), ("ON_TIME", 1)]:
        world.job(
            job_no, "BED", 10, date_created=timestamp_at_minute(minute).isoformat()
        )
    demands = found(history.job_demand_at_creation, "job_key", "recipe_seq", "demand")
    assert demands == [("on_time", 2, 20)]


def test_net_requirements(world, found):
    bed = world.item("BED")
    frame = world.item("FRAME")
    order = world.header("SO1")
    job = world.header("J1", "WORKORDER")
    world.line(order, "1", bed, 12, 2, from_location="W")
    world.line(order, "2", bed, 1, 5, from_location="W")
    world.line(order, "3", frame, 1, None)
    world.line(world.header("SO2", status="COMPLETE"), "1", bed, 50)
    world.line(job, "0", bed, 4, line_type="OUTPUT", to_location="w ")
    world.line(job, "1", frame, 4, 1, line_type="INPUT", from_location="W")
    world.recipe(
        "BED", ("FRAME", 1), ("SCREW", 1), ("screw", 1), ("GLUE", -1), (None, 1)
    )
    world.recipe("FRAME", ("SCREW", 1), ("KNOT", 3), recipe_yield=3)
    world.recipe("KNOT", ("KNOT", 1), ("ROPE", 1))
    qty_columns = "direct_qty", "dependent_qty", "supply_qty", "net_qty"
    columns = ("warehouse_key", "item_key", "recipe_state", *qty_columns)
    one_third = Decimal("0.33333")
    assert found(plan_net_requirements, *columns) == [
        ("", "frame", "usable", 1, 0, 0, 1),
        ("", "knot", "loop", 0, 1, 0, 1),
        ("", "screw", "none", 0, one_third, 0, one_third),
        ("w", "bed", "usable", 10, 0, 4, 6),
        ("w", "frame", "usable", 3, 6, 0, 9),
        ("w", "knot", "loop", 0, 9, 0, 9),
        ("w", "screw", "none", 0, 15, 0, 15),
    ]


def test_production_trace_and_pick_queue(world, found):
    bed = world.item("BED", "MATT")
    foam = world.item("FOAM")
    order = world.header("S")
    started_line = world.line(order, "1", bed, 4)
    pending_line = world.line(order, "2", bed)
    undated_job = world.header("s_1", "WORKORDER")
    dated_job = world.header("JB", "WORKORDER", create_date=START_TIME)
    world.line(undated_job, "0", bed, 4, 1, line_type="OUTPUT")
    for job, qty, action_qty in [
        (undated_job, 2, 2),
        (undated_job, 8, 3),
        (dated_job, 2, None),
    ]:
        world.line(job, "1", foam, qty, action_qty, line_type="INPUT")
    columns = "line_id", "planned_qty", "produced_qty", "input_lines", "inputs_picked"
    trace = found(production.order_production_trace, *columns)
    assert trace == [(started_line, 4, 1, 2, 1), (pending_line, 0, 0, 0, 0)]
    columns = "queue_position", "work_order_id", "outstanding_qty", "cumulative_qty"
    queue = found(production.outstanding_component_picks, *columns)
    assert queue == [(1, dated_job, 2, 2), (2, undated_job, 5, 7)]


def test_weekly_component_requirements(world, found):
    world.item("BED", "MATT")
    world.recipe("BED", ("FOAM", 3), recipe_yield=2)
    for day, status in [(9, None), (10, None), (16, None), (11, "Cancelled")]:
        line = make_order_line(1, "BED", 2.9, warehouse="CPTM")
        world.order(f"SO{day}", line, due_date=f"2025-02-{day:02}", status=status)
    columns = "warehouse_key", "due_week", "required_qty", "orders", "cumulative_qty"
    assert found(production.weekly_component_requirements, *columns) == [
        ("cptb", date(2025, 2, 3), 3, 1, 3),
        ("cptb", date(2025, 2, 10), 6, 2, 9),
    ]


def test_order_fulfilment_progress(world, found):
    lines_by_order = {
        "A": [(0, 1)],
        "B": [(2, -1)],
        "C": [(2, 9), (2, None)],
        "D": [(2, 2)],
    }
    for doc_number, quantities in lines_by_order.items():
        order = world.header(doc_number, due_date=date(2025, 2, 27))
        for qty, action_qty in quantities:
            world.line(order, "1", None, qty, action_qty)
    columns = "doc_number", "progress", "worked_qty", "days_overdue"
    assert found(production.order_fulfilment_progress, *columns) == [
        ("A", "empty", 0, 2),
        ("B", "not_started", 0, 2),
        ("C", "started", 2, 2),
        ("D", "done", 2, 2),
    ]


def test_health_outages_and_retries(world, found):
    for minute, status in [
        (0, 500),
        (9, None),
        (10, 503),
        (11, 503),
        (12, 200),
        (20, 404),
        (21, 201),
    ]:
        last_ack = world.ack("J1", status, at=timestamp_at_minute(minute))
    world.tables["job_acks"].append(last_ack)
    columns = (
        "copies",
        "successful",
        "timeouts",
        "client_errors",
        "server_errors",
        "other_failures",
    )
    assert found(monitoring.erp_call_health, *columns) == [(1, 1, 1, 1, 3, 1)]
    assert found(monitoring.erp_outage_windows, "*") == [
        (timestamp_at_minute(0), timestamp_at_minute(20), 5, 4, 1)
    ]
    columns = "first_seq", "failures", "last_status", "recovery_seconds"
    assert found(monitoring.fetch_retry_episodes, *columns) == [
        (1, 4, 503, 720),
        (6, 2, 201, None),
    ]


def test_discovery_lag_and_churn(world, found):
    for day, order_numbers in [(24, "AB"), (25, "bC"), (28, "AAC")]:
        world.report(*order_numbers, at=datetime(2025, 2, day))
    world.header("A", create_date=datetime(2025, 2, 24, 1))
    world.order("B")
    assert found(
        monitoring.order_discovery_lag, "order_key", "stage", "lag_seconds"
    ) == [
        ("a", "stored", 3600),
        ("b", "fetched", 5 * 86400),
        ("c", "reported", 4 * 86400),
    ]
    columns = "report_date", "entered", "returned", "departed", "departed_unstored"
    assert found(monitoring.report_daily_churn, *columns) == [
        (date(2025, 2, 24), 2, 0, 0, 0),
        (date(2025, 2, 25), 1, 0, 1, 0),
        (date(2025, 2, 28), 1, 1, 1, 1),
    ]
