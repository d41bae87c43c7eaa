"""Tests for job options and the tables that jobs write in addition to their returned rows."""

from collections import Counter
from datetime import date

import pytest

from orderloom import TableStore
from orderloom.plans import audits, erp_calls, maintenance, monitoring, staging
from orderloom.resources import PARSED_RESOURCES
from tests.support.payload_model import successful
from tests.support.rows import assert_same_rows, read_rows, collect_rows, values
from tests.support.world import World, make_order_line


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    """Return a function that runs a job on the edge-case tables and returns its rows and store."""
    out_dir = str(tmp_path)
    return lambda job: (
        collect_rows(job(spark, odd_dir, out_dir)),
        TableStore(spark, out_dir),
    )


def test_every_successful_response_is_either_valid_or_quarantined(run, odd_dir):
    _, store = run(staging.quarantine_invalid_payloads)
    expected = [
        row
        | {
            "resource": resource.name,
            "verdict": "quarantined" if row["reason"] else "valid",
        }
        for resource in PARSED_RESOURCES
        for row in successful(resource.name, read_rows(odd_dir, resource.table))
    ]
    assert_same_rows(store.read("checked_responses"), expected, ignore=["call_key"])


@pytest.mark.parametrize(
    ("job", "resource"),
    [
        (staging.stage_order_lines, "order"),
        (staging.stage_stock_items, "item"),
        (staging.stage_job_headers, "job"),
        (staging.stage_recipe_lines, "recipe"),
    ],
)
def test_staging_writes_rejected_responses(run, odd_dir, job, resource):
    _, store = run(job)
    responses = successful(resource, read_rows(odd_dir, f"{resource}_responses"))
    rejects = store.read(f"rejected_{resource}s").select("seq", "reason")
    assert_same_rows(
        rejects, [response for response in responses if response["reason"]]
    )


def test_order_responses_are_partitioned_by_route(spark, run, tmp_path):
    responses, _ = run(erp_calls.fetch_reported_orders)
    for route in ("ok", "failed"):
        (partition_dir,) = tmp_path.glob(f"order_answers/*/route={route}")
        expected = [response for response in responses if response["route"] == route]
        assert_same_rows(spark.read.parquet(str(partition_dir)), expected)


def test_writes_retry_tables(run):
    episodes, store = run(monitoring.fetch_retry_episodes)
    failing = [episode for episode in episodes if not episode["recovered_at"]]
    assert_same_rows(store.read("keys_to_retry"), failing)
    missing, store = run(audits.missing_work_orders)
    assert_same_rows(
        store.read("jobs_to_retry"), {row["job_key"]: row for row in missing}.values()
    )


def test_audit_counts(run):
    findings, store = run(audits.warehouse_integrity_audit)
    counts = dict(values(store.read("audit_counts"), "rule_name", "findings"))
    assert counts == Counter(finding["rule_name"] for finding in findings)
    assert len(counts) == 11


def test_refresh_updates_only_multiple_entries_flag(run, odd_dir):
    flagged, store = run(maintenance.refresh_multiple_entries)
    flags = {
        line["id"]: {"multiple_entries": line["multiple_entries"]} for line in flagged
    }
    expected = [
        line | flags.get(line["id"], {})
        for line in read_rows(odd_dir, "document_detail")
    ]
    assert_same_rows(store.read("document_detail"), expected)


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, "early late undated"),
        ({"entered_from": date(2025, 1, 9)}, "late"),
        ({"entered_to": date(2025, 1, 1)}, "early"),
        ({"include_zero_lines": True}, "early late undated zero zero"),
        ({"include_completed": True}, "done early late undated"),
        ({"include_cancelled": True}, "early late off undated"),
    ],
)
def test_open_order_report_options(spark, tmp_path, options, expected):
    scenario = World()
    line = make_order_line(1, "BED")
    scenario.order("EARLY", line, document_date="2025-01-01")
    scenario.order(
        "LATE",
        make_order_line(None, None, -1),
        document_date="2025-01-09",
        status="Completed",
    )
    scenario.order("UNDATED", line)
    scenario.order(
        "ZERO", make_order_line(1, "BED", 0), make_order_line(2, "BED", None)
    )
    scenario.order("DONE", line, status="complete ")
    scenario.order("OFF", line, status="Cancelled")
    report = staging.open_order_report(spark, scenario.write(tmp_path), **options)
    assert [key for (key,) in values(report, "order_key")] == expected.split()
