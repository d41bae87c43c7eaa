"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from orderloom import TableStore, cli
from tests.support.rows import values
from tests.support.world import World, make_order_line


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.jobs())


def test_passes_options_to_job(spark, tmp_path):
    scenario = World()
    scenario.stock_item("BED")
    scenario.stock_item("COT")
    path_args = [
        "--input",
        scenario.write(tmp_path / "in"),
        "--output",
        str(tmp_path / "out"),
    ]
    options = [
        "--keys",
        "cot",
        "--run-time",
        "2025-04-01T06:00",
        "--audit-user",
        "NIGHTLY",
    ]
    cli.main(["sync_items", *path_args, *options])
    items_df = TableStore(spark, str(tmp_path / "out")).read("master_item")
    assert values(items_df, "code", "audit_date", "audit_user") == [
        ("COT", datetime(2025, 4, 1, 6), "NIGHTLY")
    ]


def test_warehouse_aliases_replace_defaults(spark, tmp_path):
    scenario = World()
    scenario.order(
        "SO1",
        make_order_line(1, "BED", warehouse="a"),
        make_order_line(2, "BED", warehouse="CPTM"),
    )
    path_args = [
        "--input",
        scenario.write(tmp_path / "in"),
        "--output",
        str(tmp_path / "out"),
    ]
    cli.main(["stage_order_lines", *path_args, "--warehouse-alias", "A", "B"])
    staged_df = TableStore(spark, str(tmp_path / "out")).read("staged_orders")
    assert values(staged_df, "line_no", "from_location") == [(1, "B"), (2, "CPTM")]


def test_publishes_result_of_read_only_job(spark, odd_dir, tmp_path):
    cli.main(["erp_call_health", "--input", odd_dir, "--output", str(tmp_path)])
    assert not TableStore(spark, str(tmp_path)).read("erp_call_health").isEmpty()
