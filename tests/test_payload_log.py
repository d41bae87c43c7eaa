"""Test payload log appends, compaction and order recovery."""

from dataclasses import replace
from datetime import datetime

import pytest

from orderloom import TableStore, plain_sql
from orderloom.plans import payload_log
from orderloom.settings import DEFAULTS
from tests.support.payload_model import fold, parse
from tests.support.rows import (
    assert_equals_sql,
    assert_same_rows,
    group_rows,
    read_rows,
)
from tests.support.sync_model import SyncModel, line_value, mapped_status


def test_append_is_idempotent_across_runs(spark, odd_dir, tmp_path):
    for settings in (
        DEFAULTS,
        DEFAULTS,
        replace(DEFAULTS, run_time=datetime(2025, 3, 2)),
    ):
        log_df = payload_log.append_payload_log(
            spark, odd_dir, str(tmp_path), settings=settings
        )
        assert_equals_sql(log_df, odd_dir, plain_sql.load_job_sql("append_payload_log"))


def test_compaction_is_lossless(spark, data_dir, tmp_path):
    payload_log.compact_payload_log(spark, data_dir, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    log_rows = read_rows(data_dir, "payload_log")
    assert_same_rows(payload_log.rebuild_payload_log(store), log_rows)
    assert store.read("log_payloads").count() == len(group_rows(log_rows, "payload"))
    expected_partitions = {
        f"log_date={entry['logged_at'].date()}" for entry in log_rows
    }
    assert {
        path.name for path in tmp_path.glob("log_entries/*/log_date=*")
    } == expected_partitions


def test_compaction_fails_if_an_entry_is_lost(spark, odd_dir, monkeypatch):
    rebuild = payload_log.rebuild_payload_log
    monkeypatch.setattr(
        payload_log, "rebuild_payload_log", lambda store: rebuild(store).distinct()
    )
    with pytest.raises(payload_log.LogMismatchError):
        payload_log.compact_payload_log(spark, odd_dir)


def test_recovers_latest_valid_payload_per_order(spark, data_dir, tmp_path):
    model = SyncModel(data_dir)
    expected_summary = []
    expected_orders = []
    order_entries = [
        row
        for row in read_rows(data_dir, "payload_log")
        if row["log_label"][:6] == "order "
    ]
    for key, entries in group_rows(
        order_entries, lambda row: fold(row["log_label"][6:])
    ).items():
        payloads = sorted((row["logged_at"], row["payload"] or "") for row in entries)
        valid_payloads = [
            (timestamp, body)
            for timestamp, body in payloads
            if parse("order", key, body)[1]
        ]
        row = dict.fromkeys(
            ["logged_at", "status", "payload_lines", "missing_lines"]
        ) | {
            "order_key": key,
            "entries": len(entries),
            "valid_entries": len(valid_payloads),
            "document_id": model.headers[key][0]["id"] if model.headers[key] else None,
        }
        if valid_payloads:
            logged_at, body = valid_payloads[-1]
            order = parse("order", key, body)[1]
            stored_line_numbers = {None, *map(line_value, model.lines_of(key))}
            row.update(
                logged_at=logged_at,
                status=mapped_status(order),
                payload_lines=len(order["lines"]),
                missing_lines=len(
                    {line["line_no"] for line in order["lines"]} - stored_line_numbers
                ),
            )
            expected_orders.append(
                {"fetched_at": logged_at, "body": body, "http_status": 200}
            )
        expected_summary.append(row)
    assert_same_rows(
        payload_log.recover_orders_from_log(spark, data_dir, str(tmp_path)),
        expected_summary,
    )
    recovered_df = TableStore(spark, str(tmp_path)).read("recovered_orders")
    assert_same_rows(
        recovered_df.dropDuplicates(["seq"]).select(*expected_orders[0]),
        expected_orders,
    )
