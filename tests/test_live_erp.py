"""Test ERP calls using in-process transports. All responses and credentials are fake."""

import json
from http.client import IncompleteRead
from urllib.parse import unquote

import pytest

from orderloom import TableStore
from orderloom.plans.erp_calls import deliver_jobs_live, fetch_live_responses
from orderloom.plans.sync.items import sync_items
from orderloom.plans.sync.orders import deliver_job_outbox
from orderloom.plans.sync.poll import sync_new_orders
from orderloom.sources.erp import LiveErp
from orderloom.sources.inputs import InputTables
from tests.support.crashes import crash_at_commit
from tests.support.rows import values
from tests.support.world import World, make_order_line


def make_recording_erp(record, handler, **limits):
    """Build a fake ERP that returns ``handler(method, path)`` and logs calls to the ``record`` file."""
    record.touch()

    def transport(method, path, body):
        with record.open("a") as log_file:
            log_file.write(json.dumps([method, path, body]) + "\n")
        return handler(method, path)

    return LiveErp(
        transport, **{"calls_per_second": 1000, "backoff_seconds": 0} | limits
    )


def read_recorded_calls(record):
    return sorted(map(json.loads, record.read_text().splitlines()))


def test_fetches_new_orders_once_and_retries_only_transient_errors(spark, tmp_path):
    def handle_request(_, path):
        if path.endswith("SLOW"):
            raise TimeoutError("no answer from /?password=made-up")
        return {"GONE": 404, "DOWN": 503}.get(path[-4:], 200), "text", path

    scenario = World()
    scenario.header("KNOWN")
    scenario.report("A b/C", "a b/c ", "KNOWN", "GONE", "DOWN", "SLOW", None)
    data_dir = scenario.write(tmp_path / "in")
    out_dir = str(tmp_path / "out")
    erp = make_recording_erp(tmp_path / "calls", handle_request)
    for _ in range(2):
        result = fetch_live_responses(spark, data_dir, out_dir, erp=erp)
        assert values(result, "order_key", "http_status", "attempts", "body") == [
            ("a b/c", 200, 1, "/Sales%20Order/A%20b%2FC"),
            ("down", 503, 3, "/Sales%20Order/DOWN"),
            ("gone", 404, 1, "/Sales%20Order/GONE"),
            ("slow", None, 3, None),
        ]
        assert len(read_recorded_calls(tmp_path / "calls")) == 8
    responses_df = TableStore(spark, out_dir).read("order_responses")
    assert values(responses_df, "seq") == [(seq,) for seq in range(1, 9)]
    assert set(values(responses_df, "status_text")) == {("text",), ("TimeoutError",)}


def test_rate_limit_applies_across_connections(spark, tmp_path):
    scenario = World()
    scenario.report(*map(str, range(24)))
    limits = {"calls_per_second": 10, "connections": 4}
    erp = make_recording_erp(tmp_path / "calls", lambda *_: (200, "OK", "{}"), **limits)
    fetch_live_responses(
        spark, scenario.write(tmp_path / "in"), str(tmp_path / "out"), erp=erp
    )
    times = values(
        TableStore(spark, str(tmp_path / "out")).read("order_responses"), "fetched_at"
    )
    assert (times[-1][0] - times[0][0]).total_seconds() >= 1.95


def test_jobs_are_sent_from_committed_outbox_and_not_resent_after_response(
    spark, tmp_path
):
    scenario = World()
    scenario.item("BED", "MATT")
    scenario.order("SO1", make_order_line(1, "BED"), make_order_line(2, "BED"))
    data_dir = scenario.write(tmp_path / "in")
    out_dir = str(tmp_path / "out")
    call_log = tmp_path / "calls"
    erp = make_recording_erp(
        call_log, lambda _, path: (200 if path.endswith("_1") else 201, "", "{}")
    )

    with crash_at_commit("job_outbox"):
        deliver_jobs_live(spark, data_dir, out_dir, erp=erp)
    assert read_recorded_calls(call_log) == []
    with crash_at_commit("job_acks", after=True):
        deliver_jobs_live(spark, data_dir, out_dir, erp=erp)
    result = deliver_jobs_live(spark, data_dir, out_dir, erp=erp)

    assert values(result, "job_key", "state") == [
        ("so1_1", "acknowledged"),
        ("so1_2", "failed"),
    ]
    outbox = values(TableStore(spark, out_dir).read("job_outbox"), "job_no", "body")
    assert read_recorded_calls(call_log) == [
        ["PUT", f"/Job/{job_no}", body] for job_no, body in outbox
    ]


def test_restart_refetches_only_uncommitted_batch_and_records_errors(spark, tmp_path):
    def handle_request(_, path):
        if path.endswith("/7"):
            raise IncompleteRead(b"")
        return 200, "OK", "{}"

    scenario = World()
    scenario.report(*map(str, range(30)))
    scenario.order("DELIVERED")
    data_dir = scenario.write(tmp_path / "in")
    call_log = tmp_path / "calls"
    erp = make_recording_erp(
        call_log, handle_request, attempts=1, seconds_per_commit=0.01
    )
    with crash_at_commit("-1.json"):
        fetch_live_responses(spark, data_dir, data_dir, erp=erp)
    call_count = len(read_recorded_calls(call_log))
    stored_count = TableStore(spark, data_dir).read("order_responses").count()
    assert 0 < stored_count < call_count < 30
    result = fetch_live_responses(spark, data_dir, data_dir, erp=erp)
    assert len(read_recorded_calls(call_log)) == call_count + 30 - stored_count
    assert values(result.filter("route = 'failed'"), "order_key", "http_status") == [
        ("7", None)
    ]
    sequence_numbers = values(
        InputTables(spark, data_dir).table("order_responses"), "seq"
    )
    assert sequence_numbers == [(seq,) for seq in range(1, 32)]


def test_live_delivery_is_not_skipped_after_delivery_from_landed_responses(
    spark, tmp_path
):
    scenario = World()
    scenario.item("BED", "MATT")
    scenario.order("SO1", make_order_line(1, "BED"))
    scenario.ack("SO1_1", 500)
    dirs = scenario.write(tmp_path / "in"), str(tmp_path / "out")
    erp = make_recording_erp(tmp_path / "calls", lambda *_: (200, "OK", "{}"))
    assert values(deliver_job_outbox(spark, *dirs), "state") == [("failed",)]
    assert values(deliver_jobs_live(spark, *dirs, erp=erp), "state") == [
        ("acknowledged",)
    ]


def test_live_poll_end_to_end(spark, tmp_path):
    bodies = {
        "/Report/Open Orders": {"rows": [{"reference": "SO1"}, {"reference": "SO1"}]},
        "/Sales Order/SO1": {
            "order": {"order_lines": [make_order_line(1, "BED", 2.5)]}
        },
        "/Stock Item/BED": {
            "stockitem": {"stock_code": "BED", "stock_category": "MATT"}
        },
        "/Job/SO1_1": {"job": {"job_no": "SO1_1", "stock_code": "BED", "quantity": 2}},
        "/Stock Recipe/BED": {
            "stock_recipe": {
                "recipe_yield": 1,
                "recipe_lines": [{"stock_code": "FOAM", "quantity_required": 3}],
            }
        },
    }
    scenario = World()
    scenario.item("FOAM")
    call_log = tmp_path / "calls"
    erp = make_recording_erp(
        call_log, lambda _, path: (200, "OK", json.dumps(bodies[unquote(path)]))
    )
    result = sync_new_orders(spark, scenario.write(tmp_path / "in"), erp=erp)
    assert values(result, *result.columns) == [("so1", "created", 1, 1, 1, 1, 1, 6)]
    calls = [
        (method, unquote(path)) for method, path, _ in read_recorded_calls(call_log)
    ]
    assert calls == sorted([("PUT", "/Job/SO1_1"), *(("GET", path) for path in bodies)])


def test_live_item_sync_requires_keys(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="which item keys"):
        sync_items(spark, odd_dir, erp=make_recording_erp(tmp_path / "calls", None))
