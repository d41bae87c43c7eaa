"""Incremental runs on an existing output directory ingest new data and preserve prior state."""

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from orderloom import TableStore
from orderloom.plans.maintenance import publish_snapshot, read_documents
from orderloom.plans.payload_log import append_payload_log
from orderloom.plans.sync.orders import deliver_job_outbox, sync_sales_orders
from orderloom.plans.sync.poll import sync_documents, sync_landed_files, sync_new_orders
from orderloom.plans.sync.work import record_work
from orderloom.resources import RESOURCES
from orderloom.schemas import HEADERS, ITEMS, LINES, WAREHOUSE_TABLES
from orderloom.settings import DEFAULTS
from orderloom.sources.inputs import InputTables
from orderloom.sources.landing import load_response_files
from orderloom.streaming.documents import stream_order_sync
from orderloom.streaming.emitters import stream_new_orders
from orderloom.streaming.item_master import stream_item_sync
from orderloom.streaming.runner import Pace
from tests.support.crashes import crash_at_commit
from tests.support.rows import values, written_frames
from tests.support.snapshots import assert_published
from tests.support.sync_model import SyncModel
from tests.support.world import World, make_order_line

NEXT_DAY_SETTINGS = replace(DEFAULTS, run_time=datetime(2025, 3, 2))
SINGLE_BATCH_TRIGGER = Pace(files_per_batch=100)


def test_sync_preserves_actioned_lines_from_updated_input(spark, tmp_path):
    scenario, out_dir = World(), str(tmp_path / "out")
    bed_id = scenario.item("BED")
    foam_id = scenario.item("FOAM")
    order_id = scenario.header("SO1")
    work_order_id = scenario.header("J1", "WORKORDER")
    line_ids = [
        scenario.line(order_id, "1", bed_id, 5),
        scenario.line(order_id, "2", bed_id, 5),
    ]
    line_ids.append(scenario.line(work_order_id, "1", foam_id, 5, line_type="INPUT"))
    scenario.order("SO1", make_order_line(1, "BED", 5), make_order_line(2, "BED", 5))
    scenario.job("J1", "COT", 5)
    scenario.recipe("COT", ("FOAM", 1))
    sync_documents(spark, scenario.write(tmp_path / "in"), out_dir)

    for line in scenario.tables[LINES]:
        line["action_qty"] = 3
    scenario.order("SO1", make_order_line(1, "BED", 1))
    scenario.job("J1", "COT", 1)
    lines_df = sync_documents(
        spark, scenario.write(tmp_path / "in"), out_dir, settings=NEXT_DAY_SETTINGS
    )
    assert values(lines_df, "id", "qty", "action_qty") == [
        (line_id, 5, 3) for line_id in line_ids
    ]


def test_record_work_ignores_unknown_lines_and_is_idempotent(spark, tmp_path):
    scenario = World()
    first_id, second_id = (
        scenario.line(None, line_number, None, 5) for line_number in "12"
    )
    publish_snapshot(spark, scenario.write(tmp_path / "in"), str(tmp_path / "out"))
    store = TableStore(spark, str(tmp_path / "out"))
    work_rows = [(first_id, 1), (first_id, 2), (99, 4), (None, 4)]
    work_df = spark.createDataFrame(work_rows, "id long, action_qty long")
    assert values(record_work(store, work_df), "id") == [(first_id,)]
    assert record_work(store, work_df).isEmpty()
    assert values(store.read(LINES), "id", "qty", "action_qty") == [
        (first_id, 5, 2),
        (second_id, 5, 0),
    ]


def test_stream_reads_overwritten_file_and_preserves_actioned_lines(spark, tmp_path):
    scenario, out_dir = World(), str(tmp_path / "out")
    scenario.item("BED")
    scenario.order("SO1", make_order_line(1, "BED", 5), make_order_line(2, "BED", 5))
    stream_order_sync(
        spark, scenario.write(tmp_path / "in"), out_dir, pace=SINGLE_BATCH_TRIGGER
    )
    record_work(
        TableStore(spark, out_dir), spark.sql("SELECT 1L AS id, 3 AS action_qty")
    )
    scenario.order("SO1")
    lines_df = stream_order_sync(
        spark, scenario.write(tmp_path / "in"), out_dir, pace=SINGLE_BATCH_TRIGGER
    )
    assert values(lines_df, "applied_seq", "line_number", "qty", "action_qty") == [
        (2, "1", 5, 3)
    ]


@pytest.mark.parametrize(
    ("job", "changed"),
    [
        (lambda *args: sync_sales_orders(*args, keys=["SO7"]), WAREHOUSE_TABLES),
        (
            lambda *args: stream_order_sync(*args, pace=SINGLE_BATCH_TRIGGER),
            [HEADERS, LINES],
        ),
        (lambda *args: stream_item_sync(*args, pace=SINGLE_BATCH_TRIGGER), [ITEMS]),
    ],
)
def test_single_key_update_reads_and_rewrites_one_bucket(
    spark, tmp_path, many_buckets, job, changed
):
    scenario, out_dir = World(), str(tmp_path / "out")
    for i in range(60):
        scenario.line(scenario.header(f"So{i} "), "1", scenario.item(f"Item{i}"))
    scenario.order(
        "SO7",
        make_order_line(1, "ITEM7", 9),
        make_order_line(2, "ITEM8"),
        status="Complete",
    )
    scenario.stock_item("ITEM7", measure="KG")
    data_dir = scenario.write(tmp_path / "in")
    publish_snapshot(spark, data_dir, out_dir)
    store_before = TableStore(spark, out_dir)
    with written_frames() as written_dfs:
        job(spark, data_dir, out_dir)
    store_after = TableStore(spark, out_dir)
    scanned_files = {file for df in written_dfs for file in df.inputFiles()}
    for table in WAREHOUSE_TABLES:
        old_files, new_files = (
            set(store.read(table).inputFiles()) for store in (store_before, store_after)
        )
        assert len(old_files) > 4 and len(old_files - new_files) == (table in changed)
        assert table == ITEMS or len(old_files & scanned_files) == (table in changed)
    model = SyncModel(data_dir)
    if ITEMS in changed:
        model.sync_items()
    if LINES in changed:
        model.sync_orders(with_items=False)
    assert_published(spark, data_dir, out_dir, model.tables())
    documents_df = read_documents(store_after, spark.sql("SELECT 'so9' AS call_key"))
    assert (
        documents_df.count()
        == sum(f"/{LINES}/" in file for file in documents_df.inputFiles())
        == 1
    )


def test_failed_job_stays_queued_until_acknowledged(spark, tmp_path):
    scenario, out_dir = World(), str(tmp_path / "out")
    scenario.item("BED", "MATT")
    scenario.order("SO1", make_order_line(1, "BED"))
    scenario.order("SO2", make_order_line(1, "BED"))

    def deliver_and_get_retry_queue(keys):
        deliver_job_outbox(spark, scenario.write(tmp_path / "in"), out_dir, keys=keys)
        return values(TableStore(spark, out_dir).read("jobs_to_resend"), "job_no")

    scenario.ack("SO1_1", 500)
    scenario.ack("SO2_1")
    assert (
        deliver_and_get_retry_queue(["SO1"])
        == deliver_and_get_retry_queue(["SO2"])
        == [("SO1_1",)]
    )
    scenario.ack("SO1_1")
    assert deliver_and_get_retry_queue([]) == []
    acknowledged_df = TableStore(spark, out_dir).read("acknowledged_jobs")
    assert values(acknowledged_df, "job_key") == [("so1_1",), ("so2_1",)]


def test_payload_log_appends_only_new_responses(spark, tmp_path):
    scenario = World()
    for expected_count, folder in enumerate(["first", "second", "second"], 1):
        scenario.order("SO1")
        log_df = append_payload_log(
            spark, scenario.write(tmp_path / folder), str(tmp_path / "out")
        )
        assert log_df.count() == expected_count


def land(scenario, landing_dir):
    """Write all of a scenario's responses as JSON Lines, plus one deliberately malformed line."""
    rows = (
        row | {"resource": resource.name}
        for resource in RESOURCES
        for row in scenario.tables[resource.table]
    )
    lines = [json.dumps(row, default=datetime.isoformat) for row in rows]
    Path(landing_dir).mkdir(exist_ok=True)
    Path(landing_dir, f"{len(lines)}.jsonl").write_text("\n".join([*lines, "not JSON"]))
    return str(landing_dir)


def test_batch_and_streaming_jobs_read_responses_by_resource_partition(spark, tmp_path):
    scenario = World()
    scenario.report("SO1")
    scenario.order("SO1", make_order_line(1, "BED"))
    scenario.stock_item("BED")
    data_dir = scenario.write(
        tmp_path / "in", without=[resource.table for resource in RESOURCES]
    )
    load_response_files(spark, land(scenario, tmp_path / "landing"), data_dir)
    (file,) = InputTables(spark, data_dir).table("order_responses").inputFiles()
    assert "/resource=order/" in file
    with written_frames() as written_dfs:
        summary_df = sync_new_orders(spark, data_dir)
    assert values(summary_df, "order_key", "outcome", "order_lines") == [
        ("so1", "created", 1)
    ]
    assert sum(file in df.inputFiles() for df in written_dfs) == 1
    assert values(stream_new_orders(spark, data_dir), "order_key") == [("so1",)]


def test_landed_files_sync_in_order_after_crash(spark, tmp_path):
    scenario = World()
    scenario.item("BED")
    data_dir = scenario.write(tmp_path / "in")
    out_dir = str(tmp_path / "out")

    def land_and_sync():
        landing_dir = land(scenario, tmp_path / "landing")
        return sync_landed_files(spark, data_dir, out_dir, landing_dir=landing_dir)

    scenario.report("SO1", "SO2")
    scenario.order("SO1", make_order_line(1, "BED", 1))
    with crash_at_commit(".done"):
        land_and_sync()
    scenario.order("SO1", make_order_line(1, "BED", 9))
    scenario.order("SO2", make_order_line(1, "BED", 2))
    assert values(land_and_sync(), "order_key", "outcome") == [("so2", "created")]
    assert values(TableStore(spark, out_dir).read(LINES), "id", "qty") == [
        (1, 1),
        (2, 2),
    ]
