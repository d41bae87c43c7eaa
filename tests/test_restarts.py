"""Test that a poll restarted from any point produces the same output as an uninterrupted run."""

from dataclasses import replace
from datetime import datetime

import pytest

from orderloom import TableStore
from orderloom.plans.maintenance import publish_snapshot
from orderloom.plans.payload_log import append_payload_log
from orderloom.plans.production import order_fulfilment_progress
from orderloom.plans.sync.items import sync_items
from orderloom.plans.sync.orders import sync_order_headers
from orderloom.plans.sync.poll import resume_stopped_sync, sync_new_orders
from orderloom.plans.sync.run import UnfinishedRunError
from orderloom.schemas import WAREHOUSE_TABLES
from orderloom.settings import DEFAULTS
from orderloom.sources.inputs import InputTables
from orderloom.streaming.documents import stream_order_sync
from tests.support.crashes import crash_at_commit
from tests.support.odd_world import make_edge_case_scenario
from tests.support.payload_model import fold
from tests.support.rows import assert_same_rows, collect_rows, values
from tests.support.snapshots import assert_published
from tests.support.sync_model import SyncModel
from tests.support.world import World, make_order_line, write_rows

OUTPUT_TABLES = [*WAREHOUSE_TABLES, "job_outbox", "payload_log", "rejects"]
NEXT_DAY_SETTINGS = replace(DEFAULTS, run_time=datetime(2025, 3, 2))


def list_data_files(directory):
    return set(directory.rglob("*.parquet"))


@pytest.fixture(scope="module")
def uninterrupted(spark, odd_dir, tmp_path_factory):
    """Return the summary rows and table store from an uninterrupted poll."""
    out_dir = str(tmp_path_factory.mktemp("uninterrupted"))
    return collect_rows(sync_new_orders(spark, odd_dir, out_dir)), TableStore(
        spark, out_dir
    )


def test_poll_matches_uninterrupted_run_after_repeated_crashes(
    spark, odd_dir, uninterrupted, tmp_path
):
    for commit in (
        "order_documents",
        "new_order_lines",
        "job_outbox",
        "kept_job_lines",
        ".done",
    ):
        with crash_at_commit(commit):
            sync_new_orders(spark, odd_dir, str(tmp_path))
    summary, expected_store = uninterrupted
    assert_same_rows(sync_new_orders(spark, odd_dir, str(tmp_path)), summary)
    store = TableStore(spark, str(tmp_path))
    for table in OUTPUT_TABLES:
        assert_same_rows(store.read(table), collect_rows(expected_store.read(table)))
    assert len(list(tmp_path.glob("runs/*/orders_to_sync/*"))) == 1

    files_before = list_data_files(tmp_path)
    assert_same_rows(sync_new_orders(spark, odd_dir, str(tmp_path)), summary)
    sync_new_orders(spark, odd_dir, str(tmp_path), hold_jobs=True)
    assert list_data_files(tmp_path) == files_before


@pytest.mark.usefixtures("as_on_a_cluster")
def test_output_and_ids_are_independent_of_row_order_and_partitioning(
    spark, uninterrupted, tmp_path
):
    for table, rows in make_edge_case_scenario(seed=1).tables.items():
        for part in range(3):
            write_rows(
                tmp_path / f"in/{table}.parquet/{part}.parquet",
                table,
                rows[::-1][part::3],
            )
    summary, expected_store = uninterrupted
    assert_same_rows(
        sync_new_orders(spark, str(tmp_path / "in"), str(tmp_path / "out")), summary
    )
    store = TableStore(spark, str(tmp_path / "out"))
    for table in OUTPUT_TABLES:
        assert_same_rows(store.read(table), collect_rows(expected_store.read(table)))


def test_next_poll_adds_no_rows(spark, odd_dir, uninterrupted):
    _, first_store = uninterrupted
    summary = sync_new_orders(
        spark, odd_dir, first_store.root, settings=NEXT_DAY_SETTINGS
    )
    assert summary.filter("outcome = 'created'").isEmpty()
    second_store = TableStore(spark, first_store.root)
    for table in OUTPUT_TABLES:
        assert second_store.read(table).count() == first_store.read(table).count()


def test_held_jobs_block_other_runs(spark, odd_dir, tmp_path):
    sync_new_orders(spark, odd_dir, str(tmp_path), hold_jobs=True)
    assert not TableStore(spark, str(tmp_path)).folders("job_outbox")
    with pytest.raises(UnfinishedRunError, match="poll-20250301T000000"):
        sync_new_orders(spark, odd_dir, str(tmp_path), settings=NEXT_DAY_SETTINGS)
    with pytest.raises(UnfinishedRunError):
        stream_order_sync(spark, odd_dir, str(tmp_path))


def test_unpublished_run_restarts_from_scratch_after_another_run_commits(
    spark, tmp_path
):
    scenario = World()
    scenario.stock_item("BED")
    scenario.stock_item("COT")
    data_dir = scenario.write(tmp_path / "in")
    out_dir = str(tmp_path / "out")
    with crash_at_commit(".done"):
        sync_items(spark, data_dir, out_dir, keys=["BED"])
    sync_items(spark, data_dir, out_dir, keys=["COT"])
    items_df = sync_items(spark, data_dir, out_dir, keys=["BED"])
    assert values(items_df, "id", "code") == [(1, "COT"), (2, "BED")]


@pytest.mark.usefixtures("many_buckets")
def test_resume_stopped_sync_row_counts(spark, odd_dir):
    model = SyncModel(odd_dir)
    counts_before = [*map(len, model.tables()), 0]
    jobs = model.jobs_for(model.sync_orders(model.discover()))
    counts_at_stop = [*map(len, model.tables()), 0]
    model.sync_acknowledged(jobs)
    counts_after = [*map(len, model.tables())]
    distinct_job_count = len({fold(job["job_no"]) for job in jobs})
    expected = zip(
        OUTPUT_TABLES,
        counts_before,
        counts_at_stop,
        [*counts_after, len(jobs)],
        [*counts_after, distinct_job_count],
    )
    result = resume_stopped_sync(spark, odd_dir)
    assert values(result, *result.columns) == sorted(expected)


def test_jobs_read_tables_published_to_input_directory(spark, tmp_path):
    scenario = World()
    scenario.order("SO1", make_order_line(1, "BED"))
    scenario.tables["payload_log"].append({"log_label": "delivered"})
    data_dir = scenario.write(tmp_path)
    for _ in range(2):
        assert values(
            sync_order_headers(spark, data_dir, data_dir), "id", "stored_id"
        ) == [(1, None)]
    assert values(order_fulfilment_progress(spark, data_dir), "doc_number") == [
        ("SO1",)
    ]
    append_payload_log(spark, data_dir, data_dir)
    log_df = InputTables(spark, data_dir).table("payload_log")
    assert values(log_df, "log_label") == [("delivered",), ("order SO1",)]


def test_insert_only_poll_does_not_rewrite_published_files(spark, tmp_path):
    scenario = World()
    scenario.line(scenario.header("SO1"), "1", scenario.item("BED", "MATT"))
    scenario.report("SO1", "SO2")
    scenario.order("SO2", make_order_line(1, "BED"), make_order_line(2, "BED"))
    scenario.ack("SO2_1")
    scenario.job("SO2_1", "BED")
    scenario.recipe("BED")
    data_dir = scenario.write(tmp_path / "in")
    out_dir = str(tmp_path / "out")
    publish_snapshot(spark, data_dir, out_dir)
    store_before = TableStore(spark, out_dir)
    sync_new_orders(spark, data_dir, out_dir)
    for table in WAREHOUSE_TABLES:
        assert TableStore(spark, out_dir).folders(table)[:-1] == store_before.folders(
            table
        )
    model = SyncModel(data_dir)
    model.sync_acknowledged(model.jobs_for(model.sync_orders(model.discover())))
    assert_published(spark, data_dir, out_dir, model.tables())


@pytest.mark.parametrize("job", [sync_items, sync_order_headers])
def test_upsert_is_idempotent(spark, tmp_path, job):
    data_dir = make_edge_case_scenario(seed=3).write(tmp_path)
    first_run_rows = collect_rows(job(spark, data_dir, data_dir))
    rerun_df = job(spark, data_dir)
    assert_same_rows(
        rerun_df, [row | {"stored_id": row["id"]} for row in first_run_rows]
    )
