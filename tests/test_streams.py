"""Streaming results match batch results regardless of micro-batch boundaries and restarts."""

import random
import threading
import time
from pathlib import Path

import pytest

from orderloom import TableStore, plain_sql
from orderloom.resources import KEYED_RESOURCES
from orderloom.schemas import LINE_SCHEMA
from orderloom.streaming import documents, emitters, item_master, monitors, polling
from orderloom.streaming.runner import Pace
from tests.support.crashes import crash_at_commit
from tests.support.odd_world import make_edge_case_scenario
from tests.support.payload_model import fold, successful
from tests.support.rows import assert_equals_sql, assert_same_rows, collect_rows, values
from tests.support.snapshots import assert_published
from tests.support.sync_model import (
    SyncModel,
    is_made,
    job_quantity,
    get_picking_location,
)
from tests.support.world import START_TIME, World, make_order_line, write_rows

SINGLE_FILE_TRIGGER = Pace(files_per_batch=1)


class LandingSimulator:
    """Simulate selected scenario tables landing file by file, with rows in random order."""

    def __init__(self, scenario, base_dir, tables, num_files=3):
        self.data_dir = scenario.write(base_dir / "in", without=tables)
        self.out_dir = str(base_dir / "out")
        self._parts = [{} for _ in range(num_files)]
        for table in tables:
            Path(f"{self.data_dir}/{table}.parquet").mkdir()
            rows = random.Random(table).sample(
                scenario.tables[table], len(scenario.tables[table])
            )
            for index, part in enumerate(self._parts):
                part[table] = rows[index::num_files]

    def land(self, index):
        for table, rows in self._parts[index].items():
            self.land_rows(table, index, rows)

    def land_rows(self, table, file_stem, rows):
        staging_path = Path(f"{self.data_dir}/{table}.parquet/_{file_stem}")
        write_rows(staging_path, table, rows)
        staging_path.rename(staging_path.with_name(f"{file_stem}.parquet"))

    def run(self, spark, job, trigger=SINGLE_FILE_TRIGGER):
        return job(spark, self.data_dir, self.out_dir, pace=trigger)

    def run_with_crashes(self, spark, job, suffix=""):
        """Crash once after a commit and once before one, then land the last file and rerun."""
        self.land(0)
        self.land(1)
        with crash_at_commit(f"batch-0{suffix}", after=True):
            self.run(spark, job)
        with crash_at_commit(f"batch-1{suffix}"):
            self.run(spark, job)
        self.land(2)
        return self.run(spark, job)


@pytest.fixture
def landing(tmp_path):
    """Return a factory for landing simulators with the same rows as ``odd_dir``."""
    return lambda *tables: LandingSimulator(
        make_edge_case_scenario(seed=1), tmp_path, tables
    )


@pytest.fixture
def model(odd_dir):
    return SyncModel(odd_dir)


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (item_master.stream_item_sync, ["item_responses"]),
        (
            monitors.stream_failure_alerts,
            [resource.table for resource in KEYED_RESOURCES],
        ),
        (monitors.stream_job_confirmations, ["job_acks", "job_responses"]),
        (monitors.stream_open_demand, ["order_responses"]),
    ],
)
def test_processes_exactly_once_across_crashes(spark, odd_dir, landing, job, tables):
    result_df = landing(*tables).run_with_crashes(spark, job)
    assert_equals_sql(result_df, odd_dir, plain_sql.load_job_sql(job.__name__))


def test_each_new_order_is_emitted_once(spark, landing, model):
    result_df = landing("report_responses").run_with_crashes(
        spark, emitters.stream_new_orders
    )
    assert values(result_df, "order_key") == sorted((key,) for key in model.discover())
    pages = {page["seq"]: page["lines"] for page in model.versions("report")}
    assert all(
        {"reference": row["reference"]} in pages[row["seq"]]
        for row in collect_rows(result_df)
    )


def test_each_distinct_job_is_emitted_once(spark, landing, model):
    result_df = landing("order_responses").run_with_crashes(
        spark, emitters.stream_job_outbox
    )
    candidate_jobs = {
        (
            f"{order['key']}_{'' if line['line_no'] is None else line['line_no']}",
            item["id"],
            job_quantity(line["ordered"]),
            fold(get_picking_location(line)),
            order["due_date"],
            fold(order["customer_account_code"]),
            order["seq"],
        )
        for order in model.versions("order")
        for line in order["lines"]
        if is_made(item := model.item(line["stock_code"]))
    }
    emitted_jobs = values(result_df, *result_df.columns)
    assert set(emitted_jobs) <= candidate_jobs
    assert {job[:-1] for job in emitted_jobs} == {job[:-1] for job in candidate_jobs}
    assert len(emitted_jobs) == len({job[:-1] for job in emitted_jobs})


@pytest.mark.usefixtures("many_buckets")
def test_order_stream_matches_model(spark, odd_dir, landing, model):
    simulator = landing("order_responses")
    result_df = simulator.run_with_crashes(spark, documents.stream_order_sync)
    expected = []
    for key, order in model.latest_valid("order").items():
        model.sync_order(order)
        lines = model.described_lines([key], "order_key")
        expected += [line | {"applied_seq": order["seq"]} for line in lines]
    assert_same_rows(result_df, expected)
    assert_published(spark, odd_dir, simulator.out_dir, model.tables())
    rejects_df = (
        TableStore(spark, simulator.out_dir).read("rejects").select("seq", "reason")
    )
    responses = successful("order", model.responses("order"))
    assert_same_rows(
        rejects_df, [response for response in responses if response["reason"]]
    )


def test_work_order_stream_matches_model(spark, odd_dir, landing, model):
    simulator = landing("job_responses")
    result_df = simulator.run_with_crashes(spark, documents.stream_work_order_sync)
    jobs = model.latest_valid("job")
    model.sync_jobs(jobs.values())
    expected = []
    for key, job in jobs.items():
        lines = model.lines_of(key)
        input_quantities = [
            line["qty"] or 0 for line in lines if fold(line["line_type"]) == "input"
        ]
        summary = {
            "job_key": key,
            "applied_seq": job["seq"],
            "output_lines": sum(fold(line["line_type"]) == "output" for line in lines),
            "input_lines": len(input_quantities),
            "input_qty": sum(input_quantities),
        }
        expected.append(model.headers[key][0] | summary)
    assert_same_rows(result_df, expected)
    assert_published(spark, odd_dir, simulator.out_dir, model.tables())
    failed_seqs = {
        (row["seq"],) for row in model.responses("job") if row["http_status"] != 200
    }
    assert values(
        TableStore(spark, simulator.out_dir).read("payload_log"), "seq"
    ) == sorted(failed_seqs)


@pytest.mark.usefixtures("many_buckets")
def test_poll_stream_matches_model(spark, odd_dir, landing, model):
    simulator = landing("report_responses")
    result_df = simulator.run_with_crashes(
        spark, polling.stream_poll_sync, suffix=".done"
    )
    model.sync_items()
    jobs = model.jobs_for(model.sync_orders(model.discover(), with_items=False))
    model.sync_acknowledged(jobs)
    expected = []
    for header in model.tables()[1]:
        if header["stored_id"] is None:
            quantities = [line["qty"] or 0 for line in model.lines[header["id"]]]
            totals = {"line_count": len(quantities), "total_qty": sum(quantities)}
            expected.append(
                header | totals | {"document_key": fold(header["doc_number"])}
            )
    assert_same_rows(result_df, expected)
    assert_published(spark, odd_dir, simulator.out_dir, model.tables())
    assert_same_rows(
        TableStore(spark, simulator.out_dir).read("job_outbox"), jobs, ignore=["body"]
    )


def test_inserted_header_id_is_stable_until_order_has_no_lines(spark, tmp_path):
    scenario = World()
    scenario.item("BED")
    simulator = LandingSimulator(scenario, tmp_path, ["order_responses"])
    line = make_order_line(1, "BED")
    batches = [
        ([scenario.order("SO2", line)], [(1, "SO2")]),
        (
            [scenario.order("SO1", line), scenario.order("so2", line)],
            [(1, "so2"), (2, "SO1")],
        ),
        ([scenario.order("SO2")], [(2, "SO1")]),
        (
            [scenario.order("SO3", line), scenario.order("SO1", at=START_TIME)],
            [(2, "SO1"), (3, "SO3")],
        ),
    ]
    for index, (responses, expected_headers) in enumerate(batches):
        simulator.land_rows("order_responses", index, responses)
        simulator.run(spark, documents.stream_order_sync)
        store = TableStore(spark, simulator.out_dir)
        assert (
            values(store.read("document_header"), "id", "doc_number")
            == expected_headers
        )
        assert values(store.read("document_detail"), "document_id") == [
            row[:1] for row in expected_headers
        ]
    # The last batch did not update any existing document, so it was written as an append.
    assert len(store.folders("document_detail")) == 2
    assert store.read("document_detail").columns == list(LINE_SCHEMA)


def test_processing_time_trigger_commits_as_files_land(spark, tmp_path):
    scenario = World()
    simulator = LandingSimulator(scenario, tmp_path, ["item_responses"])
    batches = [
        [scenario.stock_item("COT")],
        [scenario.stock_item("BED"), scenario.stock_item("cot")],
    ]
    run_args = (spark, item_master.stream_item_sync, Pace(every="100 milliseconds"))
    stream_thread = threading.Thread(target=simulator.run, args=run_args)
    stream_thread.start()
    try:
        deadline = time.monotonic() + 120
        for index, responses in enumerate(batches):
            simulator.land_rows("item_responses", index, responses)
            while len(TableStore(spark, simulator.out_dir).commits) <= index:
                assert stream_thread.is_alive() and time.monotonic() < deadline
                time.sleep(0.1)
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        stream_thread.join()
    items_df = TableStore(spark, simulator.out_dir).read("master_item")
    assert values(items_df, "id", "code") == [(1, "cot"), (2, "BED")]


def test_stream_returns_no_rows_for_empty_input(spark, tmp_path):
    simulator = LandingSimulator(World(), tmp_path, ["order_responses"])
    assert simulator.run(spark, monitors.stream_open_demand).isEmpty()
    assert simulator.run(spark, emitters.stream_job_outbox).isEmpty()
