"""Large-table plans return the same rows as small-table plans and limit shuffling of wide rows."""

import json

import pytest

from orderloom import TableStore
from orderloom.operators.headers import OrderHeaderUpsert
from orderloom.operators.payloads import valid
from orderloom.operators.screening import KeyPrefilter
from orderloom.plans.maintenance import publish_snapshot
from orderloom.plans.sync import steps
from orderloom.plans.sync.backfill import replay_order_history
from orderloom.plans.sync.poll import sync_documents
from orderloom.plans.sync.run import SyncRun
from orderloom.plans.sync.work import record_work
from orderloom.resources import ORDER
from orderloom.schemas import LINES, PAYLOAD_LOG
from orderloom.settings import DEFAULTS
from orderloom.sources.landing import load_response_files, read_response_store
from orderloom.streaming.polling import stream_poll_sync
from orderloom.streaming.runner import Pace
from tests.support.rows import values
from tests.support.traffic import make_incompressible_text, measure_shuffle_bytes
from tests.support.world import World, make_order_line

pytestmark = pytest.mark.usefixtures("as_on_a_cluster", "many_buckets")

ROWS, WIDTH = 200, 5000
TOTAL_PAYLOAD_BYTES = ROWS * WIDTH


@pytest.fixture
def long_history(monkeypatch):
    """Build a scenario with open orders, plus wide lines on old documents that are never updated."""
    monkeypatch.setattr("orderloom.sources.store.MAX_BUCKETS", 4)
    scenario = World()
    bed_id = scenario.item("BED")
    for i in range(ROWS):
        scenario.line(scenario.header(f"SO{i}"), "1", bed_id, 5)
        scenario.line(
            scenario.header(f"OLD{i}"),
            "1",
            bed_id,
            1,
            line_comment=make_incompressible_text(i, WIDTH),
        )
        scenario.order(f"SO{i}", make_order_line(1, "BED", 9))
    return scenario


@pytest.mark.parametrize("index_bits", [1, 20])
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, index_bits
):
    monkeypatch.setattr("orderloom.operators.screening._WORD_INDEX_BITS", index_bits)
    df = spark.range(1000).selectExpr("nullif(id % 500, 0) AS key")
    keys_df = df.filter("key IS NULL OR key < 40")
    prefilter = KeyPrefilter(keys_df)
    candidates_df = prefilter.passing(df)
    excluded_df = prefilter.failing(df)
    assert not set(values(keys_df, "key")) & set(values(excluded_df, "key"))
    assert values(candidates_df.union(excluded_df), "key") == values(df, "key")
    assert (candidates_df.count() > keys_df.count()) == (index_bits == 1)


def test_record_work_and_sync_do_not_shuffle_unaffected_lines(
    spark, tmp_path, long_history
):
    data_dir = long_history.write(tmp_path / "in")
    out_dir = str(tmp_path / "out")
    publish_snapshot(spark, data_dir, out_dir)
    work_rows = [
        (line["id"], 2) for line in long_history.tables[LINES] if line["qty"] == 5
    ][:50]

    def record_and_sync():
        work_df = spark.createDataFrame(work_rows, "id long, action_qty long")
        record_work(TableStore(spark, out_dir), work_df)
        sync_documents(spark, data_dir, out_dir)

    assert measure_shuffle_bytes(spark, record_and_sync) < TOTAL_PAYLOAD_BYTES
    lines = values(TableStore(spark, out_dir).read(LINES), "qty", "action_qty")
    assert lines == [(1, 0)] * ROWS + [(5, 2)] * 50 + [(9, 0)] * (ROWS - 50)


def test_load_shuffles_non_duplicate_bodies_once(spark, tmp_path):
    common_fields = {"resource": "order", "fetched_at": "2025-01-06T00:00:00"}
    bodies = [(seq, make_incompressible_text(seq, WIDTH)) for seq in range(ROWS)]
    store_dir = str(tmp_path / "store")

    def load_in_two_batches():
        for name, batch in {
            "first": bodies[:150] + bodies[:3],
            "second": bodies[145:],
        }.items():
            lines = (
                json.dumps(common_fields | {"seq": seq, "body": body})
                for seq, body in batch
            )
            (tmp_path / name).write_text("\n".join(lines))
            load_response_files(spark, str(tmp_path / name), store_dir)

    assert measure_shuffle_bytes(spark, load_in_two_batches) < 1.5 * TOTAL_PAYLOAD_BYTES
    assert values(read_response_store(spark, store_dir), "seq", "body") == bodies


def test_poll_stream_does_not_shuffle_responses_for_known_orders(spark, tmp_path):
    scenario = World()
    scenario.item("BED", "MATT")
    for i in range(ROWS):
        scenario.header(f"SO{i}")
        scenario.order(
            f"SO{i}",
            make_order_line(1, "BED"),
            notes=make_incompressible_text(i, WIDTH),
        )
        scenario.response(
            "job_acks", f"SO{i}_1", {"notes": make_incompressible_text(i, WIDTH)}
        )
    scenario.report("SO1", "NEW")
    scenario.order("NEW", make_order_line(1, "BED", 2))
    scenario.ack("NEW_1")
    scenario.job("NEW_1", "BED", 2)
    scenario.recipe("BED")
    data_dir, results = scenario.write(tmp_path), []

    def run_stream():
        results.append(
            stream_poll_sync(spark, data_dir, pace=Pace(files_per_batch=100))
        )

    assert measure_shuffle_bytes(spark, run_stream) < TOTAL_PAYLOAD_BYTES / 2
    assert values(results[0], "document_key", "total_qty") == [("new", 2), ("new_1", 2)]


def described_lines(seed):
    """Build order lines whose descriptions total ``WIDTH`` bytes."""
    return [
        make_order_line(i, "BED", description=make_incompressible_text((seed, i), 50))
        for i in range(WIDTH // 50)
    ]


def test_header_sync_shuffles_existing_order_payloads_once(spark, tmp_path):
    scenario = World()
    for i in range(ROWS):
        last_id = scenario.header(f"SO{i}")
        scenario.order(f"SO{i}", *described_lines(i))
    scenario.order("NEW", make_order_line(1, "BED"))
    run = SyncRun.open(spark, scenario.write(tmp_path), None, "headers", DEFAULTS)
    orders_df = valid(run.fetch(ORDER, None))
    header_upsert = OrderHeaderUpsert(DEFAULTS)
    baseline_bytes = measure_shuffle_bytes(
        spark, orders_df.repartition("call_key").collect
    )

    assert (
        measure_shuffle_bytes(
            spark, lambda: steps.sync_headers(run, orders_df, header_upsert)
        )
        < 1.5 * baseline_bytes
    )
    assert values(run.headers.rows, "id", "doc_number")[ROWS:] == [(last_id + 1, "NEW")]


def test_full_sync_does_not_reshuffle_bodies_for_payload_log(spark, tmp_path):
    scenario, out_dir = World(), str(tmp_path / "out")
    scenario.item("BED")
    responses = [
        scenario.order(
            f"SO{i}",
            make_order_line(1, "BED"),
            notes=make_incompressible_text(i, 3 * WIDTH),
        )
        for i in range(ROWS)
    ]
    responses.append(
        scenario.order("SO0", make_order_line(1, "BED"), make_order_line(2, "BED"))
    )
    scenario.tables[ORDER.table] += responses[:3]
    data_dir = scenario.write(tmp_path / "in")

    assert (
        measure_shuffle_bytes(spark, lambda: sync_documents(spark, data_dir, out_dir))
        < 4.5 * TOTAL_PAYLOAD_BYTES
    )
    store = TableStore(spark, out_dir)
    logged_payloads = values(store.read(PAYLOAD_LOG), "seq", "payload")
    assert logged_payloads == [(row["seq"], row["body"]) for row in responses]
    assert (
        values(store.read(LINES), "multiple_entries")
        == [(False,)] * (ROWS - 1) + [(True,)] * 2
    )


def test_backfill_does_not_shuffle_lines_of_unrelated_documents(
    spark, tmp_path, long_history
):
    long_history.order("SO0", make_order_line(1, "BED", 7))
    long_history.order(
        "SO0", make_order_line(1, "BED", -1, description="kept at seven")
    )
    data_dir = long_history.write(tmp_path / "in")
    out_dir = str(tmp_path / "out")
    publish_snapshot(spark, data_dir, out_dir)

    assert (
        measure_shuffle_bytes(
            spark, lambda: replay_order_history(spark, data_dir, out_dir)
        )
        < TOTAL_PAYLOAD_BYTES
    )
    lines_df = TableStore(spark, out_dir).read(LINES)
    assert values(lines_df, "qty") == [(1,)] * ROWS + [(7,)] + [(9,)] * (ROWS - 1)
    assert values(lines_df.filter("qty = 7"), "line_comment") == [("kept at seven",)]
