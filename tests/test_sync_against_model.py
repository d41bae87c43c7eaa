"""Set-based syncs produce the same results and tables as the per-document reference model."""

import json
from copy import deepcopy

import pytest

from orderloom import TableStore
from orderloom.plans import change_feeds
from orderloom.plans.sync import backfill, orders, poll, work_orders
from orderloom.sources.inputs import InputTables
from tests.support import payload_model
from tests.support.odd_world import make_edge_case_scenario
from tests.support.parallel import run_in_parallel
from tests.support.payload_model import fold
from tests.support.rows import (
    assert_same_rows,
    group_rows,
    read_rows,
    collect_rows,
    values,
)
from tests.support.snapshots import assert_published
from tests.support.sync_model import SyncModel, is_made

JOBS = (
    orders.sync_sales_orders,
    orders.create_jobs,
    orders.deliver_job_outbox,
    work_orders.sync_work_orders,
    work_orders.settle_work_orders,
    poll.sync_orders_to_work_orders,
    poll.sync_new_orders,
    poll.repair_missing_work_orders,
    change_feeds.order_line_change_feed,
)


@pytest.fixture(scope="module")
def run(spark, data_dir, tmp_path_factory):
    """Run all jobs and return a function that looks up a job's result and output directory."""
    out_dirs = {job: str(tmp_path_factory.mktemp("synced")) for job in JOBS}
    futures = run_in_parallel(lambda job: job(spark, data_dir, out_dirs[job]), JOBS)
    return lambda job: (futures[job].result(), out_dirs[job])


@pytest.fixture
def model(data_dir):
    return SyncModel(data_dir)


def test_sales_order_sync_matches_model(spark, data_dir, model, run):
    result_df, out_dir = run(orders.sync_sales_orders)
    keys = [order["key"] for order in model.sync_orders()]
    assert_same_rows(result_df, model.described_lines(keys, "order_key"))
    assert_published(spark, data_dir, out_dir, model.tables())


def test_created_jobs_and_payloads_match_model(model, run):
    result_df, _ = run(orders.create_jobs)
    assert_same_rows(result_df, model.jobs_for(model.sync_orders()), ignore=["body"])
    constants = {"job_category": "MAN", "invoice_method": "Manufacture", "active": True}
    for job in collect_rows(result_df):
        body = json.loads(job.pop("body"))
        fields = job | constants | {"job_description": job["stock_code"]}
        assert body == {
            "job": {name: value for name, value in fields.items() if value is not None}
        }


def test_outbox_delivery_status_matches_model(spark, data_dir, model, run):
    result_df, out_dir = run(orders.deliver_job_outbox)
    deduplicated_acks = {
        ack["seq"]: ack for ack in read_rows(data_dir, "job_acks")
    }.values()
    sorted_acks = sorted(
        deduplicated_acks, key=lambda ack: (ack["fetched_at"], ack["seq"])
    )
    acks_by_job = group_rows(sorted_acks, lambda ack: fold(ack["request_key"]))
    jobs = model.jobs_for(model.sync_orders())
    expected = []
    for key, payloads in group_rows(jobs, lambda job: fold(job["job_no"])).items():
        ack_times = [
            ack["fetched_at"] for ack in acks_by_job[key] if ack["http_status"] == 200
        ]
        expected.append(
            {
                "job_key": key,
                "payloads": len(payloads),
                "attempts": len(acks_by_job[key]),
                "last_status": (
                    acks_by_job[key][-1]["http_status"] if acks_by_job[key] else None
                ),
                "acknowledged_at": min(ack_times, default=None),
                "state": (
                    "acknowledged"
                    if ack_times
                    else "failed" if acks_by_job[key] else "pending"
                ),
            }
        )
    assert_same_rows(result_df, expected)
    store = TableStore(spark, out_dir)
    acked_keys = model.acknowledged(jobs)
    assert_same_rows(
        store.read("acknowledged_jobs"), [{"job_key": key} for key in acked_keys]
    )
    unacked_jobs = [job for job in jobs if fold(job["job_no"]) not in acked_keys]
    assert_same_rows(store.read("jobs_to_resend"), unacked_jobs, ignore=["body"])


def test_work_order_sync_matches_model(spark, data_dir, model, run):
    result_df, out_dir = run(work_orders.sync_work_orders)
    keys = model.sync_jobs(model.current("job").values())
    assert_same_rows(result_df, model.described_lines(keys, "job_key"))
    assert_published(spark, data_dir, out_dir, model.tables())


def test_settle_work_orders_matches_model_fixed_point(spark, data_dir, model, run):
    result_df, out_dir = run(work_orders.settle_work_orders)
    jobs = model.current("job").values()
    iterations = [model.described_lines(model.sync_jobs(jobs), "job_key")]
    while len(iterations) < 2 or iterations[-1] != iterations[-2]:
        iterations.append(model.described_lines(model.sync_jobs(jobs), "job_key"))
    first_iteration = {line["id"]: line for line in iterations[0]}
    for line in iterations[-1]:
        tracked_columns = ("qty", "uom", "from_location", "to_location")
        line["changed_later"] = any(
            line[name] != first_iteration[line["id"]][name] for name in tracked_columns
        )
    assert_same_rows(result_df, iterations[-1])
    assert_published(spark, data_dir, out_dir, model.tables())


def test_order_to_work_order_sync_matches_model(spark, data_dir, model, run):
    result_df, out_dir = run(poll.sync_orders_to_work_orders)
    keys = model.sync_acknowledged(model.jobs_for(model.sync_orders()))
    assert_same_rows(result_df, model.described_lines(keys, "job_key"))
    assert_published(spark, data_dir, out_dir, model.tables())


def simulate_poll(model, order_keys):
    """Apply a poll of the given orders to the model and yield one summary row per order."""
    jobs = model.jobs_for(model.sync_orders(order_keys))
    line_counts = {key: len(model.lines_of(key)) for key in order_keys}
    model.sync_acknowledged(jobs)
    acked_keys = model.acknowledged(jobs)
    fetched_job_keys = set(model.current("job"))
    responses = payload_model.successful("order", model.responses("order"))
    fetched_orders = {response["key"]: response for response in responses}
    jobs_by_order = group_rows(jobs, "order_key")
    for key in order_keys:
        if key not in fetched_orders:
            outcome = "unfetched"
        elif fetched_orders[key]["reason"]:
            outcome = "rejected"
        else:
            outcome = "created" if fetched_orders[key]["lines"] else "empty"
        job_keys = {fold(job["job_no"]) for job in jobs_by_order[key]}
        input_lines = [
            line
            for line in model.described_lines(job_keys & acked_keys, "job_key")
            if line["stored_id"] is None and line["line_type"] == "INPUT"
        ]
        yield {
            "order_key": key,
            "outcome": outcome,
            "order_lines": line_counts[key],
            "jobs": len(job_keys),
            "acknowledged": len(job_keys & acked_keys),
            "work_orders": len(job_keys & acked_keys & fetched_job_keys),
            "input_lines": len(input_lines),
            "input_qty": sum(line["qty"] or 0 for line in input_lines),
        }


def test_poll_matches_model(spark, data_dir, model, run):
    result_df, out_dir = run(poll.sync_new_orders)
    assert_same_rows(result_df, list(simulate_poll(model, model.discover())))
    assert_published(spark, data_dir, out_dir, model.tables())


@pytest.mark.usefixtures("as_on_a_cluster")
def test_poll_resyncs_known_orders_without_broadcast_joins(spark, odd_dir, tmp_path):
    model = SyncModel(odd_dir)
    result_df = poll.sync_new_orders(spark, odd_dir, str(tmp_path), resync_known=True)
    assert_same_rows(result_df, list(simulate_poll(model, model.reported())))
    assert_published(spark, odd_dir, tmp_path, model.tables())


def test_missing_work_order_repair_matches_model(spark, data_dir, model, run):
    def find_lines_without_work_orders():
        return {
            line["id"]: {
                "line_id": line["id"],
                "doc_number": header["doc_number"],
                "job_key": key,
            }
            for header in model.tables()[1]
            if (fold(header["doc_type"]), fold(header["status"]))
            == ("order", "released")
            for line in model.lines[header["id"]]
            for key in [
                fold(f"{header['doc_number'] or ''}_{line['line_number'] or ''}")
            ]
            if is_made(model.item_by_id.get(line["item_id"]))
            and not model.lines_of(key)
        }

    result_df, out_dir = run(poll.repair_missing_work_orders)
    missing_before = find_lines_without_work_orders()
    order_keys = {fold(line["doc_number"]) for line in missing_before.values()}
    model.sync_acknowledged(model.jobs_for(model.sync_orders(order_keys)))
    missing_after = find_lines_without_work_orders()
    assert set(missing_before) - set(missing_after)
    assert_same_rows(
        result_df,
        [
            row | {"still_missing": line_id in missing_after}
            for line_id, row in missing_before.items()
        ],
    )
    assert_published(spark, data_dir, out_dir, model.tables())


def assert_replay_matches(spark, data_dir, out_dir):
    result_df = backfill.replay_order_history(spark, data_dir, str(out_dir))
    model = SyncModel(data_dir)
    for version in model.versions("order"):
        model.sync_order(version)
    assert_same_rows(
        result_df, model.described_lines(model.latest_valid("order"), "order_key")
    )
    assert_published(spark, data_dir, out_dir, model.tables())


def test_replay_matches_syncing_versions_sequentially(spark, data_dir, tmp_path):
    assert_replay_matches(spark, data_dir, tmp_path)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_replay_matches_model_on_large_edge_case_dataset(spark, tmp_path):
    data_dir = make_edge_case_scenario(seed=2, orders=4000).write(tmp_path / "in")
    assert_replay_matches(spark, data_dir, tmp_path / "out")


def test_line_change_feed_matches_model(model, run):
    result_df, _ = run(change_feeds.order_line_change_feed)
    keys = list(model.current("order"))
    old_lines = {
        line["id"]: line for line in deepcopy(model.described_lines(keys, "order_key"))
    }
    model.sync_orders()
    new_lines = {line["id"]: line for line in model.described_lines(keys, "order_key")}
    tracked_columns = (
        "id",
        "item_id",
        "qty",
        "uom",
        "line_comment",
        "from_location",
        "multiple_entries",
    )
    expected = []
    for line_id in old_lines | new_lines:
        versions = {
            "old": old_lines.get(line_id, {}),
            "new": new_lines.get(line_id, {}),
        }
        if any(
            versions["old"].get(name) != versions["new"].get(name)
            for name in tracked_columns
        ):
            change_type = (
                "insert"
                if line_id not in old_lines
                else "update" if line_id in new_lines else "delete"
            )
            prefixed_values = {
                f"{prefix}_{name}": line.get(name)
                for prefix, line in versions.items()
                for name in ("item_key", "qty", "from_location")
            }
            expected.append(
                versions["old"]
                | versions["new"]
                | prefixed_values
                | {"change_type": change_type}
            )
    assert_same_rows(result_df, expected)


def test_merging_change_feed_reproduces_synced_lines(spark, odd_dir, tmp_path):
    change_feeds.order_line_change_feed(spark, odd_dir, str(tmp_path / "feed"))
    orders.sync_sales_orders(spark, odd_dir, str(tmp_path / "sync"))
    feed_store = TableStore(spark, str(tmp_path / "feed"))
    assert not feed_store.folders("document_detail")
    changes_df = feed_store.read("order_line_changes")
    merged_df = change_feeds.merge_line_changes(
        InputTables(spark, odd_dir).lines, changes_df
    )
    synced_df = TableStore(spark, str(tmp_path / "sync")).read("document_detail")
    non_audit_columns = synced_df.drop("audit_date", "audit_user").columns
    assert values(merged_df, *non_audit_columns) == values(
        synced_df, *non_audit_columns
    )
