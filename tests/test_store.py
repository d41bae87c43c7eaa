"""TableStore commits are atomic and never modify existing data files."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderloom import TableStore
from orderloom.concurrency import run_concurrently
from orderloom.plans.maintenance import publish_snapshot, read_documents
from orderloom.sources.scratch import materialize, new_scratch_path, temporary_scratch
from orderloom.sources.store import BucketedTable, BucketPatch
from tests.support.rows import values
from tests.support.world import World


def ids(df):
    return [row_id for (row_id,) in values(df, "id")]


def test_replace_append_and_time_travel(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.commit(
        "one", replace={"state": spark.range(1)}, append={"log": spark.range(1)}
    )
    first_snapshot_df = store.read("state")
    store.commit(
        "two", replace={"state": spark.range(5, 6)}, append={"log": spark.range(5, 6)}
    )
    store.commit(
        "two", replace={"state": spark.range(9, 10)}, append={"log": spark.range(9, 10)}
    )

    reopened = TableStore(spark, f"{tmp_path}/")
    assert reopened.commits == ["one", "two"]
    assert ids(reopened.read("state")) == [5]
    assert ids(reopened.read("log")) == [0, 5]
    assert ids(reopened.read_appended("log", "two")) == [5]
    assert ids(reopened.read("state", "one")) == ids(first_snapshot_df) == [0]
    assert reopened.unused_folders(keep_commits=2) == []
    assert reopened.unused_folders(keep_commits=1) == reopened.folders("state", "one")


def test_many_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("orderloom.sources.store.MAX_FOLDERS_PER_TABLE", 4)
    store = TableStore(spark, str(tmp_path))
    for i in range(7):
        store.commit(str(i), append={"log": spark.range(i, i + 1)})
        assert len(store.folders("log")) <= 4
    assert ids(store.read("log")) == list(range(7))
    assert ids(store.read_appended("log", "4")) == [4]


def test_compaction_skips_large_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("orderloom.sources.store.MAX_FOLDERS_PER_TABLE", 5)
    store = TableStore(spark, str(tmp_path))
    for i, row_count in enumerate([100_000, 20_000, 1, 1, 1, 1, 1, 1]):
        store.commit(str(i), append={"log": spark.range(row_count, numPartitions=1)})
    assert store.folders("log")[:2] == store.folders("log", "1")
    assert store.read("log").count() == 120_006


def test_patches_preserve_max_id_and_bucket_count_grows_with_table(spark, monkeypatch):
    monkeypatch.setattr("orderloom.sources.store.MAX_FOLDERS_PER_TABLE", 3)
    monkeypatch.setattr("orderloom.sources.store.BUCKET_UNIT_BYTES", 1000)
    store = TableStore(spark)
    store.commit("empty", {"state": BucketedTable(spark.range(0), "id", 4000, ["id"])})
    assert ids(store.read("state")) == []
    store.commit("full", {"state": BucketPatch(spark.range(10), "empty")})
    max_id_df = spark.range(9, 10)
    deleted_ids = ids(store.around("state", max_id_df))
    store.commit(
        "cut",
        {
            "state": BucketPatch(
                spark.range(0), "full", store.buckets_of("state", max_id_df)
            )
        },
    )
    remaining_ids = ids(store.read("state"))
    assert (
        remaining_ids
        and 9 in deleted_ids
        and sorted(remaining_ids + deleted_ids) == list(range(10))
    )
    assert (store.highest_ids("state"), store.bucket_count("state")) == ({"id": 9}, 2)
    store.commit("grown", append={"state": spark.range(10, 5000)})
    store.commit("merged", append={"state": spark.range(5000, 5001)})
    assert store.bucket_count("state") > 2
    assert ids(store.read("state")) == [*remaining_ids, *range(10, 5001)]
    assert {10, 5000} <= set(ids(store.around("state", spark.range(10, 5001, 4990))))


def test_unused_folders_include_expired_run_journals(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for run_id in ("old", "new"):
        (tmp_path / "runs" / f"{run_id}-0").mkdir(parents=True)
        store.commit(f"{run_id}.done")
    assert store.unused_folders(keep_commits=1) == [f"{store.root}/runs/old-0"]


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.commit("one", replace={"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(1).filter(F.assert_true(F.col("id") > 0).isNull())
    with pytest.raises(PySparkException):
        store.commit("two", replace={"a": spark.range(7, 8), "b": failing_df})
    assert ids(TableStore(spark, str(tmp_path)).read("a")) == [0]
    store.commit("two", replace={"a": spark.range(7, 8), "b": spark.range(7, 8)})
    assert ids(store.read("a")) == ids(store.read("b")) == [7]


def test_stale_writer_cannot_commit(spark, tmp_path):
    slow_writer = TableStore(spark, str(tmp_path))
    fast_writer = TableStore(spark, str(tmp_path))
    fast_writer.commit("fast", replace={"state": spark.range(1)})
    with pytest.raises(FileExistsError):
        slow_writer.commit("slow", replace={"state": spark.range(5, 6)})
    assert TableStore(spark, str(tmp_path)).commits == ["fast"]


def test_read_documents_uses_latest_committed_snapshot(spark, tmp_path):
    scenario = World()
    bed_id = scenario.item("BED")
    for doc_number, item_id in [
        ("SO1", bed_id),
        ("so1 ", None),
        ("SO2", bed_id),
        (None, bed_id),
    ]:
        scenario.line(scenario.header(doc_number), "1", item_id)
    out_dir = str(tmp_path / "out")
    publish_snapshot(spark, scenario.write(tmp_path / "in"), out_dir)
    TableStore(spark, out_dir).stage("master_item", spark.range(0))
    keys_df = spark.createDataFrame([("so1",), ("so1",), (None,)], "call_key string")
    documents_df = read_documents(TableStore(spark, out_dir), keys_df)
    assert values(documents_df, "doc_number", "code") == [
        ("SO1", "BED"),
        ("so1 ", None),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.sparkContext.getCheckpointDir().removeprefix("file:") in file


def test_temporary_scratch_deletes_only_files_created_in_context(spark):
    def write_scratch_file():
        (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        return Path(urlparse(file).path)

    existing_file = write_scratch_file()
    with temporary_scratch(spark):
        temp_files = run_concurrently(spark, write_scratch_file, write_scratch_file)
        assert all(file.exists() for file in temp_files)
    assert not any(file.exists() for file in temp_files)
    assert existing_file.exists() and write_scratch_file().exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")
