"""Tests for running the corpus jobs from the command line."""

import runpy

import pytest

from orderloom import TableStore, cli
from orderloom.llm.fingerprints import piecewise_hash
from orderloom.llm.training_order import read_shards
from tests.llm.corpus import corpus


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    corpus(spark, [(1, "One two.")]).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_job(*args):
        path_args = ["--input", str(tmp_path), "--output", f"{tmp_path}/out"]
        monkeypatch.setattr("sys.argv", ["orderloom.llm", *args, *path_args])
        runpy.run_module("orderloom.llm", run_name="__main__")
        return path_args[-1]

    return run_job


def test_publishes_report(spark, run):
    table = TableStore(spark, run("fingerprint_documents")).read(
        "fingerprint_documents"
    )
    assert table.collect() == [(1, piecewise_hash(b"One two."))]


def test_writes_shards_to_output_directory(run):
    (sequence,) = read_shards(run("write_training_order", "--key", "second"))
    assert len(sequence) == 2048 and sequence[3:5].tolist() == [1, 65535]
