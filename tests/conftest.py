"""Shared fixtures for the Spark session and input directories."""

import os
from pathlib import Path

import pytest

from orderloom import build_session
from tests.support.odd_world import make_edge_case_scenario
from tests.support.rows import session_conf


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone with DST transitions at midnight."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.driver.memory": "6g",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable auto-broadcast joins and partition coalescing so small inputs are planned like large ones."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_conf(spark, conf):
        yield


@pytest.fixture
def many_buckets(monkeypatch):
    """Reduce the bucket size so even tiny tables are published in multiple buckets."""
    monkeypatch.setattr("orderloom.sources.store.BUCKET_UNIT_BYTES", 100)


@pytest.fixture(scope="session")
def sample_root():
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small edge-case tables with many nulls, duplicates and conflicts."""
    return make_edge_case_scenario(seed=1).write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
