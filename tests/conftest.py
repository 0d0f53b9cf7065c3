"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from deskloom.session import build_session
from deskloom.sources import filesystem
from deskloom.sources.workspace import OUTPUT_SETTING
from tests.awkward import generate_edge_case_tables
from tests.support import Stopped, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST, which must not affect any result."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The optimising JIT compiler costs more time than it saves on tiny tables.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
            OUTPUT_SETTING: str(tmp_path_factory.mktemp("outputs")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def spread_out(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic execution at scale."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Simulate a job crash by failing one commit to a table after its data is written."""

    def inject_failure(table, after=0):
        original_touch = filesystem.touch
        commit_paths = []

        def touch_or_fail(session, path):
            if f"/{table}/" in path:
                commit_paths.append(path)
                if len(commit_paths) == after + 1:
                    raise Stopped(path)
            original_touch(session, path)

        monkeypatch.setattr(filesystem, "touch", touch_or_fail)

    return inject_failure
