"""Tests that jobs apply their required settings to a caller-provided SparkSession."""

from contextlib import ExitStack

import pytest

from deskloom.session import SKEW_SETTINGS, STATE_SETTINGS, unless_set
from deskloom.sources.tables import stream_table
from deskloom.streaming.monitors import ErrorWindows
from tests.support import make_reply, write_tables

REQUIRED_SETTINGS = SKEW_SETTINGS | STATE_SETTINGS


@pytest.fixture
def plain(spark):
    """Yield the session with the skew and state store settings from `build_session` unset."""
    for key in REQUIRED_SETTINGS:
        spark.conf.unset(key)
    yield spark
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)


def test_stream_uses_rocksdb_state_store_and_restores_session_config(plain, tmp_path):
    data_dir = write_tables(tmp_path / "data", ticket_replies=[make_reply(1)])
    job = ErrorWindows(plain, str(tmp_path / "out"))
    query = job.start(stream_table(plain, data_dir, "ticket_replies"))
    query.awaitTermination()
    state_operators = query.lastProgress.stateOperators
    assert {
        "rocksdbPutCount" in operator.customMetrics for operator in state_operators
    } == {True}
    assert {plain.conf.get(key, None) for key in REQUIRED_SETTINGS} == {None}


def test_setting_persists_until_last_overlapping_context_exits(plain):
    [key] = SKEW_SETTINGS
    first, second = ExitStack(), ExitStack()
    for stack in (first, second):
        stack.enter_context(unless_set(plain, SKEW_SETTINGS))
    first.close()
    assert plain.conf.get(key, None) == "true"
    second.close()
    assert plain.conf.get(key, None) is None


def test_caller_setting_is_not_overridden(plain):
    [key] = SKEW_SETTINGS
    plain.conf.set(key, "false")
    with unless_set(plain, SKEW_SETTINGS):
        assert plain.conf.get(key) == "false"
    assert plain.conf.get(key, None) == "false"
