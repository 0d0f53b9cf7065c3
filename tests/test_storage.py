"""Tests for batch tables, scratch tables and file sources."""

from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from deskloom.sources import batch_table, workspace
from deskloom.sources.batch_table import BatchTable, publish, published_folder
from deskloom.sources.folders import as_export_files, as_note_files, read_folder
from deskloom.sources.workspace import (
    split_by_key,
    materialize,
    scratch_scope,
    shared_folder,
)
from tests.support import Stopped, collect_as_dicts, make_dataframe

SCHEMA = "id int, value string"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda **options: BatchTable(
        spark, f"{tmp_path}/table", SCHEMA, ["id"], **options
    )


def test_missing_table_reads_as_empty(open_table):
    assert open_table().read().collect() == []


def test_reads_latest_record_per_key_before_and_after_compaction(
    spark, open_table, monkeypatch
):
    monkeypatch.setattr(batch_table, "MERGE_WIDTH", 2)
    open_table().append(make_dataframe(spark, SCHEMA, [(1, "old"), (2, "kept")]))
    open_table().append(make_dataframe(spark, SCHEMA, [(1, None), (3, "new")]))
    expected = {1: None, 2: "kept", 3: "new"}
    assert dict(open_table().read().collect()) == expected
    open_table().compact()
    assert len(open_table().live_batches) == 1
    assert dict(open_table().read().collect()) == expected


def test_merge_skips_older_and_larger_batches(spark, open_table, monkeypatch):
    monkeypatch.setattr(batch_table, "MERGE_WIDTH", 2)
    table = open_table(sorted_by="id")
    table.replace(make_dataframe(spark, SCHEMA, [(0, "base"), (9, "base")]))
    for n in range(7):
        table.append(make_dataframe(spark, SCHEMA, [(n % 5, str(n))]))
    kinds = [batch.kind for batch in open_table().live_batches]
    assert kinds == ["snapshot", "merge2", "merge1", "delta"]
    expected = {0: "5", 1: "6", 2: "2", 3: "3", 4: "4", 9: "base"}
    assert dict(open_table().read().collect()) == expected


def test_version_column_takes_precedence_over_batch_order(spark, open_table):
    for value in "ba":
        open_table().append(make_dataframe(spark, SCHEMA, [(1, value)]))
    assert dict(open_table(version="value").read().collect()) == {1: "b"}


def test_append_is_idempotent_per_label(spark, open_table):
    for value in "ab":
        written_df = open_table().append(
            make_dataframe(spark, SCHEMA, [(1, value)]), "step-1"
        )
    assert dict(written_df.collect()) == dict(open_table().read().collect()) == {1: "a"}
    with pytest.raises(ValueError, match="label"):
        open_table().append(written_df, "../elsewhere")


def test_uncommitted_write_is_not_visible(spark, open_table, stop_before_commit):
    stop_before_commit("table", after=1)
    open_table().append(make_dataframe(spark, SCHEMA, [(1, "a")]))
    with pytest.raises(Stopped):
        open_table().replace(make_dataframe(spark, SCHEMA, [(2, "lost")]))
    assert dict(open_table().read().collect()) == {1: "a"}
    open_table().append(make_dataframe(spark, SCHEMA, [(3, "c")]))
    assert dict(open_table().read().collect()) == {1: "a", 3: "c"}


def test_open_schema_merges_columns_by_name(spark, open_table):
    open_table().append(make_dataframe(spark, "region string, id int", [("north", 1)]))
    open_table().append(make_dataframe(spark, SCHEMA, [(2, "b")]))
    rows = sorted(open_table(open_schema=True).read().collect())
    assert rows == [(1, None, "north"), (2, "b", None)]


def test_republishing_preserves_previous_version(spark, tmp_path):
    first_version_df = publish(spark.range(1), str(tmp_path))
    publish(spark.range(2), str(tmp_path))
    assert first_version_df.count() == 1
    assert spark.read.parquet(published_folder(spark, str(tmp_path))).count() == 2


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = materialize(spark.range(3))
    with scratch_scope():
        scratch_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scratch_file.exists() and scratch_file.is_relative_to(
            urlparse(shared_folder(spark)).path
        )
    assert not scratch_file.exists()
    assert outer_scope_df.count() == 3


def test_split_by_key_assigns_each_key_to_one_partition(spark, monkeypatch):
    monkeypatch.setattr(workspace, "_PARTS_AT_ONCE", 2)
    partitions = list(
        split_by_key(spark.range(60).withColumn("key", F.col("id") % 10), 5, "key")
    )
    keys_per_partition = [
        {row["key"] for row in partition.collect()} for partition in partitions
    ]
    assert sum(map(len, keys_per_partition)) == 10
    assert sum(partition.count() for partition in partitions) == 60


def test_split_by_key_yields_partitions_lazily(spark):
    assert next(split_by_key(spark.range(20), 10**6, "id")).count() <= 1


def test_parses_ids_timestamps_and_owners_from_file_names(spark, tmp_path):
    (tmp_path / "7_20250309T023000.25.csv").write_text("a")
    (tmp_path / "plain name+1%.csv").write_text("")
    (tmp_path / "8_b+c%40desk.example.json").write_text("[]")
    files_df = read_folder(spark, str(tmp_path))
    exports = {
        row["file_name"]: row for row in collect_as_dicts(as_export_files(files_df))
    }
    timestamped_export = exports["7_20250309T023000.25.csv"]
    assert (timestamped_export["file_id"], timestamped_export["received_at"]) == (
        7,
        datetime(2025, 3, 9, 2, 30, 0, 250000),
    )
    assert exports["plain name+1%.csv"]["file_text"] == ""
    assert len({row["file_id"] for row in exports.values()}) == files_df.count() == 3
    assert (
        as_note_files(files_df).filter("file_id = 8").first()["owner_email"]
        == "b+c@desk.example"
    )
