"""Test scoring writes and shuffles with many batches or long texts.

All conversations and replies are synthetic.
"""

from threading import Barrier
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from deskloom.operators import lookup
from deskloom.operators.percentiles import PercentileScale
from deskloom.plans.scoring import csv_export, enriched, worklist
from deskloom.plans.scoring.enriched import enriched_table
from deskloom.plans.scoring.reruns import rerun_until_classified
from deskloom.plans.scoring.runs import score_tickets
from deskloom.plans.scoring.weekly_report import score_and_report
from deskloom.services import DryRunService, ModelSettings, RecordedService
from deskloom.sources import batch_table, filesystem, workspace
from deskloom.sources.tables import table_path
from tests.counters import rows_read
from tests.support import (
    RecordingClient,
    Stopped,
    make_dataframe,
    make_reply,
    ticket,
    write_tables,
)

IDS = range(1, 9)


@pytest.fixture(autouse=True)
def two_cores(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)


@pytest.fixture
def settings(spark, tmp_path, monkeypatch):
    """Return settings for four ticket batches, with the compaction threshold set to two."""
    monkeypatch.setattr(batch_table, "MERGE_WIDTH", 2)
    data_dir = write_tables(tmp_path / "data", tickets=[ticket(n) for n in IDS])
    return {
        "tickets": table_path(data_dir, "tickets"),
        "output": f"{tmp_path}/out",
        "batch_size": 2,
    }


@pytest.fixture
def replay(spark):
    return RecordedService(
        make_dataframe(spark, "ticket_replies", [make_reply(n) for n in IDS])
    )


@pytest.fixture
def commits_in_pairs(monkeypatch):
    """Block each delta batch commit until a second one is in progress."""
    original_touch = filesystem.touch
    barrier = Barrier(2, timeout=60)

    def touch_with_barrier(session, path):
        if ".delta." in path:
            barrier.wait()
        original_touch(session, path)

    monkeypatch.setattr(filesystem, "touch", touch_with_barrier)


def test_replay_writes_batches_concurrently(
    spark, replay, settings, commits_in_pairs, capsys
):
    report = score_and_report(spark, replay, **settings)
    assert report.select("tickets", "errors").collect() == [(8, 0)]
    table = enriched_table(spark, settings["output"])
    assert [batch.kind for batch in table.batches] == ["delta"] * 4
    table.read().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_interrupted_replay_preserves_committed_batches(
    spark, replay, settings, stop_before_commit
):
    settings |= {"resume": False, "run_id": "nightly"}
    stop_before_commit("enriched", after=2)
    with pytest.raises(Stopped):
        score_tickets(spark, replay, **settings)
    committed_count = enriched_table(spark, settings["output"]).read().count()
    run = score_tickets(spark, replay, **settings)
    assert 0 < committed_count < 8 and run.processed == 8 - committed_count
    assert sorted(row.ticket_id for row in run.results.collect()) == list(IDS)


def test_append_all_upserts_by_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "MERGE_WIDTH", 3)
    table_args = spark, str(tmp_path), "id int, value int", ["id"]
    for value in range(4):
        batches = [
            make_dataframe(spark, table_args[2], [(key, value)])
            for key in (value, value + 1)
        ]
        batch_table.BatchTable(*table_args).append_all(batches, at_once=2)
        rows = batch_table.BatchTable(*table_args).read().collect()
        assert sorted(rows) == [(key, min(key, value)) for key in range(value + 2)]


def make_enriched_rows(spark, ticket_id_expr):
    columns = dict.fromkeys(csv_export.COLUMNS, F.col("id").cast("string"))
    columns |= {
        "ticket_id": F.expr(ticket_id_expr),
        "query_transcript": F.lit("Customer: Hi.\n" * 100),
    }
    return spark.range(1000, numPartitions=1).withColumns(columns).drop("id")


def test_csv_files_are_split_by_size_and_imported_without_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(csv_export, "_BYTES_PER_FILE", 200_000)
    csv_export.write_enriched_csv(make_enriched_rows(spark, "id"), f"{tmp_path}/csv")
    assert max(file.stat().st_size for file in tmp_path.glob("csv/*.csv")) < 220_000
    imported = csv_export.import_enriched_csv(spark, f"{tmp_path}/csv")
    imported.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert imported.count() == 1000


def test_csv_import_keeps_last_record_per_ticket(spark, tmp_path):
    csv_export.write_enriched_csv(
        make_enriched_rows(spark, "id % 2"), f"{tmp_path}/csv"
    )
    imported = csv_export.import_enriched_csv(spark, f"{tmp_path}/csv")
    assert sorted(imported.select("ticket_id", "ticket_name").collect()) == [
        (0, "998"),
        (1, "999"),
    ]


def test_stored_csv_is_checked_for_duplicate_keys_once(
    spark, tmp_path, replay, settings, monkeypatch
):
    repeated_keys_spy = Mock(wraps=csv_export.repeated_keys)
    for module in (csv_export, enriched):
        monkeypatch.setattr(module, "repeated_keys", repeated_keys_spy)
    csv_export.write_enriched_csv(
        make_enriched_rows(spark, "id % 2"), f"{tmp_path}/csv"
    )
    run = score_tickets(spark, replay, stored_results=f"{tmp_path}/csv", **settings)
    assert sorted(row.ticket_id for row in run.results.collect()) == [0, *IDS]
    assert (run.already_done, repeated_keys_spy.call_count) == (1, 1)


@pytest.mark.parametrize(
    ("earlier", "headers", "resolved"),
    [
        ("map('Team', 'a')", ["Team"], 1),
        ("map(if(ticket_id < 10, 'Replaced', 'Kept'), null)", ["Kept", "Team"], 2),
    ],
)
def test_csv_export_is_planned_from_saved_rows(
    spark, tmp_path, earlier, headers, resolved
):
    def make_rows_with_other_columns(map_expr):
        other_columns = F.expr(f"if(ticket_id % 2 = 0, {map_expr}, null)").cast(
            "map<string, string>"
        )
        return make_enriched_rows(spark, "id").withColumn(
            "other_columns", other_columns
        )

    table = enriched_table(spark, str(tmp_path))
    table.replace(make_rows_with_other_columns(earlier))
    table.append(
        make_rows_with_other_columns("map('Team', 'b')").filter("ticket_id < 10")
    )
    df = table.read(long_rows=True).select(*csv_export.COLUMNS, "other_columns")

    def write_csv():
        saved_df = table.read_saves()
        assert (
            csv_export.write_enriched_csv(df, f"{tmp_path}/csv", saves=saved_df)
            == headers
        )

    assert (
        rows_read(spark, write_csv)
        <= resolved * rows_read(spark, df.collect) + 2 * 1010
    )
    assert (
        csv_export.read_enriched_csv(spark, f"{tmp_path}/csv", headers).count() == 1000
    )


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_saturated_key_filter_drops_no_rows(spark, monkeypatch, key_type):
    monkeypatch.setattr(lookup, "_FILTER_WORDS", 2)
    lookup_keys = [None, *range(-20, 20)]
    other_keys = range(20, 300)
    df = make_dataframe(
        spark, "id bigint", [(n,) for n in [*lookup_keys, *other_keys] * 2]
    )
    splits = lookup.split_by_candidate_keys(
        df, make_dataframe(spark, f"id {key_type}", [(n,) for n in lookup_keys * 2])
    )
    candidate_ids, unmatched_ids = (
        [row.id for row in split.collect()] for split in splits
    )
    assert sorted(candidate_ids + unmatched_ids, key=str) == sorted(
        [*lookup_keys, *other_keys] * 2, key=str
    )
    assert not set(unmatched_ids) & set(lookup_keys)


@pytest.mark.parametrize("together", [(), ("id",)])
def test_rows_are_materialized_once_for_all_batches(spark, monkeypatch, together):
    scratch_folder_spy = Mock(wraps=workspace.new_scratch_folder)
    monkeypatch.setattr(workspace, "new_scratch_folder", scratch_folder_spy)
    monkeypatch.setattr(workspace, "_PARTS_AT_ONCE", 2)
    df = spark.range(23, numPartitions=3)
    settings = ModelSettings(batch_size=5)
    batches = DryRunService().in_batches(df, 23, "id", settings, together)
    ids = [[row.id for row in batch.collect()] for batch in batches]
    assert sorted(n for batch in ids for n in batch) == list(range(23))
    assert scratch_folder_spy.call_count == 1
    assert together or list(map(len, ids)) == [5, 5, 5, 5, 3]


def test_dry_run_writes_each_result_once(spark, settings, commits_in_pairs):
    service = DryRunService()
    assert score_tickets(spark, service, **settings).results.count() == 8
    table = enriched_table(spark, service.folder_for(settings["output"]))
    assert [batch.kind for batch in table.batches] == ["delta"] * 4


def test_long_paid_run_compacts_each_result_at_most_once(spark, tmp_path, settings):
    client = RecordingClient(tmp_path / "requests", {})
    run = score_tickets(
        spark, client.service(), **settings | {"batch_size": 1, "limit": 5}
    )
    assert run.results.count() == len(client.prompts()) == 5
    table = enriched_table(spark, settings["output"])
    assert [batch.kind for batch in table.live_batches] == ["merge1", "merge1", "delta"]
    table.append(make_dataframe(spark, "tickets", [ticket(6)]))
    table.compact()
    assert ([batch.kind for batch in table.live_batches], table.read().count()) == (
        ["merge2"],
        6,
    )


def test_reruns_write_batches_concurrently(spark, tmp_path, commits_in_pairs, caplog):
    caplog.set_level("INFO", "deskloom")
    first_replies = [
        make_reply(n, reply_text="unreadable" if n % 2 else None) for n in IDS
    ]
    service = RecordedService(
        make_dataframe(
            spark, "ticket_replies", first_replies + [make_reply(n, 2) for n in IDS]
        )
    )
    inputs = make_dataframe(spark, "tickets", map(ticket, IDS)), make_dataframe(
        spark, "products", []
    )
    results = rerun_until_classified(
        *inputs, service, str(tmp_path), ModelSettings(batch_size=2)
    )
    rows = results.select("ticket_id", "runs", "classified").collect()
    assert sorted(rows) == [(n, 1 + n % 2, True) for n in IDS]
    assert (
        "run 1 leaves 4 tickets" in caplog.text
        and "run 2 leaves 0 tickets" in caplog.text
    )


def test_large_queue_filters_completed_tickets_before_shuffle(spark, monkeypatch):
    current_tickets_spy = Mock(wraps=worklist.current_tickets)
    monkeypatch.setattr(worklist, "current_tickets", current_tickets_spy)
    monkeypatch.setattr(lookup, "FEW_KEYS", 1)
    tickets = make_dataframe(spark, "tickets", map(ticket, IDS))
    queue = spark.range(1, 4).toDF("ticket_id")
    queued = worklist.queued_tickets(tickets, queue, 3, PercentileScale({60: 100.0}))
    assert sorted(row.ticket_id for row in queued.collect()) == [1, 2, 3]
    assert current_tickets_spy.call_args.args[0].count() == 3
