"""Tests for the scoring jobs' requests, output and recovery after interruption.

All conversations and replies are synthetic.
"""

import csv
import re
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from deskloom.functions import scores
from deskloom.operators import lookup
from deskloom.plans.current import current_results
from deskloom.plans.intake.exports import REQUIRED_HEADERS
from deskloom.plans.scoring import (
    audits,
    catalogue,
    csv_export,
    queries,
    upserts,
    worklist,
)
from deskloom.plans.scoring.enriched import enriched_table
from deskloom.plans.scoring.reruns import rerun_until_classified
from deskloom.plans.scoring.runs import score_tickets
from deskloom.plans.scoring.sampling import estimate_sentiment
from deskloom.plans.scoring.weekly_report import score_and_report
from deskloom.services import DryRunService, ModelSettings, RecordedService, base
from deskloom.sources import batch_table
from deskloom.sources.tables import (
    read_table,
    read_tables,
    table_path,
    string_columns_ddl,
)
from deskloom.sql_text import sql_text
from tests.support import (
    BASE_TIME,
    RecordingClient,
    Stopped,
    assert_same_rows,
    collect_as_dicts,
    make_dataframe,
    make_reply,
    result,
    run_sql,
    ticket,
    write_tables,
)

SAMPLE_SCORES = {
    scores.EXPERIENCE: "Low",
    scores.SENTIMENT: "neutral",
    scores.FLAG: True,
}


@pytest.fixture
def client(tmp_path):
    return RecordingClient(
        tmp_path / "requests", SAMPLE_SCORES, failing=["Question 3."]
    )


@pytest.fixture
def settings(spark, tmp_path):
    """Return job settings for tickets 1-12: 1 is classified, 2 is blank and 4 previously failed."""
    tickets = [
        ticket(n, **({"query_transcript": " "} if n == 2 else {})) for n in range(1, 13)
    ]
    results = [result(1), result(4, **{scores.EXPERIENCE: None}), result(99)]
    data_dir = write_tables(tmp_path / "data", tickets=tickets, ticket_results=results)
    return {
        "tickets": table_path(data_dir, "tickets"),
        "stored_results": table_path(data_dir, "ticket_results"),
        "output": str(tmp_path / "out"),
        "backoff_seconds": 0,
    }


def get_requested_ticket_ids(client):
    return sorted(
        int(re.search(r"Question (\d+)", prompt)[1]) for prompt in client.prompts()
    )


def test_only_pending_tickets_are_requested(spark, client, settings):
    run = score_tickets(spark, client.service(), **settings)
    assert get_requested_ticket_ids(client) == [3, 3, 3, *range(4, 13)]
    assert (run.loaded, run.already_done, run.blank, run.processed) == (12, 1, 1, 10)
    rows_by_id = {row["ticket_id"]: row for row in collect_as_dicts(run.results)}
    assert sorted(rows_by_id) == [1, *range(3, 13), 99]
    assert (
        rows_by_id[3]["status"] == rows_by_id[3][scores.QUALITY_REASON] == "API_ERROR"
    )
    assert (rows_by_id[4]["origin"], rows_by_id[4][scores.FLAG]) == ("replaced", "true")
    assert rows_by_id[6][scores.PERCENTILE] == 50.0
    assert (scores.FLAG, "flagged", 9, 1, 12) in run.summary.collect()


def test_second_run_retries_only_failed_tickets(spark, client, settings):
    score_tickets(spark, client.service(), **settings)
    assert score_tickets(spark, client.service(), **settings).processed == 1
    assert get_requested_ticket_ids(client) == [3] * 6 + list(range(4, 13))


@pytest.mark.parametrize("resume", [True, False])
def test_restart_skips_committed_tickets(
    spark, tmp_path, settings, stop_before_commit, resume
):
    settings |= {"batch_size": 4, "run_id": "nightly", "resume": resume}
    initial_client, restart_client = (
        RecordingClient(tmp_path / name, SAMPLE_SCORES) for name in ("before", "after")
    )
    stop_before_commit("enriched", after=2)
    with pytest.raises(Stopped):
        score_tickets(spark, initial_client.service(), **settings)
    committed_df = (
        enriched_table(spark, settings["output"]).read().filter("status = 'OK'")
    )
    committed_ids = [row["ticket_id"] for row in collect_as_dicts(committed_df)]
    run = score_tickets(spark, restart_client.service(), **settings)

    pending_ids = list(range(3, 13)) if resume else [1, *range(3, 13)]
    assert committed_ids and get_requested_ticket_ids(restart_client)
    assert (
        sorted(committed_ids + get_requested_ticket_ids(restart_client)) == pending_ids
    )
    assert (
        sorted(
            row["ticket_id"]
            for row in collect_as_dicts(run.results.filter("status = 'OK'"))
        )
        == pending_ids
    )


def test_batches_are_compacted_during_run(spark, client, settings, monkeypatch):
    monkeypatch.setattr(batch_table, "MERGE_WIDTH", 2)
    run = score_tickets(spark, client.service(), **settings, batch_size=4)
    live_batches = enriched_table(spark, settings["output"]).live_batches
    assert [batch.kind for batch in live_batches] == ["snapshot", "merge1", "delta"]
    assert (run.results.count(), run.scored.count()) == (12, 10)


def test_replay_batch_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(base, "BATCH_SIZE", 3)
    service = RecordedService(
        make_dataframe(spark, "ticket_replies", [make_reply(n) for n in range(30)])
    )
    df = spark.range(30).toDF("ticket_id")
    batches = list(service.in_batches(df, 30, "ticket_id", ModelSettings()))
    response_dfs = [
        service.ask(batch, "ticket_id", "", ModelSettings()) for batch in batches
    ]
    assert (
        len(batches),
        sum(response_df.filter("answered").count() for response_df in response_dfs),
    ) == (10, 30)


def test_dry_run_does_not_overwrite_existing_results(spark, client, settings):
    existing_rows = collect_as_dicts(
        score_tickets(spark, client.service(), **settings).results
    )
    dry_run = score_tickets(spark, DryRunService(), **settings, resume=False)
    assert {row["status"] for row in collect_as_dicts(dry_run.results)} == {"NOT_SENT"}
    assert_same_rows(
        collect_as_dicts(enriched_table(spark, settings["output"]).read()),
        existing_rows,
    )


def test_restart_does_not_reset_limit(spark, tmp_path, settings):
    client = RecordingClient(tmp_path / "healthy", SAMPLE_SCORES)
    for _ in range(2):
        run = score_tickets(
            spark, client.service(), **settings, limit=4, run_id="trial"
        )
    assert get_requested_ticket_ids(client) == [3, 4, 5]
    assert dict(run.scored.select("ticket_id", "run_order").collect()) == {
        3: 2,
        4: 3,
        5: 4,
    }


@pytest.mark.parametrize("cut", ['High,4,"cut', "High,4,cut"])
def test_corrupt_stored_results_fail_before_any_request(
    spark, tmp_path, client, settings, cut
):
    header = ",".join([scores.EXPERIENCE, *REQUIRED_HEADERS.values()])
    (tmp_path / "old.csv").write_text(f"{header}\nHigh,3,,,,,,\n{cut}")
    settings["stored_results"] = f"{tmp_path}/old.csv"
    with pytest.raises(csv_export.CorruptResultsError, match="old.csv"):
        score_tickets(spark, client.service(), **settings)
    assert client.prompts() == []


def test_run_without_resume_overwrites_table(spark, client, settings):
    score_tickets(spark, client.service(), **settings)
    run = score_tickets(spark, client.service(), **settings, resume=False, limit=4)
    results_df = run.results.select("ticket_id", "run_order")
    assert dict(results_df.collect()) == {1: 1, 3: 3, 4: 4}


def test_large_worklist_matches_reference_sql(
    spark, awkward_dir, monkeypatch, spread_out
):
    monkeypatch.setattr(lookup, "FEW_KEYS", 0)
    expected = run_sql(sql_text(queries, "ticket_enrichment_resume"), awkward_dir)
    assert_same_rows(
        collect_as_dicts(queries.ticket_enrichment_resume(spark, awkward_dir)), expected
    )


def test_high_cardinality_score_summary_matches_reference_sql(
    spark, awkward_dir, monkeypatch, spread_out
):
    monkeypatch.setattr(audits, "FEW_SCORE_TEXTS", 0)
    expected = run_sql(sql_text(queries, "enrichment_run_summary"), awkward_dir)
    assert_same_rows(
        collect_as_dicts(queries.enrichment_run_summary(spark, awkward_dir)), expected
    )


@pytest.mark.parametrize(
    "wrong", [{"modle": "x"}, {"limit": -1}, {"tickets_format": "xml"}]
)
def test_invalid_settings_are_rejected(spark, settings, wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        score_tickets(spark, DryRunService(), **settings, **wrong)


def test_extra_ticket_columns_pass_through(spark, tmp_path):
    extra_columns = {"status": F.lit("closed"), "Sales region": F.lit("north")}
    make_dataframe(spark, "tickets", [ticket(1)]).withColumns(
        extra_columns
    ).write.parquet(f"{tmp_path}/tickets")
    service = RecordedService(make_dataframe(spark, "ticket_replies", [make_reply(1)]))
    run = score_tickets(
        spark, service, tickets=f"{tmp_path}/tickets", output=f"{tmp_path}/out"
    )
    row = collect_as_dicts(run.results)[0]
    assert (row["status"], row["ticket_status"], row["Sales region"]) == (
        "OK",
        "closed",
        "north",
    )


def test_reads_ticket_and_product_csvs_with_custom_headers(spark, tmp_path, client):
    (tmp_path / "tickets.csv").write_text(
        "ID,Ticket name,Chat,TTC_generated,Associated Company,Associated Contact,"
        "generated create date,Region\n"
        '7,Hi,"Customer: Question 7.\nAgent: ""Yes""",1:00,NA,,,north\n'
    )
    (tmp_path / "products.csv").write_text(
        'Kind,Name\nTools,"Z, large"\nTools,\nNA,A\n'
    )
    run = score_tickets(
        spark,
        client.service(),
        tickets=f"{tmp_path}/tickets.csv",
        tickets_format="csv",
        headers={"ticket_id": "ID", "query_transcript": "Chat"},
        products=f"{tmp_path}/products.csv",
        product_name_column="Name",
        product_category_column="Kind",
        output=f"{tmp_path}/out",
    )
    (row,), (prompt,) = collect_as_dicts(run.results), client.prompts()
    assert (row["ticket_id"], row["associated_company"], row["status"]) == (
        7,
        None,
        "OK",
    )
    assert row["other_columns"] == {"Region": "north"}
    assert "  - Z, large (Tools)\n  - A (nan)\n" in prompt
    assert prompt.endswith('Agent: "Yes"')

    extra_columns = csv_export.write_enriched_csv(run.results, f"{tmp_path}/csv")
    assert (
        csv_export.read_enriched_csv(spark, f"{tmp_path}/csv", extra_columns)
        .first()
        .Region
        == "north"
    )


def test_run_resumes_from_enriched_csv(spark, tmp_path, client, settings):
    header = ",".join(
        [scores.EXPERIENCE, *REQUIRED_HEADERS.values(), scores.PERCENTILE, "Region"]
    )
    (tmp_path / "old.csv").write_text(
        f"{header}\nHigh,3,,,,,,,12.5,north\n,5,,,,,,,,\n"
    )
    settings["stored_results"] = f"{tmp_path}/old.csv"
    preserved_row = (
        score_tickets(spark, client.service(), **settings)
        .results.filter("ticket_id = 3")
        .first()
    )
    assert get_requested_ticket_ids(client) == [1, *range(4, 13)]
    assert (preserved_row[scores.PERCENTILE], preserved_row["other_columns"]) == (
        12.5,
        {"Region": "north"},
    )


def test_missing_product_list_returns_empty_catalogue(spark, tmp_path):
    for path in (None, f"{tmp_path}/none.csv"):
        assert catalogue.catalogue_row(
            catalogue.read_products(spark, path)
        ).collect() == [(0, "")]


def test_oversized_catalogue_raises_instead_of_truncating(spark, small_dir):
    with pytest.raises(ValueError, match="products"):
        catalogue.catalogue_text(
            read_table(spark, small_dir, "products"), max_products=5
        )


def test_prompts_contain_sections_in_order(spark, awkward_dir):
    tickets = run_sql(sql_text(queries, "current_tickets"), awkward_dir)
    catalogue_text = run_sql(sql_text(queries, "product_catalogue_text"), awkward_dir)[
        0
    ]["catalogue"]
    rows_by_id = {
        r["ticket_id"]: r
        for r in collect_as_dicts(queries.classification_prompts(spark, awkward_dir))
    }
    for ticket_row in filter(lambda row: row["has_transcript"], tickets):
        row, percentile = (
            rows_by_id.pop(ticket_row["ticket_id"]),
            ticket_row[scores.PERCENTILE],
        )
        transcript = ticket_row["query_transcript"].strip(" \t\r\n")
        assert row["speed_text"] == (
            "not available" if percentile is None else f"{percentile:.1f}"
        )
        assert row["transcript_chars"] == len(transcript)
        parts = [
            row["speed_text"],
            catalogue_text,
            "Feature request",
            "Product quality",
            "Client exper",
        ]
        parts += [*[f'"{name}"' for name in scores.RESULT_FIELDS], transcript]
        assert re.search(
            ".*?".join(map(re.escape, parts)) + r"\Z", row["prompt"], re.DOTALL
        )
    assert not rows_by_id


def test_live_scoring_sends_no_requests_without_endpoint(spark, small_dir):
    results_df = queries.live_model_ticket_scoring(spark, small_dir).select(
        "status", "requests"
    )
    assert results_df.distinct().collect() == [("NOT_SENT", 0)]


def test_live_scoring_calls_configured_service(spark, small_dir, client, monkeypatch):
    monkeypatch.setattr(queries, "configured_service", lambda _: client.service())
    rows = collect_as_dicts(queries.live_model_ticket_scoring(spark, small_dir))
    assert len(rows) == len(client.prompts()) > 300
    assert {(row["status"], row[scores.EXPERIENCE]) for row in rows} == {("OK", "Low")}


def test_weekly_report_rerun_sends_no_new_requests(spark, client, settings):
    del settings["stored_results"]
    first, second = (
        collect_as_dicts(score_and_report(spark, client.service(), **settings))
        for _ in "12"
    )
    assert_same_rows(first, second)
    assert (first[0]["tickets"], first[0]["errors"]) == (11, 1)
    assert get_requested_ticket_ids(client) == [1, 3, 3, 3, *range(4, 13)]


def test_reruns_request_only_unclassified_tickets(spark, tmp_path, client):
    input_dfs = make_dataframe(
        spark, "tickets", [ticket(1), ticket(3)]
    ), make_dataframe(spark, "products", [])
    for _ in range(2):
        results_df = rerun_until_classified(
            *input_dfs,
            client.service(),
            f"{tmp_path}/out",
            ModelSettings(backoff_seconds=0),
        )
    usage_df = results_df.select("ticket_id", "runs", "requests")
    assert sorted(usage_df.collect()) == [(1, 1, 1), (3, 4, 12)]
    assert get_requested_ticket_ids(client) == [1] + [3] * 12


def test_interrupted_rerun_preserves_committed_batches(
    spark, tmp_path, stop_before_commit
):
    input_dfs = make_dataframe(
        spark, "tickets", map(ticket, range(1, 13))
    ), make_dataframe(spark, "products", [])
    initial_client, restart_client = (
        RecordingClient(tmp_path / name, SAMPLE_SCORES) for name in ("before", "after")
    )
    common_args = f"{tmp_path}/out", ModelSettings(batch_size=4)
    stop_before_commit("results", after=2)
    with pytest.raises(Stopped):
        rerun_until_classified(*input_dfs, initial_client.service(), *common_args)
    results_df = rerun_until_classified(
        *input_dfs, restart_client.service(), *common_args
    )
    assert results_df.filter("runs = 1 AND requests = 1").count() == 12
    assert 0 < len(restart_client.prompts()) < 12


def test_only_sampled_tickets_are_requested_regardless_of_partitioning(spark, tmp_path):
    tickets_df = make_dataframe(spark, "tickets", [ticket(n) for n in range(1, 200)])
    clients = [RecordingClient(tmp_path / name, SAMPLE_SCORES) for name in "ab"]
    products_df = make_dataframe(spark, "products", [])
    for df, run_client in zip(
        [tickets_df, tickets_df.repartition(5), tickets_df], [*clients, clients[0]]
    ):
        output_dir = f"{run_client.folder}-out"
        shares_df = estimate_sentiment(
            df, products_df, run_client.service(), output_dir, sample_size=20
        )
        assert ("neutral", 199, 20, 1.0) in shares_df.collect()
    assert (
        len(set(get_requested_ticket_ids(clients[0])))
        == len(get_requested_ticket_ids(clients[0]))
        == 20
    )
    assert get_requested_ticket_ids(clients[0]) == get_requested_ticket_ids(clients[1])


def test_sample_estimate_approximates_full_scoring(spark, medium_dir, empty_dir):
    population = run_sql(sql_text(queries, "ticket_enrichment_full"), medium_dir)
    valid_sentiments = [
        s
        for row in population
        if (s := row[scores.SENTIMENT]) in scores.SENTIMENT_VALUES
    ]
    rows = collect_as_dicts(queries.sampled_sentiment_estimate(spark, medium_dir))
    assert {(row["population"], row["sampled"]) for row in rows} == {
        (len(population), 3000)
    }
    expected = {
        name: valid_sentiments.count(name) / len(valid_sentiments)
        for name in scores.SENTIMENT_VALUES
    }
    assert {r["sentiment"]: r["share_estimate"] for r in rows} == pytest.approx(
        expected, abs=0.05
    )
    empty_estimate_df = queries.sampled_sentiment_estimate(spark, empty_dir).drop(
        "sentiment"
    )
    assert empty_estimate_df.collect() == [(0, 0, None)] * 3


def test_upserts_resume_from_last_commit(
    spark, tmp_path, awkward_dir, stop_before_commit
):
    updates_df = read_table(spark, awkward_dir, "ticket_results")
    path = f"{tmp_path}/results"
    stop_before_commit("results", after=1)
    with pytest.raises(Stopped):
        upserts.upsert_by_month(updates_df, upserts.monthly_table(spark, path))
    assert upserts.commit_ledger(upserts.monthly_table(spark, path)).count() == 1
    for _ in range(2):
        upserts.upsert_by_month(updates_df, upserts.monthly_table(spark, path))

    table = upserts.monthly_table(spark, path)
    expected_commits = run_sql(sql_text(queries, "results_upsert"), awkward_dir)
    assert len(table.batches) == len(expected_commits)
    assert_same_rows(collect_as_dicts(upserts.commit_ledger(table)), expected_commits)
    assert_same_rows(
        collect_as_dicts(table.read().select(*updates_df.columns)),
        collect_as_dicts(current_results(updates_df)),
    )


def test_late_arriving_record_does_not_overwrite_newer_record(spark, tmp_path):
    table = upserts.monthly_table(spark, f"{tmp_path}/results")
    for saved_at in (
        BASE_TIME,
        BASE_TIME - timedelta(days=40),
        BASE_TIME + timedelta(hours=1),
    ):
        updates_df = make_dataframe(
            spark, "ticket_results", [result(1, saved_at=saved_at)]
        )
        upserts.upsert_by_month(updates_df, table)
    assert len(table.batches) == 2
    assert table.read().first()["saved_at"] == BASE_TIME + timedelta(hours=1)


def test_csv_export_round_trips_arbitrary_text(spark, tmp_path):
    rng = Random(6)
    fragments = [
        *',"\\\r\n\t #\x00',
        "\r\n",
        '""',
        '\\"',
        "é😀",
        "\N{BOM}",
        "\x85",
        "Null",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(3000)]
    texts.append("long\r\n" * 50_000)
    columns = [
        name
        for name in csv_export.COLUMNS
        if name not in ("ticket_id", scores.PERCENTILE)
    ]
    rows = [
        {"ticket_id": n, **dict.fromkeys(columns, text)} for n, text in enumerate(texts)
    ]
    schema = (
        f"ticket_id bigint, {scores.PERCENTILE} double, {string_columns_ddl(columns)}"
    )
    source_df = make_dataframe(spark, schema, rows).select(*csv_export.COLUMNS)
    csv_export.write_enriched_csv(source_df, f"{tmp_path}/csv")
    assert_same_rows(
        collect_as_dicts(csv_export.read_enriched_csv(spark, f"{tmp_path}/csv")),
        collect_as_dicts(source_df),
    )

    stdlib_values = []
    for path in Path(tmp_path, "csv").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            csv.field_size_limit(len(texts[-1]))
            stdlib_values += [
                row["Ticket name"] for row in csv.DictReader(file, strict=True)
            ]
    assert sorted(stdlib_values) == sorted(texts)


def test_worklist_logs_state_counts(spark, small_dir, caplog):
    caplog.set_level("INFO", "deskloom")
    worklist_df = worklist.build_worklist(
        *read_tables(spark, small_dir, "tickets", "ticket_results")
    )
    queries.enrichment_worklist(spark, small_dir)
    for state, count in worklist_df.groupBy("state").count().collect():
        assert f"'{state}': {count}" in caplog.text
