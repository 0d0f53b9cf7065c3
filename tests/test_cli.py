"""End-to-end CLI tests, from loading exports to building the dashboard."""

import json

import pytest

from deskloom.catalog import QUERIES
from deskloom.cli import main
from deskloom.plans.dashboard.snapshot import read_panel
from deskloom.plans.intake.exports import REQUIRED_HEADERS
from deskloom.plans.scoring.csv_export import import_enriched_csv
from deskloom.sources.batch_table import published_folder
from deskloom.sources.tables import read_table
from tests.support import make_reply, result, ticket, write_tables


@pytest.fixture
def run(spark, tmp_path, small_dir):
    def run_command(command):
        main(
            [arg.format(data=small_dir, out=tmp_path) for arg in command.split()], spark
        )

    return run_command


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_query_saves_result_as_parquet(spark, tmp_path, run):
    run("query customer_sentiment_ranking --data {data} --save {out}/ranking")
    assert spark.read.parquet(f"{tmp_path}/ranking").count() == 6


def test_query_accepts_only_declared_parameters(spark, tmp_path, run):
    run("query recent_docs_listing --data {data} --set count=2 --save {out}/listing")
    assert {
        row["place"] for row in spark.read.parquet(f"{tmp_path}/listing").collect()
    } == {1, 2}
    with pytest.raises(SystemExit, match="takes no output"):
        run("query recent_docs_listing --data {data} --output {out}/listing")


def test_saved_model_reproduces_ticket_predictions(spark, tmp_path, run):
    run(
        "query learned_feature_requests --data {data} --output {out}/learned --save {out}/first"
    )
    tickets_arg = "--tickets {data}/tickets.parquet"
    run(
        "predict feature-requests --learned {out}/learned --output {out}/again "
        + tickets_arg
    )
    expected_df = spark.read.parquet(f"{tmp_path}/first").select(
        "ticket_id", "predicted"
    )
    actual_df = spark.read.parquet(
        published_folder(spark, f"{tmp_path}/again/predictions")
    )
    assert dict(actual_df.collect()) == dict(expected_df.collect())


def test_scoring_requires_service(run):
    with pytest.raises(SystemExit, match="--replies"):
        run("score --tickets {data}/tickets.parquet --output {out}/scored")


def test_dashboard_includes_scores_and_meetings(spark, tmp_path, small_dir, run):
    score_command = (
        "score --tickets {data}/tickets.parquet --replies {data}/ticket_replies.parquet"
    )
    run(score_command + " --output {out}/scored --limit 20")
    run(score_command + " --output {out}/scored --csv {out}/csv")
    meetings_command = (
        "meetings recent --data {data} --replies {data}/followup_replies.parquet"
    )
    run(meetings_command + " --output {out}/met")
    run("dashboard --scored {out}/scored --meetings {out}/met --output {out}/dashboard")

    headline = read_panel(spark, f"{tmp_path}/dashboard", "headline").first()
    assert (
        headline["total_tickets"]
        == import_enriched_csv(spark, f"{tmp_path}/csv").count()
        > 300
    )
    assert headline["meetings"] > read_table(spark, small_dir, "meeting_notes").count()
    assert read_panel(spark, f"{tmp_path}/dashboard", "speed_ranking").count() == 6


def test_stream_processes_available_data_and_prints_table(run, capsys):
    run("stream weekly-counts --data {data} --output {out}/weekly")
    assert "low_experience" in capsys.readouterr().out


def test_dashboard_reads_csv_of_scored_exports(spark, tmp_path, run):
    write_tables(tmp_path / "data", ticket_replies=[make_reply(1), make_reply(2)])
    (tmp_path / "inbox").mkdir()
    # The tickets are synthetic test data.
    lines = [
        ",".join(REQUIRED_HEADERS.values()),
        "1,a,Hi,1:00,Fast,,",
        "2,b,Ho,2:00,Slow,,",
    ]
    (tmp_path / "inbox" / "export.csv").write_text("\n".join(lines))
    run("load-exports --inbox {out}/inbox --output {out}/loaded --label first")
    score_command = (
        "score --tickets {out}/loaded --replies {out}/data/ticket_replies.parquet"
    )
    run(
        score_command + " --output {out}/scored --csv {out}/csv --header ticket_id=Case"
    )
    run("dashboard --scored {out}/csv --header ticket_id=Case --output {out}/dashboard")
    ranking_df = read_panel(spark, f"{tmp_path}/dashboard", "speed_ranking")
    assert dict(ranking_df.select("customer", "avg_percentile").collect()) == {
        "Fast": 50,
        "Slow": 100,
    }


def test_dashboard_includes_streamed_and_stored_scores(spark, tmp_path, run):
    tickets = [ticket(1), ticket(2, associated_company="Streamed")]
    stored_results = [result(1, associated_company="Stored")]
    tables = {
        "tickets": tickets,
        "ticket_results": stored_results,
        "ticket_replies": [make_reply(2)],
    }
    write_tables(tmp_path / "data", **tables)
    replies_arg = "--replies {out}/data/ticket_replies.parquet"
    run("stream scoring --data {out}/data --output {out}/scored " + replies_arg)
    run("dashboard --scored {out}/scored --output {out}/dashboard")
    ranking_df = read_panel(spark, f"{tmp_path}/dashboard", "speed_ranking")
    percentiles = dict(ranking_df.select("customer", "avg_percentile").collect())
    assert percentiles == {"Stored": 50, "Streamed": 100}


def test_dashboard_includes_imported_edited_and_newly_stored_notes(
    spark, tmp_path, run
):
    note = {"note_seq": 1, "owner_email": "kim", "source_doc": "first"}
    write_tables(tmp_path / "data", meeting_notes=[note])
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "kim.json").write_text(json.dumps([{"source_doc": "filed"}]))
    run("import-notes --inbox {out}/inbox --data {out}/data --output {out}/met")
    run("follow-up --where origin='import' --output {out}/met")
    write_tables(
        tmp_path / "data", meeting_notes=[note | {"note_seq": 2, "source_doc": "later"}]
    )
    run(
        "dashboard --scored {out}/data/ticket_results.parquet --tickets {out}/data/tickets.parquet "
        "--meetings {out}/met --output {out}/dashboard"
    )
    meetings_df = read_panel(spark, f"{tmp_path}/dashboard", "meetings").orderBy(
        "place"
    )
    expected = [("filed", "Done"), ("later", "Pending"), ("first", "Pending")]
    assert meetings_df.select("source_doc", "follow_up").collect() == expected
