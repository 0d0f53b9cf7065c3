"""Tests that streaming jobs match the batch queries despite out-of-order input and restarts."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from deskloom.plans.intake import queries as intake
from deskloom.plans.intake.exports import REQUIRED_HEADERS
from deskloom.plans.meetings.runs import MeetingJob
from deskloom.services import DryRunService, RecordedService
from deskloom.sources.tables import read_table, read_tables, stream_table
from deskloom.sql_text import sql_text
from deskloom.streaming import queries
from deskloom.streaming.meetings import EventMatches, MeetingNotes
from deskloom.streaming.monitors import ErrorWindows, UnscoredTickets
from deskloom.streaming.results import CustomerSentiment, LatestResults, WeeklyCounts
from deskloom.streaming.tickets import ExportIngest, TicketScoring
from tests.counters import rows_read
from tests.support import (
    BASE_TIME,
    RecordingClient,
    Stopped,
    assert_same_rows,
    collect_as_dicts,
    make_document,
    result,
    run_sql,
    ticket,
    write_tables,
)


def make_stream_factory(kind):
    return lambda spark, data_dir, folder: kind(spark, folder)


def scoring(spark, data_dir, folder, service=None):
    service = service or RecordedService(read_table(spark, data_dir, "ticket_replies"))
    static_dfs = read_tables(spark, data_dir, "ticket_results", "products")
    return TicketScoring(folder, *static_dfs, service)


def meeting_notes(spark, data_dir, folder, service=None):
    service = service or RecordedService(
        read_table(spark, data_dir, "followup_replies")
    )
    return MeetingNotes(MeetingJob.on_tables(spark, data_dir, folder, service))


# Query name -> (job factory, table to inject a failure at, streaming input tables).
STREAMS = {
    "stream_results_upsert": (
        make_stream_factory(LatestResults),
        "results",
        ["ticket_results"],
    ),
    "stream_weekly_counts": (
        make_stream_factory(WeeklyCounts),
        "totals",
        ["ticket_results"],
    ),
    "stream_customer_sentiment": (
        make_stream_factory(CustomerSentiment),
        "totals",
        ["ticket_results"],
    ),
    "stream_model_error_windows": (
        make_stream_factory(ErrorWindows),
        "windows",
        ["ticket_replies"],
    ),
    "stream_unscored_tickets": (
        make_stream_factory(UnscoredTickets),
        "times",
        ["tickets", "ticket_results"],
    ),
    "stream_ticket_enrichment": (scoring, "enriched", ["tickets"]),
    "stream_meeting_notes": (meeting_notes, "notes", ["meeting_docs"]),
    "stream_meeting_event_match": (
        make_stream_factory(EventMatches),
        "matches",
        ["meeting_docs", "calendar_events"],
    ),
}


def test_micro_batch_replay_is_idempotent(spark, tmp_path, awkward_dir):
    class FailAfterWrite(WeeklyCounts):
        def apply(self, batch, label):
            super().apply(batch, label)
            raise Stopped

    results_stream = stream_table(spark, awkward_dir, "ticket_results")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        FailAfterWrite(spark, str(tmp_path)).catch_up(results_stream)
    counts_df = WeeklyCounts(spark, str(tmp_path)).catch_up(results_stream)
    assert_same_rows(
        collect_as_dicts(counts_df),
        run_sql(sql_text(queries, "weekly_cards"), awkward_dir),
    )


def make_daily_rows(days):
    """Build one row per given day for each streaming input table."""
    timestamps = {day: BASE_TIME + timedelta(days=day) for day in days}
    return {
        "tickets": [ticket(day) for day in timestamps],
        "ticket_results": [
            result(day, sentiment_score="neutral", associated_company=f"{day:06}")
            for day in timestamps
        ],
        "meeting_docs": [
            make_document(str(day), modified_time=ts) for day, ts in timestamps.items()
        ],
        "calendar_events": [
            (str(day), "owner@desk.example", None, ts, ts)
            for day, ts in timestamps.items()
        ],
    }


@pytest.mark.parametrize(
    "name",
    ["customer_sentiment", "ticket_enrichment", "meeting_notes", "meeting_event_match"],
)
def test_small_batch_avoids_full_history_scan(spark, tmp_path, name):
    build_job, _, input_tables = STREAMS[f"stream_{name}"]
    history_size = 20_000

    def ingest_days(days):
        rows = make_daily_rows(days)
        data_dir = write_tables(
            tmp_path / "data", **{table: rows[table] for table in input_tables}
        )
        job = build_job(spark, data_dir, f"{tmp_path}/out")
        job.catch_up(*[stream_table(spark, data_dir, table) for table in input_tables])

    ingest_days(range(history_size))
    assert (
        0
        < rows_read(spark, lambda: ingest_days([history_size // 2, history_size + 9]))
        < history_size
    )


def test_later_batches_avoid_full_scan_of_calendar_and_contacts(spark, tmp_path):
    days = range(40_000)
    events = [
        (*event, None, [{"email": f"Guest{day:06}@client.example"}])
        for day, event in zip(days, make_daily_rows(days)["calendar_events"])
    ]
    contacts = [
        (day, f"guest{day:06}@CLIENT.example", None, None, f"Firm {day}")
        for day in days
    ]
    data_dir = write_tables(
        tmp_path / "data", calendar_events=events, contacts=contacts
    )
    service = RecordingClient(
        tmp_path / "requests", {"subject": "Hello", "body": "Thanks"}
    ).service()
    job = MeetingNotes(
        MeetingJob.on_tables(spark, data_dir, f"{tmp_path}/out", service)
    )

    def ingest_days(*new_days):
        write_tables(data_dir, meeting_docs=make_daily_rows(new_days)["meeting_docs"])
        job.catch_up(stream_table(spark, data_dir, "meeting_docs"))

    ingest_days(7)
    ingest_days(-5, 20_000)
    num_rows_read = rows_read(spark, lambda: ingest_days(0, 39_999))
    companies = dict(job.result().select("source_doc", "company").collect())
    expected = {f"Meeting {day}": f"Firm {day}" for day in (0, 7, 20_000, 39_999)}
    assert companies == expected | {"Meeting -5": ""}
    assert num_rows_read < len(days) / 2


def test_late_and_recent_events_rematch_only_affected_documents(spark, tmp_path):
    rows = make_daily_rows(range(500))
    input_batches = [{"meeting_docs": rows["meeting_docs"]}]
    input_batches.append({"calendar_events": rows["calendar_events"][::499]})
    job = EventMatches(spark, f"{tmp_path}/out")
    for batch in input_batches:
        data_dir = write_tables(tmp_path / "data", **batch)
        job.catch_up(
            *[stream_table(spark, data_dir, *table) for table in input_batches]
        )
    rematched_df = job.matches.read_batches(job.matches.batches[-1:]).select(
        "doc_id", "event_id"
    )
    assert dict(rematched_df.collect()) == {"0": "0", "499": "499"}


@pytest.mark.parametrize("name", ["stream_ticket_enrichment", "stream_meeting_notes"])
def test_real_run_after_dry_run_sends_all_requests(spark, tmp_path, name):
    build_job, _, [table] = STREAMS[name]
    data_dir = write_tables(
        tmp_path / "data", **{table: make_daily_rows([1, 2])[table]}
    )
    client = RecordingClient(tmp_path / "requests", {})
    for service in (DryRunService(), client.service()):
        job = build_job(spark, data_dir, f"{tmp_path}/out", service)
        result_df = job.catch_up(stream_table(spark, data_dir, table))
    assert result_df.count() == len(client.prompts()) == 2


def test_duplicate_ticket_is_not_rescored(spark, tmp_path):
    client = RecordingClient(tmp_path / "requests", {})
    data_dir = write_tables(tmp_path / "data", ticket_results=[result(3)])
    input_batches = [
        [ticket(1), ticket(2, query_transcript="")],
        [ticket(1), ticket(2), ticket(3)],
    ]
    for expected_requests, rows in enumerate(input_batches, 1):
        write_tables(data_dir, tickets=rows)
        static_dfs = read_tables(spark, data_dir, "ticket_results", "products")
        job = TicketScoring(f"{tmp_path}/out", *static_dfs, client.service())
        assert (
            job.catch_up(stream_table(spark, data_dir, "tickets")).count()
            == expected_requests
        )
        assert len(client.prompts()) == expected_requests
    assert all("not available" in prompt for prompt in client.prompts())


def test_mid_batch_failure_preserves_committed_results(
    spark, tmp_path, stop_before_commit
):
    data_dir = write_tables(
        tmp_path / "data", tickets=[ticket(n) for n in range(1, 13)]
    )
    static_dfs = read_tables(spark, data_dir, "ticket_results", "products")
    initial_client, restart_client = (
        RecordingClient(tmp_path / name, {}) for name in ("before", "after")
    )
    interrupted_job = TicketScoring(
        f"{tmp_path}/out", *static_dfs, initial_client.service(minutes_per_batch=4e-6)
    )
    stop_before_commit("enriched", after=3)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        interrupted_job.catch_up(stream_table(spark, data_dir, "tickets"))
    committed_count = interrupted_job.result().count()
    restarted_job = TicketScoring(
        f"{tmp_path}/out", *static_dfs, restart_client.service()
    )
    assert (
        restarted_job.catch_up(stream_table(spark, data_dir, "tickets")).count() == 12
    )
    assert 0 < committed_count == 12 - len(restart_client.prompts()) < 12


def test_large_exports_with_special_characters_in_name_are_ingested_once(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for file_name, record_count in {"small.csv": 1, "large [1] 100%.csv": 50}.items():
        rows = [f'{ticket_id},"two\nlines",,,,,' for ticket_id in range(record_count)]
        (inbox / file_name).write_text(
            "\n".join([",".join(REQUIRED_HEADERS.values()), *rows])
        )
    job = ExportIngest(spark, f"{tmp_path}/out", str(inbox), whole_file_bytes=500)
    assert job.catch_up().groupBy().sum().first() == (2, 0, 51, 0)
    assert job.store.tickets.read().filter("ticket_id = row_index").count() == 51


def test_incremental_ingest_loads_each_export_exactly_once(
    spark, tmp_path, awkward_dir, stop_before_commit
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    files = collect_as_dicts(read_table(spark, awkward_dir, "export_files"))
    non_empty_files = [file for file in files if file["file_text"]]
    empty_files = [file for file in files if not file["file_text"]]
    for batch_index, batch_files in enumerate(
        [
            [],
            non_empty_files[::2] + empty_files[1:],
            empty_files[:1],
            non_empty_files[1::2],
        ]
    ):
        for file in batch_files:
            file_name = f"{file['file_id']}_{file['received_at']:%Y%m%dT%H%M%S}.csv"
            (inbox / file_name).write_bytes((file["file_text"] or "").encode())
        if batch_index == 1:
            stop_before_commit("ledger")
            with pytest.raises(StreamingQueryException, match="Stopped"):
                ExportIngest(spark, f"{tmp_path}/out", str(inbox)).catch_up()
        job = ExportIngest(spark, f"{tmp_path}/out", str(inbox))
        ledger_df = job.catch_up()

    expected = run_sql(sql_text(intake, "export_records"), awkward_dir)
    assert_same_rows(collect_as_dicts(job.store.records()), expected)
    bad_file_count, valid_count = (
        sum(row["status"] == status for row in expected)
        for status in ("bad_file", "ok")
    )
    assert ledger_df.groupBy().sum().first() == (
        len(files),
        bad_file_count,
        valid_count,
        len(expected) - bad_file_count - valid_count,
    )
