"""Tests for the meeting job's output, requests and recovery. Notes and emails are synthetic."""

import re
from datetime import timedelta

import pytest

from deskloom.plans.meetings import matching, queries
from deskloom.plans.meetings.follow_ups import MeetingSettings
from deskloom.plans.meetings.mails import MailWriter
from deskloom.plans.meetings.runs import MeetingJob
from deskloom.services import RecordedService
from deskloom.sources.tables import read_table, stream_table
from deskloom.sql_text import sql_text
from deskloom.streaming.meetings import MeetingNotes
from tests.support import (
    BASE_TIME,
    RecordingClient,
    Stopped,
    assert_same_rows,
    collect_as_dicts,
    make_document,
    make_dataframe,
    run_sql,
    write_tables,
)

MAIL = {"subject": "Thanks", "body": "See you soon"}
SETTINGS = MeetingSettings(
    portal_id="42", run_time=queries.DEFAULT_RUN_TIME, backoff_seconds=0
)


def run_reference_sql(query_name, data_dir):
    return run_sql(sql_text(queries, query_name), data_dir)


def make_job_without_calendar(spark, output_dir, service, notes=()):
    events, contacts = (
        make_dataframe(spark, name, []) for name in ("calendar_events", "contacts")
    )
    stored_notes = make_dataframe(spark, "meeting_notes", notes)
    return MeetingJob(
        str(output_dir), events, contacts, service, stored_notes, SETTINGS
    )


def get_matched_event(spark, *events):
    """Return the ID of the event matched to a document at noon.

    Each event is a (start, end, has_video) tuple, with times as minute offsets from noon.
    """
    rows = [
        {
            "event_id": f"e{index:02d}",
            "owner_email": "kim",
            "start_time": BASE_TIME + timedelta(minutes=start),
            "end_time": BASE_TIME + timedelta(minutes=end),
            "entry_points": [{"entry_point_type": "video"}] if has_video else None,
        }
        for index, (start, end, has_video) in enumerate(events)
    ]
    docs_df = make_dataframe(
        spark, "owner_email string, meeting_time timestamp_ntz", [("kim", BASE_TIME)]
    )
    spans_df = matching.event_spans(make_dataframe(spark, "calendar_events", rows * 2))
    return matching.with_event(docs_df, spans_df).first()["event_id"]


def test_video_event_is_preferred_only_within_first_ten_candidates(spark):
    assert get_matched_event(spark, *[(0, 30, False)] * 9, (0, 30, True)) == "e09"
    assert get_matched_event(spark, *[(0, 30, False)] * 10, (0, 30, True)) == "e00"


def test_match_window_boundaries_are_exclusive(spark):
    assert get_matched_event(spark, (-180, -120, True), (120, 150, True)) is None
    assert get_matched_event(spark, (119, 150, False), (-(10**6), -119, False)) == "e01"


def test_small_document_set_prunes_distant_events(spark):
    hour_offsets = {
        "same": (0, 1),
        "overnight": (-30, 0),
        "long": (-500, 0),
        "earlier": (-72, -71),
    }
    events = [
        (
            name,
            "kim",
            None,
            BASE_TIME + timedelta(hours=start),
            BASE_TIME + timedelta(hours=end),
        )
        for name, (start, end) in hour_offsets.items()
    ]
    docs_df = make_dataframe(
        spark, "owner_email string, meeting_time timestamp_ntz", [("kim", BASE_TIME)]
    )
    spans_df = matching.event_spans(make_dataframe(spark, "calendar_events", events))
    candidates = matching.filter_candidate_spans(docs_df, 1, spans_df).collect()
    assert sorted(row["event_id"] for row in candidates) == [
        "long",
        "overnight",
        "same",
    ]


@pytest.mark.parametrize("stop_at", ["outcomes", "calls", "notes"])
def test_tables_are_complete_after_restart(
    spark, tmp_path, awkward_dir, stop_before_commit, stop_at
):
    def run_backfill():
        service = RecordedService(read_table(spark, awkward_dir, "followup_replies"))
        job = MeetingJob.on_tables(spark, awkward_dir, str(tmp_path), service, SETTINGS)
        job.backfill(read_table(spark, awkward_dir, "meeting_docs"))
        return job.tables

    stop_before_commit(stop_at)
    with pytest.raises(Stopped):
        run_backfill()
    tables = run_backfill()

    expected_notes = run_reference_sql("meeting_notes_backfill", awkward_dir)
    saved_ids = {note["doc_id"] for note in expected_notes}
    assert_same_rows(
        collect_as_dicts(tables.added_notes().select(*expected_notes[0])),
        expected_notes,
    )
    assert_same_rows(
        collect_as_dicts(tables.open_failures()),
        run_reference_sql("meeting_failures", awkward_dir),
    )
    derived_tables = {"call_records": tables.calls, "call_contact_links": tables.links}
    for name, table in {**derived_tables, "follow_up_drafts": tables.drafts}.items():
        expected = [
            row
            for row in run_reference_sql(name, awkward_dir)
            if row["doc_id"] in saved_ids
        ]
        assert_same_rows(
            collect_as_dicts(table.read_batches(table.batches).select(*expected[0])),
            expected,
        )
    added_notes = collect_as_dicts(tables.notes.numbered().filter("doc_id IS NOT NULL"))
    assert sorted(note["note_seq"] for note in added_notes) == list(
        range(1001, 1001 + len(saved_ids))
    )
    assert {note["portal_id"] for note in added_notes} == {"42"}


def test_second_refresh_retries_only_failed_documents(spark, tmp_path):
    docs = [
        make_document(f"d{n}", modified_time=BASE_TIME + timedelta(hours=n))
        for n in range(1, 6)
    ]
    docs = make_dataframe(spark, "meeting_docs", docs)
    flaky_client = RecordingClient(tmp_path / "flaky", MAIL, failing=["Notes of d4"])
    job = make_job_without_calendar(spark, tmp_path / "out", flaky_client.service())
    run = job.refresh(docs, newest=3)
    assert (run.taken, run.saved, len(flaky_client.prompts())) == (3, 2, 5)
    assert job.tables.open_failures().select("doc_id", "reason").collect() == [
        ("d4", "API_ERROR")
    ]

    healthy_client = RecordingClient(tmp_path / "healthy", MAIL)
    job = make_job_without_calendar(spark, tmp_path / "out", healthy_client.service())
    assert [job.refresh(docs, newest=3).saved for _ in range(2)] == [1, 0]
    assert len(healthy_client.prompts()) == 1
    numbered_df = job.tables.notes.numbered().select("note_seq", "doc_id")
    assert dict(numbered_df.collect()) == {1: "d5", 2: "d3", 3: "d4"}
    assert job.tables.open_failures().isEmpty()


def test_restart_between_batches_keeps_documents_with_duplicate_names(
    spark, tmp_path, stop_before_commit
):
    docs = [make_document(f"d{n}", doc_name=f"Name {n % 6}") for n in range(12)]
    docs = make_dataframe(spark, "meeting_docs", docs)
    service = RecordingClient(tmp_path / "requests", MAIL).service(
        minutes_per_batch=4e-6
    )
    stop_before_commit("outcomes", after=2)
    with pytest.raises(Stopped):
        make_job_without_calendar(spark, tmp_path / "out", service).backfill(
            docs, run_id="nightly"
        )
    job = make_job_without_calendar(spark, tmp_path / "out", service)
    assert 0 < job.backfill(docs, run_id="nightly").taken < 12
    notes = job.tables.notes.numbered().orderBy("note_seq").collect()
    assert [note.doc_id for note in notes] == sorted(f"d{n}" for n in range(12))


@pytest.mark.parametrize("way", ["refresh", "backfill", "stream"])
def test_each_run_reads_current_stored_notes(spark, tmp_path, way):
    client = RecordingClient(tmp_path / "requests", MAIL)
    data_dir = str(tmp_path / "data")
    old_note = {"note_seq": 1, "owner_email": "owner@desk.example", "source_doc": "Old"}
    edited_notes = [
        old_note | {"follow_up_done": True},
        old_note | {"note_seq": 2, "source_doc": "Meeting d2"},
    ]
    for doc_id, stored_notes in {"d1": [old_note], "d2": edited_notes}.items():
        write_tables(data_dir, meeting_docs=[make_document(doc_id)])
        job = make_job_without_calendar(
            spark, tmp_path / "out", client.service(), stored_notes
        )
        if way == "stream":
            MeetingNotes(job).catch_up(stream_table(spark, data_dir, "meeting_docs"))
        else:
            getattr(job, way)(read_table(spark, data_dir, "meeting_docs"))

    assert len(client.prompts()) == job.tables.calls.read().count() == 1
    notes_df = job.tables.notes.numbered().select(
        "note_seq", "source_doc", "follow_up_done"
    )
    expected = [(1, "Old", True), (2, "Meeting d2", None), (3, "Meeting d1", False)]
    assert sorted(notes_df.collect()) == expected


def test_single_document_run_detects_note_stored_since_last_run(spark, tmp_path):
    service = RecordingClient(tmp_path / "requests", MAIL).service()
    docs_df = make_dataframe(
        spark, "meeting_docs", [make_document("d1"), make_document("d2")]
    )
    make_job_without_calendar(spark, tmp_path / "out", service).process_one_each(
        docs_df, "d1"
    )
    note = {
        "note_seq": 1,
        "owner_email": "owner@desk.example",
        "source_doc": "Meeting d2",
    }
    job = make_job_without_calendar(spark, tmp_path / "out", service, [note])
    assert job.process_one_each(docs_df, "d2").first()["is_new"] is False


def test_reprocessing_document_does_not_duplicate_call_record(spark, tmp_path):
    service = RecordingClient(tmp_path / "requests", MAIL).service()
    job = make_job_without_calendar(spark, tmp_path / "out", service)
    docs_df = make_dataframe(
        spark, "meeting_docs", [make_document("d1"), make_document("d2")]
    )
    reports = [
        collect_as_dicts(job.process_one_each(docs_df, "d2"))[0] for _ in range(2)
    ]
    assert [(row["doc_id"], row["is_new"]) for row in reports] == [
        ("d2", True),
        ("d2", False),
    ]
    assert job.tables.calls.read().count() == job.tables.drafts.read().count() == 1


def test_saved_draft_is_not_requested_again(spark, tmp_path):
    docs_df = make_dataframe(
        spark, "meeting_docs", [make_document("d1"), make_document("d2")]
    )
    flaky_client = RecordingClient(tmp_path / "flaky", MAIL, failing=["Notes of d2"])
    healthy_client = RecordingClient(tmp_path / "healthy", MAIL)
    for client, status in [(flaky_client, "API_ERROR"), (healthy_client, "OK")]:
        writer = MailWriter(
            make_dataframe(spark, "calendar_events", []),
            None,
            client.service(),
            SETTINGS,
        )
        drafts_df = writer.write_drafts(docs_df, f"{tmp_path}/out").select(
            "doc_id", "status"
        )
        assert sorted(drafts_df.collect()) == [("d1", "OK"), ("d2", status)]
    assert len(healthy_client.prompts()) == 1


def test_document_without_text_sends_no_request(spark, tmp_path):
    client = RecordingClient(tmp_path / "requests", MAIL)
    job = make_job_without_calendar(spark, tmp_path / "out", client.service())
    job.backfill(
        make_dataframe(spark, "meeting_docs", [make_document("d1", doc_text=None)])
    )
    assert job.tables.open_failures().select("reason", "requests").collect() == [
        ("NO_TEXT", 0)
    ]
    assert client.prompts() == []


def test_follow_up_prompts_truncate_notes_to_excerpt(spark, awkward_dir):
    outcomes = run_reference_sql("meeting_outcomes", awkward_dir)
    expected = [row for row in outcomes if row["doc_text"] is not None]
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_as_dicts(queries.follow_up_prompts(spark, awkward_dir))
    }
    assert len(rows_by_id) == len(expected)
    for meeting in expected:
        row, text = rows_by_id[meeting["doc_id"]], meeting["doc_text"]
        parts = [meeting["participant"], meeting["company"], text[:6000]]
        assert [row["participant"], row["company"], row["notes_excerpt"]] == parts
        assert (
            row["was_cut"]
            == (len(text) > 6000)
            == (text not in row["prompt"].split("\n</")[0])
        )
        pattern = ".*?".join(map(re.escape, [*parts, "JSON", "subject", "body"]))
        assert re.search(pattern, row["prompt"], re.DOTALL)


def test_prompts_handle_attendee_edge_cases_and_use_first_contact_company(
    spark, tmp_path
):
    ann = {"email": "Ann@a.example"}
    bob = {"email": "bob@b.example", "display_name": "Bob B"}
    non_contact = {"email": "eve@c.example"}
    owner = {"email": "kim@desk.example", "is_self": True}
    cases = [
        ([owner, non_contact, None, bob, ann, bob], "eve, Bob B, Ann, Bob B", "Birch"),
        ([ann, bob], "Ann, Bob B", ""),
        ([{"email": None}, non_contact], ", eve", ""),
        ([owner], "Unknown", ""),
        (None, "Unknown", ""),
    ]
    events = [
        (f"e{n}", f"o{n}", None, BASE_TIME, BASE_TIME, None, case[0])
        for n, case in enumerate(cases)
    ]
    docs = [make_document(f"d{n}", owner_email=f"o{n}") for n in range(len(cases))]
    known_contacts = [
        ("ann@a.example", None),
        ("BOB@b.example", "Birch"),
        ("bob@b.example", "Beech"),
    ]
    contacts = [
        (n, email, None, None, company)
        for n, (email, company) in enumerate(known_contacts)
    ]
    contacts.append((9, None, None, None, "No address"))
    tables = {
        "meeting_docs": docs * 2,
        "calendar_events": events * 2,
        "contacts": contacts * 2,
    }
    prompts_df = queries.follow_up_prompts(spark, write_tables(tmp_path, **tables))
    actual = sorted(prompts_df.select("doc_id", "participant", "company").collect())
    assert actual == [(f"d{n}", *case[1:]) for n, case in enumerate(cases)]


def test_live_follow_ups_call_configured_service_once_per_document(
    spark, tmp_path, small_dir, monkeypatch
):
    unsent_rows = collect_as_dicts(
        queries.live_model_follow_up_writing(spark, small_dir)
    )
    assert {(row["status"], row["subject"]) for row in unsent_rows} == {
        ("NOT_SENT", None)
    }
    client = RecordingClient(tmp_path, MAIL)
    monkeypatch.setattr(queries, "configured_service", lambda _: client.service())
    emails_df = queries.live_model_follow_up_writing(spark, small_dir)
    assert {(row["status"], row["subject"]) for row in collect_as_dicts(emails_df)} == {
        ("OK", "Thanks")
    }
    assert emails_df.count() == len(client.prompts()) == len(unsent_rows)
