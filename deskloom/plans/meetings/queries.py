"""Entry points that run the meeting jobs on a data directory.

All jobs except `live_model_follow_up_writing` replay the directory's `followup_replies` instead
of calling a live text service.
"""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskloom.functions.guests import has_video, format_participants
from deskloom.functions.prompts import NOTES_EXCERPT_CHARS, notes_excerpt
from deskloom.functions.text import has_text, trim_whitespace
from deskloom.functions.times import format_date, stamp_time, stamp_time_utc
from deskloom.plans.dashboard.lists import build_meeting_table
from deskloom.plans.intake.note_files import append_note_files
from deskloom.plans.meetings import (
    actions,
    attendance,
    documents,
    follow_ups,
    matching,
    records,
)
from deskloom.plans.meetings.follow_ups import MeetingSettings
from deskloom.plans.meetings.mails import MailWriter
from deskloom.plans.meetings.notes import NOTE_CONTENT
from deskloom.plans.meetings.runs import MeetingJob
from deskloom.services.base import OK
from deskloom.services.configured import configured_model, configured_service
from deskloom.services.recorded import RecordedService
from deskloom.session import run_concurrently
from deskloom.sources.batch_table import publish
from deskloom.sources.tables import read_table, read_tables
from deskloom.sources.workspace import materialize, output_folder, scratch_scope

# Default call timestamp for `call_records`.
DEFAULT_RUN_TIME = datetime(2026, 8, 1, tzinfo=timezone.utc)


def recent_docs_listing(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """List each owner's most recently modified documents, numbered for selection."""
    recent_docs = documents.get_latest_documents(
        _read_documents(spark, data_dir), count
    )
    modified_date = format_date("modified_time").alias("modified_date")
    return recent_docs.select(
        "owner_email", "place", "doc_id", "doc_name", modified_date
    )


def find_docs_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every company in the CRM, find the latest document whose name mentions it."""
    companies = read_table(spark, data_dir, "contacts").filter(has_text("company"))
    search_terms = companies.select(
        trim_whitespace("company").alias("search_text")
    ).distinct()
    return documents.find_by_name(
        _read_documents(spark, data_dir), materialize(search_terms)
    )


def processed_documents_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the document names in the drives with those recorded in the notes."""
    notes = read_table(spark, data_dir, "meeting_notes")
    return documents.audit_names(_read_documents(spark, data_dir), notes)


def event_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each calendar event to its guest emails, guest names and a video flag."""
    events = read_table(spark, data_dir, "calendar_events")
    with_video_flag = events.withColumn("has_video", has_video(F.col("entry_points")))
    return attendance.guest_lists(with_video_flag, "has_video").select(
        "event_id",
        F.col("guests.email").alias("guest_emails"),
        F.col("guests.name").alias("guest_names"),
        format_participants(F.col("guests")).alias("participant"),
        "has_video",
    )


def meeting_event_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each document's meeting time and match a calendar event, preferring video calls."""
    spans = matching.event_spans(read_table(spark, data_dir, "calendar_events"))
    time_source = F.when(stamp_time("doc_name").isNull(), "modified").otherwise("name")
    docs_with_time = documents.with_meeting_time(_read_documents(spark, data_dir))
    docs = materialize(docs_with_time.withColumn("time_source", time_source))
    candidate_counts = matching.with_candidate_count(docs, spans).select(
        "doc_id", "candidates"
    )
    matched = matching.with_event(docs, spans).join(candidate_counts, "doc_id")
    return matched.select(
        "doc_id", "meeting_time", "time_source", "candidates", "event_id", "has_video"
    )


def meeting_event_nearest_zoned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each document to the nearest event, using the time zone in the document name."""
    spans = matching.event_spans(read_table(spark, data_dir, "calendar_events"))
    utc_time = F.coalesce(stamp_time_utc("doc_name"), "modified_time").alias("utc_time")
    docs = materialize(
        _read_documents(spark, data_dir).select("doc_id", "owner_email", utc_time)
    )
    matched = matching.with_nearest_event(docs, spans, "utc_time")
    return matched.select("doc_id", "utc_time", "event_id", "gap_seconds")


def call_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write a CRM call record for every document that has text."""
    calls = records.MeetingTables(spark, output_folder(spark, "calls", output)).calls
    calls.append(
        records.build_call_rows(_read_meetings_with_guests(spark, data_dir), run_time)
    )
    return calls.read().drop("call_id")


def call_contact_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the links from each meeting's call to the contacts who attended."""
    events, contacts = read_tables(spark, data_dir, "calendar_events", "contacts")
    meetings = attendance.with_guests(
        _read_meetings_with_text(spark, data_dir), events, contacts
    )
    links = records.MeetingTables(
        spark, output_folder(spark, "call-links", output)
    ).links
    return links.replace(records.build_link_rows(meetings))


def unmatched_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the meeting guests who should be added to the CRM."""
    events, contacts = read_tables(spark, data_dir, "calendar_events", "contacts")
    return attendance.find_unmatched_guests(
        _read_meetings_with_text(spark, data_dir), events, contacts
    )


def meetings_without_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customer video calls that have no document and therefore no CRM call record."""
    events, contacts = read_tables(spark, data_dir, "calendar_events", "contacts")
    meetings = attendance.match_meetings_to_events(
        _read_documents(spark, data_dir), events
    )
    return attendance.find_undocumented_calls(meetings, events, contacts)


def follow_up_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meeting's follow-up email prompt and whether its notes were truncated."""
    return follow_ups.with_prompt(_read_meetings_with_guests(spark, data_dir)).select(
        "doc_id",
        "participant",
        "company",
        notes_excerpt(F.col("doc_text")).alias("notes_excerpt"),
        (F.length("doc_text") > NOTES_EXCERPT_CHARS).alias("was_cut"),
        "prompt",
    )


def follow_up_drafts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an email draft for each meeting that lacks one, if the model's reply can be parsed."""
    files, events = read_tables(spark, data_dir, "meeting_docs", "calendar_events")
    writer = MailWriter(events, None, _build_recorded_service(spark, data_dir))
    drafts = writer.write_drafts(files, output_folder(spark, "drafts", output))
    return drafts.filter(F.col("status") == OK).select(
        "doc_id", "recipients", "subject", "body"
    )


def live_model_follow_up_writing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Generate follow-up emails with the hosted model set in the session configuration.

    Without `spark.deskloom.service.url` this is a dry run: every row has status NOT_SENT.
    """
    table_names = ("meeting_docs", "calendar_events", "contacts")
    files, events, contacts = read_tables(spark, data_dir, *table_names)
    settings = MeetingSettings(model=configured_model(spark))
    writer = MailWriter(events, contacts, configured_service(spark), settings)
    drafts = writer.write_drafts(files, output_folder(spark, "live-follow-ups", output))
    return drafts.select(
        "doc_id", "status", "requests", "recipients", "subject", "body"
    )


def meeting_failures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine new documents that have no text or no parseable follow-up reply."""
    files, notes = read_tables(spark, data_dir, "meeting_docs", "meeting_notes")
    new_docs = documents.filter_new_documents(documents.documents(files), notes)
    outcomes = _mails_without_guests(spark, data_dir, new_docs, files)
    tables = records.MeetingTables(spark, output_folder(spark, "failures", output))
    return tables.quarantine.replace(records.build_failure_rows(outcomes))


def meeting_notes_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the call, contact links, draft and note for every document without a note."""
    job = _build_replay_job(spark, data_dir, output_folder(spark, "backfill", output))
    job.backfill(read_table(spark, data_dir, "meeting_docs"))
    return job.tables.added_notes().select(
        "doc_id", *NOTE_CONTENT, "call_id", "draft_id"
    )


def meeting_notes_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally process each owner's latest documents and return all notes."""
    job = _build_replay_job(spark, data_dir, output_folder(spark, "refresh", output))
    job.refresh(read_table(spark, data_dir, "meeting_docs"))
    return job.notes().select(
        F.expr("if(origin = 'stored', origin, 'added') AS origin"),
        F.coalesce("doc_id", F.col("note_seq").cast("string"), "note_id").alias(
            "note_ref"
        ),
        *NOTE_CONTENT,
    )


def meeting_single_doc_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    name_text: str = "Renewal",
) -> DataFrame:
    """Process one document per owner in two separate runs: the latest, and one matched by name."""
    files = read_table(spark, data_dir, "meeting_docs")
    folder = output_folder(spark, "single-document", output)

    def run_job(mode: str, name_filter: str | None) -> DataFrame:
        job = _build_replay_job(spark, data_dir, f"{folder}/{mode}")
        report = job.process_one_each(files, name_filter)
        return report.select(
            "owner_email", F.lit(mode).alias("run_mode"), *report.columns[1:]
        )

    reports = run_concurrently(
        spark, lambda: run_job("latest", None), lambda: run_job("named", name_text)
    )
    return DataFrame.unionByName(*reports)


@scratch_scope()
def shared_notes_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    portal_id: str = "9100001",
    done_before: date | str = date(2026, 1, 1),
) -> DataFrame:
    """Apply refresh, import, staff edits and backfill, then publish the notes to the dashboard."""
    files, note_files = read_tables(spark, data_dir, "meeting_docs", "note_files")
    folder = output_folder(spark, "shared-notes", output)
    settings = MeetingSettings(portal_id=portal_id)

    def build_job() -> MeetingJob:
        return MeetingJob.on_tables(
            spark, data_dir, folder, _build_recorded_service(spark, data_dir), settings
        )

    build_job().refresh(files, run_id="refresh")
    append_note_files(note_files, build_job().tables.notes, folder)
    followed_up = F.col("origin").isin("stored", "refresh") & (
        F.col("day") < F.lit(done_before)
    )
    build_job().tables.notes.mark_follow_ups(followed_up)
    build_job().backfill(files, run_id="backfill")
    meeting_table = build_meeting_table(build_job().tables.notes.numbered()).drop(
        "note_seq"
    )
    return publish(meeting_table, f"{folder}/meeting_table")


def meeting_action_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the action items under each document's `Next steps`, with their assignees."""
    return actions.action_items(
        *read_tables(spark, data_dir, "meeting_docs", "calendar_events")
    )


def overdue_action_items(
    spark: SparkSession, data_dir: str, as_of: str | None = None, grace_days: int = 14
) -> DataFrame:
    """List action items and assignees for meetings with a follow-up pending past `grace_days`."""
    tables = read_tables(
        spark, data_dir, "meeting_docs", "calendar_events", "meeting_notes"
    )
    as_of_date = date.fromisoformat(as_of) if as_of else None
    return actions.overdue_actions(*tables, as_of_date, grace_days)


def follow_up_action_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the agreed action items that each email draft omits, and any extra items it adds."""
    files = read_table(spark, data_dir, "meeting_docs")
    emails = _mails_without_guests(spark, data_dir, documents.documents(files), files)
    drafts = materialize(emails.select("doc_id", "status", "body")).filter(
        F.col("status") == OK
    )
    return actions.check_drafts(drafts, files)


def _mails_without_guests(
    spark: SparkSession, data_dir: str, docs: DataFrame, files: DataFrame
) -> DataFrame:
    """Replay follow-ups without a guest lookup, since guests do not affect the status or body."""
    blank_guest_columns = {"participant": F.lit(""), "company": F.lit("")}
    meetings = documents.with_text(docs, files).withColumns(blank_guest_columns)
    return follow_ups.with_follow_up(
        meetings, _build_recorded_service(spark, data_dir), MeetingSettings()
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.documents(read_table(spark, data_dir, "meeting_docs"))


def _read_meetings_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents with non-null text and match them to calendar events."""
    files, events = read_tables(spark, data_dir, "meeting_docs", "calendar_events")
    fetched_docs = documents.documents(files.filter(F.isnotnull("doc_text")))
    return attendance.match_meetings_to_events(fetched_docs, events)


def _read_meetings_with_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents with non-null text and join their guests, contacts and text."""
    table_names = ("meeting_docs", "calendar_events", "contacts")
    files, events, contacts = read_tables(spark, data_dir, *table_names)
    meetings = attendance.with_guests(
        _read_meetings_with_text(spark, data_dir), events, contacts
    )
    return documents.with_text(meetings, files)


def _build_recorded_service(spark: SparkSession, data_dir: str) -> RecordedService:
    return RecordedService(read_table(spark, data_dir, "followup_replies"))


def _build_replay_job(spark: SparkSession, data_dir: str, folder: str) -> MeetingJob:
    return MeetingJob.on_tables(
        spark, data_dir, folder, _build_recorded_service(spark, data_dir)
    )
