"""Output tables and row builders for processed meetings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskloom.functions.guests import known_contacts, format_recipients
from deskloom.functions.text import trim_whitespace
from deskloom.functions.times import format_date, epoch_micros
from deskloom.plans.meetings.notes import NotesTable
from deskloom.services.base import OK
from deskloom.sources.batch_table import BatchTable

# CRM association type ID for a call-to-contact link.
CALL_TO_CONTACT = 194
SUMMARY_CHARS = 200
DRAFT_SCHEMA = (
    "doc_id string, recipients string, subject string, body string, draft_id string"
)


class MeetingTables:
    """The meeting output tables under `folder`. Notes from other sources have a null `doc_id`."""

    def __init__(
        self, spark: SparkSession, folder: str, stored_notes: DataFrame | None = None
    ):
        def open_table(name: str, schema: str, *key_columns: str) -> BatchTable:
            return BatchTable(spark, f"{folder}/{name}", schema, key_columns)

        self.calls = open_table(
            "calls",
            "doc_id string, call_timestamp string, call_title string, call_body string, "
            "call_direction string, call_status string, contact_ids array<bigint>, call_id string",
            "doc_id",
        )
        self.links = open_table(
            "call_contacts",
            "doc_id string, guest_place int, email string, contact_id bigint, firstname string, "
            "lastname string, company string, association_type int",
            *("doc_id", "guest_place"),
        )
        self.drafts = open_table("drafts", DRAFT_SCHEMA, "doc_id")
        self.notes = NotesTable(spark, folder, stored_notes)
        self.quarantine = open_table(
            "quarantine",
            "doc_id string, owner_email string, doc_name string, reason string, requests int",
            "doc_id",
        )

    def all_hold(self, label: str) -> bool:
        """Return whether every table has committed the batch with this label."""
        tables = (
            self.calls,
            self.links,
            self.drafts,
            self.notes.added,
            self.quarantine,
        )
        return all(table.find(label) for table in tables)

    def added_notes(self) -> DataFrame:
        """Return the notes generated from documents by the meeting job."""
        return self.notes.read().filter("doc_id IS NOT NULL")

    def open_failures(self) -> DataFrame:
        """Return the quarantined documents that have not been successfully reprocessed."""
        return self.quarantine.read().join(self.calls.read(), "doc_id", "left_anti")


def build_call_rows(meetings: DataFrame, run_time: datetime) -> DataFrame:
    """Build one CRM call record per meeting, with the full document text as its body."""
    return meetings.select(
        "doc_id",
        F.lit(str(int(run_time.timestamp() * 1000))).alias("call_timestamp"),
        F.col("doc_name").alias("call_title"),
        F.col("doc_text").alias("call_body"),
        F.lit("INBOUND").alias("call_direction"),
        F.lit("COMPLETED").alias("call_status"),
        known_contacts(F.col("guests"))["contact_id"].alias("contact_ids"),
        _record_id("call"),
    )


def build_link_rows(meetings: DataFrame) -> DataFrame:
    """Build one call-to-contact link for each meeting guest who is a CRM contact."""
    guests = meetings.select("doc_id", F.inline("guests")).filter("contact IS NOT NULL")
    association_type = F.lit(CALL_TO_CONTACT).alias("association_type")
    return guests.select(
        "doc_id", "guest_place", "email", "contact.*", association_type
    )


def build_draft_rows(meetings: DataFrame, *columns: str) -> DataFrame:
    """Build one email draft per meeting, addressed to all guests, passing through `columns`."""
    recipients = format_recipients(F.col("guests")).alias("recipients")
    return meetings.select(
        "doc_id", recipients, "subject", "body", _record_id("draft"), *columns
    )


def build_note_rows(meetings: DataFrame, portal_id: str | None) -> DataFrame:
    """Build one note per meeting, ranked within each run by descending `modified_time`."""
    excerpt = F.substring(trim_whitespace("doc_text"), 1, SUMMARY_CHARS)
    return meetings.select(
        "doc_id",
        "owner_email",
        format_date("meeting_time").alias("note_date"),
        "participant",
        F.col("guests.email").alias("participant_emails"),
        "company",
        F.replace(excerpt, F.lit("\n"), F.lit(" ")).alias("summary"),
        F.lit(False).alias("follow_up_done"),
        _record_id("call"),
        F.lit(portal_id).cast("string").alias("portal_id"),
        _record_id("draft"),
        F.col("doc_name").alias("source_doc"),
        "origin",
        "run",
        (-epoch_micros(F.col("modified_time"))).alias("rank"),
    )


def build_failure_rows(outcomes: DataFrame) -> DataFrame:
    """Return the failed documents with their failure reason and request count."""
    return outcomes.filter(F.col("status") != OK).selectExpr(
        "doc_id", "owner_email", "doc_name", "status AS reason", "requests"
    )


def _record_id(kind: str) -> Column:
    """Derive a deterministic record ID from `doc_id`, so that reruns produce the same ID."""
    return F.concat(F.lit(f"{kind}-"), "doc_id").alias(f"{kind}_id")
