"""The meeting job, which turns selected documents into calls, contact links, drafts and notes.

A meeting's outcome, including the billed follow-up reply, is committed atomically before any
records are derived from it. Each outcome batch is applied to each derived table exactly once, and
every run first recovers incomplete writes from an earlier run. An interruption at any point
therefore causes neither data loss nor duplicates.
"""

import logging
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskloom.plans.meetings import documents, records
from deskloom.plans.meetings.follow_ups import MeetingSettings
from deskloom.plans.meetings.mails import MailWriter
from deskloom.services.base import OK, TextService
from deskloom.session import run_concurrently
from deskloom.sources.batch_table import BatchTable
from deskloom.sources.tables import read_optional_table, read_tables
from deskloom.sources.workspace import observe_metrics, scratch_scope

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = """
    doc_id string, owner_email string, doc_name string, meeting_time timestamp_ntz,
    doc_text string, participant string, company string,
    guests array<struct<guest_place: int, email: string, name: string,
        contact: struct<contact_id: bigint, firstname: string, lastname: string, company: string>>>,
    status string, requests int, subject string, body string,
    modified_time timestamp_ntz, origin string, run bigint
"""


@dataclass(frozen=True)
class MeetingRun:
    """A run's per-document outcomes, with attempted (`taken`) and successful (`saved`) counts."""

    outcomes: DataFrame
    taken: int
    saved: int


class MeetingJob:
    """Processes documents into the tables under `folder`.

    Each run re-reads `stored_notes` along with the notes added under `folder`. Restarting an
    interrupted run with the same `run_id` gives the same note order as an uninterrupted run.
    """

    def __init__(
        self,
        folder: str,
        events: DataFrame,
        contacts: DataFrame,
        service: TextService,
        stored_notes: DataFrame | None = None,
        settings: MeetingSettings | None = None,
    ):
        self.spark = events.sparkSession
        self.folder = service.folder_for(folder)
        self.settings = settings or MeetingSettings()
        self.writer = MailWriter(events, contacts, service, self.settings)
        self.tables = records.MeetingTables(self.spark, self.folder, stored_notes)
        self.outcomes = BatchTable(
            self.spark, f"{self.folder}/outcomes", _OUTCOME_SCHEMA
        )

    @classmethod
    def on_tables(
        cls,
        spark: SparkSession,
        data_dir: str,
        folder: str,
        service: TextService,
        settings: MeetingSettings | None = None,
    ) -> "MeetingJob":
        """Create a job from the events, contacts and optional stored notes in `data_dir`."""
        events, contacts = read_tables(spark, data_dir, "calendar_events", "contacts")
        notes = read_optional_table(spark, data_dir, "meeting_notes")
        return cls(folder, events, contacts, service, notes, settings)

    def backfill(self, files: DataFrame, run_id: str | None = None) -> MeetingRun:
        """Process every document that has no note."""
        new_docs = documents.filter_new_documents(
            documents.documents(files), self.notes()
        )
        return self.process(new_docs, files, "backfill", run_id)

    def refresh(
        self, files: DataFrame, newest: int = 20, run_id: str | None = None
    ) -> MeetingRun:
        """Process each owner's latest documents (up to `newest`), skipping those with a note."""
        recent_docs = documents.get_latest_documents(
            documents.documents(files), newest
        ).drop("place")
        return self.process(
            documents.filter_new_documents(recent_docs, self.notes()),
            files,
            "refresh",
            run_id,
        )

    def process_one_each(
        self, files: DataFrame, name_filter: str | None = None
    ) -> DataFrame:
        """Process each owner's latest document, or the latest whose name contains `name_filter`.

        The document is processed even if it already has a note. Returns one row per owner with
        the status (`not_found`, `failed` or `saved`) and the note's content.
        """
        matching_files = files.filter(F.col("doc_name").contains(name_filter or ""))
        latest_docs = documents.get_latest_documents(
            documents.documents(matching_files), 1
        ).drop("place")
        existing_notes = self.notes()
        outcomes = self.process(latest_docs, files, "single").outcomes
        notes = records.build_note_rows(
            outcomes.filter(F.col("status") == OK), self.settings.portal_id
        )
        note_columns = [
            "note_date",
            "participant",
            "participant_emails",
            "company",
            "summary",
        ]
        status = (
            F.when(F.col("status") == OK, "saved").otherwise("failed").alias("status")
        )
        processed = documents.with_is_new(outcomes, existing_notes)
        processed = processed.select("owner_email", status, "doc_id", "is_new").join(
            notes.select("doc_id", *note_columns), "doc_id", "left"
        )
        owners = files.select("owner_email").distinct()
        report = owners.join(processed, "owner_email", "left").fillna(
            "not_found", "status"
        )
        return report.select("owner_email", "status", "doc_id", "is_new", *note_columns)

    def notes(self) -> DataFrame:
        """Recover any incomplete writes from an interrupted run, then return all notes."""
        self._derive_records()
        return self.tables.notes.read()

    def process(
        self,
        docs: DataFrame,
        files: DataFrame,
        origin: str,
        run_id: str | None = None,
        writer: MailWriter | None = None,
    ) -> MeetingRun:
        """Process `docs` into notes tagged with `origin`, reading their text from `files`.

        Pass `writer` to override the job's writer with one scoped to these documents' events and
        contacts.
        """
        self._derive_records()
        run_id, initial_batch_count = run_id or uuid4().hex, len(self.outcomes.batches)
        run_number = F.lit(self.tables.notes.run_number(run_id)).cast("long")
        run_columns = {"origin": F.lit(origin), "run": run_number}
        with scratch_scope():
            batches, attempted_count = (writer or self.writer).batches(docs, files)
            saved_count = sum(
                self._save(batch.withColumns(run_columns), run_id) for batch in batches
            )
        log.info("documents: %d taken up, %d processed", attempted_count, saved_count)
        return MeetingRun(
            self.outcomes.added_since(initial_batch_count), attempted_count, saved_count
        )

    def outcomes_of(self, run_id: str) -> DataFrame:
        """Return the outcomes committed under `run_id`."""
        run_batches = [
            batch
            for batch in self.outcomes.batches
            if batch.label.rpartition("-")[0] == run_id
        ]
        return self.outcomes.read_batches(run_batches)

    def _save(self, outcomes: DataFrame, run_id: str) -> int:
        outcomes, observation = observe_metrics(
            outcomes, saved=F.count_if(F.col("status") == OK)
        )
        self.outcomes.append(outcomes, f"{run_id}-{len(self.outcomes.batches)}")
        self._derive_records()
        return observation.get["saved"]

    def _derive_records(self) -> None:
        """Write any missing records for the latest outcome batch; earlier batches are complete."""
        batch = next(
            (b for b in reversed(self.outcomes.batches) if b.kind == "delta"), None
        )
        if batch is None:
            return
        tables = self.tables
        label = f"outcomes-{batch.number}"
        if tables.all_hold(label):
            return
        outcomes = self.outcomes.read_batches([batch])
        successful = outcomes.filter(F.col("status") == OK)
        notes = records.build_note_rows(successful, self.settings.portal_id)
        run_concurrently(
            self.spark,
            lambda: tables.notes.added.append(notes, label),
            lambda: tables.calls.append(
                records.build_call_rows(successful, self.settings.run_time), label
            ),
            lambda: tables.links.append(records.build_link_rows(successful), label),
            lambda: tables.drafts.append(records.build_draft_rows(successful), label),
            lambda: tables.quarantine.append(
                records.build_failure_rows(outcomes), label
            ),
        )
