"""Generate follow-up emails for selected documents, in batches that can be saved independently."""

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskloom.operators.lookup import prefilter_by_keys
from deskloom.plans.meetings import documents
from deskloom.plans.meetings.attendance import with_guests
from deskloom.plans.meetings.follow_ups import MeetingSettings, with_follow_up
from deskloom.plans.meetings.matching import (
    event_spans,
    filter_candidate_spans,
    with_event,
)
from deskloom.plans.meetings.records import DRAFT_SCHEMA, build_draft_rows
from deskloom.services.base import OK, TextService
from deskloom.sources.batch_table import BatchTable
from deskloom.sources.workspace import (
    materialize,
    materialize_with_count,
    scratch_scope,
)


@dataclass(frozen=True)
class MailWriter:
    """Finds each document's event and guests, and drafts an email to them with the text service.

    Without `contacts`, guests are not looked up in the CRM and prompts omit the company.
    """

    events: DataFrame
    contacts: DataFrame | None
    service: TextService
    settings: MeetingSettings = field(default_factory=MeetingSettings)

    def batches(
        self, docs: DataFrame, files: DataFrame
    ) -> tuple[Iterable[DataFrame], int]:
        """Return batches of documents with their text, guests and email, plus the document count.

        Batches are lazy: requests are made when a batch is written.
        """
        docs, doc_count = materialize_with_count(documents.with_meeting_time(docs))
        if not doc_count:
            return [], 0
        doc_ids = docs.select("doc_id")
        spans = filter_candidate_spans(
            docs, doc_count, event_spans(self.events, self.settings.reach)
        )
        matched = materialize(with_event(docs, spans))
        enriched = with_guests(matched, self.events, self.contacts, all_used=True)
        meetings = documents.with_text(
            enriched, prefilter_by_keys(files, doc_ids, doc_count)
        )
        service = self.service.narrowed(doc_ids, doc_count)
        # Batch by owner and name: once one such document has a note, the others are no longer new.
        group_keys = ["owner_email", "doc_name"]
        batches = service.in_batches(
            meetings, doc_count, "doc_id", self.settings, together=group_keys
        )
        return (
            with_follow_up(batch, service, self.settings) for batch in batches
        ), doc_count

    def write_drafts(self, files: DataFrame, folder: str) -> DataFrame:
        """Incrementally update the `drafts` table and return it.

        The table has one row per document with text, whose `status` is OK once its email has been
        generated. Later runs skip the documents that are already OK.
        """
        schema = f"{DRAFT_SCHEMA}, status string, requests int"
        path = f"{self.service.folder_for(folder)}/drafts"
        drafts = BatchTable(files.sparkSession, path, schema, ["doc_id"])
        fetched = documents.documents(files.filter(F.isnotnull("doc_text")))
        pending = fetched.join(
            drafts.read().filter(F.col("status") == OK), "doc_id", "left_anti"
        )
        with scratch_scope():
            batches, _ = self.batches(pending, files)
            draft_batches = (
                build_draft_rows(batch, "status", "requests") for batch in batches
            )
            drafts.append_all(
                draft_batches, self.service.batches_at_once(files.sparkSession)
            )
        return drafts.read()
