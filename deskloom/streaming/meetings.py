"""Streaming jobs for meeting documents and calendar events."""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskloom.functions.guests import guest_list
from deskloom.operators.lookup import (
    skew_aware_join,
    key_pruning_predicate,
    range_pruning_predicate,
)
from deskloom.plans.meetings import documents, matching
from deskloom.plans.meetings.mails import MailWriter
from deskloom.plans.meetings.runs import MeetingJob
from deskloom.sources.batch_table import BatchTable
from deskloom.sources.workspace import materialize, new_scratch_folder
from deskloom.streaming.job import StreamJob

_PERIOD_KEYS = ["owner_email", "period"]
_DOC_COLUMNS = ("doc_id", "owner_email", "meeting_time")


class MeetingNotes(StreamJob):
    """Runs a meeting job once for each incoming document.

    Whether a document is new depends only on a snapshot of non-streaming notes taken at startup,
    so documents that share a name are all processed, regardless of micro-batch boundaries.
    Document IDs are deduplicated in Spark's state store.

    The first micro-batch, often the only one, scans the calendar and contacts in full. The second
    writes sorted copies of both, so from then on reads are pruned to the relevant days and guests.
    """

    def __init__(self, job: MeetingJob):
        super().__init__(job.spark, job.folder)
        self.job = job
        doc_names = (
            job.notes().filter("origin <> 'stream'").select("owner_email", "source_doc")
        )
        self._noted = materialize(
            doc_names.distinct().sortWithinPartitions("source_doc")
        )
        self._copies = new_scratch_folder(self.spark)
        self._has_scanned = False

    def prepare(self, files: DataFrame) -> DataFrame:
        return documents.document_files(files).dropDuplicates(["doc_id"])

    def apply(self, batch_df: DataFrame, label: str) -> None:
        files = materialize(batch_df)
        existing_notes = self._noted.filter(
            key_pruning_predicate(files.selectExpr("doc_name AS source_doc"))
        )
        new_docs = documents.filter_new_documents(
            documents.documents(files), existing_notes
        )
        pending_docs = new_docs.join(self.job.outcomes_of(label), "doc_id", "left_anti")
        writer = self._writer_for(files) if self._has_scanned else None
        self.job.process(pending_docs, files, "stream", label, writer)
        self._has_scanned = True

    def result(self) -> DataFrame:
        return self.job.tables.added_notes()

    def _writer_for(self, files: DataFrame) -> MailWriter:
        """Copy the job's writer, pruning events and contacts to roughly those the files need."""
        docs = documents.with_meeting_time(files)
        events = materialize(_filter_events_by_period(docs, self._calendar))
        emails = events.select(
            F.explode(guest_list("attendees")["email"]).alias("email")
        )
        address_filter = key_pruning_predicate(
            emails.select(F.lower("email").alias("address"))
        )
        return replace(
            self.job.writer, events=events, contacts=self._contacts.read(address_filter)
        )

    @cached_property
    def _calendar(self) -> BatchTable:
        period = matching.event_period(self.job.settings.reach)
        return self._sorted_copy(
            self.job.writer.events.withColumn("period", period), "period"
        )

    @cached_property
    def _contacts(self) -> BatchTable:
        normalized_contacts = self.job.writer.contacts.withColumn(
            "address", F.lower("email")
        )
        return self._sorted_copy(normalized_contacts, "address")

    def _sorted_copy(self, df: DataFrame, sort_col: str) -> BatchTable:
        schema = df.schema.toNullable().toDDL()
        table = BatchTable(
            self.spark, f"{self._copies.path}/by-{sort_col}", schema, sorted_by=sort_col
        )
        table.replace(df.repartitionByRange(sort_col))
        return table


class EventMatches(StreamJob):
    """Matches each document to a calendar event, updating the match when a better event arrives.

    Each micro-batch matches only its own documents and the stored ones affected by its events,
    against the stored candidate events for those documents. Both tables are sorted by time, so
    reads are pruned to the Parquet pages for the relevant days.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.spans = BatchTable(
            spark,
            f"{folder}/events",
            "owner_email string, event_id string, start_time timestamp_ntz, has_video boolean, "
            "opens timestamp_ntz, closes timestamp_ntz, period bigint",
            sorted_by="period",
        )
        self.matches = BatchTable(
            spark,
            f"{folder}/matches",
            "doc_id string, owner_email string, meeting_time timestamp_ntz, event_id string, "
            "day int",
            key=["doc_id"],
            sorted_by="day",
        )

    def prepare(self, files: DataFrame, events: DataFrame) -> DataFrame:
        docs = documents.with_meeting_time(documents.document_files(files)).select(
            *_DOC_COLUMNS
        )
        return docs.unionByName(matching.event_spans(events), allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        events = batch_df.filter("event_id IS NOT NULL").drop("doc_id", "meeting_time")
        events = self.spans.append(events.select("*", matching.span_period()), label)
        docs = batch_df.filter("doc_id IS NOT NULL").select(*_DOC_COLUMNS)
        if self.matches.batches:
            docs = docs.union(self._reached_by(events))
        docs = materialize(docs.distinct())

        matched = matching.with_event(docs, _filter_events_by_period(docs, self.spans))
        day = matching.day_number("meeting_time")
        self.matches.append(matched.drop("has_video").withColumn("day", day), label)

    def result(self) -> DataFrame:
        return self.matches.read().drop("day")

    def _reached_by(self, events: DataFrame) -> DataFrame:
        """Return the stored documents within the events' time bounds for each owner and period."""
        start_day, end_day = map(matching.day_number, ("opens", "closes"))
        day_ranges = events.groupBy(start_day).agg(F.max(end_day)).collect()
        stored_docs = self.matches.read(
            range_pruning_predicate("day", day_ranges)
        ).select("*", matching.meeting_periods())
        time_bounds = events.groupBy(*_PERIOD_KEYS).agg(
            F.min("opens").alias("opens"), F.max("closes").alias("closes")
        )
        candidate_docs = skew_aware_join(
            stored_docs, time_bounds, _PERIOD_KEYS, "inner"
        )
        return candidate_docs.filter("meeting_time BETWEEN opens AND closes").select(
            *_DOC_COLUMNS
        )


def _filter_events_by_period(docs: DataFrame, events: BatchTable) -> DataFrame:
    """Return the events that match a document's owner and period, pruning the read by `period`."""
    join_keys = docs.select("owner_email", matching.meeting_periods())
    period_ranges = join_keys.select("period", "period").distinct().collect()
    candidate_events = events.read(range_pruning_predicate("period", period_ranges))
    return skew_aware_join(
        candidate_events, join_keys.distinct(), _PERIOD_KEYS, "left_semi"
    )
