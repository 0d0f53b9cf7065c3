"""The meeting notes table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskloom.functions.text import trim_whitespace
from deskloom.functions.times import iso_day
from deskloom.operators.ordering import number_rows
from deskloom.sources import filesystem
from deskloom.sources.batch_table import BatchTable
from deskloom.sources.tables import SCHEMAS, empty_table, read_optional_table

NOTE_COLUMNS = (
    "note_date",
    "participant",
    "participant_emails",
    "company",
    "summary",
    "follow_up_done",
    "call_id",
    "portal_id",
    "draft_id",
    "source_doc",
)
# Columns that describe the meeting, excluding record IDs.
NOTE_CONTENT = (
    "owner_email",
    "note_date",
    "participant",
    "participant_emails",
    "company",
    "summary",
    "follow_up_done",
    "source_doc",
)


def with_derived_note_columns(notes: DataFrame) -> DataFrame:
    """Add `customer` and `day` (null if blank or invalid) and a `pending` follow-up flag."""
    return notes.withColumns(
        {
            "customer": F.nullif(trim_whitespace("company"), F.lit("")),
            "day": iso_day("note_date"),
            "pending": ~F.equal_null("follow_up_done", F.lit(True)),
        }
    )


class NotesTable:
    """The notes table shared by meeting jobs, imports, staff and the dashboard.

    The `stored` notes come from an external source and are never copied, so each read reflects
    their current state. Added notes and edits are written under `folder`. Every note has an
    `origin` and a stable `note_id`. Added notes sort after stored notes by `run`, `rank`,
    `position` and `doc_id`, so appending never requires reading existing notes.
    """

    def __init__(
        self, spark: SparkSession, folder: str, stored: DataFrame | None = None
    ):
        def open_table(name: str, schema: str, *key_columns: str) -> BatchTable:
            return BatchTable(spark, f"{folder}/{name}", schema, key_columns)

        self.spark = spark
        self.stored = (
            empty_table(spark, SCHEMAS["meeting_notes"]) if stored is None else stored
        )
        self.added = open_table(
            "notes",
            f"{SCHEMAS['meeting_notes']}, doc_id string, origin string, "
            "run bigint, rank bigint, position int",
        )
        self._edits = open_table(
            "note_edits", "note_id string, done boolean", "note_id"
        )
        self._runs = open_table("note_runs", "")
        self._source = open_table("note_source", "data_dir string")

    @classmethod
    def linked(
        cls, spark: SparkSession, folder: str, data_dir: str | None = None
    ) -> "NotesTable":
        """Open the table with the stored notes in `data_dir` (default: the last one provided)."""
        notes = cls(spark, folder)
        [(previous_dir,)] = notes._source.read().collect() or [(None,)]
        current_dir = (
            filesystem.qualify_path(spark, data_dir) if data_dir else previous_dir
        )
        if current_dir != previous_dir:
            notes._source.replace(
                spark.range(1).select(F.lit(current_dir).alias("data_dir"))
            )
        if current_dir:
            notes.stored = read_optional_table(spark, current_dir, "meeting_notes")
        return notes

    def run_number(self, run_id: str | None = None) -> int:
        """Allocate the `run` number for new notes. Idempotent for a given `run_id`."""
        return self._runs.commit(lambda _: None, "delta", run_id).number

    def read(self) -> DataFrame:
        """Return all notes with edits applied. Only stored notes have a `note_seq`."""
        stored = self.stored.withColumn("origin", F.lit("stored"))
        notes = stored.unionByName(
            self.added.read(), allowMissingColumns=True
        ).withColumn(
            "note_id",
            F.concat_ws("/", "origin", "note_seq", "run", "rank", "position", "doc_id"),
        )
        with_edits = notes.join(self._edits.read(), "note_id", "left")
        done = F.coalesce("done", "follow_up_done")
        return with_edits.withColumn("follow_up_done", done).drop("done")

    def numbered(self) -> DataFrame:
        """Return all notes, numbering added notes after the highest stored `note_seq`."""
        notes = self.read()
        if not self.added.batches:
            return notes
        max_stored_seq = self.stored.agg(
            F.coalesce(F.max("note_seq"), F.lit(0))
        ).scalar()
        sort_columns = ["run", "rank", "position", "doc_id"]
        added = number_rows(notes.filter("origin <> 'stored'"), sort_columns, "number")
        added = added.withColumn("note_seq", F.col("number") + max_stored_seq).drop(
            "number"
        )
        return notes.filter("origin = 'stored'").unionByName(added)

    def mark_follow_ups(self, condition: Column, done: bool = True) -> DataFrame:
        """Set `follow_up_done` on notes matching `condition` and return the changed notes' IDs.

        The condition may reference the columns added by `with_derived_note_columns`.
        """
        to_update = with_derived_note_columns(self.read()).filter(
            condition & (F.col("pending") == done)
        )
        return self._edits.append(
            to_update.select("note_id", F.lit(done).alias("done"))
        )
