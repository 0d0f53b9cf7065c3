"""Entry points that run the ingestion jobs against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskloom.plans.intake.exports import merge_exports, parse_exports
from deskloom.plans.intake.note_files import append_note_files, export_notes
from deskloom.plans.intake.validation import validate_tickets
from deskloom.plans.meetings.notes import NotesTable
from deskloom.sources.batch_table import publish
from deskloom.sources.tables import (
    TICKET_TEXT_COLUMNS,
    read_table,
    read_tables,
    table_path,
)
from deskloom.sources.workspace import output_folder


def ticket_export_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert newly received exports into the tickets and write the deduplicated table."""
    tickets = spark.read.parquet(table_path(data_dir, "tickets"))
    merged = merge_exports(
        tickets, parse_exports(read_table(spark, data_dir, "export_files"))
    )
    folder = output_folder(spark, "export-merge", output)
    published = publish(merged, f"{folder}/tickets")
    return published.select(
        "ticket_id", "action", *TICKET_TEXT_COLUMNS, F.col("exported_at").alias("as_of")
    )


def ticket_validation_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the tickets that would be excluded from scoring or dashboard metrics."""
    tickets = read_table(spark, data_dir, "tickets")
    return validate_tickets(tickets, output_folder(spark, "ticket-validation", output))


def notes_json_strict_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append note files to the stored notes, rejecting all files of owners with an invalid file."""
    files, existing_notes = read_tables(spark, data_dir, "note_files", "meeting_notes")
    folder = output_folder(spark, "notes-append", output)
    notes = NotesTable(spark, folder, existing_notes)
    report = append_note_files(files, notes, folder)
    export_notes(notes, f"{folder}/notes_json")
    return report
