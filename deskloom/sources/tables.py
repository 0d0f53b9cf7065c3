"""Input table schemas, with batch and streaming readers.

A data directory stores each table as `<name>.parquet`, either a single file or a directory.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from deskloom.functions.scores import RESULT_FIELDS
from deskloom.sources import filesystem

TICKET_TEXT_COLUMNS = (
    "ticket_name",
    "query_transcript",
    "ttc",
    "associated_company",
    "associated_contact",
    "create_date",
)
TICKET_EXTRA_COLUMNS = ("priority", "channel", "ticket_owner")
# Ticket columns that are denormalized into each saved result.
TICKET_SNAPSHOT_COLUMNS = (
    *[name for name in TICKET_TEXT_COLUMNS if name != "query_transcript"],
    *TICKET_EXTRA_COLUMNS,
)


def string_columns_ddl(names: Iterable[str]) -> str:
    """Return a DDL fragment that declares each name as a string column."""
    return ", ".join(f"`{name}` string" for name in names)


SCHEMAS = {
    "tickets": (
        f"ticket_id bigint, {string_columns_ddl(TICKET_TEXT_COLUMNS + TICKET_EXTRA_COLUMNS)}, "
        "exported_at timestamp_ntz"
    ),
    "ticket_results": (
        f"ticket_id bigint, {string_columns_ddl(TICKET_SNAPSHOT_COLUMNS + RESULT_FIELDS)}, "
        "saved_at timestamp_ntz"
    ),
    "ticket_replies": (
        "ticket_id bigint, attempt int, requested_at timestamp_ntz, model_name string, "
        "outcome string, latency_ms int, reply_text string"
    ),
    "products": "line_no bigint, product_name string, category string",
    "export_files": "file_id bigint, received_at timestamp_ntz, file_text string",
    "meeting_docs": (
        "doc_id string, owner_email string, doc_name string, mime_type string, "
        "modified_time timestamp_ntz, doc_text string"
    ),
    "calendar_events": (
        "event_id string, owner_email string, title string, "
        "start_time timestamp_ntz, end_time timestamp_ntz, "
        "entry_points array<struct<entry_point_type: string, uri: string>>, "
        "attendees array<struct<email: string, display_name: string, is_self: boolean>>"
    ),
    "contacts": (
        "contact_id bigint, email string, firstname string, lastname string, company string"
    ),
    "followup_replies": "doc_id string, attempt int, outcome string, reply_text string",
    "meeting_notes": (
        "note_seq bigint, owner_email string, note_date string, participant string, "
        "participant_emails array<string>, company string, summary string, "
        "follow_up_done boolean, call_id string, portal_id string, draft_id string, "
        "source_doc string"
    ),
    "note_files": "file_id bigint, owner_email string, file_text string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it does not exist."""
    if filesystem.exists(spark, table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    return empty_table(spark, SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # The file source needs a directory or a glob; the braces make single-file tables work too.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path_glob)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame; `limit(0)` lets the optimizer prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)
