"""Validate and load help desk CSV exports, and upsert them into the ticket table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskloom.functions import csv_text
from deskloom.operators.latest import get_latest_records, repeated_keys
from deskloom.operators.lookup import split_by_candidate_keys
from deskloom.plans.current import current_tickets
from deskloom.session import run_concurrently
from deskloom.sources.batch_table import BatchTable, has_batches
from deskloom.sources.csv_files import (
    parse_records_from_lines,
    parse_records_from_texts,
)
from deskloom.sources.folders import (
    as_export_files,
    read_folder,
    read_lines,
    read_sizes,
)
from deskloom.sources.tables import (
    TICKET_EXTRA_COLUMNS,
    TICKET_TEXT_COLUMNS,
    string_columns_ddl,
)
from deskloom.sources.workspace import materialize, scratch_scope

# Map ticket columns to their CSV headers. These seven are required in every file.
REQUIRED_HEADERS = {
    "ticket_id": "Ticket ID",
    "ticket_name": "Ticket name",
    "query_transcript": "query_transcript",
    "ttc": "TTC_generated",
    "associated_company": "Associated Company",
    "associated_contact": "Associated Contact",
    "create_date": "generated create date",
}
HEADERS = {
    **REQUIRED_HEADERS,
    "priority": "Priority",
    "channel": "Channel",
    "ticket_owner": "Ticket owner",
}

# Files up to this size are read whole by one task; larger files are split across tasks.
WHOLE_FILE_BYTES = 64 << 20

_TICKET_ID_PATTERN = "[0-9]{1,18}"
_SOURCE_METADATA_SCHEMA = (
    "file_id bigint, file_name string, received_at timestamp_ntz, row_index bigint"
)


def export_headers(overrides: Mapping[str, str] | None = None) -> dict[str, str]:
    """Return the default column-to-header mapping with `overrides` applied."""
    if unknown := sorted(set(overrides or ()) - set(HEADERS)):
        raise ValueError(f"not ticket columns: {', '.join(unknown)}")
    return {**HEADERS, **(overrides or {})}


def parse_exports(
    files: DataFrame, headers: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse each `file_text` into one row per data record, with its `row_index` and `status`.

    The status is `ok`, `bad_width` or `bad_id`. An unparseable file yields one `bad_file` row and
    a header-only file yields one `no_records` row, both at index -1.
    Ticket columns are populated for `ok` rows, with unmapped columns stored in `other_columns`.
    All other rows keep their `raw_record` and a `reason`.
    """
    return _parse_ticket_records(
        parse_records_from_texts(files), export_headers(headers), _TICKET_ID_PATTERN
    )


def read_large_exports(
    spark: SparkSession,
    paths: str | list[str],
    headers: Mapping[str, str] | None,
    threshold_bytes: int,
    id_pattern: str = _TICKET_ID_PATTERN,
) -> DataFrame:
    """Read files that are compressed or exceed `threshold_bytes`, parsed as in `parse_exports`."""
    lines_and_sizes = (
        reader(spark, paths, threshold_bytes) for reader in (read_lines, read_sizes)
    )
    records = as_export_files(parse_records_from_lines(*lines_and_sizes))
    return _parse_ticket_records(records, export_headers(headers), id_pattern)


def read_exports(
    spark: SparkSession,
    path: str,
    headers: Mapping[str, str] | None = None,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    id_pattern: str = _TICKET_ID_PATTERN,
    spread: bool = True,
) -> DataFrame:
    """Read a CSV file of any size, or a directory of them, parsed as in `parse_exports`.

    If `spread` is false, the task that reads a whole file also parses it, with no rebalance.
    """
    files = as_export_files(read_folder(spark, path, whole_file_bytes))
    small_file_records = _parse_ticket_records(
        parse_records_from_texts(files), export_headers(headers), id_pattern, spread
    )
    if read_lines(spark, path, whole_file_bytes).isEmpty():
        return small_file_records
    return small_file_records.unionByName(
        read_large_exports(spark, path, headers, whole_file_bytes, id_pattern)
    )


def read_tickets(spark: SparkSession, path: str) -> DataFrame:
    """Read tickets from a Parquet table or from the output of an export load or merge job."""
    for folder in (f"{path}/tickets", path):
        if has_batches(spark, folder):
            df = BatchTable(spark, folder, "ticket_id bigint", open_schema=True).read()
            is_merged = "exported_at" in df.columns
            return (
                df
                if is_merged
                else latest_records(df.withColumn("status", F.lit("ok")))
            )
    return spark.read.parquet(path)


def latest_records(records: DataFrame) -> DataFrame:
    """Return each ticket's latest `ok` record as a ticket row, with `received_at` as `exported_at`."""
    accepted = records.filter("status = 'ok'")
    return to_ticket_rows(
        get_latest_records(
            accepted, ["ticket_id"], "received_at", "file_id", "row_index"
        )
    )


def to_ticket_rows(accepted: DataFrame) -> DataFrame:
    """Project `ok` records onto the ticket table schema."""
    return accepted.select(
        *HEADERS, "other_columns", F.col("received_at").alias("exported_at")
    )


def merge_exports(tickets: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert records into the ticket table, returning one row per ticket with the `action` taken.

    A stored row is updated only if the record is newer and differs in one of the six text columns,
    so the merge is idempotent. Other columns keep their stored value when the incoming value is
    null.
    """
    # Most tickets have one stored row and no incoming record, so avoid shuffling their text.
    candidate_keys = repeated_keys(tickets, "ticket_id").union(
        records.select("ticket_id")
    )
    merge_candidates, unchanged = split_by_candidate_keys(
        tickets.drop("action"), candidate_keys
    )
    stored = current_tickets(merge_candidates)
    incoming = latest_records(records)
    column_names = list(dict.fromkeys([*stored.columns, *incoming.columns]))

    def prepare_join_side(df: DataFrame, other: DataFrame, alias: str) -> DataFrame:
        missing_fields = [
            field for field in other.schema if field.name not in df.columns
        ]
        aligned = df.withColumns(
            {f.name: F.lit(None).cast(f.dataType) for f in missing_fields}
        )
        return aligned.select("ticket_id", F.struct("*").alias(alias))

    old, new = F.col("old"), F.col("new")
    has_changes = F.greatest(
        *[~new[name].eqNullSafe(old[name]) for name in TICKET_TEXT_COLUMNS]
    )
    action = (
        F.when(old.isNull(), "inserted")
        .when((new["exported_at"] > old["exported_at"]) & has_changes, "updated")
        .otherwise("kept")
    )
    is_unchanged = F.col("action") == "kept"

    def merge_column(name: str) -> Column:
        updated_value = (
            new[name]
            if name in TICKET_TEXT_COLUMNS
            else F.coalesce(new[name], old[name])
        )
        return F.when(is_unchanged, old[name]).otherwise(updated_value).alias(name)

    joined = prepare_join_side(stored, incoming, "old").join(
        prepare_join_side(incoming, stored, "new"), "ticket_id", "full"
    )
    columns = [merge_column(name) for name in column_names if name != "ticket_id"]
    merged = joined.withColumn("action", action).select("ticket_id", "action", *columns)
    return merged.unionByName(unchanged.withColumn("action", F.lit("kept")), True)


class ExportStore:
    """The ticket, quarantine and ledger tables for loaded exports, stored under `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        text_columns_ddl = string_columns_ddl(
            TICKET_TEXT_COLUMNS + TICKET_EXTRA_COLUMNS
        )
        self.spark = spark
        self.tickets = BatchTable(
            spark,
            f"{folder}/tickets",
            f"{_SOURCE_METADATA_SCHEMA}, ticket_id bigint, {text_columns_ddl}, other_columns map<string, string>",
        )
        self.quarantine = BatchTable(
            spark,
            f"{folder}/quarantine",
            f"{_SOURCE_METADATA_SCHEMA}, status string, reason string, raw_record string",
        )
        self.ledger = BatchTable(
            spark,
            f"{folder}/ledger",
            "received_date date, files bigint, bad_files bigint, "
            "ok_records bigint, bad_records bigint",
        )

    @scratch_scope()
    def load(self, records: DataFrame, label: str) -> None:
        """Append accepted records, rejected records and daily counts, idempotently per `label`."""
        records = materialize(records)
        accepted = records.filter("status = 'ok'").drop(
            "status", "reason", "raw_record"
        )
        rejected = records.filter("status LIKE 'bad%'").drop(*HEADERS, "other_columns")
        counts = records.groupBy(F.to_date("received_at").alias("received_date")).agg(
            F.expr("count_if(row_index <= 0) AS files"),
            F.expr("count_if(status = 'bad_file') AS bad_files"),
            F.expr("count_if(status = 'ok') AS ok_records"),
            F.expr("count_if(status IN ('bad_width', 'bad_id')) AS bad_records"),
        )
        run_concurrently(
            self.spark,
            lambda: self.tickets.append(accepted, label),
            lambda: self.quarantine.append(rejected, label),
            lambda: self.ledger.append(counts, label),
        )

    def has_begun(self, label: str) -> bool:
        """Return whether any table has a committed batch with this label."""
        return any(
            table.find(label) for table in (self.tickets, self.quarantine, self.ledger)
        )

    def accepted(self) -> DataFrame:
        """Return all accepted records in the schema `merge_exports` expects."""
        return self.tickets.read().withColumn("status", F.lit("ok"))

    def records(self) -> DataFrame:
        """Return all accepted and quarantined rows with their status."""
        all_records = self.accepted().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return all_records.select("file_id", "row_index", "status", *REQUIRED_HEADERS)

    def daily_ledger(self) -> DataFrame:
        """Sum the file and record counts, including rejects, by received date."""
        counts = self.ledger.read()
        totals = [
            F.sum(name).alias(name)
            for name in counts.columns
            if name != "received_date"
        ]
        return counts.groupBy("received_date").agg(*totals)


def _parse_ticket_records(
    records: DataFrame, headers: Mapping[str, str], id_pattern: str, spread: bool = True
) -> DataFrame:
    metadata_columns = [
        name
        for name in ("file_id", "file_name", "received_at")
        if name in records.columns
    ]
    required_headers = F.lit([headers[name] for name in REQUIRED_HEADERS])
    file_error = (
        F.when(F.col("broken"), "broken_quoting")
        .when(F.isnull("header"), "empty_file")
        .when(F.size(F.array_except(required_headers, "header")) > 0, "missing_header")
    )
    # File sizes vary, so rebalance records before parsing their fields to avoid skew.
    records = (
        (records.hint("rebalance") if spread else records)
        .withColumn("fault", file_error)
        .filter("fault IS NULL OR coalesce(position, 0) = 0")
        .withColumns(
            {n: F.when(F.isnull("fault"), F.col(n)) for n in ("position", "record")}
        )
        .withColumn("fields", csv_text.csv_fields(F.col("record")))
    )

    def get_field(name: str) -> Column:
        return F.get(
            "fields", F.array_position("header", headers[name]).cast("int") - 1
        )

    raw_id = get_field("ticket_id")
    status = (
        F.when(F.isnotnull("fault"), "bad_file")
        .when(F.isnull("record"), "no_records")
        .when(F.size("fields") != F.size("header"), "bad_width")
        .when(
            raw_id.rlike(rf"\A{id_pattern}\z") & raw_id.try_cast("long").isNotNull(),
            "ok",
        )
        .otherwise("bad_id")
    )
    is_valid = F.col("status") == "ok"
    ticket_columns = {
        name: csv_text.without_missing_marks(get_field(name)) for name in headers
    }
    ticket_columns["ticket_id"] = raw_id.try_cast("long")
    ticket_columns["other_columns"] = _other_columns(list(headers.values()))
    return records.withColumn("status", status).select(
        *metadata_columns,
        F.coalesce("position", F.lit(-1)).cast("long").alias("row_index"),
        "status",
        *[
            F.when(is_valid, value).alias(name)
            for name, value in ticket_columns.items()
        ],
        F.when(~is_valid, F.coalesce("fault", "status")).alias("reason"),
        F.when(~is_valid, F.col("record")).alias("raw_record"),
    )


def _other_columns(known_headers: list[str]) -> Column:
    def to_map_entry(name: Column, index: Column) -> Column:
        is_extra_column = ~name.isin(known_headers) & (
            F.array_position("header", name) == index + 1
        )
        value = csv_text.without_missing_marks(F.get("fields", index))
        return F.when(is_extra_column, F.struct(name, value))

    return F.map_from_entries(F.array_compact(F.transform("header", to_map_entry)))
