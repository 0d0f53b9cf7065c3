"""CSV export and import for the enriched table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskloom.functions.csv_text import without_missing_marks
from deskloom.functions.scores import PERCENTILE, RESULT_FIELDS
from deskloom.operators.latest import repeated_keys
from deskloom.plans.current import current_results, current_tickets, build_speed_scale
from deskloom.plans.intake.exports import (
    REQUIRED_HEADERS,
    WHOLE_FILE_BYTES,
    export_headers,
    latest_records,
    read_exports,
    to_ticket_rows,
)
from deskloom.sources.tables import string_columns_ddl
from deskloom.sources.workspace import materialize_with_metrics

COLUMNS = (*REQUIRED_HEADERS, PERCENTILE, *RESULT_FIELDS)

# Escape quotes by doubling them and preserve whitespace. An explicit line separator stops the
# reader from auto-detecting one and normalizing line breaks inside quoted fields.
_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark cannot split multi-line CSV files, so each file must be small enough for a single task.
_ROWS_PER_FILE = 100_000
# Files above the whole-file read limit require several shuffles on import.
_BYTES_PER_FILE = WHOLE_FILE_BYTES // 4
# Sample one in N tickets to estimate how many rows fit in the target file size.
_SIZE_SAMPLE_MODULUS = 100


class CorruptResultsError(ValueError):
    """Stored results cannot be read in full. Continuing would incur the cost of rescoring them."""


def enriched_rows(results: DataFrame, tickets: DataFrame) -> DataFrame:
    """Join each current result to its current ticket's transcript and speed percentile."""
    latest_tickets = current_tickets(tickets, "query_transcript", "seconds")
    details = build_speed_scale(tickets).rank(
        latest_tickets, F.col("seconds"), PERCENTILE
    )
    result_columns = [name for name in COLUMNS if name not in details.columns]
    return (
        current_results(results, *result_columns)
        .join(details, "ticket_id", "left")
        .select(*COLUMNS)
    )


def write_enriched_csv(
    enriched: DataFrame,
    folder: str,
    headers: Mapping[str, str] | None = None,
    max_other_columns: int = 2000,
    saves: DataFrame | None = None,
) -> list[str]:
    """Write CSV files to a new folder, renaming ticket columns to their export `headers`.

    Extra columns are written after `COLUMNS`, and their headers are returned. When exporting a
    batch table, pass its `read_saves` output as `saves`: headers and file sizes are then derived
    from it, so deduplication to the latest rows runs only for the write.
    """
    extra_columns = _extra_columns(
        enriched, saves, export_headers(headers), max_other_columns
    )
    output_df = enriched.select(*COLUMNS, *extra_columns.values()).toDF(
        *_fixed_headers(headers), *extra_columns
    )
    rows_per_file = _rows_per_file(
        enriched if saves is None else saves, [*COLUMNS, *extra_columns.values()]
    )
    output_df.write.options(
        quoteAll=True, maxRecordsPerFile=rows_per_file, **_DIALECT
    ).csv(folder)
    return list(extra_columns)


def read_enriched_csv(
    spark: SparkSession,
    folder: str,
    further: Sequence[str] = (),
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a folder written by `write_enriched_csv`, with `further` as the extra column headers.

    Strings round-trip unchanged, except that missing-value markers become null.
    """
    # By default, the character that escapes the escape is NUL, so NUL characters would be dropped.
    options = {**_DIALECT, "charToEscapeQuoteEscaping": '"'}
    schema = string_columns_ddl([*_fixed_headers(headers), *further])
    reader = spark.read.schema(schema).options(**options)
    raw_df = reader.csv(folder, multiLine=True, mode="FAILFAST").toDF(
        *COLUMNS, *further
    )
    parsed_columns = {
        name: without_missing_marks(F.col(f"`{name}`")) for name in raw_df.columns
    }
    parsed_columns["ticket_id"] = parsed_columns["ticket_id"].try_cast("long")
    parsed_columns[PERCENTILE] = parsed_columns[PERCENTILE].try_cast("double")
    return raw_df.withColumns(parsed_columns)


def import_enriched_csv(
    spark: SparkSession, path: str, headers: Mapping[str, str] | None = None
) -> DataFrame:
    """Import results from enriched CSV files of any origin, matching columns by header.

    Raises `CorruptResultsError` if any file or record is malformed.
    """
    is_corrupt = F.col("status").startswith("bad")
    error_detail = F.format_string(
        "%s in %s, record %d", "reason", "file_name", F.col("row_index") + 1
    )
    records, error_metrics = materialize_with_metrics(
        read_exports(spark, path, headers, id_pattern="-?[0-9]+", spread=False),
        count=F.count_if(is_corrupt),
        example=F.min(F.when(is_corrupt, error_detail)),
    )
    if error_metrics["count"]:
        raise CorruptResultsError(
            "{count} broken files or records, such as {example}".format(**error_metrics)
        )
    fields = {
        name: F.try_element_at("other_columns", F.lit(name)) for name in RESULT_FIELDS
    }
    fields[PERCENTILE] = F.try_element_at("other_columns", F.lit(PERCENTILE)).try_cast(
        "double"
    )
    remaining_columns = F.map_filter(
        "other_columns", lambda header, _: ~header.isin(*fields)
    )
    valid_records = records.filter("status = 'ok'")
    has_unique_ids = repeated_keys(valid_records, "ticket_id").isEmpty()
    latest = (
        to_ticket_rows(valid_records) if has_unique_ids else latest_records(records)
    )
    results = latest.withColumnRenamed("exported_at", "saved_at")
    return results.withColumns({**fields, "other_columns": remaining_columns})


def _rows_per_file(enriched: DataFrame, fields: Sequence[Column | str]) -> int:
    # A predicate on the ID is pushed down to the scans, so only the sampled tickets are joined.
    sample = enriched.filter(F.xxhash64("ticket_id") % _SIZE_SAMPLE_MODULUS == 0)
    avg_row_bytes = sample.agg(
        F.avg(F.octet_length(F.concat_ws('","', *fields)))
    ).first()[0]
    return max(1, min(_ROWS_PER_FILE, int(_BYTES_PER_FILE / (avg_row_bytes or 1))))


def _fixed_headers(header_overrides: Mapping[str, str] | None) -> list[str]:
    return [export_headers(header_overrides).get(name, name) for name in COLUMNS]


def _extra_columns(
    enriched: DataFrame,
    saves: DataFrame | None,
    header_map: Mapping[str, str],
    max_headers: int,
) -> dict[str, Column]:
    """Return the extra columns keyed by header, including one per key in `other_columns`."""
    names = [
        name for name in enriched.columns if name not in (*COLUMNS, "other_columns")
    ]
    extra_columns = {
        header_map.get(name, name): F.col(f"`{name}`").cast("string") for name in names
    }
    if "other_columns" in enriched.columns:
        headers = _other_headers(enriched, saves, max_headers + 1)
        if len(headers) > max_headers:
            raise ValueError(
                f"the exports have more than {max_headers} different headers"
            )
        reserved = {
            header.lower()
            for header in ("", *_fixed_headers(header_map), *extra_columns)
        }
        for header in headers:
            output_header = f"ticket_{header}" if header.lower() in reserved else header
            extra_columns[output_header] = F.try_element_at(
                "other_columns", F.lit(header)
            )
    return extra_columns


def _other_headers(
    enriched: DataFrame, saves: DataFrame | None, limit: int
) -> list[str]:
    header = F.explode(F.map_keys("other_columns")).alias("header")
    if saves is not None:
        header_flags = (
            saves.select(header, "saved_last")
            .groupBy("header")
            .agg(F.bool_or("saved_last"))
        )
        in_last_batch = dict(header_flags.limit(limit).collect())
        # A header that appears only in earlier batches may belong solely to superseded rows.
        if all(in_last_batch.values()):
            return sorted(in_last_batch)
    return sorted(
        row.header for row in enriched.select(header).distinct().limit(limit).collect()
    )
