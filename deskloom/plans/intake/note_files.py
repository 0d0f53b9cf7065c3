"""Ingest meeting notes from JSON files, with a permissive load or a strict append."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskloom.functions.json_text import parse_json_object_array
from deskloom.operators.latest import top_n_per_key
from deskloom.operators.lookup import skew_aware_join
from deskloom.plans.meetings.notes import NOTE_COLUMNS, NotesTable
from deskloom.session import run_concurrently
from deskloom.sources.batch_table import publish, publish_folder
from deskloom.sources.workspace import materialize_with_metrics, scratch_scope

log = logging.getLogger(__name__)

# Map note columns to their JSON keys.
NOTE_KEYS = {name: "date" if name == "note_date" else name for name in NOTE_COLUMNS}

# Columns parsed as variants to distinguish strings from other JSON values with the same text.
_TYPED_COLUMNS = ("participant_emails", "follow_up_done", "source_doc")


def parse_note_files(
    files: DataFrame, keys: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse valid files into one row per note, and emit one `bad_file` row per invalid file.

    A valid file is exactly one JSON array of objects. `names_document` indicates whether
    `source_doc` is a JSON string, and `raw_text` holds the contents of an invalid file. `keys`
    overrides the default JSON key for individual columns.
    """
    if unknown := sorted(set(keys or ()) - set(NOTE_KEYS)):
        raise ValueError(f"not note columns: {', '.join(unknown)}")
    keys = {**NOTE_KEYS, **(keys or {})}
    variant_fields_ddl = ", ".join(
        f"`{keys[name]}`: variant" for name in _TYPED_COLUMNS
    )
    metadata_columns = [name for name in files.columns if name != "file_text"]
    is_invalid = F.isnull("texts")
    # Validate files before exploding, otherwise every note row would carry the full file text.
    validated = (
        files.withColumn(
            "texts", parse_json_object_array(F.col("file_text"), list(keys.values()))
        )
        .withColumn(
            "typed", F.from_json("file_text", f"array<struct<{variant_fields_ddl}>>")
        )
        .withColumn("status", F.when(is_invalid, "bad_file").otherwise("ok"))
        .withColumn("raw_text", F.when(is_invalid, F.col("file_text")))
    )
    exploded_note = F.posexplode_outer(F.arrays_zip("texts", "typed")).alias(
        "position", "note"
    )
    notes = validated.select(
        *metadata_columns, "status", "raw_text", exploded_note
    ).filter("status = 'bad_file' OR position IS NOT NULL")
    emails, follow_up_done, source_doc = (
        F.col("note.typed")[keys[name]] for name in _TYPED_COLUMNS
    )
    values = {name: F.col("note.texts")[key] for name, key in keys.items()}
    values["participant_emails"] = _parse_string_array(emails)
    values["follow_up_done"] = F.when(
        F.schema_of_variant(follow_up_done) == "BOOLEAN", follow_up_done.cast("boolean")
    )
    return notes.select(
        *metadata_columns,
        F.coalesce("position", F.lit(-1)).alias("note_index"),
        "status",
        *[value.alias(name) for name, value in values.items()],
        F.schema_of_variant(source_doc).eqNullSafe("STRING").alias("names_document"),
        "raw_text",
    )


@scratch_scope()
def load_note_files(
    files: DataFrame, folder: str, keys: Mapping[str, str] | None = None
) -> DataFrame:
    """Write notes from valid files to `notes` and invalid files to `quarantine`; return the union."""
    parsed = _parse_and_materialize(files, keys)
    valid_notes = parsed.filter("status = 'ok'").drop("names_document", "raw_text")
    notes, quarantined = run_concurrently(
        files.sparkSession,
        lambda: publish(valid_notes, f"{folder}/notes"),
        lambda: _quarantine(parsed, f"{folder}/quarantine"),
    )
    all_records = notes.unionByName(quarantined, allowMissingColumns=True)
    return all_records.select(
        "file_id", "note_index", "status", "owner_email", *NOTE_COLUMNS
    )


def append_note_files(files: DataFrame, notes: NotesTable, folder: str) -> DataFrame:
    """Append the first note for each new (owner, source document) pair, in file order.

    If a file is invalid, all of its owner's files are rejected and the invalid file is quarantined
    in `bad_note_files` under `folder`. Returns a report with one row per owner.
    """
    parsed = _parse_and_materialize(files)
    existing_notes = notes.read()
    rejected_owners = (
        parsed.filter("status = 'bad_file'").select("owner_email").distinct()
    )
    document_keys = ["owner_email", "source_doc"]
    file_order = ["file_id", "note_index"]
    candidates = skew_aware_join(
        parsed.filter("names_document"), rejected_owners, ["owner_email"], "left_anti"
    )
    deduplicated = top_n_per_key(candidates, document_keys, file_order, 1, "offer")
    new_notes = deduplicated.join(
        existing_notes.select(*document_keys).distinct(), document_keys, "left_anti"
    )
    rows_to_append = new_notes.select(
        "owner_email",
        *NOTE_COLUMNS,
        F.lit("import").alias("origin"),
        F.lit(notes.run_number()).cast("long").alias("run"),
        F.col("file_id").alias("rank"),
        F.col("note_index").alias("position"),
    )
    appended, _ = run_concurrently(
        notes.spark,
        lambda: notes.added.append(rows_to_append),
        lambda: _quarantine(parsed, f"{folder}/bad_note_files"),
    )
    return _build_append_report(files, parsed, existing_notes, appended)


@scratch_scope()
def export_notes(notes: NotesTable, path: str) -> str:
    """Publish all notes as JSON Lines using the `NOTE_KEYS` mapping and return the output folder."""
    json_columns = [F.col(name).alias(key) for name, key in NOTE_KEYS.items()]
    writer = notes.numbered().select("note_seq", "owner_email", *json_columns).write
    return publish_folder(
        notes.spark, writer.option("ignoreNullFields", False).json, path
    )


def _build_append_report(
    files: DataFrame, parsed: DataFrame, existing_notes: DataFrame, appended: DataFrame
) -> DataFrame:
    def tag_rows(df: DataFrame, kind: str, *columns: str) -> DataFrame:
        return df.select("owner_email", F.lit(kind).alias("kind"), *columns)

    tagged = (
        tag_rows(files, "file")
        .unionByName(tag_rows(parsed.filter("status = 'bad_file'"), "bad_file"))
        .unionByName(tag_rows(existing_notes, "stored"))
        .unionByName(
            tag_rows(appended, "appended", "source_doc", "rank", "position"), True
        )
    )
    return tagged.groupBy("owner_email").agg(
        F.expr("if(bool_or(kind = 'bad_file'), 'refused', 'ok') AS status"),
        F.expr("count_if(kind = 'file') AS files"),
        F.expr("count_if(kind = 'bad_file') AS bad_files"),
        F.expr("count_if(kind = 'appended') AS appended"),
        F.expr("count_if(kind IN ('stored', 'appended')) AS notes_after"),
        F.max_by("source_doc", F.struct("rank", "position")).alias("last_source_doc"),
    )


def _parse_and_materialize(
    files: DataFrame, keys: Mapping[str, str] | None = None
) -> DataFrame:
    invalid_file_count = F.expr("count_if(status = 'bad_file')")
    parsed, metrics = materialize_with_metrics(
        parse_note_files(files, keys).hint("rebalance"), bad=invalid_file_count
    )
    log.info(
        "%d notes files could not be read and go to the quarantine", metrics["bad"]
    )
    return parsed


def _quarantine(parsed: DataFrame, path: str) -> DataFrame:
    invalid_files = parsed.filter("status = 'bad_file'").drop(
        "names_document", *NOTE_COLUMNS
    )
    return publish(invalid_files, path)


def _parse_string_array(value: Column) -> Column:
    """Return the variant as `array<string>` if it is an array of non-null strings, else null."""
    items = F.try_variant_get(value, "$", "array<string>")
    has_no_nulls = F.size(F.array_compact(items)) == F.size(items)
    return F.when(
        F.schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>") & has_no_nulls,
        items,
    )
