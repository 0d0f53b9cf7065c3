"""The enriched table, written by batch and streaming scoring and read by the dashboard."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from deskloom.functions.scores import PERCENTILE
from deskloom.operators.latest import repeated_keys
from deskloom.operators.lookup import key_pruning_predicate
from deskloom.plans.current import current_results
from deskloom.plans.scoring.csv_export import import_enriched_csv
from deskloom.sources import filesystem
from deskloom.sources.batch_table import BatchTable, has_batches, published_folder
from deskloom.sources.tables import SCHEMAS
from deskloom.sources.workspace import materialize_with_count, scratch_scope

ENRICHED_SCHEMA = (
    f"{SCHEMAS['ticket_results']}, query_transcript string, {PERCENTILE} double, status string, "
    "requests int, origin string, run_id string, run_order int, exported_at timestamp_ntz"
)
_CSV_ENDINGS = (".csv", ".csv.gz", ".csv.bz2")


def enriched_table(spark: SparkSession, output: str) -> BatchTable:
    """Return the keyed table in a job's output folder. Rows scored by that job have a `run_id`."""
    path, key = f"{output}/enriched", "ticket_id"
    return BatchTable(
        spark, path, ENRICHED_SCHEMA, [key], open_schema=True, sorted_by=key
    )


def read_results(
    spark: SparkSession, path: str, headers: Mapping[str, str] | None = None
) -> DataFrame:
    """Read results from a scoring job's output folder, enriched CSV files or a Parquet table."""
    if (table := enriched_table(spark, path)).batches:
        return table.read()
    if csv_path := resolve_csv_results_path(spark, path):
        return import_enriched_csv(spark, csv_path, headers)
    return spark.read.parquet(path)


def resolve_csv_results_path(spark: SparkSession, path: str) -> str | None:
    """Resolve `path` to a CSV file or a folder of CSV files, or return None if it is neither."""
    resolved_path = published_folder(spark, path) if has_batches(spark, path) else path
    csv_glob = f"{filesystem.literal(resolved_path)}/*{{{','.join(_CSV_ENDINGS)}}}"
    is_csv = resolved_path.lower().endswith(_CSV_ENDINGS) or filesystem.matches_any(
        spark, csv_glob
    )
    return resolved_path if is_csv else None


@scratch_scope()
def take_over(table: BatchTable, stored: DataFrame, unique: bool = False) -> None:
    """Upsert the latest external results, skipping tickets whose row already has a `run_id`.

    Set `unique` if `stored` is known to have one row per ticket, to skip the duplicate check.
    """
    unique = unique or repeated_keys(stored, "ticket_id").isEmpty()
    latest = (stored if unique else current_results(stored)).drop(
        "run_id", "run_order", "origin"
    )
    if not table.batches:
        table.replace(latest)
        return
    key_filter = key_pruning_predicate(stored.select("ticket_id"))
    existing = table.read(key_filter).selectExpr(
        "ticket_id", "saved_at AS held_at", "run_id"
    )
    updates = latest.join(existing, "ticket_id", "left").filter(
        "run_id IS NULL AND (held_at IS NULL OR saved_at > held_at)"
    )
    updates, count = materialize_with_count(updates.drop("held_at", "run_id"))
    if count:
        table.append(updates)
