"""Pipeline from raw exports to the dashboard, using an enriched CSV as the state between runs."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskloom.functions.times import to_utc_ntz
from deskloom.plans.dashboard.snapshot import build_dashboard
from deskloom.plans.intake.exports import ExportStore, merge_exports, read_exports
from deskloom.plans.scoring.csv_export import (
    COLUMNS,
    read_enriched_csv,
    write_enriched_csv,
)
from deskloom.plans.scoring.enriched import enriched_table
from deskloom.plans.scoring.runs import ScoringRun, score_tickets
from deskloom.services.base import TextService
from deskloom.session import unless_set
from deskloom.sources.batch_table import BatchTable, publish, publish_folder
from deskloom.sources.tables import TICKET_EXTRA_COLUMNS

# Use zstd because several of the job's tables store every transcript.
_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


def run_csv_pipeline(
    spark: SparkSession,
    service: TextService,
    *,
    inbox: str,
    label: str,
    tickets: DataFrame,
    stored_csv: str,
    output: str,
    stored_headers: Mapping[str, str] | None = None,
    **settings: Any,
) -> ScoringRun:
    """Load, merge, score, rewrite the stored CSV, and build the `dashboard` from that CSV alone.

    The exports in `inbox` are loaded once per `label` and merged into `tickets`. `stored_csv` is a
    published folder of enriched CSV files; it may be missing, but if it is corrupt the run fails
    before sending any request. Responses are checkpointed under the input CSV's version, so an
    interrupted run resumes from them, while the run after a completed one uses only the new CSV.
    Additional `settings` are passed to `score_tickets`.
    """
    versions = BatchTable(spark, stored_csv, schema="").batches
    version = versions[-1].folder if versions else "none"
    scoring_dir = f"{output}/scoring/{version}"
    with unless_set(spark, _COMPRESSION_SETTINGS):
        store = ExportStore(spark, f"{output}/exports")
        store.load(read_exports(spark, inbox), label)
        publish(merge_exports(tickets, store.accepted()), f"{output}/tickets")
        run = score_tickets(
            spark,
            service,
            tickets=f"{output}/tickets",
            stored_results=f"{stored_csv}/{version}",
            headers=stored_headers or {},
            output=scoring_dir,
            **settings,
        )

    extra_columns = [
        name
        for name in (*TICKET_EXTRA_COLUMNS, "other_columns")
        if name in run.results.columns
    ]
    extra_csv_columns: list[str] = []

    def write_csv(folder: str) -> None:
        table = enriched_table(spark, service.folder_for(scoring_dir))
        enriched = table.read(long_rows=True).select(*COLUMNS, *extra_columns)
        extra_csv_columns.extend(
            write_enriched_csv(
                enriched, folder, stored_headers, saves=table.read_saves()
            )
        )

    csv_dir = publish_folder(spark, write_csv, service.folder_for(stored_csv))
    results = read_enriched_csv(spark, csv_dir, extra_csv_columns, stored_headers)
    timestamped = results.withColumn("saved_at", to_utc_ntz(F.current_timestamp()))
    build_dashboard(timestamped, None, f"{service.folder_for(output)}/dashboard")
    return run
