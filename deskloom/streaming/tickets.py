"""Streaming jobs that ingest ticket exports and score incoming tickets."""

import time
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskloom.functions.text import has_text
from deskloom.functions.times import to_utc_ntz
from deskloom.operators.latest import deduplicate_by_key
from deskloom.operators.lookup import key_pruning_predicate, prefilter_by_keys
from deskloom.plans.current import current_tickets, resolve_derived_columns
from deskloom.plans.intake.exports import (
    WHOLE_FILE_BYTES,
    ExportStore,
    parse_exports,
    read_large_exports,
)
from deskloom.plans.scoring.catalogue import catalogue_text
from deskloom.plans.scoring.enriched import enriched_table, take_over
from deskloom.plans.scoring.replies import score_batches
from deskloom.services.base import ModelSettings, TextService
from deskloom.sources.batch_table import BatchTable
from deskloom.sources.filesystem import literal
from deskloom.sources.folders import as_export_files, list_empty_files, stream_folder
from deskloom.sources.tables import TICKET_SNAPSHOT_COLUMNS, string_columns_ddl
from deskloom.sources.workspace import materialize_with_metrics
from deskloom.streaming.job import StreamJob

_TICKET_COLUMNS = (*TICKET_SNAPSHOT_COLUMNS, "exported_at")


class ExportIngest(StreamJob):
    """Ingests CSV files that land in `inbox` and keeps a daily ledger of valid and invalid input.

    Spark emits no row for an empty file. Detecting those requires a full listing of the inbox,
    which runs on the first micro-batch after each start and then at most once per `sweep_every`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        inbox: str,
        headers: Mapping[str, str] | None = None,
        whole_file_bytes: int = WHOLE_FILE_BYTES,
        sweep_every: timedelta = timedelta(hours=1),
    ):
        super().__init__(spark, folder)
        self.inbox = inbox
        self.headers = headers
        self.whole_file_bytes = whole_file_bytes
        self.store = ExportStore(spark, folder)
        self.sweep_every = sweep_every
        schema = "file_name string, modified timestamp_ntz, file_text string"
        self._empty_files = BatchTable(spark, f"{folder}/empty_files", schema)
        self._next_sweep = time.monotonic()

    def prepare(self) -> DataFrame:
        self._next_sweep = time.monotonic()
        return stream_folder(self.spark, self.inbox, self.whole_file_bytes)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        duplicate_check = F.count("file_name") > F.count_distinct("file_name")
        large_paths, has_duplicates = batch_df.agg(
            F.collect_set("large_path"), duplicate_check
        ).first()
        small_files = batch_df.filter("large_path IS NULL").drop("large_path")
        if has_duplicates:
            # Spark reads a micro-batch's files twice if one has a name such as `export[1].csv`.
            small_files = deduplicate_by_key(small_files, "file_name")
        files = as_export_files(small_files.unionByName(self._new_empty_files(label)))
        records = parse_exports(files, self.headers)
        if large_paths:
            paths = list(map(literal, large_paths))
            large_file_records = read_large_exports(
                self.spark, paths, self.headers, self.whole_file_bytes
            )
            records = records.unionByName(large_file_records)
        self.store.load(records, label)

    def result(self) -> DataFrame:
        return self.store.daily_ledger()

    def _new_empty_files(self, label: str) -> DataFrame:
        """Return the empty files assigned to a micro-batch; a replay gets the same files."""
        seen_files = self._empty_files
        if time.monotonic() >= self._next_sweep and not self.store.has_begun(label):
            self._next_sweep = time.monotonic() + self.sweep_every.total_seconds()
            empty_files = list_empty_files(self.spark, self.inbox)
            seen_files.append(
                empty_files.join(seen_files.read(), "file_name", "left_anti"), label
            )
        return seen_files.read_batches(
            [batch for batch in seen_files.batches if batch.label == label]
        )


class TicketScoring(StreamJob):
    """Scores each unclassified ticket once, as soon as it has a transcript.

    The `enriched` table holds both stored and streamed results. Later exports refresh a streamed
    result's ticket columns without another scoring request. The `tickets` table holds each ticket's
    latest row without the transcript and feeds the dashboard's speed percentiles, which prompts do
    not include. Both tables are sorted by ID, so a micro-batch reads only the Parquet pages that
    may contain its tickets.

    A large micro-batch is written in chunks, and a replay skips the tickets already saved.
    """

    def __init__(
        self,
        folder: str,
        stored_results: DataFrame,
        products: DataFrame,
        service: TextService,
        settings: ModelSettings = ModelSettings(),
    ):
        super().__init__(stored_results.sparkSession, service.folder_for(folder))
        self.stored_results = stored_results
        self.catalogue = catalogue_text(products)
        self.service = service
        self.settings = settings
        self.enriched = enriched_table(self.spark, self.folder)
        self.tickets = BatchTable(
            self.spark,
            f"{self.folder}/tickets",
            f"ticket_id bigint, {string_columns_ddl(TICKET_SNAPSHOT_COLUMNS)}, exported_at timestamp_ntz",
            key=["ticket_id"],
            version="exported_at",
            sorted_by="ticket_id",
        )

    def prepare(self, tickets: DataFrame) -> DataFrame:
        take_over(self.enriched, self.stored_results)
        return tickets

    def apply(self, batch_df: DataFrame, label: str) -> None:
        incoming = self.tickets.append(
            current_tickets(batch_df, *TICKET_SNAPSHOT_COLUMNS), label
        )
        id_filter = key_pruning_predicate(incoming.select("ticket_id"))
        results = self.enriched.read(id_filter)
        scorable = batch_df.filter(has_text("query_transcript"))
        pending, counts = materialize_with_metrics(
            _find_tickets_to_process(self.tickets.read(id_filter), scorable, results),
            to_score=F.count_if("to_score"),
            to_move=F.expr("count_if(NOT to_score)"),
        )
        if counts["to_move"]:
            ticket_updates = pending.filter("NOT to_score").drop("to_score")
            self.enriched.append(
                results.drop(*_TICKET_COLUMNS).join(ticket_updates, "ticket_id")
            )
        if counts["to_score"]:
            self._score(
                pending.filter("to_score").drop("to_score"),
                counts["to_score"],
                scorable,
            )

    def result(self) -> DataFrame:
        return self.enriched.read().filter("run_id = 'stream'")

    def _score(self, pending: DataFrame, row_count: int, scorable: DataFrame) -> None:
        ids = pending.select("ticket_id")
        transcripts = current_tickets(
            prefilter_by_keys(scorable, ids, row_count), "query_transcript"
        )
        scoring_input = pending.join(transcripts.drop("exported_at"), "ticket_id")
        service = self.service.narrowed(ids, row_count)
        audit_cols = {
            "run_id": F.lit("stream"),
            "saved_at": to_utc_ntz(F.current_timestamp()),
        }
        chunks = service.in_batches(
            scoring_input, row_count, "ticket_id", self.settings
        )
        scored_chunks = score_batches(chunks, self.catalogue, service, self.settings)
        output_chunks = (chunk.withColumns(audit_cols) for chunk in scored_chunks)
        self.enriched.append_all(output_chunks, service.batches_at_once(self.spark))


def _find_tickets_to_process(
    tickets: DataFrame, scorable: DataFrame, results: DataFrame
) -> DataFrame:
    """Return tickets that need scoring (`to_score`) or whose streamed result has a stale snapshot."""
    snapshot_at = F.when(F.col("run_id") == "stream", F.col("exported_at")).alias(
        "shown_at"
    )
    result_status = results.select(
        "ticket_id", snapshot_at, *resolve_derived_columns("classified")
    )
    ready = scorable.select("ticket_id", F.lit(True).alias("ready")).distinct()
    to_score = F.expr("ready IS TRUE AND shown_at IS NULL AND classified IS NOT TRUE")
    return (
        tickets.join(result_status, "ticket_id", "left")
        .join(ready, "ticket_id", "left")
        .filter(to_score | (F.col("shown_at") < F.col("exported_at")))
        .select("ticket_id", *_TICKET_COLUMNS, to_score.alias("to_score"))
    )
