"""Resumable batch job that scores a ticket export into the enriched table."""

import logging
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskloom.functions.scores import PERCENTILE
from deskloom.functions.times import to_utc_ntz
from deskloom.operators.percentiles import compute_exact_scale
from deskloom.plans.current import resolve_derived_columns
from deskloom.plans.intake.exports import latest_records, read_exports, read_tickets
from deskloom.plans.scoring import worklist
from deskloom.plans.scoring.audits import summarize_run
from deskloom.plans.scoring.catalogue import catalogue_text, read_products
from deskloom.plans.scoring.enriched import (
    resolve_csv_results_path,
    enriched_table,
    read_results,
    take_over,
)
from deskloom.plans.scoring.replies import ADDED_COLUMNS, score_batches
from deskloom.plans.scoring.settings import ScoringSettings
from deskloom.services.base import TextService
from deskloom.session import run_concurrently
from deskloom.sources import filesystem
from deskloom.sources.batch_table import BatchTable, publish
from deskloom.sources.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    scratch_scope,
)

log = logging.getLogger(__name__)

_RESERVED_COLUMNS = (
    *ADDED_COLUMNS,
    *(
        "prompt",
        "answered",
        "reply_text",
        "origin",
        "run_id",
        "run_order",
        "saved_at",
        PERCENTILE,
    ),
)


@dataclass(frozen=True)
class ScoringRun:
    """A run's output: all `results`, the rows it `scored`, a results summary and ticket counts."""

    results: DataFrame
    scored: DataFrame
    summary: DataFrame
    loaded: int
    already_done: int
    blank: int
    processed: int


def score_tickets(
    spark: SparkSession, service: TextService, **settings: Any
) -> ScoringRun:
    """Score the unfinished tickets and upsert them into the enriched table.

    See `ScoringSettings` for the keyword arguments. Each batch is committed as soon as it is
    scored, so an interruption loses at most one batch of paid requests. Rows retain all ticket
    columns; any that collide with a result column, such as `status`, are prefixed with `ticket_`.
    """
    config = ScoringSettings.of(**settings)
    config = replace(config, output=service.folder_for(config.output))
    table = enriched_table(spark, config.output)
    with scratch_scope():
        counts, processed = _score_pending(spark, service, config, table)
        results = table.read()
        summary = publish(summarize_run(results), f"{config.output}/summary")
    run_counts = sum(counts.values()), counts["done"], counts["skipped"], processed
    log.info("tickets: %d loaded, %d already done, %d blank, %d processed", *run_counts)
    return ScoringRun(
        results, results.filter(F.col("run_id") == config.run_id), summary, *run_counts
    )


def _score_pending(
    spark: SparkSession,
    service: TextService,
    settings: ScoringSettings,
    table: BatchTable,
) -> tuple[dict[str, int], int]:
    tickets = _read_tickets(spark, settings)
    products = read_products(
        spark,
        settings.products,
        settings.product_name_column,
        settings.product_category_column,
    )
    catalogue, (states, counts) = run_concurrently(
        spark,
        lambda: catalogue_text(products, settings.max_products),
        lambda: _ticket_states(tickets, table, settings),
    )
    scale = compute_exact_scale(states, "seconds")
    queue, queue_size = _build_queue(states, counts, settings)
    service = service.narrowed(queue.select("ticket_id"), queue_size)

    audit_columns = {
        "run_id": F.lit(settings.run_id),
        "saved_at": to_utc_ntz(F.current_timestamp()),
    }
    pending = worklist.queued_tickets(tickets, queue, queue_size, scale)
    batches = service.in_batches(pending, queue_size, "ticket_id", settings)
    scored = score_batches(batches, catalogue, service, settings)
    output_batches = (batch.withColumns(audit_columns) for batch in scored)
    if not settings.resume and not table.find(settings.run_id):
        table.replace(next(output_batches), settings.run_id)
    if queue_size:
        table.append_all(output_batches, service.batches_at_once(spark))
    return counts, queue_size


def _read_tickets(spark: SparkSession, settings: ScoringSettings) -> DataFrame:
    if settings.tickets_format == "csv":
        records, counts = materialize_with_metrics(
            read_exports(spark, settings.tickets, settings.headers),
            rejected=F.expr("count_if(status LIKE 'bad%')"),
        )
        if counts["rejected"]:
            log.warning("%d broken files or records are left out", counts["rejected"])
        return materialize(latest_records(records))
    tickets = read_tickets(spark, settings.tickets)
    return tickets.withColumnsRenamed(
        {name: f"ticket_{name}" for name in _RESERVED_COLUMNS}
    )


def _ticket_states(
    tickets: DataFrame, table: BatchTable, settings: ScoringSettings
) -> tuple[DataFrame, dict[str, int]]:
    """Return the worklist and its counts by state, using the stored rows relevant to this run."""
    stored_path = settings.stored_results if settings.resume else None
    if stored_path and filesystem.exists(table.spark, stored_path):
        # The CSV import already deduplicates by ticket.
        is_unique = resolve_csv_results_path(table.spark, stored_path) is not None
        take_over(
            table, read_results(table.spark, stored_path, settings.headers), is_unique
        )
    is_current_run = F.col("run_id").eqNullSafe(settings.run_id)
    stored = table.read() if settings.resume else table.read().filter(is_current_run)
    states = worklist.build_worklist(
        tickets, stored, is_current_run | resolve_derived_columns("classified")[0]
    )
    return materialize_with_metrics(states, **worklist.state_counts())


def _build_queue(
    states: DataFrame, counts: dict[str, int], settings: ScoringSettings
) -> tuple[DataFrame, int]:
    """Return the ticket IDs to score, each with its output row's `origin`, and their count."""
    pending_filter = "state IN ('retry', 'fresh')"
    origin = F.expr("if(state = 'retry', 'replaced', 'inserted') AS origin")
    if settings.limit is None:
        return (
            states.filter(pending_filter).select("ticket_id", origin),
            counts["retry"] + counts["fresh"],
        )
    # Commit the selection under the run ID so a restart reuses it instead of picking more tickets.
    path = f"{settings.output}/chosen"
    selection_table = BatchTable(
        states.sparkSession, path, "ticket_id bigint, run_order int"
    )
    selected = worklist.next_unfinished(states, settings.limit).select(
        "ticket_id", "run_order"
    )
    remaining = states.filter(pending_filter).join(
        selection_table.replace(selected, settings.run_id), "ticket_id"
    )
    return materialize_with_count(remaining.select("ticket_id", origin, "run_order"))
