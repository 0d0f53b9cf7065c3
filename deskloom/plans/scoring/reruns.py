"""Rerun scoring until every ticket is classified or reaches the run limit."""

import logging
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from deskloom.functions.scores import EXPERIENCE, PERCENTILE
from deskloom.functions.text import has_text
from deskloom.operators.percentiles import compute_exact_scale
from deskloom.plans.current import current_tickets, scorable_tickets
from deskloom.plans.scoring.catalogue import catalogue_text
from deskloom.plans.scoring.replies import SCORE_COLUMNS, score_batches
from deskloom.services.base import ModelSettings, TextService
from deskloom.session import run_concurrently
from deskloom.sources.batch_table import BatchTable
from deskloom.sources.tables import string_columns_ddl
from deskloom.sources.workspace import (
    materialize_with_count,
    materialize_with_metrics,
    observe_metrics,
    scratch_scope,
)

log = logging.getLogger(__name__)

_SCHEMA = (
    f"ticket_id bigint, runs int, requests int, classified boolean, {PERCENTILE} double, "
    f"query_transcript string, {string_columns_ddl(SCORE_COLUMNS)}"
)
_PASSTHROUGH_COLUMNS = ("ticket_id", "query_transcript", PERCENTILE)
_RESUME_COLUMNS = (*_PASSTHROUGH_COLUMNS, "runs", "requests AS spent")


@scratch_scope()
def rerun_until_classified(
    tickets: DataFrame,
    products: DataFrame,
    service: TextService,
    folder: str,
    settings: ModelSettings = ModelSettings(),
    max_runs: int = 4,
) -> DataFrame:
    """Score each ticket until it is classified, up to `max_runs` times.

    Return the latest result per ticket, with cumulative `runs` and `requests`. Unclassified rows
    retain their prompt inputs, so each run reads only the batches committed by the previous one.
    After a restart, the job resumes from each ticket's saved row.
    """
    spark = tickets.sparkSession
    table = BatchTable(
        spark, f"{service.folder_for(folder)}/results", _SCHEMA, key=["ticket_id"]
    )
    needs_retry = ~F.col("classified") & (F.col("runs") < max_runs)
    catalogue, (pending, pending_count) = run_concurrently(
        spark,
        lambda: catalogue_text(products),
        lambda: _get_pending_tickets(tickets, table, needs_retry),
    )
    is_classified = has_text(EXPERIENCE)
    progress_columns = {
        "runs": F.col("runs") + 1,
        "requests": F.expr("spent + requests"),
        "classified": is_classified,
        "query_transcript": F.when(~is_classified, F.col("query_transcript")),
    }
    for run in range(1, max_runs + 1):
        if not pending_count:
            break
        if run == 2:
            service = service.narrowed(
                pending.select("ticket_id"), pending_count
            ).settled()
        prior_requests = pending.select("ticket_id", "spent")
        run_service = service.continued(prior_requests) if table.batches else service
        prior_batch_count, observations = len(table.batches), []
        batches = run_service.in_batches(pending, pending_count, "ticket_id", settings)
        scored = score_batches(batches, catalogue, run_service, settings)
        updates = (
            batch.withColumns(progress_columns).drop("spent") for batch in scored
        )
        table.append_all(
            _track_batch_counts(updates, needs_retry, observations),
            run_service.batches_at_once(spark),
        )
        batch_metrics = [observation.get for observation in observations]
        log.info(
            "run %d leaves %d tickets unclassified",
            run,
            sum(m["left"] for m in batch_metrics),
        )
        pending = (
            table.added_since(prior_batch_count)
            .filter(needs_retry)
            .selectExpr(*_RESUME_COLUMNS)
        )
        pending_count = sum(m["next"] for m in batch_metrics)
    return table.read()


def _track_batch_counts(
    batches: Iterable[DataFrame], needs_retry: Column, observations: list[Observation]
) -> Iterator[DataFrame]:
    """Yield each batch with an observation attached, collecting these in `observations`.

    The `left` metric counts unclassified tickets; `next` counts those to retry in the next run.
    """
    metrics = {
        "left": F.expr("count_if(NOT classified)"),
        "next": F.count_if(needs_retry),
    }
    for batch in batches:
        observed, observation = observe_metrics(batch, **metrics)
        observations.append(observation)
        yield observed


def _get_pending_tickets(
    tickets: DataFrame, table: BatchTable, needs_retry: Column
) -> tuple[DataFrame, int]:
    """Return the tickets that have no saved row or need a retry, and their count."""
    durations, counts = materialize_with_metrics(
        current_tickets(tickets, "seconds", "has_transcript"),
        scorable=F.count_if("has_transcript"),
    )
    scorable = scorable_tickets(tickets, "query_transcript", "seconds")
    ranked = compute_exact_scale(durations, "seconds").rank(
        scorable, F.col("seconds"), PERCENTILE
    )
    initial = ranked.selectExpr(*_PASSTHROUGH_COLUMNS, "0 AS runs", "0 AS spent")
    if not table.batches:
        return initial, counts["scorable"]
    resumed = table.read().filter(needs_retry).selectExpr(*_RESUME_COLUMNS)
    return materialize_with_count(
        initial.join(table.read(), "ticket_id", "left_anti").union(resumed)
    )
