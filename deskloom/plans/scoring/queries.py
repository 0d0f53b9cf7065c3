"""Entry points for running the scoring jobs on a data folder.

All but `live_model_ticket_scoring` replay the folder's `ticket_replies` as their text service.
"""

import logging
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskloom.functions.prompts import speed_text
from deskloom.functions.scores import EXPERIENCE, FLAG, PERCENTILE, VALID_SCORES
from deskloom.functions.text import trim_whitespace
from deskloom.plans.current import (
    current_results,
    scorable_tickets,
    build_speed_scale,
    ticket_speeds,
)
from deskloom.plans.scoring import (
    audits,
    catalogue,
    csv_export,
    replies,
    upserts,
    usage,
    worklist,
)
from deskloom.plans.scoring.replies import SCORE_COLUMNS
from deskloom.plans.scoring.reruns import rerun_until_classified
from deskloom.plans.scoring.runs import ScoringRun, score_tickets
from deskloom.plans.scoring.sampling import estimate_sentiment
from deskloom.plans.scoring.weekly_report import score_and_report
from deskloom.services.base import ModelSettings
from deskloom.services.configured import configured_model, configured_service
from deskloom.services.hosted import HostedService
from deskloom.services.recorded import RecordedService
from deskloom.session import run_concurrently
from deskloom.sources.batch_table import publish_folder
from deskloom.sources.tables import read_table, read_tables, table_path
from deskloom.sources.workspace import materialize_with_metrics, output_folder

log = logging.getLogger(__name__)


def product_catalogue_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the product list as the catalogue included in scoring prompts."""
    return catalogue.catalogue_row(
        catalogue.read_products(spark, table_path(data_dir, "products"))
    )


def speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ticket, compute the share of tickets closed at least as quickly; lower is faster."""
    speeds = ticket_speeds(read_table(spark, data_dir, "tickets"))
    return speeds.withColumnRenamed("seconds", "ttc_seconds")


def enrichment_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a resumed run would score, retry or skip each ticket."""
    states = worklist.build_worklist(
        *read_tables(spark, data_dir, "tickets", "ticket_results")
    )
    states, counts = materialize_with_metrics(
        states.drop("exported_at", "seconds"), **worklist.state_counts()
    )
    log.info("tickets by state: %s", counts)
    return states


def scoring_run_forecast(
    spark: SparkSession,
    data_dir: str,
    per_minute: float = HostedService.requests_per_minute,
    in_flight: int = HostedService.tasks * HostedService.threads,
) -> DataFrame:
    """Estimate a resumed run's request count and duration in minutes for each model."""
    tables = read_tables(spark, data_dir, "tickets", "ticket_results", "ticket_replies")
    return usage.forecast_run(*tables, per_minute, in_flight)


def classification_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring prompt for each ticket."""
    tickets, products = read_tables(spark, data_dir, "tickets", "products")
    scale, catalogue_text = run_concurrently(
        spark,
        lambda: build_speed_scale(tickets),
        lambda: catalogue.catalogue_text(products),
    )
    scorable = scorable_tickets(tickets, "query_transcript", "seconds")
    ranked = scale.rank(scorable, F.col("seconds"), PERCENTILE)
    return replies.with_prompt(ranked, catalogue_text).select(
        "ticket_id",
        speed_text(F.col(PERCENTILE)).alias("speed_text"),
        F.length(trim_whitespace("query_transcript")).alias("transcript_chars"),
        "prompt",
    )


def model_call_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ticket's request count and backoff time under the retry policy."""
    tickets = scorable_tickets(
        read_table(spark, data_dir, "tickets"), "query_transcript"
    )
    settings = ModelSettings()
    responses = replies.request_scores(
        tickets, "", _build_recorded_service(spark, data_dir), settings
    )
    return usage.summarize_retries(responses, settings)


def classification_reply_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the result fields from every recorded reply, flagging invalid JSON."""
    return replies.parse_recorded_replies(read_table(spark, data_dir, "ticket_replies"))


def ticket_enrichment_full(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score all tickets from scratch and write the enriched table."""
    results = _replay_scoring_run(spark, data_dir, output, resume=False).results
    return results.select("ticket_id", "ticket_name", PERCENTILE, *SCORE_COLUMNS)


def ticket_enrichment_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score and upsert only the tickets not yet classified in the stored results."""
    stored_path = table_path(data_dir, "ticket_results")
    results = _replay_scoring_run(
        spark, data_dir, output, stored_results=stored_path
    ).results
    origin = F.coalesce("origin", F.lit("kept")).alias("origin")
    return results.select(
        "ticket_id", origin, "ticket_name", PERCENTILE, *SCORE_COLUMNS
    )


def ticket_enrichment_trial(
    spark: SparkSession, data_dir: str, output: str | None = None, limit: int = 50
) -> DataFrame:
    """Score up to `limit` unfinished tickets as a low-cost trial of a model."""
    stored_path = table_path(data_dir, "ticket_results")
    run = _replay_scoring_run(
        spark, data_dir, output, stored_results=stored_path, limit=limit
    )
    return run.scored.select("ticket_id", "run_order", PERCENTILE, *SCORE_COLUMNS)


def live_model_ticket_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score all tickets with the hosted model configured in the Spark session.

    Without `spark.deskloom.service.url` this is a dry run: every row has status NOT_SENT.
    """
    paths = _job_paths(spark, data_dir, "live-scoring", output)
    run = score_tickets(
        spark, configured_service(spark), model=configured_model(spark), **paths
    )
    return run.results.select("ticket_id", PERCENTILE, "requests", *SCORE_COLUMNS)


def export_to_weekly_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the export and report weekly counts and averages."""
    paths = _job_paths(spark, data_dir, "weekly-report", output)
    return score_and_report(spark, _build_recorded_service(spark, data_dir), **paths)


def enrichment_reruns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rerun scoring on unclassified tickets, for at most four runs in total."""
    tickets, products = read_tables(spark, data_dir, "tickets", "products")
    folder = output_folder(spark, "reruns", output)
    results = rerun_until_classified(
        tickets, products, _build_recorded_service(spark, data_dir), folder
    )
    return results.select(
        "ticket_id", "runs", "requests", "classified", "status", EXPERIENCE
    )


def sampled_sentiment_estimate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the export's sentiment distribution from a random sample of 3,000 tickets."""
    tickets, products = read_tables(spark, data_dir, "tickets", "products")
    folder = output_folder(spark, "sentiment-sample", output)
    return estimate_sentiment(
        tickets, products, _build_recorded_service(spark, data_dir), folder
    )


def results_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert results into the keyed table by month and return per-commit statistics."""
    folder = output_folder(spark, "results-upsert", output)
    table = upserts.monthly_table(spark, f"{folder}/results")
    upserts.upsert_by_month(read_table(spark, data_dir, "ticket_results"), table)
    return upserts.commit_ledger(table)


def enriched_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the enriched table as CSV files and read them back."""
    enriched = csv_export.enriched_rows(
        *read_tables(spark, data_dir, "ticket_results", "tickets")
    )
    write_csv = partial(csv_export.write_enriched_csv, enriched)
    folder = publish_folder(
        spark, write_csv, output_folder(spark, "enriched-csv", output)
    )
    return csv_export.read_enriched_csv(spark, folder)


def enrichment_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feature requests and occurrences of each score value in the stored results."""
    results = read_table(spark, data_dir, "ticket_results")
    return audits.summarize_run(current_results(results, FLAG, *VALID_SCORES))


def score_domain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid stored score values, which are excluded from all dashboard metrics."""
    return audits.find_invalid_scores(read_table(spark, data_dir, "ticket_results"))


def stale_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the classified results whose ticket was changed or dropped after it was scored."""
    return audits.find_stale_results(
        *read_tables(spark, data_dir, "tickets", "ticket_results")
    )


def rescoring_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the classified tickets and cross-tabulate old and new scores."""
    tickets, results = read_tables(spark, data_dir, "tickets", "ticket_results")
    stored = current_results(results, "classified", *VALID_SCORES).filter("classified")
    to_rescore = scorable_tickets(tickets, "query_transcript").join(
        stored, "ticket_id", "left_semi"
    )
    rescored = replies.score(
        to_rescore, "", _build_recorded_service(spark, data_dir), ModelSettings()
    )
    return audits.agreement(stored, rescored)


def model_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's requests, failures and latency by day."""
    return usage.daily_usage(read_table(spark, data_dir, "ticket_replies"))


def _build_recorded_service(spark: SparkSession, data_dir: str) -> RecordedService:
    return RecordedService(read_table(spark, data_dir, "ticket_replies"))


def _job_paths(
    spark: SparkSession, data_dir: str, job: str, output: str | None
) -> dict[str, str]:
    inputs = {name: table_path(data_dir, name) for name in ("tickets", "products")}
    return {**inputs, "output": output_folder(spark, job, output)}


def _replay_scoring_run(
    spark: SparkSession, data_dir: str, output: str | None, **settings: Any
) -> ScoringRun:
    paths = _job_paths(spark, data_dir, "scoring", output)
    return score_tickets(
        spark, _build_recorded_service(spark, data_dir), **paths, **settings
    )
