"""Score a ticket export and aggregate weekly metrics in one job."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskloom.functions.scores import PERCENTILE
from deskloom.plans.current import resolve_derived_columns
from deskloom.plans.dashboard.figures import COUNT_METRICS, ticket_counts
from deskloom.plans.scoring.runs import score_tickets
from deskloom.services.base import OK, TextService
from deskloom.sources.batch_table import publish


def score_and_report(
    spark: SparkSession, service: TextService, *, output: str, **settings: Any
) -> DataFrame:
    """Score all tickets into `output`, then write the `weekly` table from the stored rows.

    Each output folder corresponds to one run: restarting with the same folder skips all saved
    tickets, including failed ones.
    """
    run = score_tickets(
        spark, service, output=output, run_id="weekly-report", **settings
    )
    scored = run.results.select(
        "status",
        PERCENTILE,
        *resolve_derived_columns("week", "sentiment_value", *COUNT_METRICS),
    )
    ticket_count, *other_counts = ticket_counts()
    weekly = scored.groupBy("week").agg(
        ticket_count,
        F.count_if(F.col("status") != OK).alias("errors"),
        *other_counts,
        F.avg("sentiment_value").alias("avg_sentiment"),
        F.avg(PERCENTILE).alias("avg_percentile"),
    )
    return publish(weekly, f"{service.folder_for(output)}/weekly")
