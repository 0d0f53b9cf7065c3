"""Estimate the sentiment of a whole export from a scored random sample."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskloom.functions.scores import SENTIMENT, VALID_SCORES
from deskloom.plans.current import scorable_tickets, build_speed_scale
from deskloom.plans.scoring.catalogue import catalogue_text
from deskloom.plans.scoring.enriched import ENRICHED_SCHEMA
from deskloom.plans.scoring.replies import score_batches
from deskloom.plans.scoring.worklist import queued_tickets
from deskloom.services.base import ModelSettings, TextService
from deskloom.session import run_concurrently
from deskloom.sources.batch_table import BatchTable
from deskloom.sources.workspace import (
    materialize,
    materialize_with_count,
    scratch_scope,
)


def estimate_sentiment(
    tickets: DataFrame,
    products: DataFrame,
    service: TextService,
    folder: str,
    settings: ModelSettings = ModelSettings(),
    sample_size: int = 3000,
    seed: int = 0,
) -> DataFrame:
    """Score a simple random sample into the `sample` table and return each sentiment's share.

    Tickets already in the table are not rescored, even if the sample size is increased.
    """
    spark = tickets.sparkSession
    path = f"{service.folder_for(folder)}/sample"
    table = BatchTable(spark, path, ENRICHED_SCHEMA, open_schema=True)
    scale, catalogue, (sampled_ids, population_size) = run_concurrently(
        spark,
        lambda: build_speed_scale(tickets),
        lambda: catalogue_text(products),
        lambda: _sample_ticket_ids(tickets, sample_size, seed),
    )
    with scratch_scope():
        queue, queue_size = materialize_with_count(
            sampled_ids.join(table.read(), "ticket_id", "left_anti")
        )
        if queue_size:
            service = service.narrowed(queue, queue_size)
            sample = queued_tickets(tickets, queue, queue_size, scale)
            batches = service.in_batches(sample, queue_size, "ticket_id", settings)
            scored = score_batches(batches, catalogue, service, settings)
            table.append_all(scored, service.batches_at_once(spark))

    sentiment = F.col(SENTIMENT)
    valid_count = F.count_if(sentiment.isin(*VALID_SCORES[SENTIMENT]))

    def estimate_share(label: str) -> Column:
        return F.struct(
            F.lit(label).alias("sentiment"),
            F.lit(population_size).cast("long").alias("population"),
            F.count("*").alias("sampled"),
            F.try_divide(F.count_if(sentiment == label), valid_count).alias(
                "share_estimate"
            ),
        )

    estimates = F.array(*map(estimate_share, VALID_SCORES[SENTIMENT])).alias(
        "estimates"
    )
    scored = table.read().join(sampled_ids, "ticket_id", "left_semi")
    return scored.agg(estimates).select(F.inline("estimates"))


def _sample_ticket_ids(
    tickets: DataFrame, sample_size: int, seed: int
) -> tuple[DataFrame, int]:
    """Return a uniform sample of scorable ticket IDs and the population size.

    Taking the smallest hashes makes the sample independent of input order and partitioning.
    """
    eligible, population_size = materialize_with_count(
        scorable_tickets(tickets).select("ticket_id")
    )
    sampled_ids = eligible.orderBy(
        F.xxhash64(F.lit(seed), "ticket_id"), "ticket_id"
    ).limit(sample_size)
    return materialize(sampled_ids), population_size
