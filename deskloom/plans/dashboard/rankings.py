"""Top and bottom customers by sentiment and time to close."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskloom.functions.numbers import rounded_ratio
from deskloom.functions.scores import (
    PERCENTILE,
    SENTIMENT_VALUES,
    sentiment_label,
    speed_label,
)
from deskloom.operators.ranking import top_and_bottom
from deskloom.plans.current import ticket_speeds

TIER_SIZE = 3


def sentiment_points() -> Column:
    """Sum a row's `positive`, `neutral` and `negative` counts, weighted by sentiment value."""
    return sum(F.col(name) * value for name, value in SENTIMENT_VALUES.items())


def sentiment_counts(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Count rated `tickets` per customer, broken down into `positive`, `neutral` and `negative`."""
    value = F.col("sentiment_value")
    counts = [
        F.count_if(value == points).alias(name)
        for name, points in SENTIMENT_VALUES.items()
    ]
    rated = df.dropna(subset=["customer", "sentiment_value"])
    return rated.groupBy("customer", *extra_keys).agg(
        F.count("*").alias("tickets"), *counts
    )


def sentiment_tiers(counts: DataFrame, tier_size: int = TIER_SIZE) -> DataFrame:
    """Rank `counts` by average sentiment, returning the highest as `top` and lowest as `bottom`."""
    average = F.col("avg_sentiment")
    ticket_count = F.col("tickets")
    averaged = counts.withColumn("avg_sentiment", sentiment_points() / ticket_count)
    rounded_avg = rounded_ratio(100 * sentiment_points(), ticket_count) / 100
    ranked = top_and_bottom(averaged, -average, "customer", tier_size)
    return ranked.withColumns(
        {"avg_display": rounded_avg, "label": sentiment_label(average)}
    )


def sentiment_ranking(df: DataFrame, tier_size: int = TIER_SIZE) -> DataFrame:
    """Return the customers with the highest and lowest average sentiment."""
    return sentiment_tiers(sentiment_counts(df), tier_size)


def with_percentile(df: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add each ticket's speed percentile, dropping results with no matching current ticket."""
    return df.join(ticket_speeds(tickets).drop("seconds"), "ticket_id")


def speed_ranking(df: DataFrame, tier_size: int = TIER_SIZE) -> DataFrame:
    """Rank customers by mean speed percentile, with the fastest as `top` and slowest as `bottom`.

    Percentiles are summed as integer tenths so that equal means tie exactly.
    """
    tenths = F.rint(F.col(PERCENTILE) * 10).cast("long")
    customers = (
        df.dropna(subset="customer")
        .select("customer", tenths.alias("tenths"))
        .groupBy("customer")
        .agg(F.count("tenths").alias("tickets"), F.sum("tenths").alias("tenths"))
        .filter("tickets > 0")
        .withColumn("avg_percentile", F.expr("tenths / (10 * tickets)"))
    )
    average = F.col("avg_percentile")
    rounded_avg = rounded_ratio(F.col("tenths"), F.col("tickets")) / 10
    ranked = top_and_bottom(customers, average, "customer", tier_size)
    return ranked.withColumns(
        {"avg_display": rounded_avg, "label": speed_label(average)}
    ).drop("tenths")
