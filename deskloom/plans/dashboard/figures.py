"""Headline KPIs, gauges and weekly time series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskloom.functions import scores
from deskloom.functions.text import is_non_empty
from deskloom.functions.times import SECONDS_PER_HOUR, format_date

# Maps each boolean input column to the metric that counts its true values.
COUNT_METRICS = {
    "flagged": "feature_requests",
    "is_low_quality": "low_quality",
    "is_low_experience": "low_experience",
}
AVERAGE_METRICS = ("sentiment_value", "seconds")
CUBE_DIMENSIONS = ("priority", "channel", "ticket_owner")

_CARDS = ("tickets", *COUNT_METRICS.values())
_SCORE_NAMES = {"Null": "not_relevant"}


def ticket_counts() -> list[Column]:
    """Return the aggregates for the four KPI cards: total `tickets`, then `COUNT_METRICS`."""
    counts = [
        F.count_if(column).alias(metric) for column, metric in COUNT_METRICS.items()
    ]
    return [F.count("*").alias("tickets"), *counts]


def weekly_totals(df: DataFrame) -> DataFrame:
    """Pre-aggregate counts and sums by week, with one extra row for undated results.

    The headline and weekly series accept this in place of the results, so they share one scan.
    """
    score_counts = [
        count
        for score_col in scores.VALID_SCORES
        for count in _score_count_aggregates(score_col)
    ]
    return (
        df.groupBy("week")
        .agg(*_additive_aggregates(), *score_counts)
        .withColumn("_summed", F.lit(True))
    )


def headline(df: DataFrame, notes: DataFrame) -> DataFrame:
    """Return a single row with the KPI cards, both gauges and the meeting count."""
    sentiment = F.col("avg_sentiment") * 50
    close_hours = F.col("avg_close_hours")
    display_cols = {
        "sentiment_gauge": sentiment,
        "sentiment_zone": scores.gauge_zone(
            sentiment, scores.SENTIMENT_GAUGE_THRESHOLDS, False
        ),
        "close_zone": scores.gauge_zone(
            close_hours, scores.CLOSE_HOURS_THRESHOLDS, True
        ),
        "sentiment_display": F.bround(sentiment, 1),
        "close_display": F.bround(close_hours, 1),
        "meetings": notes.agg(F.count("*")).scalar(),
    }
    totals = _summed(df, _additive_aggregates()).agg(*_metrics_from_sums())
    return totals.withColumnRenamed("tickets", "total_tickets").withColumns(
        display_cols
    )


def cube(df: DataFrame) -> DataFrame:
    """Compute counts and averages for every dimension subset, with `rolled_up` as grouping ID.

    Pre-aggregating at the finest grain means the cube's 8x expansion copies groups, not tickets.
    """
    pre_aggregated = df.groupBy(*CUBE_DIMENSIONS).agg(*_additive_aggregates())
    cube_df = pre_aggregated.cube(*CUBE_DIMENSIONS).agg(
        *_metrics_from_sums(), F.grouping_id().cast("int").alias("rolled_up")
    )
    return cube_df.select("rolled_up", *cube_df.columns[:-1])


def weekly_counts(df: DataFrame) -> DataFrame:
    """Return the four KPI counts for each week with results, numbered in order as `place`."""
    weekly = _summed(df.dropna(subset="week"), ticket_counts(), "week")
    row_number = F.row_number().over(Window.orderBy("week")).alias("place")
    return weekly.select("week", row_number, *_CARDS)


def weekly_scores(df: DataFrame, score_col: str) -> DataFrame:
    """Count each valid value of `score_col` per week. Invalid values are not counted."""
    counts = [
        F.col(f"{score_col}_{value}").alias(_SCORE_NAMES.get(value, value.lower()))
        for value in scores.VALID_SCORES[score_col]
    ]
    weekly = _summed(
        df.dropna(subset="week"), _score_count_aggregates(score_col), "week"
    )
    scored = weekly.filter(F.col(f"{score_col}_given") > 0)
    return scored.select(
        "week", format_date("week", "dd MMM").alias("week_label"), *counts
    )


def _summed(df: DataFrame, aggregates: list[Column], *by: str) -> DataFrame:
    """Aggregate `df`, or return it unchanged if `weekly_totals` has already aggregated it."""
    return df if "_summed" in df.columns else df.groupBy(*by).agg(*aggregates)


def _score_count_aggregates(score_col: str) -> list[Column]:
    values = scores.VALID_SCORES[score_col]
    counts = [
        F.count_if(F.col(score_col) == value).alias(f"{score_col}_{value}")
        for value in values
    ]
    return [F.count_if(is_non_empty(score_col)).alias(f"{score_col}_given"), *counts]


def _additive_aggregates() -> list[Column]:
    """Return partial sums and counts that can be rolled up into the KPI counts and averages."""
    sums = [
        F.sum(F.col(name).cast("double")).alias(f"{name}_sum")
        for name in AVERAGE_METRICS
    ]
    counts = [F.count(name).alias(f"{name}_count") for name in AVERAGE_METRICS]
    return [*ticket_counts(), *sums, *counts]


def _metrics_from_sums() -> list[Column]:
    counts = [F.zeroifnull(F.sum(name)).alias(name) for name in _CARDS]
    means = [
        F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))
        for name in AVERAGE_METRICS
    ]
    return [*counts, *_averages(*means)]


def _averages(sentiment: Column, seconds: Column) -> list[Column]:
    """Return the gauge averages, defaulting to neutral sentiment and zero hours when null."""
    return [
        F.coalesce(sentiment, F.lit(1.0)).alias("avg_sentiment"),
        F.coalesce(seconds / SECONDS_PER_HOUR, F.lit(0.0)).alias("avg_close_hours"),
    ]
