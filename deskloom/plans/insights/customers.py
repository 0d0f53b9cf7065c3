"""Per-customer metrics, overall and over time.

Tickets can be heavily skewed by customer. They are always pre-aggregated by customer and period,
so each customer's window partition has at most one row per period.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskloom.functions.scores import SENTIMENT_THRESHOLDS, sentiment_label
from deskloom.functions.times import (
    SECONDS_PER_HOUR,
    interval_literal,
    truncate_to_month,
    interval_since_epoch,
    week_of,
)
from deskloom.operators.ordering import number_rows
from deskloom.plans.current import current_results
from deskloom.plans.dashboard.figures import (
    AVERAGE_METRICS,
    COUNT_METRICS,
    ticket_counts,
)
from deskloom.plans.dashboard.rankings import TIER_SIZE
from deskloom.plans.meetings.notes import with_derived_note_columns

EPISODE_GAP = timedelta(hours=72)


def build_scorecard(results: DataFrame, notes: DataFrame) -> DataFrame:
    """Join each customer's ticket metrics with their meeting follow-up metrics."""
    latest_results = current_results(
        results, "customer", "created", *COUNT_METRICS, *AVERAGE_METRICS
    )
    ticket_metrics = (
        latest_results.dropna(subset="customer")
        .groupBy("customer")
        .agg(
            *ticket_counts(),
            F.avg("sentiment_value").alias("avg_sentiment"),
            (F.avg("seconds") / SECONDS_PER_HOUR).alias("avg_close_hours"),
            F.max("created").alias("last_created"),
        )
    )
    note_metrics = (
        with_derived_note_columns(notes)
        .dropna(subset="customer")
        .groupBy("customer")
        .agg(
            F.count("*").alias("notes"),
            F.count_if("pending").alias("pending_follow_ups"),
            F.max("day").alias("last_meeting"),
        )
    )
    count_columns = ["tickets", *COUNT_METRICS.values(), "notes", "pending_follow_ups"]
    return ticket_metrics.join(note_metrics, "customer", "full").fillna(
        0, count_columns
    )


def aggregate_sentiment(results: DataFrame, period: Column) -> DataFrame:
    """Count rated `tickets` and sum sentiment `points` by customer and period of `created`."""
    rated = current_results(results, "customer", "created", "sentiment_value").dropna()
    return rated.groupBy("customer", period).agg(
        F.count("*").alias("tickets"), F.sum("sentiment_value").alias("points")
    )


def sentiment_trend(results: DataFrame, weeks: int = 4) -> DataFrame:
    """Compute each customer's rolling mean sentiment over `weeks` weeks and the prior window."""
    customer_window = Window.partitionBy("customer").orderBy(F.unix_date("week"))

    def rolling_avg(offset_weeks: int) -> Column:
        frame = customer_window.rangeBetween(
            -7 * (offset_weeks + weeks - 1), -7 * offset_weeks
        )
        return F.sum("points").over(frame) / F.sum("tickets").over(frame)

    recent_avg = F.col("recent_avg")
    earlier_avg = F.col("earlier_avg")
    neutral_threshold = SENTIMENT_THRESHOLDS[0]
    turned_negative = F.coalesce(
        (recent_avg < neutral_threshold) & (earlier_avg >= neutral_threshold),
        F.lit(False),
    )
    return (
        aggregate_sentiment(results, week_of("created").alias("week"))
        .withColumns({"recent_avg": rolling_avg(0), "earlier_avg": rolling_avg(weeks)})
        .withColumns(
            {"label": sentiment_label(recent_avg), "turned_negative": turned_negative}
        )
        .drop("points")
    )


def monthly_rankings(results: DataFrame, tier_size: int = TIER_SIZE) -> DataFrame:
    """Return each month's top and bottom customers by sentiment, with their prior-month rank."""
    monthly_totals = aggregate_sentiment(
        results, truncate_to_month("created").alias("month_start")
    )
    monthly_averages = monthly_totals.withColumn(
        "avg_sentiment", F.expr("points / tickets")
    ).drop("points")
    order_by = [F.desc("avg_sentiment"), "customer"]
    ranked = number_rows(
        monthly_averages, order_by, "overall_place", ["month_start"], size="customers"
    )

    rank = F.col("overall_place")
    tier = F.when(rank <= tier_size, "top").when(
        rank > F.col("customers") - tier_size, "bottom"
    )
    previous_month = ranked.select(
        F.add_months("month_start", 1).alias("month_start"),
        "customer",
        rank.alias("previous_place"),
        F.col("avg_sentiment").alias("previous_avg"),
    )
    return (
        ranked.withColumn("tier", tier)
        .select(
            "month_start",
            "customer",
            "tier",
            "overall_place",
            "tickets",
            "avg_sentiment",
        )
        .dropna(subset="tier")
        .join(previous_month, ["month_start", "customer"], "left")
    )


def sessionize_tickets(results: DataFrame, gap: timedelta = EPISODE_GAP) -> DataFrame:
    """Find per-customer sessions of two or more tickets, each at most `gap` after the previous one.

    Tickets are pre-aggregated into time buckets of width `gap`. Tickets in the same bucket always
    belong to the same session, so only the buckets need to be sorted and merged.
    """
    columns = ("customer", "created", "sentiment_value", "is_low_experience")
    valid_results = current_results(results, *columns).dropna(
        subset=["customer", "created"]
    )
    sort_keys = ("created", "ticket_id")
    rating = F.when(
        F.isnotnull("sentiment_value"), F.struct(*sort_keys, "sentiment_value")
    )
    time_bucket = F.floor(
        interval_since_epoch(F.col("created")).cast("long") / gap.total_seconds()
    )
    ticket_events = valid_results.select(
        "customer",
        time_bucket.alias("slot"),
        F.struct(*sort_keys).alias("first"),
        F.col("created").alias("ended"),
        F.lit(1).alias("tickets"),
        F.col("is_low_experience").cast("int").alias("low_experience"),
        rating.alias("first_rating"),
        rating.alias("last_rating"),
    )
    aggregations = [
        *[F.min(name).alias(name) for name in ("first", "first_rating")],
        *[F.max(name).alias(name) for name in ("ended", "last_rating")],
        *[F.sum(name).alias(name) for name in ("tickets", "low_experience")],
    ]
    customer_window = Window.partitionBy("customer").orderBy("slot")
    is_new_session = F.col("first.created") > F.lag("ended").over(
        customer_window
    ) + interval_literal(gap)
    return (
        ticket_events.groupBy("customer", "slot")
        .agg(*aggregations)
        .withColumn("after_pause", is_new_session)
        .withColumn("episode", F.count_if("after_pause").over(customer_window))
        .groupBy("customer", "episode")
        .agg(*aggregations)
        .filter("tickets > 1")
        .selectExpr(
            "customer",
            "first.ticket_id AS first_ticket_id",
            "first.created AS started",
            "ended",
            "tickets",
            "low_experience",
            "first_rating.sentiment_value AS first_sentiment",
            "last_rating.sentiment_value AS last_sentiment",
        )
    )
