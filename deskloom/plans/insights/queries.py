"""Entry points that run the insight queries against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from deskloom.plans.insights import (
    accounts,
    customers,
    estimates,
    follow_through,
    transcripts,
    workload,
)
from deskloom.sources.tables import read_table, read_tables


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with ticket and meeting follow-up metrics."""
    return customers.build_scorecard(
        *read_tables(spark, data_dir, "ticket_results", "meeting_notes")
    )


def customer_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's rolling four-week sentiment and flag when it turns negative."""
    return customers.sentiment_trend(read_table(spark, data_dir, "ticket_results"))


def monthly_customer_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top and bottom customers by sentiment, with their prior-month rank."""
    return customers.monthly_rankings(read_table(spark, data_dir, "ticket_results"))


def repeat_ticket_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize repeat tickets by customer and report each session's first and last sentiment."""
    return customers.sessionize_tickets(read_table(spark, data_dir, "ticket_results"))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve company name variants into accounts using shared contact addresses."""
    return accounts.identity_groups(
        *read_tables(spark, data_dir, "tickets", "contacts")
    )


def account_sentiment_ranking(
    spark: SparkSession, data_dir: str, min_tickets: int = 3
) -> DataFrame:
    """Return the top and bottom accounts by sentiment, aggregated across name variants."""
    tables = read_tables(spark, data_dir, "ticket_results", "tickets", "contacts")
    return accounts.account_ranking(*tables, min_tickets)


def adjusted_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose sentiment into customer and ticket owner effects."""
    return accounts.adjusted_sentiment(read_table(spark, data_dir, "ticket_results"))


def sentiment_around_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a customer's sentiment in the four weeks before and after each meeting."""
    notes, results = read_tables(spark, data_dir, "meeting_notes", "ticket_results")
    return follow_through.sentiment_around(notes, results)


def unhappy_tickets_last_meeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last meeting's owner and follow-up status per negative or low-experience ticket."""
    results, notes = read_tables(spark, data_dir, "ticket_results", "meeting_notes")
    return follow_through.match_negative_tickets_to_last_meeting(results, notes)


def follow_up_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending follow-ups per owner."""
    return follow_through.count_pending_follow_ups(
        read_table(spark, data_dir, "meeting_notes")
    )


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of open tickets per day."""
    return workload.open_backlog(read_table(spark, data_dir, "tickets"))


def speed_band_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare experience and sentiment across ticket speed bands."""
    return workload.experience_by_speed(
        *read_tables(spark, data_dir, "tickets", "ticket_results")
    )


def customer_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the customer's messages from each transcript."""
    return transcripts.customer_side(read_table(spark, data_dir, "tickets"))


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quality scores and feature requests by the products mentioned in transcripts."""
    tables = read_tables(spark, data_dir, "tickets", "ticket_results", "products")
    return transcripts.compute_product_metrics(*tables)


def product_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ticket volume spikes per product and count the affected customers."""
    tables = read_tables(spark, data_dir, "tickets", "ticket_results", "products")
    return transcripts.detect_incidents(*tables)


def speed_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticket's speed percentile from a quantile sketch."""
    return estimates.estimate_speed_percentiles(read_table(spark, data_dir, "tickets"))


def close_time_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time-to-close quantiles, by week and overall."""
    return estimates.estimate_close_time_quantiles(
        read_table(spark, data_dir, "tickets")
    )


def distinct_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active customers by week, over four weeks and to date."""
    return estimates.estimate_distinct_customers(read_table(spark, data_dir, "tickets"))


def heavy_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter customers by their share of low-experience tickets."""
    return estimates.find_heavy_hitter_customers(
        read_table(spark, data_dir, "ticket_results")
    )
