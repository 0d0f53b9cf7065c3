"""Queries that build the dashboard panels from a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deskloom.functions.scores import EXPERIENCE, QUALITY, SENTIMENT
from deskloom.plans.current import current_results
from deskloom.plans.dashboard import figures, lists, rankings, snapshot
from deskloom.sources.tables import read_optional_table, read_table, read_tables
from deskloom.sources.workspace import output_folder

# Default search terms for `feature_request_search`.
SAVED_SEARCHES = ("export", "Sign-On", "80%", "ZEPHRÄ")


def ticket_analysis_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw results into typed date, week, flag, sentiment, customer and duration columns."""
    typed_cols = (
        "created",
        "week",
        "flagged",
        "sentiment_value",
        "customer",
        "seconds",
    )
    df = _read_current_results(spark, data_dir, *typed_cols).drop("saved_at")
    return df.withColumnsRenamed(
        {"sentiment_value": "sentiment_num", "seconds": "ttc_seconds"}
    )


def dashboard_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all dashboard panels and return the headline KPIs."""
    results, tickets = read_tables(spark, data_dir, "ticket_results", "tickets")
    notes = read_optional_table(spark, data_dir, "meeting_notes")
    path = output_folder(spark, "dashboard", output)
    snapshot.build_dashboard(results, notes, path, tickets)
    return snapshot.read_panel(spark, path, "headline")


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline KPIs for every filter combination of priority, channel and ticket owner."""
    columns = (
        *figures.CUBE_DIMENSIONS,
        *figures.COUNT_METRICS,
        *figures.AVERAGE_METRICS,
    )
    return figures.cube(_read_current_results(spark, data_dir, *columns))


def weekly_sparklines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets, feature requests and low scores per week."""
    return figures.weekly_counts(
        _read_current_results(spark, data_dir, "week", *figures.COUNT_METRICS)
    )


def weekly_product_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per week by product quality."""
    return figures.weekly_scores(
        _read_current_results(spark, data_dir, "week", QUALITY), QUALITY
    )


def weekly_client_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per week by client experience."""
    return figures.weekly_scores(
        _read_current_results(spark, data_dir, "week", EXPERIENCE), EXPERIENCE
    )


def weekly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per week by customer sentiment."""
    return figures.weekly_scores(
        _read_current_results(spark, data_dir, "week", SENTIMENT), SENTIMENT
    )


def customer_sentiment_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with the highest and lowest average sentiment."""
    return rankings.sentiment_ranking(
        _read_current_results(spark, data_dir, "customer", "sentiment_value")
    )


def customer_speed_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose tickets are closed fastest and slowest."""
    tickets = read_table(spark, data_dir, "tickets")
    df = rankings.with_percentile(
        _read_current_results(spark, data_dir, "customer"), tickets
    )
    return rankings.speed_ranking(df)


def feature_request_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate all feature requests, 20 per page."""
    return lists.paginate_requests(
        _read_current_results(spark, data_dir, *lists.REQUEST_COLUMNS)
    )


def feature_request_search(
    spark: SparkSession, data_dir: str, texts: Sequence[str] = SAVED_SEARCHES
) -> DataFrame:
    """Find the feature requests that contain each search term."""
    return lists.search_requests(
        _read_current_results(spark, data_dir, *lists.REQUEST_COLUMNS), texts
    )


def meeting_notes_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format meeting notes for display, with follow-up status and links."""
    return lists.build_meeting_table(
        read_optional_table(spark, data_dir, "meeting_notes")
    )


def _read_current_results(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return current_results(read_table(spark, data_dir, "ticket_results"), *columns)
