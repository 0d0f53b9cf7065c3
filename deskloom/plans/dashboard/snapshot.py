"""Build all dashboard panels from a consistent snapshot of the inputs."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskloom.functions.scores import (
    EXPERIENCE,
    PERCENTILE,
    QUALITY,
    SENTIMENT,
    VALID_SCORES,
)
from deskloom.plans.current import current_results
from deskloom.plans.dashboard import figures, lists, rankings
from deskloom.plans.intake.exports import read_tickets
from deskloom.session import run_concurrently
from deskloom.sources.batch_table import has_batches, publish_folder, published_folder
from deskloom.sources.tables import SCHEMAS, empty_table
from deskloom.sources.workspace import materialize, scratch_scope

_FRAME_COLUMNS = dict.fromkeys(
    (
        "week",
        "customer",
        *figures.COUNT_METRICS,
        *figures.AVERAGE_METRICS,
        *VALID_SCORES,
        *lists.REQUEST_COLUMNS,
    )
)


def build_dashboard(
    results: DataFrame,
    notes: DataFrame | None,
    path: str,
    tickets: DataFrame | None = None,
    links: lists.LinkTemplates = lists.LinkTemplates(),
) -> None:
    """Write all panels and publish them atomically as one snapshot.

    Results are read and deduplicated once, then the panels are built concurrently. Speed
    percentiles are recomputed from `tickets` if given; otherwise `results` must contain them.
    """
    spark = results.sparkSession
    notes = empty_table(spark, SCHEMAS["meeting_notes"]) if notes is None else notes
    columns = [*_FRAME_COLUMNS, PERCENTILE] if tickets is None else _FRAME_COLUMNS

    def write_panel(builder: Callable[[], DataFrame], folder: str) -> None:
        builder().write.parquet(folder)

    def write_panels(folder: str) -> None:
        builders = _panel_builders(
            materialize(current_results(results, *columns)), tickets, notes, links
        )
        run_concurrently(
            spark,
            *[
                partial(write_panel, builders[name], f"{folder}/{name}")
                for name in builders
            ],
        )

    with scratch_scope():
        publish_folder(spark, write_panels, path)


def read_stream_tickets(spark: SparkSession, scored_dir: str) -> DataFrame | None:
    """Read tickets from a scoring stream's output, or return None if it has no ticket batches."""
    return (
        read_tickets(spark, scored_dir)
        if has_batches(spark, f"{scored_dir}/tickets")
        else None
    )


def read_panel(spark: SparkSession, path: str, panel: str) -> DataFrame:
    """Read one panel from the latest snapshot."""
    return spark.read.parquet(f"{published_folder(spark, path)}/{panel}")


def read_ticket_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest ticket panels in long format: `panel`, `item`, `measure` and `figure`."""

    def unpivot_panel(
        title: str, panel: str, item: Column, *measures: str
    ) -> DataFrame:
        df = read_panel(spark, path, panel)
        measures = measures or [name for name, dtype in df.dtypes if dtype == "bigint"]
        measure_cols = [F.col(name).cast("double") for name in measures]
        wide_df = df.select(
            F.lit(title).alias("panel"), item.alias("item"), *measure_cols
        )
        return wide_df.unpivot(["panel", "item"], None, "measure", "figure")

    week_key = F.col("week").cast("string")
    rank_key = F.concat_ws(":", "tier", "place", "customer")
    kpi_cols = (
        "total_tickets",
        *figures.COUNT_METRICS.values(),
        "avg_sentiment",
        "avg_close_hours",
    )
    panels = [
        ("dashboard_snapshot", "headline", F.lit("all"), *kpi_cols),
        ("weekly_sparklines", "weekly_counts", week_key),
        ("weekly_product_quality", "weekly_quality", week_key),
        ("weekly_client_experience", "weekly_experience", week_key),
        ("weekly_sentiment", "weekly_sentiment", week_key),
        (
            "customer_sentiment_ranking",
            "sentiment_ranking",
            rank_key,
            "tickets",
            "avg_sentiment",
        ),
        (
            "customer_speed_ranking",
            "speed_ranking",
            rank_key,
            "tickets",
            "avg_percentile",
        ),
    ]
    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(unpivot_panel, *p) for p in panels]),
    )


def _panel_builders(
    df: DataFrame,
    tickets: DataFrame | None,
    notes: DataFrame,
    links: lists.LinkTemplates,
) -> dict[str, Callable[[], DataFrame]]:
    def get_results_with_percentile() -> DataFrame:
        return df if tickets is None else rankings.with_percentile(df, tickets)

    # One row per week fits in a single partition, so the panels built from it need no shuffle.
    weekly = materialize(figures.weekly_totals(df)).coalesce(1)
    return {
        "speed_ranking": lambda: rankings.speed_ranking(get_results_with_percentile()),
        "feature_requests": lambda: lists.paginate_requests(df),
        "meetings": lambda: lists.build_meeting_table(notes, links),
        "sentiment_ranking": lambda: rankings.sentiment_ranking(df),
        "headline": lambda: figures.headline(weekly, notes),
        "weekly_counts": lambda: figures.weekly_counts(weekly),
        "weekly_quality": lambda: figures.weekly_scores(weekly, QUALITY),
        "weekly_experience": lambda: figures.weekly_scores(weekly, EXPERIENCE),
        "weekly_sentiment": lambda: figures.weekly_scores(weekly, SENTIMENT),
    }
