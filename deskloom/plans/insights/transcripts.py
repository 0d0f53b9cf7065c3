"""Rule-based transcript analysis: speaker attribution and product mentions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskloom.functions.scores import QUALITY
from deskloom.functions.text import has_text
from deskloom.functions.transcripts import (
    AGENT,
    CUSTOMER,
    normalize_transcript,
    extract_customer_messages,
    last_speaker,
    split_turns,
)
from deskloom.operators.lookup import skew_aware_join
from deskloom.operators.substrings import find_substrings_aho_corasick
from deskloom.plans.current import current_results, current_tickets, scorable_tickets
from deskloom.sources.workspace import materialize_with_metrics


def customer_side(tickets: DataFrame) -> DataFrame:
    """Extract each ticket's message counts, customer text and last speaker."""
    lines = F.col("lines")
    customer_turns = F.col("own")
    return (
        scorable_tickets(tickets, "query_transcript")
        .withColumn("lines", normalize_transcript("query_transcript"))
        .withColumn("own", split_turns(lines, CUSTOMER))
        .select(
            "ticket_id",
            (F.size(customer_turns) - 1).alias("customer_messages"),
            (F.size(split_turns(lines, AGENT)) - 1).alias("agent_messages"),
            F.array_join(extract_customer_messages(customer_turns), "\n").alias(
                "customer_text"
            ),
            last_speaker(customer_turns).alias("last_speaker"),
        )
    )


def extract_product_mentions(products: DataFrame) -> Column:
    """Return the lowercase product `names` in a transcript, matched case-insensitively in one pass.

    The product list does not grow with ticket volume, so it is collected on the driver and sent
    to the tasks as a single Aho-Corasick automaton.
    """
    names = [name for (name,) in products.select("name").distinct().collect()]
    return find_substrings_aho_corasick(F.lower("query_transcript"), names).alias(
        "names"
    )


def compute_product_metrics(
    tickets: DataFrame, results: DataFrame, products: DataFrame
) -> DataFrame:
    """Count the tickets mentioning each product, by quality score and feature request."""
    unique_products = _deduplicate_products(products)
    quality_counts = [
        F.count_if(F.col(QUALITY) == score).alias(score.lower())
        for score in ("High", "Medium", "Low")
    ]
    counts = (
        current_tickets(tickets, extract_product_mentions(unique_products))
        .select("ticket_id", F.explode("names").alias("name"))
        .join(current_results(results, QUALITY, "flagged"), "ticket_id", "left")
        .groupBy("name")
        .agg(
            F.count("*").alias("mentions"),
            *quality_counts,
            F.count_if("flagged").alias("feature_requests")
        )
    )
    metrics = unique_products.join(counts, "name", "left").drop("name").fillna(0)
    return metrics.withColumn(
        "low_share", F.expr("try_divide(low, high + medium + low)")
    )


def detect_incidents(
    tickets: DataFrame,
    results: DataFrame,
    products: DataFrame,
    baseline_days: int = 28,
    min_tickets: int = 5,
    min_ratio: int = 4,
) -> DataFrame:
    """Detect ticket volume spikes per product and group consecutive spike days into incidents.

    A spike day has at least `min_tickets` tickets and at least `min_ratio` times the daily mean of
    the preceding `baseline_days`. The whole baseline must fall within the tickets' date range.
    Windows run over daily counts, so each product's partition has at most one row per day.
    """
    unique_products = _deduplicate_products(products)
    latest_tickets = current_tickets(
        tickets, "created", "customer", extract_product_mentions(unique_products)
    )
    tickets_with_day, bounds = materialize_with_metrics(
        latest_tickets.withColumn("day", F.unix_date(F.to_date("created"))),
        first=F.min("day"),
    )
    mentions = tickets_with_day.select(
        "ticket_id", "day", "customer", F.explode("names").alias("name")
    )

    day = F.col("day")
    daily_count = F.col("count")
    baseline_total = F.col("earlier")
    product_window = Window.partitionBy("name").orderBy("day")
    trailing_sum = F.zeroifnull(
        F.sum("count").over(product_window.rangeBetween(-baseline_days, -1))
    )
    spike_days = (
        mentions.groupBy("name", "day")
        .count()
        .withColumn("earlier", trailing_sum)
        .filter(
            (daily_count >= min_tickets)
            & (daily_count * baseline_days >= min_ratio * baseline_total)
        )
        .filter(day >= F.lit(bounds["first"]) + baseline_days)
        .select(
            "name",
            "day",
            "earlier",
            (day - F.row_number().over(product_window)).alias("run"),
        )
    )
    incidents = (
        skew_aware_join(mentions, spike_days, ["name", "day"], "inner")
        .join(current_results(results, "is_low_quality"), "ticket_id", "left")
        .groupBy("name", "run")
        .agg(
            F.date_from_unix_date(F.min(day)).alias("first_date"),
            F.date_from_unix_date(F.max(day)).alias("last_date"),
            (F.min_by(baseline_total, day) / baseline_days).alias("baseline"),
            F.count("*").alias("tickets"),
            F.count_distinct("customer").alias("customers"),
            F.count_if("is_low_quality").alias("low_quality"),
        )
    )
    return unique_products.join(incidents, "name").drop("name", "category", "run")


def _deduplicate_products(products: DataFrame) -> DataFrame:
    """Deduplicate by product name, keeping the first category and adding a lowercase `name`."""
    return (
        products.filter(has_text("product_name"))
        .groupBy("product_name")
        .agg(F.min_by("category", "line_no").alias("category"))
        .withColumn("name", F.lower("product_name"))
    )
