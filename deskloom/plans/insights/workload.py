"""Help desk workload and customer experience metrics based on time to close."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskloom.functions.scores import EXPERIENCE, PERCENTILE, speed_label, valid_score
from deskloom.functions.times import SECONDS_PER_DAY, interval_since_epoch
from deskloom.plans.current import current_results, current_tickets
from deskloom.plans.dashboard.rankings import with_percentile


def open_backlog(tickets: DataFrame) -> DataFrame:
    """Compute daily opened and closed ticket counts, end-of-day backlog and peak backlog.

    Open and close events are pre-aggregated per second, so the intraday running total covers at
    most 86,400 rows, and the unpartitioned window has one row per day.
    """
    opened_at = interval_since_epoch(F.col("created")).cast("long")
    events = F.posexplode(F.array(opened_at, opened_at + F.col("seconds"))).alias(
        "is_close", "second"
    )
    per_second_counts = (
        current_tickets(tickets, "created", "seconds")
        .dropna()
        .select(events)
        .groupBy("second")
        .agg(
            F.expr("count_if(is_close = 0) AS opened"),
            F.expr("count_if(is_close = 1) AS closed"),
        )
        .withColumn("day", F.floor(F.col("second") / SECONDS_PER_DAY))
    )
    net_change = F.col("opened") - F.col("closed")
    daily_counts = (
        per_second_counts.withColumn(
            "rise", F.sum(net_change).over(Window.partitionBy("day").orderBy("second"))
        )
        .groupBy("day")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("closed").alias("closed"),
            F.max("rise").alias("rise"),
            F.min("second").alias("first_second"),
        )
        .withColumn("open_at_end", F.sum(net_change).over(Window.orderBy("day")))
    )
    # The carried-over backlog is a candidate peak only if no event occurs exactly at midnight.
    start_of_day_delta = F.when(
        F.col("first_second") > F.col("day") * SECONDS_PER_DAY, 0
    )
    peak = F.col("open_at_end") - net_change + F.greatest("rise", start_of_day_delta)
    date = F.date_from_unix_date(F.col("day").cast("int")).alias("backlog_date")
    return daily_counts.select(
        date, "opened", "closed", "open_at_end", peak.alias("peak_open")
    )


def experience_by_speed(tickets: DataFrame, results: DataFrame) -> DataFrame:
    """Compute ticket count, share of band and mean sentiment by speed band and experience."""
    experience = valid_score(F.col(EXPERIENCE), EXPERIENCE).alias("experience")
    rated = current_results(results, experience, "sentiment_value").dropna(
        subset="experience"
    )
    speed_band = F.coalesce(speed_label(F.col(PERCENTILE)), F.lit("Unknown")).alias(
        "speed_band"
    )
    metrics = (
        with_percentile(rated, tickets)
        .groupBy(speed_band, "experience")
        .agg(
            F.count("*").alias("tickets"),
            F.avg("sentiment_value").alias("avg_sentiment"),
        )
    )
    share = F.col("tickets") / F.sum("tickets").over(Window.partitionBy("speed_band"))
    return metrics.select(
        "speed_band",
        "experience",
        "tickets",
        share.alias("band_share"),
        "avg_sentiment",
    )
