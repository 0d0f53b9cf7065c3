"""Approximate metrics computed from mergeable sketches with bounded memory."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskloom.operators.percentiles import compute_approx_scale
from deskloom.plans.current import current_results, current_tickets
from deskloom.sources.workspace import materialize

# Speed band boundaries, the median and the upper tail.
CLOSE_TIME_QUANTILES = {"p33": 0.33, "p50": 0.5, "p66": 0.66, "p95": 0.95}

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# 2 ** 14 HyperLogLog registers give a standard error below 1 percent.
_DISTINCT_PRECISION = 14
# Enough counters to bound each count's error at 0.1 percent of the total.
_TRACKED_CUSTOMERS = 4096


def estimate_speed_percentiles(tickets: DataFrame) -> DataFrame:
    """Estimate each ticket's speed percentile to within 0.15 points."""
    latest_tickets = current_tickets(tickets, "seconds")
    close_times = materialize(
        latest_tickets.selectExpr("ticket_id", "seconds AS ttc_seconds")
    )
    scale = compute_approx_scale(close_times, "ttc_seconds")
    return scale.rank(close_times, F.col("ttc_seconds"), "percentile_estimate")


def estimate_close_time_quantiles(tickets: DataFrame) -> DataFrame:
    """Estimate time-to-close quantiles per week, plus an overall row with a null week."""
    close_times = current_tickets(tickets, "week", "seconds").dropna(subset="seconds")
    probabilities = list(CLOSE_TIME_QUANTILES.values())
    weekly_rollup = close_times.rollup("week").agg(
        F.count("*").alias("tickets"),
        F.percentile_approx("seconds", probabilities, _QUANTILE_ACCURACY).alias(
            "found"
        ),
        F.grouping("week").alias("overall"),
    )
    quantiles = [
        F.get("found", i).alias(name) for i, name in enumerate(CLOSE_TIME_QUANTILES)
    ]
    return weekly_rollup.filter("overall = 1 OR week IS NOT NULL").select(
        "week", "tickets", *quantiles
    )


def estimate_distinct_customers(tickets: DataFrame) -> DataFrame:
    """Estimate weekly, rolling four-week and cumulative distinct customer counts."""
    # Hash names first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer"), _DISTINCT_PRECISION)
    valid_tickets = current_tickets(tickets, "week", "customer").dropna()
    weekly_sketches = valid_tickets.groupBy("week").agg(
        F.count("*").alias("tickets"), sketch.alias("sketch")
    )
    week_window = Window.orderBy(F.unix_date("week"))

    def estimate_distinct_since(offset_days: int) -> Column:
        merged = F.hll_union_agg("sketch").over(
            week_window.rangeBetween(offset_days, 0)
        )
        return F.hll_sketch_estimate(merged)

    return weekly_sketches.select(
        "week",
        "tickets",
        F.hll_sketch_estimate("sketch").alias("customers_week"),
        estimate_distinct_since(-21).alias("customers_four_weeks"),
        estimate_distinct_since(Window.unboundedPreceding).alias("customers_to_date"),
    )


def find_heavy_hitter_customers(
    results: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find customers with approximately `min_share` or more of the low-experience tickets.

    The threshold is 75 percent of `min_share`, so sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_share
    low_experience = current_results(results, "customer", "is_low_experience").filter(
        "is_low_experience"
    )
    k = int(1 / threshold) + 1
    top_k_args = F.lit(k), F.lit(max(_TRACKED_CUSTOMERS, 30 * k))
    top_k = low_experience.dropna(subset="customer").agg(
        F.call_function("approx_top_k", F.col("customer"), *top_k_args).alias(
            "frequent"
        ),
        F.count("*").alias("total"),
    )
    candidates = top_k.select(
        F.inline("frequent").alias("customer", "tickets_estimate"), "total"
    )
    return candidates.filter(F.col("tickets_estimate") >= threshold * F.col("total"))
