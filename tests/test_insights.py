"""Test analyses that have no exact SQL equivalent against brute-force results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from deskloom.plans.insights import estimates, queries, transcripts
from deskloom.sql_text import sql_text
from tests.support import collect_as_dicts, make_dataframe, run_sql, ticket


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_current_rows(name, data_dir, *non_null_columns):
    rows = run_sql(sql_text(queries, f"current_{name}"), data_dir)
    return [
        row
        for row in rows
        if all(row[column] is not None for column in non_null_columns)
    ]


def test_approx_speed_percentiles_are_within_tolerance(spark, data_dir):
    seconds_by_ticket = {
        row["ticket_id"]: row["seconds"]
        for row in get_current_rows("tickets", data_dir)
    }
    sorted_seconds = sorted(filter(None, seconds_by_ticket.values()))
    rows = queries.speed_percentiles_approx(spark, data_dir).collect()
    assert {ticket_id: seconds for ticket_id, seconds, _ in rows} == seconds_by_ticket
    for _, seconds, estimate in rows:
        exact = seconds and 100 * bisect_right(sorted_seconds, seconds) / len(
            sorted_seconds
        )
        assert estimate == pytest.approx(exact, abs=0.5)


def test_approx_close_time_quantiles_are_within_tolerance(spark, data_dir):
    tickets = get_current_rows("tickets", data_dir, "seconds")
    rows = collect_as_dicts(queries.close_time_quantiles_approx(spark, data_dir))
    weeks = {row["week"] for row in tickets} | ({None} if tickets else set())
    assert Counter(row["week"] for row in rows) == Counter(weeks)
    for row in rows:
        values = sorted(
            t["seconds"] for t in tickets if row["week"] in (None, t["week"])
        )
        assert row["tickets"] == len(values)
        for column, quantile in estimates.CLOSE_TIME_QUANTILES.items():
            assert row[column] in values
            assert (
                bisect_right(values, row[column]) >= (quantile - 0.01) * len(values) - 1
            )
            assert (
                bisect_left(values, row[column]) <= (quantile + 0.01) * len(values) + 1
            )


def test_approx_distinct_customers_are_within_tolerance(spark, data_dir):
    tickets = get_current_rows("tickets", data_dir, "week", "customer")
    rows = collect_as_dicts(queries.distinct_customers_approx(spark, data_dir))
    assert {row["week"]: row["tickets"] for row in rows} == Counter(
        t["week"] for t in tickets
    )
    lookback_days = {
        "customers_week": 0,
        "customers_four_weeks": 21,
        "customers_to_date": 10**6,
    }
    for row in rows:
        for column, days in lookback_days.items():
            exact = {
                t["customer"]
                for t in tickets
                if 0 <= (row["week"] - t["week"]).days <= days
            }
            assert row[column] == pytest.approx(len(exact), rel=0.05)


def test_approx_heavy_hitters_are_within_tolerance(spark, data_dir):
    results = get_current_rows("results", data_dir, "customer")
    low_counts = Counter(
        r["customer"] for r in results if r["client_experience_quality_score"] == "Low"
    )
    rows = queries.heavy_customers_approx(spark, data_dir).collect()
    assert {
        name for name in low_counts if low_counts[name] >= 0.01 * low_counts.total()
    } <= {row[0] for row in rows}
    for name, estimate, total in rows:
        assert total == low_counts.total() and low_counts[name] >= 0.005 * total
        assert estimate == pytest.approx(low_counts[name], abs=0.0025 * total)


def test_adjusted_sentiment_matches_ridge_regression(spark, data_dir):
    results = get_current_rows(
        "results", data_dir, "customer", "ticket_owner", "sentiment_value"
    )
    rows = collect_as_dicts(queries.adjusted_sentiment_scores(spark, data_dir))
    pairs = [
        {("customer", r["customer"]), ("owner", r["ticket_owner"])} for r in results
    ]
    entities = [(row["kind"], row["entity"]) for row in rows]
    assert Counter(entities) == Counter(set().union(*pairs))
    if not results:
        return
    design = np.array(
        [[entity in pair for entity in entities] for pair in pairs], float
    )
    values = np.array([r["sentiment_value"] for r in results], float)
    regularized_gram = design.T @ design + 5 * np.eye(len(entities))
    effects = np.linalg.solve(regularized_gram, design.T @ (values - values.mean()))
    assert [row["tickets"] for row in rows] == list(design.sum(axis=0))
    assert [row["raw_avg"] for row in rows] == pytest.approx(
        design.T @ values / design.sum(axis=0)
    )
    assert [row["adjusted_avg"] for row in rows] == pytest.approx(
        values.mean() + effects, abs=1e-8
    )


def test_product_matching_handles_large_catalog_and_long_transcript(spark):
    products = make_dataframe(
        spark, "products", [(n, f"Part {n}x", None) for n in range(25_000)]
    )
    tickets = make_dataframe(
        spark, "tickets", [ticket(1, query_transcript="part " * 10**5 + "24999X")]
    )
    metrics = transcripts.compute_product_metrics(
        tickets, make_dataframe(spark, "ticket_results", []), products
    )
    assert [row.product_name for row in metrics.filter("mentions > 0").collect()] == [
        "Part 24999x"
    ]
