"""Integration tests for the dashboard snapshot."""

import pytest

from deskloom.functions.scores import QUALITY, SENTIMENT
from deskloom.plans.dashboard import queries
from deskloom.plans.dashboard.snapshot import build_dashboard, read_panel
from deskloom.sources.tables import read_table, read_tables
from deskloom.sql_text import sql_text
from tests.counters import rows_read
from tests.support import (
    Stopped,
    assert_same_rows,
    collect_as_dicts,
    make_dataframe,
    result,
    run_sql,
)

PANEL_QUERIES = {
    "headline": "dashboard_snapshot",
    "weekly_counts": "weekly_sparklines",
    "weekly_quality": "weekly_product_quality",
    "weekly_experience": "weekly_client_experience",
    "weekly_sentiment": "weekly_sentiment",
    "sentiment_ranking": "customer_sentiment_ranking",
    "speed_ranking": "customer_speed_ranking",
    "feature_requests": "feature_request_pages",
    "meetings": "meeting_notes_view",
}


def test_interrupted_build_preserves_existing_panels(
    spark, tmp_path, awkward_dir, stop_before_commit
):
    table_names = ("ticket_results", "meeting_notes", "tickets")
    results_df, notes_df, tickets_df = read_tables(spark, awkward_dir, *table_names)
    path = f"{tmp_path}/dashboard"
    stop_before_commit("dashboard", after=1)
    build_dashboard(results_df, notes_df, path, tickets_df)
    with pytest.raises(Stopped):
        build_dashboard(results_df.limit(5), notes_df, path, tickets_df)
    for panel, query_name in PANEL_QUERIES.items():
        expected = run_sql(sql_text(queries, query_name), awkward_dir)
        assert_same_rows(collect_as_dicts(read_panel(spark, path, panel)), expected)


def test_missing_notes_table_counts_as_zero_meetings(spark, tmp_path, small_dir):
    for name in ("tickets", "ticket_results"):
        read_table(spark, small_dir, name).write.parquet(f"{tmp_path}/{name}.parquet")
    headline = queries.dashboard_snapshot(spark, str(tmp_path)).first()
    assert headline["meetings"] == 0 < headline["total_tickets"]


def test_headline_and_weekly_panels_share_one_scan(spark, tmp_path):
    templates = [
        {
            "create_date": "2025-03-03",
            "ttc": "1:00:00",
            QUALITY: "Low",
            SENTIMENT: "positive",
        },
        {"create_date": "2025-03-04", "ttc": "2:00:00", SENTIMENT: "positive"},
        {"create_date": "2025-03-10", "ttc": "soon", QUALITY: "superb", SENTIMENT: ""},
        {"create_date": None, "ttc": "6:00:00", QUALITY: "Low", SENTIMENT: "negative"},
    ]
    rows = [result(n, **templates[n % 4]) for n in range(400)]
    results_df = make_dataframe(spark, "ticket_results", rows * 2)
    tickets_df = make_dataframe(spark, "tickets", [])
    rows_scanned = rows_read(
        spark, lambda: build_dashboard(results_df, None, str(tmp_path), tickets_df)
    )

    def collect_panel(panel, *columns):
        return sorted(
            read_panel(spark, str(tmp_path), panel).select(*columns).collect()
        )

    headline = collect_panel(
        "headline", "total_tickets", "low_quality", "avg_sentiment", "avg_close_hours"
    )
    assert headline == [(400, 200, 4 / 3, 3.0)]
    assert collect_panel("weekly_counts", "place", "tickets", "low_quality") == [
        (1, 200, 100),
        (2, 100, 0),
    ]
    assert collect_panel("weekly_quality", "week_label", "low") == [
        ("03 Mar", 100),
        ("10 Mar", 0),
    ]
    assert collect_panel("weekly_sentiment", "week_label", "positive") == [
        ("03 Mar", 200)
    ]
    # One scan for the weekly aggregates, one per ranking and at most two to sort feature requests.
    assert rows_scanned < 6 * len(rows)
