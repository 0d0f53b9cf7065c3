"""Tests for query plan scans and shuffles, which determine cost on large tables."""

import re
from datetime import timedelta

import pytest

from deskloom.catalog import QUERIES
from deskloom.plans.meetings import documents, matching
from deskloom.sources.tables import read_tables
from tests.counters import rows_shuffled
from tests.support import BASE_TIME, make_document, write_tables


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("daily_open_backlog", "query_transcript"),
        ("stale_results", "query_transcript"),
        ("customer_sentiment_ranking", "reason"),
        ("recent_docs_listing", "doc_text"),
        ("find_docs_by_name", "doc_text"),
        ("meeting_event_match", "attendees"),
        ("follow_up_prompts", "firstname"),
    ],
)
def test_unused_large_columns_are_pruned(spark, small_dir, plan_of, name, text):
    schemas = re.findall(r"ReadSchema: .*", plan_of(QUERIES[name](spark, small_dir)))
    assert schemas and not any(text in schema for schema in schemas)


@pytest.mark.parametrize(
    ("name", "text"),
    [("product_scorecard", "query_transcript"), ("model_usage_daily", "reply_text")],
)
def test_text_columns_are_dropped_before_shuffle(spark, small_dir, plan_of, name, text):
    exchange_inputs = re.findall(
        r"\) Exchange\nInput .*", plan_of(QUERIES[name](spark, small_dir))
    )
    assert exchange_inputs and not any(text in columns for columns in exchange_inputs)


def test_versions_are_partially_deduplicated_before_shuffle(spark, small_dir, plan_of):
    assert "row_number(), 1, Partial" in plan_of(
        QUERIES["ticket_analysis_frame"](spark, small_dir)
    )


def test_event_matching_uses_equi_joins_and_predicate_pushdown(
    spark, small_dir, plan_of
):
    files_df, events_df = read_tables(
        spark, small_dir, "meeting_docs", "calendar_events"
    )
    docs_df = documents.with_meeting_time(documents.documents(files_df))
    plan = plan_of(matching.with_event(docs_df, matching.event_spans(events_df)))
    assert "EqualTo(mime_type" in plan
    assert not re.search("NestedLoop|Cartesian", plan)


def test_sparse_calendars_are_shuffled_once_despite_dense_calendar(
    spark, tmp_path, spread_out
):
    timestamps = [BASE_TIME + timedelta(hours=hour) for hour in range(5000)]
    events = [(f"e{n:04}", "kim", None, ts, ts) for n, ts in enumerate(timestamps)]
    events += [(f"c{n:04}", "lee", None, BASE_TIME, BASE_TIME) for n in range(100)] * 2
    docs = [
        make_document(owner, owner_email=owner) for owner in ("kim", "lee", "max", None)
    ] * 2
    docs.append(make_document("ownerless", owner_email=None))
    data_dir = write_tables(tmp_path, meeting_docs=docs, calendar_events=events)

    def run_and_check_matches():
        actual = QUERIES["meeting_event_match"](spark, data_dir).collect()
        assert sorted((row.doc_id, row.candidates, row.event_id) for row in actual) == [
            ("kim", 2, "e0000"),
            ("lee", 100, "c0000"),
            ("max", 0, None),
            ("ownerless", None, None),
        ]

    assert rows_shuffled(spark, run_and_check_matches) < 2 * len(events)
