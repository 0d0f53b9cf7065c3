"""Hand-computed edge cases for each analysis. All tickets, notes and emails are synthetic."""

import json
from datetime import date, datetime, timedelta

import pytest

from deskloom.catalog import QUERIES
from deskloom.functions.scores import EXPERIENCE, QUALITY, SENTIMENT
from tests.support import (
    BASE_TIME,
    make_document,
    make_reply,
    result,
    ticket,
    write_tables,
)


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a function that queries the given rows and returns selected columns as sorted tuples."""

    def run_query(name, columns, settings=None, **tables):
        df = QUERIES[name](spark, write_tables(tmp_path, **tables), **(settings or {}))
        return [
            tuple(row)
            for row in df.select(columns.split()).sort(columns.split()).collect()
        ]

    return run_query


def make_sentiment_results(*rows):
    """Build result rows from (customer, create date, sentiment) tuples, with IDs starting at 1."""
    return [
        result(
            n,
            associated_company=customer,
            create_date=created,
            sentiment_score=sentiment,
        )
        for n, (customer, created, sentiment) in enumerate(rows, 1)
    ]


def make_note(number, note_date, **columns):
    return {
        "note_seq": number,
        "owner_email": "kim",
        "company": " A",
        "note_date": note_date,
        **columns,
    }


def make_event(event_id, offset_minutes, **columns):
    start = BASE_TIME + timedelta(minutes=offset_minutes)
    times = {"start_time": start, "end_time": start + timedelta(minutes=30)}
    return {
        "event_id": event_id,
        "owner_email": "owner@desk.example",
        **times,
        **columns,
    }


def test_ticket_closed_at_midnight_is_not_open_next_day(answer):
    tickets = [
        ticket(1, create_date="2025-03-03 23:00", ttc="1:00:00"),
        ticket(2, create_date="2025-03-04", ttc="48:00:00"),
    ]
    columns = "backlog_date opened closed open_at_end peak_open"
    assert answer("daily_open_backlog", columns, tickets=tickets) == [
        (date(2025, 3, 3), 1, 0, 1, 1),
        (date(2025, 3, 4), 1, 1, 1, 1),
        (date(2025, 3, 6), 0, 1, 0, 0),
    ]


def test_episode_ends_only_when_gap_exceeds_72_hours(answer):
    results = make_sentiment_results(
        ("A", "2025-03-01 10:00", None),
        ("A", "2025-03-04 10:00", "negative"),
        ("A", "2025-03-07 10:00", "positive"),
        ("A", "2025-03-10 10:00:01", "neutral"),
    )
    columns = "first_ticket_id ended tickets first_sentiment last_sentiment"
    episodes = answer("repeat_ticket_episodes", columns, ticket_results=results)
    assert episodes == [(1, datetime(2025, 3, 7, 10), 3, 0, 2)]


def test_monthly_rankings_break_ties_by_name_and_look_back_one_calendar_month(answer):
    january = [(name, "31/1/2025 23:59", "neutral") for name in "GFEDCBA"]
    results = make_sentiment_results(
        *january, ("D", "1/2/2025", "positive"), ("D", "1/4/2025", "negative")
    )
    columns = "month_start overall_place customer tier previous_place previous_avg"
    rows = answer("monthly_customer_rankings", columns, ticket_results=results)
    assert [row[1:] for row in rows] == [
        *[(rank, name, "top", None, None) for rank, name in zip((1, 2, 3), "ABC")],
        *[(rank, name, "bottom", None, None) for rank, name in zip((5, 6, 7), "EFG")],
        (1, "D", "top", 4, 1.0),
        (1, "D", "top", None, None),
    ]


def test_trend_window_counts_calendar_weeks_including_empty_weeks(answer):
    sentiment_by_week = {
        "2025-01-06": "positive",
        "2025-01-27": "negative",
        "2025-02-03": "negative",
    }
    results = make_sentiment_results(
        *[
            ("A", *row)
            for row in (*sentiment_by_week.items(), ("2025-03-03", "neutral"))
        ]
    )
    columns = "week recent_avg earlier_avg turned_negative"
    rows = answer("customer_sentiment_trend", columns, ticket_results=results)
    expected = [
        (2.0, None, False),
        (1.0, None, False),
        (0.0, 2.0, True),
        (1.0, 0.0, False),
    ]
    assert [row[1:] for row in rows] == expected


def test_meeting_window_includes_day_28_and_excludes_day_29_and_meeting_day(answer):
    sentiments = {
        -29: "negative",
        -28: "positive",
        0: "negative",
        28: "neutral",
        29: "negative",
    }
    dates = {
        offset: f"{BASE_TIME + timedelta(days=offset):%F} 23:59"
        for offset in sentiments
    }
    assert answer(
        "sentiment_around_meetings",
        "notes tickets_before avg_before tickets_after avg_after",
        ticket_results=make_sentiment_results(
            *[
                ("A", dates[offset], sentiment)
                for offset, sentiment in sentiments.items()
            ]
        ),
        meeting_notes=[
            make_note(1, "2025-03-03"),
            make_note(2, "2025-03-03"),
            make_note(3, "2025-3-4"),
        ],
    ) == [(2, 1, 2.0, 1, 1.0)]


def test_last_meeting_includes_same_day_and_breaks_ties_by_latest_note(answer):
    dates = ("2025-03-02 23:59", "2025-03-03", "2025-03-09")
    notes = [
        make_note(1, "2025-03-10"),
        make_note(2, dates[1]),
        make_note(3, dates[1], follow_up_done=True),
    ]
    assert answer(
        "unhappy_tickets_last_meeting",
        "ticket_id note_seq days_since follow_up_pending",
        ticket_results=make_sentiment_results(
            *[("A", day, "negative") for day in dates], ("A", dates[1], "Negative")
        ),
        meeting_notes=notes,
    ) == [(1, None, None, None), (2, 3, 0, False), (3, 3, 6, False)]


def test_nearest_event_respects_time_zone_and_prefers_video_then_earlier_start(answer):
    local_times = {"east": "14:00 CEST", "lower": "17:00 cest", "west": "00:00 EST"}
    video_event = make_event("video", -360, entry_points=[("video", None)])
    assert answer(
        "meeting_event_nearest_zoned",
        "doc_id event_id gap_seconds",
        meeting_docs=[
            make_document(doc_id, doc_name=f"2025/03/03 {time}")
            for doc_id, time in local_times.items()
        ],
        calendar_events=[
            make_event("a", 10),
            make_event("b", -10),
            make_event("c", -420),
            make_event("d", 420),
            video_event,
        ],
    ) == [("east", "b", -600.0), ("lower", None, None), ("west", "video", 3600.0)]


def test_cube_distinguishes_null_values_from_rolled_up_columns(answer):
    results = [
        result(1, priority="High", ttc="2:00:00", sentiment_score="negative"),
        result(2),
    ]
    columns = "rolled_up priority tickets avg_sentiment avg_close_hours"
    rows = answer("kpi_cube", columns, ticket_results=results)
    by_priority = [
        (level, *row)
        for level in range(4)
        for row in [(None, 1, 1, 0), ("High", 1, 0, 2)]
    ]
    assert rows == by_priority + [(level, None, 2, 0, 2) for level in range(4, 8)]


def test_two_invalid_scores_do_not_count_as_agreement(answer):
    rows = answer(
        "rescoring_agreement",
        "score_column stored_score fresh_score tickets agreement",
        tickets=[ticket(n) for n in (1, 2, 3)],
        ticket_results=[result(1), result(2, **{EXPERIENCE: "Medium"}), result(3)],
        ticket_replies=[
            make_reply(1),
            make_reply(2, attempt=3),
            make_reply(3, attempt=4),
        ],
    )
    assert rows == [
        (EXPERIENCE, "High", "Medium", 1, 0.5),
        (EXPERIENCE, "Medium", "Medium", 1, 0.5),
        (QUALITY, "other", "other", 2, 0.0),
        (SENTIMENT, "other", "other", 2, 0.0),
    ]


def test_account_ranking_resolves_contact_only_rows_and_name_variants(answer):
    contact = {"associated_contact": "Kim (Kim@a.example)"}
    sentiments = {"Acme": "negative", "Acme Ltd": "neutral", "Other": "neutral"}
    results = make_sentiment_results(
        *[(customer, None, sentiment) for customer, sentiment in sentiments.items()]
    )
    assert answer(
        "account_sentiment_ranking",
        "account spellings tickets avg_sentiment",
        {"min_tickets": 2},
        tickets=[ticket(2, associated_company="Acme Ltd", **contact)],
        contacts=[{"contact_id": 1, "email": "kim@a.example", "company": "Acme"}],
        ticket_results=[*results, result(9, sentiment_score="positive", **contact)],
    ) == [("Acme", 3, 3, 1.0)]


@pytest.mark.parametrize(
    "limits, minutes", [({"per_minute": 2}, 4.0), ({"in_flight": 1}, 0.6)]
)
def test_forecast_counts_unrecorded_attempts_and_applies_rate_and_concurrency_limits(
    answer, limits, minutes
):
    # Ticket 1 took one request. Ticket 2 took three, with 15 seconds of backoff and 3 of latency.
    replies = [make_reply(1), make_reply(2, attempt=3) | {"latency_ms": 3000}]
    assert answer(
        "scoring_run_forecast",
        "past_tickets expected_requests expected_minutes",
        limits,
        tickets=[ticket(n) for n in range(1, 5)],
        ticket_replies=replies * 2,
    ) == [(2, 8.0, pytest.approx(minutes))]


def test_incident_requires_five_tickets_four_times_baseline_and_four_weeks_of_history(
    answer,
):
    daily_counts = {0: 1, 27: 34, 28: 5, 29: 6, 30: 6, 60: 4, 61: 5}
    dates = [
        date(2025, 1, 1) + timedelta(offset)
        for offset, n in daily_counts.items()
        for _ in range(n)
    ]
    tickets = [
        ticket(
            n,
            create_date=str(day),
            query_transcript="WIDGETS",
            associated_company="AB"[n % 2],
        )
        for n, day in enumerate(dates)
    ]
    assert answer(
        "product_incidents",
        "first_date last_date baseline tickets customers low_quality",
        tickets=tickets,
        products=[(1, "Widget", None)],
        ticket_results=[result(n, **{QUALITY: "Low"}) for n in (34, 35)],
    ) == [
        (date(2025, 1, 29), date(2025, 1, 30), 1.25, 11, 2, 1),
        (date(2025, 3, 3), date(2025, 3, 3), 4 / 28, 5, 2, 0),
    ]


def test_extracts_action_items_and_owners_from_next_steps_bullets(answer):
    lines = ["* before", " NEXT steps\r", "* Kim will call", "", "*"]
    lines += ["*Zoë  will write. Ash will not", "Next steps:", "* outside"]
    lines += ["Next steps", "* Both sides will meet", "* Ash will go", "* x"]
    attendees = [
        ("Kim@a", "kim Lee", True),
        ("kim@a", None, None),
        ("z@a", "Zoe", None),
        None,
    ]
    attendees += [("ash.1@a", None, None), ("ash.2@a", None, None)]
    assert answer(
        "meeting_action_items",
        "action_no owed_by owed_by_email",
        meeting_docs=[make_document("d", doc_text="\n".join(lines))] * 2,
        calendar_events=[make_event("e", 0, attendees=attendees)],
    ) == [
        (1, "Kim", "kim@a"),
        (2, "Zoë", None),
        (3, "Both sides", None),
        (4, "Ash", None),
        (5, None, None),
    ]


def test_follow_up_email_check_reports_missing_and_extra_items(answer):
    text = "Next steps\n* Call\n* CALL\n* Write\n" + "x" * 6000 + "\nNext steps\n* Pay"
    body = json.dumps({"body": "- We call you\r\n *  Dance\n- dance\n-Sing\n- "})
    assert answer(
        "follow_up_action_check",
        "doc_id agreed missing_actions beyond_prompt extra_items consistent",
        meeting_docs=[
            make_document("a", doc_text=text),
            make_document("b"),
            make_document("unanswered"),
        ],
        followup_replies=[("a", 1, "ok", body), ("b", 1, "ok", '{"body": null}')],
    ) == [("a", 3, ["Write", "Pay"], 1, ["Dance"], False), ("b", 0, [], 0, [], True)]


def test_actions_are_overdue_from_day_15_while_latest_note_is_pending(answer):
    age_days = {
        "late": 15,
        "due": 14,
        "done": 30,
        "reopened": 20,
        "unnoted": 30,
        "foreign": 30,
    }
    docs = [
        make_document(
            name,
            doc_text="Next steps\n* Kim will call",
            modified_time=BASE_TIME - timedelta(days),
        )
        for name, days in age_days.items()
    ]
    states = [("late", None), ("due", False), ("done", False), ("done", True)]
    states += [("reopened", True), ("reopened", False)]
    owner = docs[0]["owner_email"]
    notes = [
        make_note(
            note_seq,
            None,
            owner_email=owner,
            source_doc=f"Meeting {name}",
            follow_up_done=done,
        )
        for note_seq, (name, done) in enumerate(states)
    ]
    notes.append(make_note(9, None, source_doc="Meeting foreign"))
    tables = {
        "meeting_docs": [*docs, docs[0], make_document("newest")],
        "meeting_notes": notes,
    }
    query_name = "overdue_action_items"
    columns = "doc_id owed_by days_overdue"
    assert answer(query_name, columns, **tables) == [
        ("late", "Kim", 1),
        ("reopened", "Kim", 6),
    ]
    assert answer(query_name, columns, {"as_of": "2025-03-02"}) == [
        ("reopened", "Kim", 5)
    ]
