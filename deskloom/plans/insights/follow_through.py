"""Meeting impact analysis: relate each customer's tickets to their meetings.

Tickets and notes are combined on a timeline aggregated by customer and day. This avoids a
many-to-many join of tickets to meetings and bounds window partition size by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskloom.functions.scores import EXPERIENCE, SENTIMENT, is_low
from deskloom.functions.text import is_non_empty
from deskloom.operators.latest import get_latest_records
from deskloom.operators.lookup import skew_aware_join
from deskloom.plans.current import current_results
from deskloom.plans.insights.customers import aggregate_sentiment
from deskloom.plans.meetings.notes import with_derived_note_columns

_CUSTOMER_DAY_KEYS = ["customer", "day"]


def sentiment_around(
    notes: DataFrame, results: DataFrame, window_days: int = 28
) -> DataFrame:
    """Compute a customer's rated ticket count and mean sentiment before and after each meeting day."""
    meetings = (
        _notes_with_customer_and_day(notes)
        .groupBy(*_CUSTOMER_DAY_KEYS)
        .agg(F.count("*").alias("notes"))
    )
    daily_sentiment = aggregate_sentiment(results, F.to_date("created").alias("day"))
    customer_window = Window.partitionBy("customer").orderBy(F.unix_date("day"))

    def build_window_metrics(suffix: str, start: int, end: int) -> list[Column]:
        frame = customer_window.rangeBetween(start, end)
        ticket_count = F.sum("tickets").over(frame)
        sentiment_sum = F.sum("points").over(frame)
        average = (sentiment_sum / ticket_count).alias(f"avg_{suffix}")
        return [F.zeroifnull(ticket_count).alias(f"tickets_{suffix}"), average]

    timeline = meetings.unionByName(daily_sentiment, allowMissingColumns=True).select(
        "customer",
        F.col("day").alias("meeting_day"),
        "notes",
        *build_window_metrics("before", -window_days, -1),
        *build_window_metrics("after", 1, window_days),
    )
    return timeline.dropna(subset="notes")


def match_negative_tickets_to_last_meeting(
    results: DataFrame, notes: DataFrame
) -> DataFrame:
    """As-of join each negative or low-experience ticket to the customer's latest meeting.

    Meetings on the day the ticket was created are included.
    """
    is_unhappy = ((F.col(SENTIMENT) == "negative") | is_low(EXPERIENCE)).alias(
        "unhappy"
    )
    tickets = (
        current_results(results, "customer", "created", is_unhappy)
        .filter("unhappy")
        .withColumn("day", F.to_date("created"))
        .dropna(subset=_CUSTOMER_DAY_KEYS)
    )
    note = F.struct("note_seq", "owner_email", "day", "pending").alias("note")
    timeline = (
        _notes_with_customer_and_day(notes)
        .select(*_CUSTOMER_DAY_KEYS, note)
        .unionByName(tickets.select(*_CUSTOMER_DAY_KEYS), allowMissingColumns=True)
        .groupBy(*_CUSTOMER_DAY_KEYS)
        .agg(F.max("note").alias("note"))
    )
    latest_note = F.last("note", ignorenulls=True).over(
        Window.partitionBy("customer").orderBy("day")
    )
    return skew_aware_join(
        tickets, timeline.withColumn("note", latest_note), _CUSTOMER_DAY_KEYS
    ).select(
        "ticket_id",
        "customer",
        "created",
        "note.note_seq",
        "note.owner_email",
        F.datediff("day", "note.day").alias("days_since"),
        F.col("note.pending").alias("follow_up_pending"),
    )


def count_pending_follow_ups(notes: DataFrame) -> DataFrame:
    """Count pending follow-ups per owner, using the latest note for each meeting."""
    keyed_notes = notes.withColumn(
        "lone_note", F.when(F.isnull("source_doc"), F.col("note_seq"))
    )
    meetings = get_latest_records(
        keyed_notes, ["owner_email", "source_doc", "lone_note"], "note_seq"
    )
    is_pending = F.col("pending")
    return (
        with_derived_note_columns(meetings)
        .groupBy("owner_email")
        .agg(
            F.count("*").alias("meetings"),
            F.count_if(is_pending).alias("pending"),
            F.count_if(is_pending & ~is_non_empty("draft_id")).alias(
                "pending_without_draft"
            ),
            F.count_distinct(F.when(is_pending, F.col("customer"))).alias(
                "customers_waiting"
            ),
            F.min(F.when(is_pending, F.col("day"))).alias("oldest_pending"),
        )
    )


def _notes_with_customer_and_day(notes: DataFrame) -> DataFrame:
    return with_derived_note_columns(notes).dropna(subset=_CUSTOMER_DAY_KEYS)
