"""Extract meeting action items, find overdue ones, and check follow-up drafts against them."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskloom.functions.evaluation import evaluate_once
from deskloom.functions.guests import guest_list
from deskloom.functions.prompts import notes_excerpt
from deskloom.functions.text import null_to_empty, trim_whitespace
from deskloom.operators.latest import get_latest_records, deduplicate_by_key
from deskloom.operators.lookup import skew_aware_join
from deskloom.plans.meetings.attendance import (
    filter_events_by_meetings,
    match_meetings_to_events,
)
from deskloom.plans.meetings.documents import document_files
from deskloom.plans.meetings.notes import with_derived_note_columns

BOTH_SIDES = "Both sides"
_NOTE_JOIN_KEYS = ["owner_email", "source_doc"]

# Matches the heading and the bullets and blank lines after it. Only LF is a line terminator.
_NEXT_STEPS_PATTERN = (
    r"(?dim)^[ \t\r]*+next steps[ \t\r]*+$((?:\n[ \t\r]*+(?:\*.*+)?+$)*+)"
)
_BULLET_PATTERN = r"(?dm)^[ \t\r]*+\*(.*+)"


def extract_agreed_actions(text: Column | str) -> Column:
    """Extract the non-empty bullets under each `Next steps` heading, in document order."""
    sections = F.array_join(
        F.regexp_extract_all(null_to_empty(text), F.lit(_NEXT_STEPS_PATTERN)), ""
    )
    bullets = F.transform(
        F.regexp_extract_all(sections, F.lit(_BULLET_PATTERN)),
        lambda b: trim_whitespace(b),
    )
    return F.array_remove(bullets, "")


def action_items(files: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per action item, with its assignee and, if unambiguous, their email."""
    columns = ("doc_id", "owner_email", "doc_name", "modified_time")
    docs = document_files(files).select(
        *columns, extract_agreed_actions("doc_text").alias("actions")
    )
    meetings = match_meetings_to_events(
        deduplicate_by_key(docs, "doc_id").filter("size(actions) > 0"), events
    )

    action = F.col("action")
    assignee = F.when(action.startswith(BOTH_SIDES), BOTH_SIDES).when(
        action.contains(" will "),
        trim_whitespace(F.substring_index(action, " will ", 1)),
    )
    items = meetings.select(
        "*", F.posexplode("actions").alias("position", "action")
    ).withColumns(
        {
            "owed_by": assignee,
            "first_name": F.lower(assignee),
            "action_no": F.col("position") + 1,
        }
    )
    enriched = skew_aware_join(
        items,
        _attendee_email_lookup(filter_events_by_meetings(meetings, events)),
        ["event_id", "first_name"],
    )
    return enriched.select(
        "doc_id",
        "action_no",
        "owner_email",
        "meeting_time",
        "action",
        "owed_by",
        "owed_by_email",
    )


def overdue_actions(
    files: DataFrame,
    events: DataFrame,
    notes: DataFrame,
    as_of: date | None,
    grace_days: int,
) -> DataFrame:
    """Return overdue `action_items` of meetings with a pending follow-up, with `days_overdue`.

    A follow-up is pending if the latest note with the same owner and document name is pending.
    Meetings without a note are unprocessed and excluded. Actions are overdue if the meeting was
    more than `grace_days` before `as_of`, which defaults to the latest document modification date.
    """
    docs = document_files(files)
    as_of = as_of or docs.agg(F.max(F.to_date("modified_time"))).first()[0]
    latest_notes = get_latest_records(
        notes.dropna(subset="source_doc"), _NOTE_JOIN_KEYS, "note_seq"
    )
    pending = (
        with_derived_note_columns(latest_notes)
        .filter("pending")
        .select(*_NOTE_JOIN_KEYS)
    )
    join_keys = ["owner_email", "doc_name"]
    items = action_items(
        skew_aware_join(docs, pending.toDF(*join_keys), join_keys, "left_semi"), events
    )
    age_days = F.datediff(F.lit(as_of).cast("date"), F.to_date("meeting_time"))
    return items.withColumn("days_overdue", age_days - grace_days).filter(
        "days_overdue > 0"
    )


def check_drafts(drafts: DataFrame, files: DataFrame) -> DataFrame:
    """Report the agreed actions missing from each draft's `body`, and any extra items it lists.

    Matching is literal and case-insensitive. `beyond_prompt` counts the missing actions that the
    model never saw because they come after the document excerpt included in the prompt.
    """
    docs = document_files(files).select(
        "doc_id",
        "owner_email",
        _deduplicate_ignore_case(extract_agreed_actions("doc_text")).alias("actions"),
        F.lower(notes_excerpt(F.col("doc_text"))).alias("shown"),
    )
    docs = docs.withColumn("unseen", _missing_texts("shown", "actions")).drop("shown")

    def is_extra_item(item: Column) -> Column:
        return ~F.exists(
            "actions", lambda action: F.contains(F.lower(item), F.lower(action))
        )

    draft_bodies = drafts.select("doc_id", null_to_empty("body").alias("body"))
    compared = (
        draft_bodies.join(deduplicate_by_key(docs, "doc_id"), "doc_id")
        .withColumn("lowered", F.lower("body"))
        .withColumn("missing_actions", _missing_texts("lowered", "actions"))
        .withColumn(
            "extra_items",
            F.filter(
                _deduplicate_ignore_case(_extract_bullet_items("body")), is_extra_item
            ),
        )
    )
    return compared.selectExpr(
        "doc_id",
        "owner_email",
        "size(actions) AS agreed",
        "missing_actions",
        "size(array_intersect(missing_actions, unseen)) AS beyond_prompt",
        "extra_items",
        "size(missing_actions) + size(extra_items) = 0 AS consistent",
    )


def _attendee_email_lookup(events: DataFrame) -> DataFrame:
    """Map each event's attendee first names to an email address, or to null if ambiguous."""
    attendees = events.select(
        "event_id", F.inline(guest_list("attendees", with_self=True))
    )
    first_name = F.lower(F.regexp_extract("name", r"\p{L}+", 0)).alias("first_name")
    email = F.lower("email")
    unique_email = F.when(F.min(email) == F.max(email), F.min(email)).alias(
        "owed_by_email"
    )
    return (
        attendees.filter("email <> ''")
        .groupBy("event_id", first_name)
        .agg(unique_email)
    )


def _extract_bullet_items(body_col: str) -> Column:
    lines = F.transform(F.split(body_col, "\n"), lambda line: trim_whitespace(line))
    bullet_lines = F.filter(
        lines, lambda line: line.startswith("- ") | line.startswith("* ")
    )
    return F.transform(
        bullet_lines, lambda line: trim_whitespace(F.substr(line, F.lit(3)))
    )


def _missing_texts(lowercase_col: str, texts_col: str) -> Column:
    def find_missing(content: Column) -> Column:
        return F.filter(texts_col, lambda text: ~F.contains(content, F.lower(text)))

    return evaluate_once(F.col(lowercase_col), find_missing)


def _deduplicate_ignore_case(texts: Column) -> Column:
    def deduplicate(values: Column) -> Column:
        def keep_first_occurrences(keys: Column) -> Column:
            return F.filter(
                values, lambda _, i: F.array_position(keys, keys[i]) == i + 1
            )

        return evaluate_once(
            F.transform(values, lambda text: F.lower(text)), keep_first_occurrences
        )

    return evaluate_once(texts, deduplicate)
