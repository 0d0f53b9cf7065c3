"""The latest version of each ticket and result, with typed columns derived from raw strings.

Both tables keep every version of a ticket. Jobs request the columns they need, and these are
derived before the deduplication shuffle, so transcripts are shuffled only by jobs that use them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskloom.functions import scores
from deskloom.functions.customers import customer_name
from deskloom.functions.text import has_text
from deskloom.functions.times import created_time, duration_seconds, week_of
from deskloom.operators.latest import get_latest_records
from deskloom.operators.percentiles import PercentileScale, compute_exact_scale
from deskloom.sources.workspace import materialize

_DERIVED_COLUMNS = {
    "seconds": lambda: duration_seconds("ttc"),
    "created": lambda: created_time("create_date"),
    "week": lambda: week_of(created_time("create_date")),
    "customer": lambda: customer_name("associated_company", "associated_contact"),
    "has_transcript": lambda: has_text("query_transcript"),
    "classified": lambda: has_text(scores.EXPERIENCE),
    "flagged": lambda: scores.is_flagged(scores.FLAG),
    "is_low_quality": lambda: scores.is_low(scores.QUALITY),
    "is_low_experience": lambda: scores.is_low(scores.EXPERIENCE),
    "sentiment_value": lambda: scores.sentiment_value(scores.SENTIMENT),
}


def resolve_derived_columns(*columns: Column | str) -> list[Column | str]:
    """Replace derived column names with their expressions, leaving other columns unchanged."""
    return [
        (
            _DERIVED_COLUMNS[name]().alias(name)
            if isinstance(name, str) and name in _DERIVED_COLUMNS
            else name
        )
        for name in columns
    ]


def current_tickets(tickets: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each ticket's latest export: `ticket_id`, `exported_at` and `columns` (default all)."""
    return _latest_per_ticket(tickets, "exported_at", columns)


def current_results(results: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each ticket's latest result: `ticket_id`, `saved_at` and `columns` (default all)."""
    return _latest_per_ticket(results, "saved_at", columns)


def scorable_tickets(tickets: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the current tickets that have a non-blank transcript, with the given columns."""
    current = current_tickets(tickets, "has_transcript", *columns)
    return current.filter("has_transcript").drop("has_transcript")


def build_speed_scale(tickets: DataFrame) -> PercentileScale:
    """Build the time-to-close percentile scale from all current tickets."""
    return compute_exact_scale(current_tickets(tickets, "seconds"), "seconds")


def ticket_speeds(tickets: DataFrame) -> DataFrame:
    """Return each current ticket's `seconds` and speed percentile, scanning `tickets` once."""
    durations = materialize(current_tickets(tickets, "seconds").drop("exported_at"))
    return compute_exact_scale(durations, "seconds").rank(
        durations, F.col("seconds"), scores.PERCENTILE
    )


def _latest_per_ticket(
    df: DataFrame, version_col: str, columns: tuple[Column | str, ...]
) -> DataFrame:
    if columns:
        df = df.select("ticket_id", version_col, *resolve_derived_columns(*columns))
    return get_latest_records(df, ["ticket_id"], version_col)
