"""Match each document to an event in its owner's calendar.

An event is a candidate if it overlaps the two hours before or after the meeting time. Equivalently,
each event defines an interval of meeting times it can match, which is the form the interval
operators expect. They scan the documents several times, so materialize the documents first.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskloom.functions.guests import has_video
from deskloom.functions.times import interval_literal, interval_since_epoch
from deskloom.operators.intervals import count_covering, first_covering
from deskloom.operators.lookup import skew_aware_join, prefilter_by_keys

MATCH_TOLERANCE = timedelta(minutes=120)
# Only this many of the earliest candidates are searched for a video event.
MAX_CANDIDATES = 10

_OWNER_KEYS = ["owner_email"]
_MEETING_KEYS = [*_OWNER_KEYS, "meeting_time"]
# Period (time bucket) sizes in days. The largest exceeds the entire date range.
_PERIOD_DAYS = [8**level for level in range(9)]


def event_spans(events: DataFrame, tolerance: timedelta = MATCH_TOLERANCE) -> DataFrame:
    """Return each event with the interval [`opens`, `closes`) of meeting times it can match."""
    opens, closes = _span_bounds(tolerance)
    return events.select(
        "owner_email",
        "event_id",
        "start_time",
        has_video(F.col("entry_points")).alias("has_video"),
        opens.alias("opens"),
        closes.alias("closes"),
    )


def day_number(time: Column | str) -> Column:
    """Convert a timestamp to days since the Unix epoch."""
    return F.unix_date(F.to_date(time))


def span_period(
    opens: Column | str = "opens", closes: Column | str = "closes"
) -> Column:
    """Return the `period` a span starts in, sized just large enough that it ends by the next one."""
    span_days = day_number(closes) - day_number(opens)
    level = sum((span_days > length).cast("int") for length in _PERIOD_DAYS[:-1])
    return _period(day_number(opens), level, F.pow(F.lit(8), level)).alias("period")


def event_period(tolerance: timedelta = MATCH_TOLERANCE) -> Column:
    """Return the `span_period` of an event."""
    return span_period(*_span_bounds(tolerance))


def meeting_periods() -> Column:
    """Explode into one row per `period` whose spans could contain the meeting time."""
    day = day_number("meeting_time")
    periods = [
        _period(day, F.lit(level), length) for level, length in enumerate(_PERIOD_DAYS)
    ]
    return F.explode(F.array(*periods, *[period - 1 for period in periods])).alias(
        "period"
    )


def filter_candidate_spans(
    docs: DataFrame, doc_count: int, spans: DataFrame
) -> DataFrame:
    """Prefilter spans to a superset of the documents' matches; selective if `doc_count` is small."""
    lookup_keys = docs.select(*_OWNER_KEYS, meeting_periods()).distinct()
    spans_with_period = spans.select("*", span_period())
    return prefilter_by_keys(
        spans_with_period, lookup_keys, doc_count * 2 * len(_PERIOD_DAYS)
    ).drop("period")


def with_event(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add `event_id` and `has_video` from the first video event considered, else the first event."""
    earliest = first_covering(
        _lookup_times(docs, "meeting_time"),
        _span_entries(spans),
        _OWNER_KEYS,
        MAX_CANDIDATES,
    )
    first_video_index = F.array_position("entries.has_video", True).cast("int") - 1
    best_entry = F.get("entries", F.greatest(first_video_index, F.lit(0)))
    matches = earliest.select(
        *_OWNER_KEYS,
        F.col("at").alias("meeting_time"),
        best_entry["event_id"].alias("event_id"),
        best_entry["has_video"].alias("has_video"),
    )
    return skew_aware_join(docs, matches, _MEETING_KEYS)


def with_candidate_count(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add `candidates`, the total number of events within tolerance of the meeting time."""
    counts = count_covering(
        _lookup_times(docs, "meeting_time"),
        _span_entries(spans),
        _OWNER_KEYS,
        distinct=True,
    )
    return skew_aware_join(
        docs, counts.toDF(*_MEETING_KEYS, "candidates"), _MEETING_KEYS
    )


def with_nearest_event(docs: DataFrame, spans: DataFrame, time: str) -> DataFrame:
    """Add `event_id` and `gap_seconds` for the candidate starting nearest to `time`.

    Video events take priority. Distance depends on the document, but the nearest is always the
    earliest upcoming event or the latest already started, so each side is searched separately.
    """
    start = F.col("start_time")

    def build_half_span(started: bool, opens: Column, closes: Column) -> Column:
        rank = -interval_since_epoch(start) if started else interval_since_epoch(start)
        entry = F.struct(
            (~F.col("has_video")).alias("no_video"),
            rank.alias("rank"),
            "event_id",
            start,
        )
        fields = {
            "started": F.lit(started),
            "opens": opens,
            "closes": closes,
            "entry": entry,
        }
        return F.struct(*[column.alias(name) for name, column in fields.items()])

    half_spans = F.array(
        build_half_span(False, F.col("opens"), F.least(start, "closes")),
        build_half_span(True, start, F.col("closes")),
    )
    lookups = _lookup_times(docs, time).withColumn(
        "started", F.explode(F.lit([False, True]))
    )
    candidates = first_covering(
        lookups,
        spans.select(*_OWNER_KEYS, F.inline(half_spans)),
        [*_OWNER_KEYS, "started"],
        keep=1,
    ).select(*_OWNER_KEYS, F.col("at").alias(time), F.inline("entries"))

    gap = start - F.col(time)
    gap_seconds = gap.cast("decimal(18,6)").cast("double").alias("gap_seconds")
    nearest = F.min(
        F.struct("no_video", F.abs(gap), start, "event_id", gap_seconds)
    ).alias("best")
    matches = candidates.groupBy(*_OWNER_KEYS, time).agg(nearest)
    matches = matches.select(*_OWNER_KEYS, time, "best.event_id", "best.gap_seconds")
    return skew_aware_join(docs, matches, [*_OWNER_KEYS, time])


def _span_bounds(tolerance: timedelta) -> tuple[Column, Column]:
    start_offset = interval_literal(tolerance - timedelta.resolution)
    return F.col("start_time") - start_offset, F.col("end_time") + interval_literal(
        tolerance
    )


def _span_entries(spans: DataFrame) -> DataFrame:
    """Project spans identically for matching and counting, so a job doing both shuffles once."""
    entry = F.struct("start_time", "event_id", "has_video").alias("entry")
    return spans.select(*_OWNER_KEYS, "opens", "closes", entry)


def _lookup_times(docs: DataFrame, time: str) -> DataFrame:
    return docs.select(*_OWNER_KEYS, F.col(time).alias("at"))


def _period(day: Column, level: Column, length: Column | int) -> Column:
    return level.cast("long") * 2**32 + F.floor(day / length)
