"""Expressions for parsing durations, dates and meeting timestamps.

Timestamps are `timestamp_ntz` throughout, so results do not depend on the session time zone.
Unparseable input returns null instead of raising an error, regardless of ANSI mode.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskloom.functions.text import rewrite_full_match

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# UTC offsets for the time zone abbreviation after a timestamp; unknown ones are treated as UTC.
UTC_OFFSET_HOURS = {"BST": 1, "CET": 1, "CEST": 2, "EST": -5}

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_SPACE = r"[ \t\r\n]*+"
_DURATION_PART = rf"{_SPACE}[+-]?[0-9]{{1,9}}{_SPACE}"
_DURATION = rf"\A{_DURATION_PART}:{_DURATION_PART}(?::{_DURATION_PART})?\z"
_YEAR = r"(?!0000)([0-9]{4})"
_ISO_DATE = rf"{_YEAR}-([0-9]{{2}})-([0-9]{{2}})"
_DAY_FIRST_DATE = rf"([0-9]{{1,2}})/([0-9]{{1,2}})/{_YEAR}"
_HOUR_MINUTE = r"[0-9]{2}:[0-9]{2}"
_CREATE_DATE = rf"{_SPACE}(?:{_DAY_FIRST_DATE}|{_ISO_DATE})( {_HOUR_MINUTE}(?::[0-9]{{2}})?)?{_SPACE}"
_TIMESTAMP_PATTERN = rf"(?U)[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}\s+{_HOUR_MINUTE}"


def duration_seconds(text: Column | str) -> Column:
    """Parse an `H:M:S` or `M:S` duration into seconds, or null if malformed or not positive.

    Components may be signed and are not range-checked: `-1:90:00` is half an hour.
    """
    parts = F.when(F.rlike(text, F.lit(_DURATION)), F.split(text, ":"))
    hours, minutes, seconds = (
        F.try_element_at(parts, F.lit(index)).try_cast("long") for index in (-3, -2, -1)
    )
    total_seconds = F.zeroifnull(hours) * SECONDS_PER_HOUR + minutes * 60 + seconds
    return F.nullifzero(F.greatest(total_seconds, F.lit(0)))


def created_time(text: Column | str) -> Column:
    """Parse `d/M/yyyy` or `yyyy-MM-dd`, with optional `HH:mm` or `HH:mm:ss`, into a timestamp."""
    # The unmatched format's capture groups are empty, so one template handles both formats.
    return rewrite_full_match(text, _CREATE_DATE, "$3$4-$2$5-$1$6$7").try_cast(
        "timestamp_ntz"
    )


def iso_day(text: Column | str) -> Column:
    """Parse a strict `yyyy-MM-dd` date, returning null if invalid."""
    return F.regexp_substr(text, F.lit(rf"\A{_ISO_DATE}\z")).try_cast("date")


def week_of(time: Column | str) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    return F.trunc(F.to_date(time), "week")


def truncate_to_month(time: Column | str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(F.to_date(time), "month")


def format_date(time: Column | str, pattern: str = "yyyy-MM-dd") -> Column:
    """Format the timestamp's date as a string, using English month names."""
    return F.date_format(F.to_date(time), pattern)


def interval_since_epoch(time: Column) -> Column:
    """Return the interval since the Unix epoch. Casting it to bigint gives whole seconds."""
    return time - F.expr(_EPOCH)


def epoch_micros(time: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (interval_since_epoch(time).cast("decimal(20, 6)") * 1_000_000).cast("long")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a `timestamp_ntz` in UTC."""
    return F.expr(_EPOCH) + F.unix_micros(timestamp) * interval_literal(
        timedelta(microseconds=1)
    )


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal with microsecond precision."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def stamp_time(name: Column | str) -> Column:
    """Parse the first `yyyy/MM/dd HH:mm` timestamp in a name; null if missing or invalid."""
    raw_timestamp = F.regexp_extract(name, _TIMESTAMP_PATTERN, 0)
    iso_timestamp = rewrite_full_match(
        raw_timestamp, rf"{_YEAR}/(..)/(..).+({_HOUR_MINUTE})", "$1-$2-$3 $4"
    )
    return iso_timestamp.try_cast("timestamp_ntz")


def stamp_time_utc(name: Column | str) -> Column:
    """Parse like `stamp_time`, then convert to UTC using the trailing time zone abbreviation."""
    offsets = F.create_map(
        *[F.lit(item) for pair in UTC_OFFSET_HOURS.items() for item in pair]
    )
    zone = F.regexp_extract(name, rf"{_TIMESTAMP_PATTERN}(?: ([A-Za-z]+))?", 1)
    offset_hours = F.zeroifnull(F.try_element_at(offsets, zone))
    return stamp_time(name) - F.make_dt_interval(hours=offset_hours)
