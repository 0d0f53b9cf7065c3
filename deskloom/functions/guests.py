"""Expressions for the guests and video links in nested calendar events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskloom.functions.text import null_to_empty

NO_GUESTS = "Unknown"


def has_video(entry_points: Column) -> Column:
    """Check whether an event has a video entry point. Never returns null."""
    return F.coalesce(
        F.array_contains(entry_points["entry_point_type"], "video"), F.lit(False)
    )


def guest_list(attendees: Column | str, with_self: bool = False) -> Column:
    """Return the attendees, excluding the calendar owner, in order as `(email, name)` structs.

    A missing display name falls back to the local part of the email address. Set `with_self`
    to include the owner.
    """

    def is_guest(attendee: Column) -> Column:
        return attendee.isNotNull() & (
            ~attendee["is_self"].eqNullSafe(True) | with_self
        )

    def to_guest(attendee: Column) -> Column:
        email = null_to_empty(attendee["email"])
        name = F.coalesce(attendee["display_name"], F.substring_index(email, "@", 1))
        return F.struct(email.alias("email"), name.alias("name"))

    return F.coalesce(F.transform(F.filter(attendees, is_guest), to_guest), F.array())


def format_participants(guests: Column) -> Column:
    """Return comma-separated guest names, or `Unknown` if there are no guests."""
    return F.when(F.size(guests) > 0, F.array_join(guests["name"], ", ")).otherwise(
        NO_GUESTS
    )


def format_recipients(guests: Column) -> Column:
    """Return comma-separated guest email addresses, or null if there are no guests."""
    return F.when(F.size(guests) > 0, F.array_join(guests["email"], ", "))


def known_contacts(guests: Column) -> Column:
    """Return the guests' non-null CRM contacts, preserving guest order."""
    return F.array_compact(guests["contact"])


def first_company(guests: Column) -> Column:
    """Return the company of the first guest with a CRM contact, or an empty string if none."""
    return null_to_empty(F.get(known_contacts(guests), 0)["company"])
