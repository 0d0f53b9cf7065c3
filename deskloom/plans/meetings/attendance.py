"""Resolve meeting guests and match them to CRM contacts.

Guests are looked up once per event, even if several documents share that event.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskloom.functions.guests import (
    NO_GUESTS,
    first_company,
    guest_list,
    has_video,
    format_participants,
)
from deskloom.functions.text import is_non_empty, null_to_empty
from deskloom.operators.latest import top_n_per_key, deduplicate_by_key
from deskloom.operators.lookup import skew_aware_join
from deskloom.plans.meetings.documents import with_meeting_time
from deskloom.plans.meetings.matching import event_spans, with_event
from deskloom.sources.workspace import materialize

CONTACT_TEXTS = ("firstname", "lastname", "company")


def match_meetings_to_events(docs: DataFrame, events: DataFrame) -> DataFrame:
    """Add `meeting_time` and `event_id` to the documents and materialize the result."""
    return materialize(
        with_event(materialize(with_meeting_time(docs)), event_spans(events))
    )


def guest_lists(events: DataFrame, *columns: str) -> DataFrame:
    """Return one row per event, with its `guests` and the given columns."""
    unique_events = deduplicate_by_key(
        events.select("event_id", "attendees", *columns), "event_id"
    )
    return unique_events.select(
        "event_id", *columns, guest_list("attendees").alias("guests")
    )


def filter_events_by_meetings(
    meetings: DataFrame, events: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return the events matched to a meeting or, with `left_anti`, the unmatched events."""
    return skew_aware_join(
        events, meetings.select("event_id").distinct(), ["event_id"], how
    )


def explode_guests(event_guests: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return one row per guest, with `guest_place`, `email`, `name` and the CRM `contact` or null.

    Emails are matched case-insensitively. If contacts share an email, the lowest id is used.
    """
    contact = F.struct(
        "contact_id", *[null_to_empty(name).alias(name) for name in CONTACT_TEXTS]
    )
    contacts_with_email = contacts.filter(is_non_empty("email")).withColumn(
        "address", F.lower("email")
    )
    contact_lookup = top_n_per_key(
        contacts_with_email, ["address"], ["contact_id"], 1, "place"
    )
    event_cols = [name for name in event_guests.columns if name != "guests"]
    guests = event_guests.select(
        *event_cols, F.posexplode("guests").alias("position", "guest")
    ).select(
        *event_cols,
        (F.col("position") + 1).alias("guest_place"),
        "guest.*",
        F.lower("guest.email").alias("address"),
    )
    return skew_aware_join(
        guests, contact_lookup.select("address", contact.alias("contact")), ["address"]
    )


def with_guests(
    meetings: DataFrame,
    events: DataFrame,
    contacts: DataFrame | None,
    all_used: bool = False,
) -> DataFrame:
    """Add the matched event's `guests`, the `participant` line and the guests' `company`.

    With `contacts`, each guest has a `contact` field; otherwise the company is empty. `all_used`
    does not affect the result: it reduces shuffling when all three columns are used downstream.
    """
    event_guests = guest_lists(filter_events_by_meetings(meetings, events))
    guests = F.col("guests")
    if contacts is None:
        text_cols = {"participant": format_participants(guests), "company": F.lit("")}
        guest_details = event_guests.withColumns(text_cols)
    else:
        guest_details = _aggregate_guests_by_event(
            explode_guests(event_guests, contacts), all_used
        )
    return (
        skew_aware_join(meetings, guest_details, ["event_id"])
        .withColumn("guests", F.coalesce(guests, F.array()))
        .fillna({"participant": NO_GUESTS, "company": ""})
    )


def find_unmatched_guests(
    meetings: DataFrame, events: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return meeting statistics for each lowercased guest email that has no CRM contact."""
    guests = explode_guests(
        guest_lists(filter_events_by_meetings(meetings, events)), contacts
    )
    unmatched = (
        guests.filter("contact IS NULL")
        .selectExpr("event_id", "address AS email")
        .distinct()
    )
    event_stats = meetings.groupBy("event_id", "owner_email").agg(
        F.count("*").alias("meetings"),
        F.min("meeting_time").alias("first"),
        F.max("meeting_time").alias("last"),
    )
    return (
        event_stats.join(unmatched, "event_id")
        .groupBy("email")
        .agg(
            F.sum("meetings").alias("meetings"),
            F.count_distinct("owner_email").alias("owners"),
            F.min("first").alias("first_meeting"),
            F.max("last").alias("last_meeting"),
        )
    )


def find_undocumented_calls(
    meetings: DataFrame, events: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return video events that include a CRM contact but are not matched to any meeting."""
    calls = filter_events_by_meetings(
        meetings, events.filter(has_video(F.col("entry_points"))), "left_anti"
    )
    guests = explode_guests(guest_lists(calls, "owner_email", "start_time"), contacts)
    return (
        guests.dropna(subset="contact")
        .groupBy("event_id", "owner_email", "start_time")
        .agg(
            F.size(F.collect_set("contact.contact_id")).alias("known_contacts"),
            F.min_by("contact.company", "guest_place").alias("company"),
        )
    )


def _aggregate_guests_by_event(guests: DataFrame, all_used: bool) -> DataFrame:
    """Aggregate `explode_guests` rows into each event's `guests`, `participant` and `company`.

    Unless all three are used, the two text columns are built from a separate array. This lets
    Spark prune the other guest and contact fields when a job needs only those two columns.
    """

    def collect_sorted(*fields: Column | str) -> Column:
        return F.sort_array(F.collect_list(F.struct("guest_place", *fields)))

    # A matched contact's company may be empty but is never null.
    company_only = F.when(F.isnotnull("contact.company"), F.struct("contact.company"))
    full_guests = collect_sorted("email", "name", "contact")
    pruned_guests = (
        full_guests
        if all_used
        else collect_sorted("name", company_only.alias("contact"))
    )
    return guests.groupBy("event_id").agg(
        full_guests.alias("guests"),
        format_participants(pruned_guests).alias("participant"),
        first_company(pruned_guests).alias("company"),
    )
