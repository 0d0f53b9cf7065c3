"""Dashboard list views for feature requests and meeting notes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskloom.functions.scores import DESCRIPTION
from deskloom.functions.text import is_non_empty
from deskloom.functions.times import format_date
from deskloom.operators.ordering import number_rows
from deskloom.operators.substrings import find_substrings_ignore_case

# Input columns required by the feature request lists.
REQUEST_COLUMNS = ("flagged", "ticket_name", "created", DESCRIPTION)
PAGE_SIZE = 20

_PLACEHOLDER = "\N{EM DASH}"
_SHOWN_SUMMARY_CHARS = 120


@dataclass(frozen=True)
class LinkTemplates:
    """Meeting table URLs for CRM `calls` (with `%s` for the portal ID) and email `drafts`."""

    calls: str = "https://crm.example/contacts/%s/objects/0-48/views/all/list"
    drafts: str = "https://mail.example/#drafts"


def paginate_requests(df: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate feature requests sorted by date string; `time_place` gives chronological order."""
    requests = _select_feature_requests(df).withColumn(
        "date_text", format_date("created", "dd MMM yyyy")
    )
    chronological = number_rows(
        requests, [F.asc_nulls_last("created"), "ticket_id"], "time_place"
    )
    numbered = number_rows(
        chronological, [F.asc_nulls_last("date_text"), "ticket_id"], "place"
    )
    page = F.ceil(F.col("place") / page_size).alias("page")
    return numbered.select(
        "ticket_id",
        "ticket",
        "date_text",
        "feature_request",
        "place",
        page,
        "time_place",
    )


def search_requests(df: DataFrame, search_terms: Sequence[str]) -> DataFrame:
    """Search request ticket names and descriptions, ignoring case; number each term's hits by date."""
    matched_terms = [
        find_substrings_ignore_case(F.col(name), search_terms)
        for name in ("ticket", "feature_request")
    ]
    hits = _select_feature_requests(df).select(
        F.explode(F.array_union(*matched_terms)).alias("search_text"), "*"
    )
    return number_rows(
        hits, [F.asc_nulls_last("created"), "ticket_id"], "place", ["search_text"]
    )


def build_meeting_table(
    notes: DataFrame, links: LinkTemplates = LinkTemplates()
) -> DataFrame:
    """Format each owner's notes, newest first, including source columns if `origin` is present."""
    placeholder = F.lit(_PLACEHOLDER)
    call_url = F.replace(F.lit(links.calls), F.lit("%s"), "portal_id")
    summary = F.when(
        is_non_empty("summary"), F.substring("summary", 1, _SHOWN_SUMMARY_CHARS)
    )
    formatted = notes.select(
        "note_seq",
        "owner_email",
        *(["origin", "source_doc"] if "origin" in notes.columns else []),
        *[
            F.coalesce(name, placeholder).alias(name)
            for name in ("note_date", "participant", "company")
        ],
        summary.otherwise(placeholder).alias("summary"),
        F.when(F.col("follow_up_done"), "Done").otherwise("Pending").alias("follow_up"),
        F.when(is_non_empty("portal_id"), call_url).alias("call_link"),
        F.when(is_non_empty("draft_id"), links.drafts).alias("draft_link"),
    )
    numbered = number_rows(formatted, [F.desc("note_seq")], "place", ["owner_email"])
    return numbered.select(*formatted.columns[:2], "place", *formatted.columns[2:])


def _select_feature_requests(df: DataFrame) -> DataFrame:
    return df.filter("flagged").selectExpr(
        "ticket_id",
        "ticket_name AS ticket",
        "created",
        f"{DESCRIPTION} AS feature_request",
    )
