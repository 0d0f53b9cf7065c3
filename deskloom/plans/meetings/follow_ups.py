"""Generate each meeting's follow-up email with the text service."""

from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskloom.functions.json_text import parse_reply_object, without_fences
from deskloom.functions.prompts import FOLLOW_UP_INSTRUCTIONS, build_follow_up_prompt
from deskloom.plans.meetings.matching import MATCH_TOLERANCE
from deskloom.services.base import ModelSettings, TextService, reply_status

NO_TEXT = "NO_TEXT"


@dataclass(frozen=True)
class MeetingSettings(ModelSettings):
    """Settings for the follow-up model and for building meeting records.

    portal_id: the CRM portal that notes link to.
    reach: the tolerance before and after the meeting time when matching a calendar event.
    run_time: the timestamp recorded on calls.
    """

    max_tokens: int = 2048
    portal_id: str | None = None
    reach: timedelta = MATCH_TOLERANCE
    run_time: datetime = field(default_factory=lambda: datetime.now(timezone.utc))


def with_prompt(meetings: DataFrame) -> DataFrame:
    """Add a `prompt` built from each meeting's `participant`, `company` and `doc_text`."""
    prompt_cols = map(F.col, ("participant", "company", "doc_text"))
    return meetings.withColumn("prompt", build_follow_up_prompt(*prompt_cols))


def with_follow_up(
    meetings: DataFrame, service: TextService, settings: ModelSettings
) -> DataFrame:
    """Add `status`, `requests`, and the email's `subject` and `body`.

    Keys missing from the response get a default; explicit nulls are preserved. A document that
    could not be fetched has no prompt, and fails with `NO_TEXT` before any request is made.
    """
    responses = service.ask(
        with_prompt(meetings), "doc_id", FOLLOW_UP_INSTRUCTIONS, settings
    )
    email = F.col("_mail")
    is_fetched = F.isnotnull("doc_text")
    defaults = {
        "subject": F.concat(F.lit("Follow-up: Meeting with "), "participant"),
        "body": F.lit(""),
    }

    def get_or_default(key: str) -> Column:
        return F.when(~F.array_contains("_keys", key), defaults[key]).otherwise(
            email[key]
        )

    result_cols = {
        "status": F.when(is_fetched, reply_status(email)).otherwise(NO_TEXT),
        "requests": F.when(is_fetched, F.col("requests")).otherwise(0),
        **{key: get_or_default(key) for key in defaults},
    }
    return (
        responses.withColumn(
            "_cleaned", without_fences(F.when(is_fetched, F.col("reply_text")))
        )
        .withColumn("_mail", parse_reply_object(F.col("_cleaned"), list(defaults)))
        .withColumn("_keys", F.when(email.isNotNull(), F.json_object_keys("_cleaned")))
        .withColumns(result_cols)
        .drop("answered", "reply_text", "rate_limited", "_cleaned", "_mail", "_keys")
    )
