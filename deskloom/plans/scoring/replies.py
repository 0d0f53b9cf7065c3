"""Build scoring prompts from tickets and parse model replies into result fields."""

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskloom.functions import scores
from deskloom.functions.json_text import parse_reply_object, without_fences
from deskloom.functions.prompts import SCORING_INSTRUCTIONS, build_scoring_prompt
from deskloom.operators.latest import deduplicate_by_key
from deskloom.services.base import (
    OK,
    PARSE_ERROR,
    ModelSettings,
    TextService,
    reply_status,
)

SCORE_COLUMNS = ("status", *scores.RESULT_FIELDS)
# Every column that `score` adds to a ticket.
ADDED_COLUMNS = ("prompt_digest", "requests", "rate_limited", *SCORE_COLUMNS)

_QUOTED_REPLY_CHARS = 300


def with_prompt(tickets: DataFrame, catalogue: str) -> DataFrame:
    """Add a `prompt` column, including the ticket's speed percentile if that column exists."""
    has_percentile = scores.PERCENTILE in tickets.columns
    percentile = F.col(scores.PERCENTILE) if has_percentile else F.lit(None)
    prompt = build_scoring_prompt(F.col("query_transcript"), percentile, catalogue)
    return tickets.withColumn("prompt", prompt)


def request_scores(
    tickets: DataFrame, catalogue: str, service: TextService, settings: ModelSettings
) -> DataFrame:
    """Return the service's response for each ticket, with a hash of its prompt."""
    prompts = with_prompt(tickets, catalogue).withColumn(
        "prompt_digest", F.xxhash64("prompt")
    )
    return service.ask(prompts, "ticket_id", SCORING_INSTRUCTIONS, settings)


def score(
    tickets: DataFrame, catalogue: str, service: TextService, settings: ModelSettings
) -> DataFrame:
    """Score the tickets with the service, adding `status` and the result fields."""
    return next(score_batches([tickets], catalogue, service, settings))


def score_batches(
    batches: Iterable[DataFrame],
    catalogue: str,
    service: TextService,
    settings: ModelSettings,
) -> Iterator[DataFrame]:
    """Score each batch, building the large reply-parsing expressions only once."""
    parse_replies = _build_reply_parser()
    for batch in batches:
        yield parse_replies(request_scores(batch, catalogue, service, settings))


def parse_recorded_replies(replies: DataFrame) -> DataFrame:
    """Return the `status` and result fields of every successful recorded request."""
    successful = deduplicate_by_key(
        replies.filter("outcome = 'ok'"), "ticket_id", "attempt"
    )
    responses = successful.withColumns(
        {"answered": F.lit(True), "requests": F.col("attempt")}
    )
    return responses.transform(_build_reply_parser()).select(
        "ticket_id", "attempt", *SCORE_COLUMNS
    )


def _build_reply_parser() -> Callable[[DataFrame], DataFrame]:
    """Build a transform that parses replies into `status` and the result fields.

    Failed rows have null scores. Their reason columns contain the error status, plus an excerpt
    of the reply if it could not be parsed.
    """
    parsed, status = F.col("_parsed"), F.col("status")
    excerpt = F.when(
        status == PARSE_ERROR, F.substring("_cleaned", 1, _QUOTED_REPLY_CHARS)
    )
    error_message = F.when(status != OK, F.concat_ws(": ", status, excerpt))
    fields = {name: parsed[name] for name in scores.RESULT_FIELDS}
    for reason in (scores.QUALITY_REASON, scores.EXPERIENCE_REASON):
        fields[reason] = F.coalesce(error_message, fields[reason])
    cleaned_expr = without_fences("reply_text")
    status_expr = reply_status(parsed)
    parsed_expr = parse_reply_object(F.col("_cleaned"), scores.RESULT_FIELDS)
    return lambda responses: (
        responses.withColumn("_cleaned", cleaned_expr)
        .withColumn("_parsed", parsed_expr)
        .withColumn("status", status_expr)
        .withColumns(fields)
        .drop("answered", "reply_text", "_cleaned", "_parsed")
    )
