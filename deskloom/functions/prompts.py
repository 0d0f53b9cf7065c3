"""Text service prompts, built as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskloom.functions import scores
from deskloom.functions.text import trim_whitespace

NOTES_EXCERPT_CHARS = 6000

SCORING_INSTRUCTIONS = (
    "You grade help-desk conversations for a software company. "
    "Your whole answer is one JSON object, with nothing before or after it."
)
FOLLOW_UP_INSTRUCTIONS = (
    "You write short, friendly mails to customers on behalf of their account manager. "
    "Your whole answer is one JSON object, with nothing before or after it."
)


def _format_allowed_values(score_field: str) -> str:
    return " | ".join(f'"{value}"' for value in scores.VALID_SCORES[score_field])


_SPEED_LEGEND = (
    "The percentile is the share of tickets that took no longer to close, so small is good: "
    "under {0} is fast, and {1} or more is slow.".format(*scores.PERCENTILE_THRESHOLDS)
)

_SCORING_TASK = f"""Make three checks.

1. Feature request. Decide whether the customer, rather than the agent, wants something added to
   a product or changed in it. A fault report counts only if it comes with such a wish.
2. Product quality. Grade what the conversation shows about a catalogue product: High if it does
   its job, Medium for small or already settled trouble, Low for a serious fault or gap. Give Null
   if no catalogue product is at issue, as with invoices, accounts or getting started.
3. Client experience, with sentiment. Grade how well the customer was served, weighing their mood,
   whether the matter was settled, whether each question got an answer, the agent's manner and the
   speed. Read the sentiment from the customer's own messages alone.

Answer in this form:
{{
  "{scores.FLAG}": true | false,
  "{scores.DESCRIPTION}": "the wish in one sentence" | null,
  "{scores.QUALITY}": {_format_allowed_values(scores.QUALITY)},
  "{scores.QUALITY_REASON}": "why, in one sentence",
  "{scores.SENTIMENT}": {_format_allowed_values(scores.SENTIMENT)},
  "{scores.EXPERIENCE}": {_format_allowed_values(scores.EXPERIENCE)},
  "{scores.EXPERIENCE_REASON}": "why, in one sentence that covers speed and mood"
}}

The conversation:
"""

_FOLLOW_UP_TASK = """
</notes>

Write the follow-up mail: thank the guests and list the actions that were agreed.
Answer with a JSON object that has the keys "subject" and "body", both plain text."""


def speed_text(percentile: Column) -> Column:
    """The percentile with one decimal, or `not available`."""
    return F.coalesce(
        percentile.cast("decimal(4,1)").cast("string"), F.lit("not available")
    )


def build_scoring_prompt(
    transcript: Column, percentile: Column, catalogue: str
) -> Column:
    """Build a ticket's prompt from its speed percentile, the catalogue, task and full transcript."""
    catalogue_section = f"Catalogue:\n{catalogue}\n\n" if catalogue else ""
    return F.concat(
        F.lit("Speed percentile of this ticket: "),
        speed_text(percentile),
        F.lit(f"\n{_SPEED_LEGEND}\n\n{catalogue_section}{_SCORING_TASK}"),
        trim_whitespace(transcript),
    )


def notes_excerpt(notes: Column) -> Column:
    """Truncate meeting notes to the length allowed in a follow-up prompt."""
    return F.substring(notes, 1, NOTES_EXCERPT_CHARS)


def build_follow_up_prompt(
    participants: Column, company: Column, notes: Column
) -> Column:
    """Build the prompt for a meeting's follow-up email."""
    return F.concat(
        F.lit("Guests: "),
        participants,
        F.lit("\nTheir company: "),
        company,
        F.lit("\n\n<notes>\n"),
        notes_excerpt(notes),
        F.lit(_FOLLOW_UP_TASK),
    )
