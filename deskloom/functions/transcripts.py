"""Expressions for parsing support transcripts into messages.

A message starts at a line prefixed with the speaker and a colon, and continues until the next such
line. Lines before the first prefix are not attributed to any speaker.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskloom.functions.text import trim_whitespace

CUSTOMER = "Customer"
AGENT = "Agent"


def normalize_transcript(transcript: Column | str) -> Column:
    """Trim the transcript, convert CRLF to LF, and prepend an LF so that one precedes every line."""
    return F.concat(
        F.lit("\n"), F.replace(trim_whitespace(transcript), F.lit("\r\n"), F.lit("\n"))
    )


def split_turns(transcript: Column, speaker: str) -> Column:
    """Split a normalized transcript on the speaker's prefix. Element 0 precedes their first turn."""
    return F.split(transcript, _speaker_prefix(speaker))


def extract_customer_messages(customer_turns: Column) -> Column:
    """Extract the trimmed text of each customer message."""
    turns = F.slice(customer_turns, 2, F.size(customer_turns))
    return F.transform(
        turns,
        lambda turn: trim_whitespace(
            F.substring_index(turn, _speaker_prefix(AGENT), 1)
        ),
    )


def last_speaker(customer_turns: Column) -> Column:
    """Return the speaker of the last message, or null if there are no messages."""
    agent_replied = F.element_at(customer_turns, -1).contains(_speaker_prefix(AGENT))
    return F.when(agent_replied, AGENT).when(F.size(customer_turns) > 1, CUSTOMER)


def _speaker_prefix(speaker: str) -> str:
    return f"\n{speaker}:"
