"""String expressions for trimming, blank and empty checks, matching and tokenization."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\r\n"


def trim_whitespace(text: Column | str) -> Column:
    """Trim spaces, tabs, CR and LF from both ends; Spark's `trim` only removes spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_non_empty(text: Column | str) -> Column:
    """Check whether the text is neither null nor empty. Never returns null."""
    return F.coalesce(F.octet_length(text), F.lit(0)) > 0


def has_text(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character. Never returns null."""
    return is_non_empty(F.ltrim(text, F.lit(WHITESPACE)))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_one_of(text: Column | str, values: Iterable[str]) -> Column:
    """Check whether the text equals any of the ASCII values, ignoring case. Null stays null."""
    return F.rlike(text, F.lit(rf"(?i)\A(?:{'|'.join(map(re.escape, values))})\z"))


def rewrite_full_match(text: Column | str, pattern: str, template: str) -> Column:
    """Substitute capture groups into the template, or return null unless the whole text matches."""
    replaced = F.regexp_replace(text, rf"(?s)\A(?:{pattern}\z|.*)", template)
    return F.nullif(replaced, F.lit(re.sub(r"\$[0-9]", "", template)))


def tokens(text: Column | str) -> Column:
    """Lowercase the text and split on spaces and line breaks. Much cheaper than `words`."""
    normalized = F.lower(null_to_empty(text))
    for line_break in "\r\n":
        normalized = F.replace(normalized, F.lit(line_break), F.lit(" "))
    return F.split(normalized, " ")


def words(text: Column | str) -> Column:
    """Extract lowercased letter sequences in order. Null input returns an empty array."""
    return F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(r"\p{L}+"), 0)
