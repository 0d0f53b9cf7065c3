"""Expressions for identifying a ticket's customer."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskloom.functions.text import is_one_of, trim_whitespace


def known_name(name: Column | str) -> Column:
    """Return the trimmed name, or null if it is blank or the placeholder `nan` (case-insensitive)."""
    name = trim_whitespace(name)
    return F.when(~is_one_of(name, ["", "nan"]), name)


def customer_name(company: Column | str, contact: Column | str) -> Column:
    """Return the company name, falling back to the name in a `Name (address)` contact."""
    return F.coalesce(
        known_name(company),
        trim_whitespace(F.substring_index(known_name(contact), "(", 1)),
    )


def contact_address(contact: Column | str) -> Column:
    """Extract the text inside the contact's last innermost pair of parentheses."""
    return F.try_element_at(
        F.regexp_extract_all(contact, F.lit(r"\(([^()]*)\)")), F.lit(-1)
    )
