"""Expressions for parsing CSV text into records and fields.

Spark's CSV source applies one header to all files, silently repairs malformed quoting and rewrites
line breaks inside quotes. Exports vary in column order and must be rejected when truncated,
so they are parsed with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values treated as null (exact, case-sensitive match). `Null` is excluded: it is a valid score.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED_FIELD = rf'"{_QUOTED_CONTENT}"'
_UNQUOTED_FIELD = r'(?!")(?:[^,\r\n]++|\r(?!\n))*+'
_FIELD = rf"(?>{_QUOTED_FIELD}|{_UNQUOTED_FIELD})"
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_BOM_AND_BLANK_LINES = r"(?:\A\x{FEFF})?+(?:\r?\n)*+"
_NEXT_RECORD = rf"(?s)\G{_BOM_AND_BLANK_LINES}(?!\z)({_RECORD}(?=\r?\n|\z)|.+)"


def split_csv_records(text: Column) -> Column:
    """Split file contents into raw records, skipping empty lines and any byte order mark.

    On malformed quoting, the rest of the file becomes one final element that fails `is_csv_record`.
    """
    return F.regexp_extract_all(text, F.lit(_NEXT_RECORD))


def is_csv_record(record: Column) -> Column:
    """Check whether the text is a single CSV record with well-formed quoting."""
    return record.rlike(rf"\A{_RECORD}\z")


def ends_in_quotes(line: Column) -> Column:
    """Check whether a record's first line ends inside an unclosed quoted field."""
    return line.rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z')


def csv_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    terminated = F.concat(record, F.lit(","))
    return F.transform(
        F.regexp_extract_all(terminated, F.lit(rf"\G({_QUOTED_FIELD}|[^,]*+),")),
        unquote,
    )


def without_missing_marks(field: Column) -> Column:
    """Replace values listed in `NULL_MARKERS` with null."""
    return F.when(~field.isin(*NULL_MARKERS), field)
