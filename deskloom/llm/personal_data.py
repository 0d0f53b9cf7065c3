"""Detect and mask personally identifiable information (PII) using only column expressions.

A regex finds candidate spans, a validator confirms them, and context keywords adjust their score.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskloom.functions.evaluation import evaluate_once
from deskloom.llm.corpus import text_or_empty
from deskloom.llm.spans import replace_spans, exclusive_scan, merge_spans

# Context window size in characters on each side of a match, and score adjustments for keywords.
_BEFORE, _AFTER = 40, 20
_HINT_POINTS, _DOUBT_POINTS = 30, 20
# Keywords that suggest a number is not PII.
_NEGATIVE_CONTEXT_PATTERN = "order|invoice|serial|version|build|isbn|sku|tracking"
# Countries whose IBANs end in a full group of four characters, keyed by IBAN length.
# If a word such as BIC or EUR follows, only the length determines where the IBAN ends.
_FULL_GROUP_COUNTRIES = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type.

    A valid match has a base score of `points` out of 100, boosted if one of the `hints` keywords
    appears nearby. `needs` is a prefilter regex: texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    points: int
    hints: str
    needs: str = "[0-9]"


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string has a valid Luhn check digit."""

    def luhn_value(digit: Column, position: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (position % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    values = F.transform(F.split(F.reverse(digits), ""), luhn_value)
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check whether an IBAN, given without spaces, has valid mod-97 check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    octets = F.split(match, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(13, 19) & passes_luhn(
        _extract_digits(match)
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _iban_pattern() -> str:
    group = "(?: ?[A-Z0-9]{4})"
    alternatives = [
        f"(?:{countries})..{group}{{{length // 4 - 1}}}"
        for length, countries in _FULL_GROUP_COUNTRIES.items()
    ]
    alternatives.append(f"....{group}{{2,7}}(?: ?[A-Z0-9]{{1,3}})?")
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(alternatives)})\b"


def _is_iban(match: Column) -> Column:
    iban = F.replace(match, F.lit(" "))
    return F.length(iban).between(15, 34) & passes_mod_97(iban)


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|0000$")


# The possessive quantifiers and lookbehinds do not change what matches. They keep matching linear
# and stack depth constant on arbitrarily long runs of letters or digits.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        points=90,
        hints="e-?mail|mailto|contact|write to",
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip,
        points=70,
        hints="ip|address|host|client|login",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        points=80,
        hints="card|credit|debit|visa|mastercard|amex|karte|carte|tarjeta",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        points=70,
        hints="phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        _is_iban,
        points=80,
        hints="iban|account|bank|transfer|konto|compte|cuenta",
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        _is_ssn,
        points=35,
        hints="ssn|social security|taxpayer",
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        _is_phone,
        points=35,
        hints="phone|tel|call|mobile|fax",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    mask: str = "[PERSONAL]",
) -> DataFrame:
    """Add the PII `findings` for each text, and `masked_text` with them replaced by `mask`.

    Each finding has a `kind`, a `score`, and `start` and exclusive `end` offsets in both code
    points and UTF-8 bytes. Findings are ordered by recognizer, then start offset. Matches of one
    type are leftmost and non-overlapping; a match that fails validation is dropped without trying
    a shorter one. Findings of different types may overlap and are merged before masking.

    At the default `min_score`, valid email and IP addresses, card numbers, international phone
    numbers and IBANs are always reported; local phone numbers and SSNs require a nearby context
    keyword. Rows are processed independently, without a shuffle.
    """
    text = text_or_empty()
    prefilters = list(dict.fromkeys(recognizer.needs for recognizer in recognizers))

    def run_recognizers(prefilter_hits: Column) -> Column:
        matches = [
            F.when(prefilter_hits[prefilters.index(r.needs)], _find_matches(text, r))
            for r in recognizers
        ]
        return F.flatten(F.array_compact(F.array(*matches)))

    def to_byte_span(finding: Column) -> Column:
        return F.struct(
            finding["byte_start"].alias("start"), finding["byte_end"].alias("end")
        )

    candidates = evaluate_once(
        F.array(*[text.rlike(pattern) for pattern in prefilters]), run_recognizers
    )
    with_findings = docs.withColumn(
        "findings", F.filter(candidates, lambda finding: finding["score"] >= min_score)
    )
    masked = replace_spans(
        text, merge_spans(F.transform("findings", to_byte_span)), mask
    )
    return with_findings.withColumn("masked_text", masked)


def _find_matches(text: Column, recognizer: Recognizer) -> Column:
    """Return all matches for a recognizer, or null if none. Invalid matches have a null score.

    Spark does not report match offsets, so they are computed as a prefix sum over the lengths of
    the matches and the gaps between them.
    """

    def build_findings(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda match, i: _packed_lengths(gaps[i]) + _packed_lengths(match)
        )

        def build_finding(offset: Column, i: Column) -> Column:
            start = offset + _packed_lengths(gaps[i])
            end = start + _packed_lengths(matches[i])
            score = _score(recognizer, gaps[i], gaps[i + 1])
            return F.struct(
                F.lit(recognizer.kind).alias("kind"),
                F.shiftright(start, 32).alias("start"),
                F.shiftright(end, 32).alias("end"),
                F.when(recognizer.valid(matches[i]), score).alias("score"),
                (start % 2**32).alias("byte_start"),
                (end % 2**32).alias("byte_end"),
            )

        return F.transform(exclusive_scan(lengths, operator.add), build_finding)

    def locate_matches(matches: Column) -> Column:
        gaps = F.split(text, recognizer.pattern)
        return F.when(
            F.size(matches) > 0,
            evaluate_once(gaps, lambda g: build_findings(matches, g)),
        )

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_matches
    )


def _packed_lengths(text: Column) -> Column:
    """Pack the code point (high 32 bits) and byte (low 32 bits) lengths so one sum covers both."""
    return F.shiftleft(F.length(text).cast("long"), 32) + F.octet_length(text)


def _score(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = F.concat_ws(
        " ", F.right(before, F.lit(_BEFORE)), F.left(after, F.lit(_AFTER))
    )

    def has_keyword(keywords: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{keywords})\b").cast("int")

    points = (
        recognizer.points
        + _HINT_POINTS * has_keyword(recognizer.hints)
        - _DOUBT_POINTS * has_keyword(_NEGATIVE_CONTEXT_PATTERN)
    )
    return F.least(points, F.lit(100)) / 100
