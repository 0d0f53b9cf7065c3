"""Substring matching against a few literal patterns, a longer list, or a table of any size."""

from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskloom.functions.evaluation import evaluate_once
from deskloom.operators.lookup import skew_aware_join

# Each pattern is indexed by its prefix, using the longest of these lengths that fits.
_PREFIX_LENGTHS = (1, 2, 4, 8)


def find_substrings_ignore_case(text: Column, patterns: Sequence[str]) -> Column:
    """Return the patterns found in `text`, ignoring case. Intended for short pattern lists."""
    originals = F.lit(list(patterns)).cast("array<string>")
    lowercased = F.array(*[F.lower(F.lit(pattern)) for pattern in patterns]).cast(
        "array<string>"
    )

    def find_matches(lower_text: Column) -> Column:
        return F.filter(
            originals, lambda _, index: F.contains(lower_text, F.get(lowercased, index))
        )

    return evaluate_once(F.lower(text), find_matches)


def find_substrings_aho_corasick(text: Column, patterns: Sequence[str]) -> Column:
    """Return the patterns found in `text`, case-sensitively. Each pattern must be non-empty.

    An Aho-Corasick automaton scans the text once, whereas `contains` scans it once per pattern.
    """
    if not patterns:
        return F.array().cast("array<string>")
    automaton = ahocorasick.Automaton()
    for pattern in patterns:
        automaton.add_word(pattern, pattern)
    automaton.make_automaton()

    @F.arrow_udf("array<string>")
    def find_matches(texts: pa.Array) -> pa.Array:
        matches = [
            sorted({match for _, match in automaton.iter(t or "")})
            for t in texts.to_pylist()
        ]
        return pa.array(matches, pa.list_(pa.string()))

    return find_matches(text)


def substring_join(
    texts: DataFrame, text_col: str, patterns: DataFrame, pattern_col: str
) -> DataFrame:
    """Join each row of `texts` to the non-empty patterns it contains, returning distinct pairs.

    Only equi-joins are used, so both sides may be large. Each text position is joined on prefix to
    get candidate pattern lengths, then the substrings of those lengths are joined to the patterns.
    Fan-out per position is limited to a few lengths, however many patterns share a prefix.
    """
    length = F.length(pattern_col)
    prefix_length = F.greatest(*[F.when(length >= n, n) for n in _PREFIX_LENGTHS])
    patterns = patterns.select(pattern_col).filter(length > 0).distinct()
    prefixes = patterns.select(
        F.substring(pattern_col, 1, prefix_length).alias("_opening"),
        length.alias("_length"),
    ).distinct()
    # First characters are bounded by the alphabet size and prune most positions before the shuffle.
    first_chars = prefixes.selectExpr(
        "left(_opening, 1) AS _initial", "length(_opening) AS _width"
    )

    def extract_substring(length_col: str) -> Column:
        return F.substring(text_col, F.col("_offset") + 1, F.col(length_col))

    positions = (
        texts.select(
            "*", F.posexplode(F.split(text_col, "")).alias("_offset", "_initial")
        )
        .join(F.broadcast(first_chars.distinct()), "_initial")
        .withColumn("_opening", extract_substring("_width"))
    )
    candidates = positions.join(prefixes, "_opening").withColumn(
        pattern_col, extract_substring("_length")
    )
    return (
        skew_aware_join(candidates, patterns, [pattern_col], "left_semi")
        .select(*texts.columns, pattern_col)
        .distinct()
    )
