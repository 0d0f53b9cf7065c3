"""Deduplicate lines or paragraphs across a corpus, keeping the first occurrence."""

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskloom.llm.arrays import split_batches
from deskloom.llm.corpus import (
    IDENTITY_COLUMNS,
    IDENTITY_SCHEMA,
    join_on_identity,
    identity_keys,
    text_or_empty,
)
from deskloom.llm.spans import replace_spans, empty_spans
from deskloom.operators.lookup import skew_aware_join
from deskloom.sources.workspace import materialize, materialize_and_clean_up

# Each delimiter is included in the unit it terminates. Prose often has a whole paragraph on one
# line, where a duplicate passage in the middle would be missed, so "wrapped line" also splits after
# every sentence that is not very short.
UNIT_DELIMITERS = {
    "paragraph": rb"\n\s*\n",
    "line": rb"\n(?:\s*\n)?",
    "wrapped line": rb"[\n.!?](?:(?<=\n)(?:\s*\n)?|(?<=[^\n.!?]{24}.) ++(?=\S))",
}

_UNIT_SCHEMA = (
    f"{IDENTITY_SCHEMA}, rank double, start long, end long, words long, digest binary"
)


def remove_repeated_units(
    docs: DataFrame, unit: str = "line", min_words: int = 1, rank: Column | None = None
) -> DataFrame:
    """Remove duplicate lines or paragraphs, keeping the first occurrence of each.

    `unit` must be a key of `UNIT_DELIMITERS`.

    Adds `removed`, the removed spans as UTF-8 byte offsets into the original text, and `kept_text`.
    Units are compared after NFKC normalisation, case folding and collapsing whitespace. Occurrences
    are ordered by ascending numeric `rank` (nulls last), then ID, then offset; duplicates within a
    document also count. A run of consecutive duplicates is removed only if it totals at least
    `min_words` words, which distinguishes copied passages from short lines that recur by chance.

    Blank texts have no units and are unchanged. Duplicate rows count as one occurrence. First
    occurrences are found with map-side partial aggregation and joined back, so that Spark can
    handle the skew from a unit that appears in most documents.
    """
    delimiter = re.compile(UNIT_DELIMITERS[unit])
    rank = F.coalesce(F.lit(rank).cast("double"), F.lit(float("inf"))).alias("rank")

    def extract_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "data"):
            texts = enumerate(batch["data"].to_pylist())
            if units := [
                (row_index, *fields)
                for row_index, data in texts
                for fields in _split_units(data, delimiter)
            ]:
                row_indices, *unit_columns = map(pa.array, zip(*units))
                doc_keys = batch.drop_columns("data").take(row_indices)
                names = [*doc_keys.column_names, "start", "end", "words", "digest"]
                yield pa.record_batch([*doc_keys.columns, *unit_columns], names)

    def find_spans_to_remove() -> DataFrame:
        texts = docs.select(
            *identity_keys(), rank, text_or_empty().cast("binary").alias("data")
        )
        units = materialize(texts.mapInArrow(extract_units, _UNIT_SCHEMA))
        duplicate_digests = (
            units.groupBy("digest").count().filter("count > 1").select("digest")
        )
        duplicate_units = materialize(
            skew_aware_join(units, duplicate_digests, ["digest"], "inner")
        )
        sort_key = F.struct("rank", *IDENTITY_COLUMNS, "start")
        first_occurrences = duplicate_units.groupBy("digest").agg(
            F.min(sort_key).alias("first")
        )
        occurrences = skew_aware_join(
            duplicate_units, first_occurrences, ["digest"], "inner"
        )
        later_occurrences = occurrences.filter(sort_key > F.col("first")).select(
            *IDENTITY_COLUMNS, "start", "end", "words"
        )
        spans = (
            _runs(later_occurrences.distinct())
            .filter(F.col("words") >= min_words)
            .groupBy(*IDENTITY_COLUMNS)
        )
        return spans.agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")
        )

    marked = join_on_identity(
        docs,
        materialize_and_clean_up(docs.sparkSession, find_spans_to_remove),
        removed=empty_spans(),
    )
    return marked.withColumn(
        "kept_text", replace_spans(text_or_empty(), F.col("removed"))
    )


def _split_units(
    data: bytes, delimiter: re.Pattern
) -> Iterator[tuple[int, int, int, bytes]]:
    """Yield the start, end, word count and 128-bit digest of each non-blank unit."""
    start = 0
    for end in [*(match.end() for match in delimiter.finditer(data)), len(data)]:
        text = data[start:end].decode(errors="replace")
        if words := unicodedata.normalize("NFKC", text).casefold().split():
            yield start, end, len(words), xxhash.xxh3_128_digest(
                " ".join(words).encode()
            )
        start = end


def _runs(units: DataFrame) -> DataFrame:
    """Merge adjacent units within each document into contiguous runs (gaps and islands).

    The total gap length before a unit is constant within a run, so it serves as the grouping key.
    """
    doc_window = Window.partitionBy(*IDENTITY_COLUMNS).orderBy("start")
    cumulative_gap = F.col("end") - F.sum(F.col("end") - F.col("start")).over(
        doc_window
    )
    return (
        units.withColumn("run", cumulative_gap)
        .groupBy(*IDENTITY_COLUMNS, "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("words").alias("words"),
        )
    )
