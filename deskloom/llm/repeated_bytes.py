"""Remove long repeated byte substrings from a corpus using suffix arrays.

A corpus-wide suffix array does not fit on one machine, so the corpus is partitioned into buckets
that co-locate identical windows. A window's anchor is its minimizer, the smallest hash of its
n-grams, and consecutive windows with the same anchor form a segment. Each bucket holds the distinct
segments of one anchor and gets its own suffix array, in which identical windows are adjacent.

Most anchors occur only once, so their bytes are never bucketed. Identical segments are deduplicated
before bucketing. Oversized buckets are repartitioned using anchors of longer n-grams; in the final
pass the n-gram is the entire window.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskloom.llm.arrays import (
    to_byte_buffer,
    odd_constants,
    concat_ranges,
    find_runs,
    split_batches,
)
from deskloom.llm.corpus import (
    IDENTITY_COLUMNS,
    IDENTITY_SCHEMA,
    join_on_identity,
    identity_keys,
    text_or_empty,
)
from deskloom.llm.spans import replace_spans, merge_spans, empty_spans
from deskloom.llm.suffix_sort import END_SENTINEL, sort_suffixes
from deskloom.operators.lookup import skew_aware_join
from deskloom.sources.workspace import materialize, materialize_and_clean_up

_LOCATION_COLUMNS = (*IDENTITY_COLUMNS, "origin", "start", "length")
_SEGMENT_SCHEMA = (
    f"{IDENTITY_SCHEMA}, origin long, start long, length long, "
    "anchor long, digest long, periodic boolean"
)
_SPAN_SCHEMA = f"{IDENTITY_SCHEMA}, start long, end long"
_BYTES_PER_SORT = 1 << 20
_BYTES_PER_COMPARISON = 1 << 20


def remove_repeated_bytes(
    docs: DataFrame, width: int = 200, bucket_size: int = 128
) -> DataFrame:
    """Remove every byte covered by a `width`-byte substring that occurs more than once.

    Adds `removed`, the maximal removed spans as UTF-8 byte offsets, and `kept_bytes`, the remaining
    content. `kept_bytes` is binary because a span may split a multi-byte character. All occurrences
    are removed, including overlapping ones and those within a single document. Matches never cross
    document boundaries. Texts shorter than `width` are unchanged, and duplicate rows count as
    repeats of each other.

    `bucket_size` is the maximum number of segments per suffix array and does not affect the result.
    """
    if width < 1:
        raise ValueError("the width must be at least 1")
    spark = docs.sparkSession

    def find_spans_to_remove() -> DataFrame:
        data = text_or_empty().cast("binary").alias("data")
        texts = docs.select(
            *identity_keys(), F.lit(0).cast("long").alias("origin"), data
        )
        span_dfs = []
        for ngram_size in sorted({width // 4 or 1, width - width // 12, width}):
            candidates = materialize_and_clean_up(
                spark, lambda: _find_candidate_segments(texts, width, ngram_size)
            )
            distinct_segments = _deduplicate_segments(candidates)
            span_dfs.append(
                _find_duplicate_segment_spans(candidates, distinct_segments)
            )
            buckets = _bucket_segments(distinct_segments, texts)
            needs_split = (F.col("size") > bucket_size) & F.lit(ngram_size < width)
            span_dfs.append(
                _find_repeats_in_buckets(buckets.filter(~needs_split), width)
            )
            texts = buckets.filter(needs_split).selectExpr(
                *IDENTITY_COLUMNS, "start AS origin", "data"
            )
            if texts.isEmpty():
                break
        spans = reduce(DataFrame.union, span_dfs).groupBy(*IDENTITY_COLUMNS)
        return spans.agg(
            merge_spans(F.collect_set(F.struct("start", "end"))).alias("removed")
        )

    marked = join_on_identity(
        docs,
        materialize_and_clean_up(spark, find_spans_to_remove),
        removed=empty_spans(),
    )
    return marked.withColumn(
        "kept_bytes", replace_spans(text_or_empty(), F.col("removed")).cast("binary")
    )


def _find_candidate_segments(
    texts: DataFrame, width: int, ngram_size: int
) -> DataFrame:
    """Return the metadata, without the bytes, of segments whose anchor occurs more than once."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_into_segments(batch, width, ngram_size)
            for batch in split_batches(batches, "data")
        )

    segments = materialize(
        texts.filter(F.length("data") >= width).mapInArrow(
            segment_batches, _SEGMENT_SCHEMA
        )
    )
    occurrence_count = F.sum(1 + F.col("periodic").cast("int")).alias("uses")
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(occurrence_count)
        .filter("uses > 1")
        .select("anchor")
    )
    return skew_aware_join(segments, repeated_anchors, ["anchor"], "inner")


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return one location per distinct segment, with its occurrence count in `copies`."""
    first_occurrence = F.min(F.struct(*_LOCATION_COLUMNS, "periodic")).alias("first")
    grouped = segments.groupBy("anchor", "digest").agg(
        first_occurrence, F.count("*").alias("copies")
    )
    return materialize(grouped.select("anchor", "digest", "copies", "first.*"))


def _find_duplicate_segment_spans(
    segments: DataFrame, distinct_segments: DataFrame
) -> DataFrame:
    """Return the spans of segments that have an exact duplicate."""
    duplicate_keys = distinct_segments.filter("copies > 1").select("anchor", "digest")
    duplicates = segments.join(duplicate_keys, ["anchor", "digest"])
    return duplicates.selectExpr(*IDENTITY_COLUMNS, "start", "start + length AS end")


def _bucket_segments(distinct_segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the bytes and bucket `size` of distinct segments that may have repeated windows."""
    bucket_sizes = distinct_segments.groupBy("anchor").agg(
        F.count("*").alias("size"), F.max("periodic").alias("periodic")
    )
    candidate_buckets = bucket_sizes.filter("size > 1 OR periodic").drop("periodic")
    segments_by_text = skew_aware_join(
        distinct_segments, candidate_buckets, ["anchor"], "inner"
    ).groupBy(*IDENTITY_COLUMNS, "origin")
    segment_lists = segments_by_text.agg(
        F.collect_list(F.struct("anchor", "size", "start", "length")).alias("list")
    )
    exploded_segments = F.expr(
        "inline(transform(list, s -> struct("
        "s.anchor, s.size, s.start, substring(data, s.start - origin + 1, s.length) AS data)))"
    )
    joined = texts.dropDuplicates([*IDENTITY_COLUMNS, "origin"]).join(
        segment_lists, [*IDENTITY_COLUMNS, "origin"]
    )
    return materialize(joined.select(*IDENTITY_COLUMNS, exploded_segments))


def _find_repeats_in_buckets(buckets: DataFrame, width: int) -> DataFrame:
    """Return the spans of windows that occur more than once within their bucket."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        buffered_rows, buffered_bytes = [], 0
        for _, bucket in groupby(rows, itemgetter("anchor")):
            for row in bucket:
                buffered_rows.append(row)
                buffered_bytes += len(row["data"])
            if buffered_bytes >= _BYTES_PER_SORT:
                yield _find_repeated_windows(
                    pa.RecordBatch.from_pylist(buffered_rows), width
                )
                buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield _find_repeated_windows(
                pa.RecordBatch.from_pylist(buffered_rows), width
            )

    # Batch buckets of similar size together, since they need a similar number of sort iterations.
    sorted_buckets = buckets.repartition("anchor").sortWithinPartitions(
        "size", "anchor"
    )
    return sorted_buckets.drop("size").mapInArrow(search_partition, _SPAN_SCHEMA)


def _find_repeated_windows(segments: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Build suffix arrays for complete buckets and compare adjacent windows to find repeats."""
    data, offsets = to_byte_buffer(segments["data"])
    run_starts, bucket_sizes = find_runs(segments["anchor"].to_numpy())
    symbols = np.insert(
        data.astype(np.int16) + 1, offsets[run_starts + bucket_sizes], END_SENTINEL
    )
    segment_starts = offsets[:-1] + np.arange(len(bucket_sizes)).repeat(bucket_sizes)
    has_full_window = np.zeros(len(symbols), bool)
    has_full_window[concat_ranges(segment_starts, np.diff(offsets) - width + 1)] = True

    suffixes = sort_suffixes(symbols)
    suffixes = suffixes[has_full_window[suffixes]]
    windows = sliding_window_view(symbols.astype(np.uint8), width)
    is_repeated = np.zeros(len(symbols), bool)
    chunk_size = _BYTES_PER_COMPARISON // width + 1
    for chunk_start in range(0, len(suffixes), chunk_size):
        positions = suffixes[chunk_start : chunk_start + chunk_size + 1]
        chunk = windows[positions]
        equals_next = (chunk[1:] == chunk[:-1]).all(axis=1)
        is_repeated[positions[1:][equals_next]] = is_repeated[
            positions[:-1][equals_next]
        ] = True

    positions = np.flatnonzero(is_repeated)
    segment_indices = segment_starts.searchsorted(positions, "right") - 1
    run_starts, run_lengths = find_runs(
        positions + segment_indices - np.arange(len(positions))
    )
    positions, segment_indices = positions[run_starts], segment_indices[run_starts]
    start = (
        segments["start"].to_numpy()[segment_indices]
        + positions
        - segment_starts[segment_indices]
    )
    key_columns = {
        name: segments[name].take(segment_indices) for name in IDENTITY_COLUMNS
    }
    return pa.record_batch(
        key_columns | {"start": start, "end": start + run_lengths - 1 + width}
    )


def _split_into_segments(
    texts: pa.RecordBatch, width: int, ngram_size: int
) -> pa.RecordBatch:
    """Split texts of at least `width` bytes so that each window belongs to exactly one segment."""
    data, offsets = to_byte_buffer(texts["data"])
    ngrams_per_window = width - ngram_size + 1
    multipliers = iter(odd_constants(320)[256:] | 2)
    hashes = _sliding_reduce(
        odd_constants(256).take(data),
        ngram_size,
        lambda a, b: a * next(multipliers) + b,
    )
    anchors = _sliding_reduce(hashes, ngrams_per_window, np.minimum)

    window_stops = offsets[1:] - width + 1
    boundaries = np.union1d(
        find_runs(anchors)[0], np.concatenate((offsets[:-1], window_stops))
    )
    text_indices = offsets.searchsorted(boundaries[:-1], "right") - 1
    within_text = boundaries[:-1] < window_stops[text_indices]
    first_window, run_stops, text_indices = (
        boundaries[:-1][within_text],
        boundaries[1:][within_text],
        text_indices[within_text],
    )
    # Periodic text can keep the same anchor indefinitely, so split it as if the anchor had changed.
    segment_counts = -((first_window - run_stops) // ngrams_per_window)
    first_window = first_window.repeat(
        segment_counts
    ) + ngrams_per_window * concat_ranges(np.zeros_like(segment_counts), segment_counts)
    last_window = (
        np.minimum(first_window + ngrams_per_window, run_stops.repeat(segment_counts))
        - 1
    )
    text_indices = text_indices.repeat(segment_counts)

    raw_bytes = data.tobytes()
    window_ranges = list(zip(first_window.tolist(), last_window.tolist()))
    digests = [
        xxhash.xxh3_64_intdigest(raw_bytes[first : last + width])
        for first, last in window_ranges
    ]
    # If a segment has two identical windows, the substring shared by all its windows must recur.
    is_periodic = [
        raw_bytes.find(raw_bytes[last : first + width], last + 1, last + width) >= 0
        for first, last in window_ranges
    ]
    key_columns = {
        name: texts[name].take(text_indices) for name in (*IDENTITY_COLUMNS, "origin")
    }
    segment_columns = {
        "start": key_columns["origin"].to_numpy()
        + first_window
        - offsets[text_indices],
        "length": last_window - first_window + width,
        "anchor": anchors[first_window].view(np.int64),
        "digest": np.array(digests, np.uint64).view(np.int64),
        "periodic": np.array(is_periodic, bool),
    }
    return pa.record_batch(key_columns | segment_columns)


def _sliding_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window by repeated doubling. The last two sub-windows may overlap."""
    current_size = 1
    while current_size < window_size:
        shift = min(current_size, window_size - current_size)
        values = combine(values[:-shift], values[shift:])
        current_size += shift
    return values
