"""Column functions over arrays of spans: structs with a `start` and an exclusive `end`."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskloom.functions.evaluation import evaluate_once

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return F.array().cast(SPANS_TYPE)


def covered_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def exclusive_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an array of longs, starting from 0.

    Spark copies an array accumulator at every step. To limit that cost on long arrays, the input
    is split into chunks of about sqrt(n) elements, and the chunks and their totals are scanned.
    """
    zero = F.lit(0).cast("long")

    def scan(items: Column, initial: Column) -> Column:
        def append_prefix(acc: Column, item: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), item)))

        return F.aggregate(
            items,
            F.array(initial),
            append_prefix,
            lambda acc: F.slice(acc, 1, F.size(acc) - 1),
        )

    def split_into_chunks(items: Column) -> Column:
        chunk_size = F.sqrt(F.size(items)).cast("int") + 1
        starts = F.sequence(F.lit(1), F.size(items) + 1, chunk_size)
        return F.transform(starts, lambda start: F.slice(items, start, chunk_size))

    def scan_chunks(chunks: Column) -> Column:
        totals = F.transform(
            chunks, lambda c: F.aggregate(c, zero, lambda acc, x: combine(acc, x))
        )
        return F.flatten(F.zip_with(chunks, scan(totals, zero), scan))

    return evaluate_once(evaluate_once(numbers, split_into_chunks), scan_chunks)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted by start."""

    def merge_sorted(ordered: Column) -> Column:
        prev_max_ends = exclusive_scan(ordered["end"], F.greatest)
        bounds = F.zip_with(
            ordered["start"],
            prev_max_ends,
            lambda start, end: F.struct(start.alias("at"), end.alias("reached")),
        )
        run_starts = F.filter(
            bounds, lambda bound, i: (i == 0) | (bound["at"] > bound["reached"])
        )

        def build_spans(starts: Column) -> Column:
            def build_span(bound: Column, i: Column) -> Column:
                end = F.coalesce(
                    F.get(starts, i + 1)["reached"], F.array_max(ordered["end"])
                )
                return F.struct(bound["at"].alias("start"), end.alias("end"))

            return F.transform(starts, build_span)

        return evaluate_once(run_starts, build_spans)

    return evaluate_once(F.sort_array(spans), merge_sorted)


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each span of `text`. Spans must be sorted, disjoint UTF-8 byte ranges."""

    def splice(inputs: Column) -> Column:
        data, byte_spans = inputs["data"], inputs["cuts"]
        starts = F.concat(F.array(F.lit(0).cast("long")), byte_spans["end"])
        ends = F.concat(byte_spans["start"], F.array(F.length(data).cast("long")))

        def extract_segment(start: Column, end: Column) -> Column:
            return data.substr((start + 1).cast("int"), (end - start).cast("int")).cast(
                "string"
            )

        return F.array_join(F.zip_with(starts, ends, extract_segment), replacement)

    return evaluate_once(
        F.struct(text.cast("binary").alias("data"), spans.alias("cuts")), splice
    )
