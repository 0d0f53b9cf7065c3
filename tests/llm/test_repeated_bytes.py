"""Check suffix sorting and repeated-span removal against brute-force implementations."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskloom.llm import queries
from deskloom.llm.repeated_bytes import remove_repeated_bytes
from deskloom.llm.suffix_sort import END_SENTINEL, sort_suffixes
from tests.llm.corpora import (
    apply_and_check_passthrough,
    replace_random_words,
    numbered,
    edge_case_rows,
    prose,
    read_rows,
    text_or_empty,
)
from tests.support import collect_as_dicts

symbol_lists = st.lists(st.sampled_from([1, 2, 3, 256]), max_size=25)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(symbol_lists, st.integers(1, 4), symbol_lists), min_size=1, max_size=4
    )
)
def test_suffixes_are_sorted_within_each_text(parts):
    symbols, expected = [], []
    for pattern, repeats, tail in parts:
        text = pattern * repeats + tail + [END_SENTINEL]
        expected += [
            len(symbols) + i for i in sorted(range(len(text)), key=lambda i: text[i:])
        ]
        symbols += text
    assert sort_suffixes(np.array(symbols, np.int16)).tolist() == expected


def brute_force_span_removal(rows, width):
    """Yield each row's removed spans and remaining bytes by counting every byte window."""
    texts = [text_or_empty(row).encode() for row in rows]
    window_counts = Counter(
        t[i : i + width] for t in texts for i in range(len(t) - width + 1)
    )
    for text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if window_counts[text[i : i + width]] > 1:
                mask[i : i + width] = b"x" * width
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        yield spans, bytes(byte for byte, masked in zip(text, mask) if not masked)


def assert_removal_matches_reference(result, width):
    for row, expected in zip(result, brute_force_span_removal(result, width)):
        assert (row["removed"], row["kept_bytes"]) == expected, row["doc_id"]


def test_span_removal_handles_boundaries_and_edge_cases(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=599))
    texts = [
        f"<{passage[:200]}>",
        f"[{passage[:200]}]",
        f"<{passage[200:399]}>",
        f"[{passage[200:399]}]",
        passage[399:500],
        passage[500:],
        passage[399:],
        f"{prose('twice')} and {prose('twice')}",
        "ab" * 100 + "a",
        "cd" * 101,
        f"{prose('cut in a character')}é",
        f"{prose('cut in a character')}è",
    ]
    result = apply_and_check_passthrough(
        spark, remove_repeated_bytes, numbered(texts) + edge_case_rows()
    )
    assert_removal_matches_reference(result, 200)
    kept_bytes = {row["doc_id"]: row["kept_bytes"] for row in result}
    assert [kept_bytes[i] for i in (0, 7, 9, 10)] == [b"<>", b" and ", b"", b"\xa9"]
    assert all(kept_bytes[i] == texts[i].encode() for i in (2, 6, 8))


@pytest.mark.parametrize("width", [24, 200])
def test_oversized_buckets_are_repartitioned_without_data_loss(
    spark, spread_out, width
):
    rng = random.Random(2)
    noise = ["".join(rng.choices("ab", [4, 1], k=300)) for _ in range(20)]
    embedded_repeats = [
        f"{prose(i, 30)} {prose('shared', 36)} {prose(-i, 30)}" for i in range(1, 30)
    ]
    variants = [replace_random_words(prose("popular", 150), i, 3) for i in range(40)]
    rows = numbered(noise + embedded_repeats + variants)
    assert_removal_matches_reference(
        apply_and_check_passthrough(
            spark, remove_repeated_bytes, rows, width, bucket_size=3
        ),
        width,
    )


def test_query_matches_reference_on_sample_documents(spark, small_dir):
    rows = read_rows(small_dir, "documents")
    actual = {
        r.pop("doc_id"): r
        for r in collect_as_dicts(queries.repeated_byte_removal(spark, small_dir))
    }
    for row, (spans, kept_bytes) in zip(rows, brute_force_span_removal(rows, 200)):
        n_bytes = len(text_or_empty(row).encode())
        assert actual[row["doc_id"]] == {
            "n_bytes": n_bytes,
            "n_removed": n_bytes - len(kept_bytes),
            "n_spans": len(spans),
            "kept_sha256": hashlib.sha256(kept_bytes).hexdigest(),
        }
