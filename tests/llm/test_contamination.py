"""Test benchmark containment against a brute-force check of every item in every document."""

import re
import string

import pytest

from deskloom.llm import queries
from deskloom.llm.contamination import Containment, mark_contaminated
from deskloom.llm.corpus import SCHEMAS
from tests.llm.corpora import (
    apply_and_check_passthrough,
    numbered,
    edge_case_rows,
    prose,
    read_rows,
    shingles,
    text_or_empty,
    words,
)
from tests.support import collect_as_dicts, make_dataframe


def brute_force_contamination(rows, items):
    def get_ngrams(row, width=5):
        cleaned = re.sub(
            f"[{re.escape(string.punctuation)}]", " ", text_or_empty(row).lower()
        )
        return shingles(cleaned, width)

    item_ngrams = [
        (item["item_id"], ngrams, len(min(ngrams)))
        for item in items
        if (ngrams := get_ngrams(item))
    ]
    for row in rows:
        doc_ngrams = {
            width: get_ngrams(row, width)
            for width in {width for *_, width in item_ngrams}
        }
        scores = {
            item_id: len(ngrams & doc_ngrams[width]) / len(ngrams)
            for item_id, ngrams, width in item_ngrams
        }
        yield {item_id: score for item_id, score in scores.items() if score >= 0.8}


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 8000], ids=["one block", "several blocks"]
)
def test_detects_contamination_across_item_and_document_sizes(spark, block_bytes):
    sizes = (5, 6, 9, 24, 70, 400)
    texts = [*(prose(size, size) for size in sizes), "two words", "?!", None]
    items = [{"item_id": i, "text": text} for i, text in enumerate(texts)]
    items += [items[0], {"item_id": None, "text": prose("row", 30)}]
    verbatim = [
        f"{prose(-n, 13 * n)} {prose(n, n)} {prose(str(n), 3000)}" for n in sizes
    ]
    partial = [" ".join(words(24, 24)[:20]), " ".join(words(24, 24)[:19])]
    reformatted = [",\n".join(words(9, 9)).upper(), "Two, words!", "just two words"]
    segments = words(70, 70)[:35], words("between", 500), words(70, 70)[35:]
    rows = (
        numbered([*verbatim, *partial, *reformatted, " ".join(sum(segments, []))])
        + edge_case_rows()
    )

    benchmark = make_dataframe(spark, SCHEMAS["benchmark"], items)
    result = apply_and_check_passthrough(
        spark, mark_contaminated, rows, benchmark, block_bytes=block_bytes
    )
    for row, expected in zip(result, brute_force_contamination(result, items)):
        assert {
            match["item_id"]: match["containment"] for match in row["matches"]
        } == expected
    flagged = {row["doc_id"] for row in result if row["contaminated"]}
    assert flagged == {0, 1, 2, 3, 4, 5, 6, 8, 9, 10, 11, 9020, None}


def test_detects_items_shorter_than_shingle_width(spark):
    # The items and documents are synthetic.
    texts = [
        "zyx",
        "Two words",
        "just three words",
        "now we use four",
        "and here are five words",
    ]
    items = [{"item_id": i, "text": text} for i, text in enumerate(texts)]
    expected = {
        f"{prose(i)} {text} {prose(-i)}": [i] for i, text in enumerate(texts)
    } | {
        "TWO, words! Zyx": [1, 0],
        f"{texts[3]} {prose('between')} {texts[4]} {texts[2]}": [4, 3, 2],
        "zyxw words two just three more words now we use": [],
        "just three": [],
    }
    benchmark = make_dataframe(spark, SCHEMAS["benchmark"], items)
    result = apply_and_check_passthrough(
        spark, mark_contaminated, numbered(expected), benchmark
    )
    assert {row["text"]: row["matches"] for row in result} == {
        text: [{"containment": 1.0, "item_id": i} for i in ids]
        for text, ids in expected.items()
    }


@pytest.mark.parametrize(("miss_rate", "most_missed"), [(1e-6, 0), (0.05, 30)])
def test_miss_rate_is_bounded_for_non_contiguous_shingles(
    spark, miss_rate, most_missed
):
    # Each item is the smallest in its partition, and its document has only 14 of its 17 shingles.
    def scatter_shingles(item):
        tokens = words(item, 21)
        return " ".join(
            f"{' '.join(tokens[i : i + 5])} {prose(f'{item} {i}', 30)}"
            for i in range(14)
        )

    items = [{"item_id": item, "text": prose(item, 21)} for item in range(600)]
    benchmark = make_dataframe(spark, SCHEMAS["benchmark"], items)
    rows = numbered(map(scatter_shingles, range(600)))
    result = apply_and_check_passthrough(
        spark, mark_contaminated, rows, benchmark, Containment(miss_rate=miss_rate)
    )
    flagged = [row for row in result if row["contaminated"]]
    assert len(result) - len(flagged) <= most_missed
    for row in flagged:
        assert row["matches"] == [{"containment": 14 / 17, "item_id": row["doc_id"]}]


def test_shared_preamble_does_not_make_every_item_a_candidate(spark):
    exact_calls = spark.sparkContext.accumulator(0)

    class CountingContainment(Containment):
        def exact(self, lowered):
            exact_calls.add(1)
            return super().exact(lowered)

    preamble = prose("preamble", 16)
    items = [
        {"item_id": item, "text": f"{preamble} {prose(item, 18)}"}
        for item in range(1000)
    ]
    texts = [f"{prose(-n)} {preamble} {prose(str(n))}" for n in range(1001, 1301)]
    rows = numbered([items[0]["text"], " ".join(items[1]["text"].split()[:28]), *texts])
    benchmark = make_dataframe(spark, SCHEMAS["benchmark"], items)
    result = apply_and_check_passthrough(
        spark, mark_contaminated, rows, benchmark, CountingContainment()
    )
    assert {row["doc_id"]: row["matches"] for row in result if row["contaminated"]} == {
        0: [{"containment": 1.0, "item_id": 0}],
        1: [{"containment": 0.8, "item_id": 1}],
    }
    assert exact_calls.value < 100


def test_detects_all_items_dominated_by_a_shared_preamble(spark):
    preamble = prose("preamble", 40)
    texts = [f"{preamble} {prose(item, item % 30)}" for item in range(1, 31)]
    items = [{"item_id": item, "text": text} for item, text in enumerate(texts)]
    rows = numbered(
        [f"{prose('a')} {preamble} {prose('b')}", prose("preamble", 30), *texts[::5]]
    )
    result = apply_and_check_passthrough(
        spark,
        mark_contaminated,
        rows,
        make_dataframe(spark, SCHEMAS["benchmark"], items),
    )
    for row, expected in zip(result, brute_force_contamination(result, items)):
        assert {
            match["item_id"]: match["containment"] for match in row["matches"]
        } == expected


def test_empty_benchmark_flags_no_documents(spark):
    benchmark = make_dataframe(spark, SCHEMAS["benchmark"], [])
    result = apply_and_check_passthrough(
        spark, mark_contaminated, edge_case_rows(), benchmark
    )
    assert not any(row["contaminated"] for row in result)


def test_query_matches_brute_force_on_sample_data(spark, medium_dir):
    rows = read_rows(medium_dir, "documents")
    result_by_id = {
        r["doc_id"]: r
        for r in collect_as_dicts(queries.benchmark_contamination(spark, medium_dir))
    }
    for row, expected in zip(
        rows, brute_force_contamination(rows, read_rows(medium_dir, "benchmark"))
    ):
        metrics = [
            result_by_id[row["doc_id"]][name] for name in ("n_items", "containment")
        ]
        assert metrics == [len(expected), max(expected.values(), default=0)]
    assert any(row["contaminated"] for row in result_by_id.values())
