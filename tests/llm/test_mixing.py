"""Test source mixing against an in-memory fair queueing reference."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from deskloom.llm import queries, recipe
from deskloom.llm.corpus import identity_keys
from deskloom.llm.mixing import mix_sources
from tests.llm.corpora import (
    apply_and_check_passthrough,
    make_corpus,
    edge_case_rows,
    prose,
    read_rows,
    text_or_empty,
)
from tests.support import collect_as_dicts, make_dataframe


def expected_targets(rows):
    """Allocate the budget by weight, cap each source at its limit and redistribute the excess."""
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(text_or_empty(row).encode().split())
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            s: remaining * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        if not (over_limit := [s for s in shares if shares[s] > 2 * sizes[s]]):
            return sizes, targets | shares
        for source in over_limit:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_targets_match_reference_for_edge_case_rows_and_sources(spark):
    sources = ["b", "B", "é", "😀", "￿", "b", "b"]
    rows = [
        {"doc_id": i, "text": prose(i, 900), "source": sources[i % 7]}
        for i in range(140)
    ]
    rows += [*edge_case_rows(), {"doc_id": 500, "text": " ", "source": "wordless"}]
    result = apply_and_check_passthrough(spark, recipe.mix, rows)
    sizes, targets = expected_targets(result)
    for row in result:
        assert row["size"] == len(text_or_empty(row).encode().split())
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["repeats"] in ((0, 1, 2) if row["size"] else (0,))
    assert sum(row["size"] * row["repeats"] for row in result) <= 1.5 * sum(
        sizes.values()
    )


def test_selects_documents_by_finish_time_until_budget_is_exhausted(spark, spread_out):
    sources = enumerate("aaabbc" * 50)
    rows = [
        {"doc_id": i, "text": prose(i, 1 + i % 9), "source": source}
        for i, source in sources
    ]
    weights = make_dataframe(
        spark, "source string, weight int", [("a", 1), ("b", 3), ("unused", 9)]
    )
    mixed = apply_and_check_passthrough(
        spark, mix_sources, rows, weights, 0.8, max_repeats=2
    )
    result = {row["doc_id"]: row for row in mixed}

    doc_epochs = make_corpus(spark, rows).select(
        *identity_keys(), F.explode(F.lit([1, 2])).alias("epoch")
    )
    shuffled = doc_epochs.orderBy(
        "epoch", F.xxhash64(F.lit(0), "epoch", "doc_key", "text_key")
    )
    queued_sizes, schedule = Counter(), []
    for row in (result[doc_epoch.doc_key] for doc_epoch in shuffled.collect()):
        queued_sizes[row["source"]] += row["size"]
        if row["source"] != "c":
            schedule.append(
                (
                    queued_sizes[row["source"]] / row["target"],
                    row["doc_id"],
                    row["size"],
                )
            )
    remaining = 0.8 * sum(row["size"] for row in result.values())
    repeats = Counter()
    for _, doc_id, size in sorted(schedule):
        remaining -= size
        repeats[doc_id] += remaining >= 0
    assert all(row["repeats"] == repeats[doc_id] for doc_id, row in result.items())
    budget = 0.8 * sum(row["size"] for row in mixed)
    b_limit = 2 * result[3]["source_size"]
    assert [result[i]["target"] for i in (0, 3, 5)] == pytest.approx(
        [budget - b_limit, b_limit, 0]
    )


def test_each_source_is_close_to_its_target_on_sample_data(spark, medium_dir):
    _, targets = expected_targets(read_rows(medium_dir, "documents"))
    result = collect_as_dicts(queries.source_mix(spark, medium_dir))
    for source, target in targets.items():
        rows = [row for row in result if row["source"] == source]
        assert rows[0]["target"] == pytest.approx(target)
        assert abs(sum(row["taken"] for row in rows) - target) <= max(
            row["size"] for row in rows
        )
