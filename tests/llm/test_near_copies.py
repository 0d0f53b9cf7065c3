"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest

from deskloom.llm import queries
from deskloom.llm.arrays import splitmix64
from deskloom.llm.near_copies import (
    Similarity,
    mark_near_copies,
    sketch_sets,
    remove_near_duplicates,
)
from deskloom.llm.shingles import Ragged
from tests.llm.corpora import (
    apply_and_check_passthrough,
    make_corpus,
    replace_random_words,
    id_order,
    numbered,
    edge_case_rows,
    prose,
    read_rows,
    shingles,
    text_or_empty,
    words,
)
from tests.support import collect_as_dicts


def brute_force_components(rows, width):
    """Return each row's shingle count and the smallest id in its connected component."""
    sets = [shingles(text_or_empty(row), width) for row in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        sizes = len(sets[a]), len(sets[b])
        shared = len(sets[a] & sets[b]) if 100 * min(sizes) >= 80 * max(sizes) else 0
        if shared and 100 * shared >= 80 * (sum(sizes) - shared):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    component_ids = [
        min((rows[i] for i in group), key=id_order)["doc_id"] for group in groups
    ]
    return list(zip(map(len, sets), component_ids))


def assert_components_match_reference(marked, width):
    actual = [(row["n_shingles"], row["component_id"]) for row in marked]
    assert actual == brute_force_components(marked, width)
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in marked)


def test_handles_threshold_boundaries_transitive_chains_and_edge_cases(spark):
    base = words("base", 104)
    chain = words("chain", 500)
    boundary_texts = [" ".join(base), " ".join(base[:84]), " ".join(base[21:])]
    chain_texts = [" ".join(chain[start : start + 104]) for start in range(0, 300, 10)]
    case_variants = ["a b c", "A  b\nC", "a b c d", "É b", "é b"]
    rows = numbered(boundary_texts + chain_texts + case_variants) + edge_case_rows()
    marked = apply_and_check_passthrough(spark, mark_near_copies, rows)
    assert_components_match_reference(marked, 5)
    component_ids = {row["doc_id"]: row["component_id"] for row in marked}
    assert [component_ids[i] for i in (1, 2, 32, 34, 35, 37)] == [0, 2, 3, 33, 35, 37]


def test_group_spanning_multiple_blocks_stays_connected(spark, spread_out):
    base = prose("popular", 150)
    variants = [replace_random_words(base, i, 1 + i % 6) for i in range(150)]
    edited_variants = [
        replace_random_words(text, -i, 1) for i, text in enumerate(variants[::5])
    ]
    rows = numbered([*variants, *edited_variants, *[base] * 100])
    marked = apply_and_check_passthrough(
        spark, mark_near_copies, rows, block_bytes=64 << 10
    )
    assert_components_match_reference(marked, 5)
    assert 10 < sum(row["kept"] for row in marked) < 100


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    null_id_rows = [
        {"doc_id": None, "text": replace_random_words(prose("no id"), i, 1)}
        for i in range(2)
    ]
    docs = make_corpus(spark, edge_case_rows() + null_id_rows)
    deduplicated = remove_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    ids = [
        row["doc_id"] for row in sorted(collect_as_dicts(deduplicated), key=id_order)
    ]
    assert ids == [
        -2,
        9000,
        9001,
        9002,
        9003,
        9005,
        9010,
        9011,
        9012,
        9020,
        9021,
        9021,
        None,
        None,
    ]


def test_query_matches_brute_force_on_sample_data(spark, medium_dir):
    result_by_id = {
        row["doc_id"]: row
        for row in collect_as_dicts(queries.near_copy_groups(spark, medium_dir))
    }
    assert_components_match_reference(
        [r | result_by_id[r["doc_id"]] for r in read_rows(medium_dir, "documents")], 4
    )


@pytest.mark.parametrize("shared, spread", [(900, 0.0), (880, 0.02), (800, 0.04)])
def test_odd_sketches_estimate_high_jaccard_similarity_accurately(shared, spread):
    similarity, n_pairs = Similarity(), 200
    pair = np.concatenate((np.arange(900), np.arange(900) + 900 - shared))
    hashes = splitmix64(
        (pair + 2000 * np.arange(1, n_pairs + 1)[:, None]).ravel().astype(np.uint64)
    )
    _, sketches = sketch_sets(
        Ragged(hashes, np.arange(2 * n_pairs + 1) * 900), similarity
    )
    hamming_distances = np.unpackbits(sketches[::2] ^ sketches[1::2], axis=1).sum(
        axis=1
    )
    estimates = [similarity.estimate(int(distance)) for distance in hamming_distances]
    assert np.mean(estimates) == pytest.approx(shared / (1800 - shared), abs=0.01)
    assert np.std(estimates) <= spread

    is_similar = similarity.by_sketches(list(map(bytes, sketches)))
    assert all(
        is_similar(2 * i, 2 * i + 1) and not is_similar(2 * i, 2 * i - 1)
        for i in range(n_pairs)
    )
