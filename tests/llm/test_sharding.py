"""Check that shards are balanced and deterministic, with contiguous slots."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from deskloom.llm import queries
from deskloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    apply_and_check_passthrough,
    make_corpus,
    numbered,
    edge_case_rows,
    prose,
    text_or_empty,
)
from tests.support import assert_same_rows, collect_as_dicts


def group_by_shard(rows, num_shards):
    """Group rows by shard, asserting that every row is assigned and slots are contiguous."""
    groups = [
        [row for row in rows if row["shard"] == shard] for shard in range(num_shards)
    ]
    assert sum(map(len, groups)) == len(rows)
    assert all(
        sorted(row["slot"] for row in group) == list(range(len(group)))
        for group in groups
    )
    return groups


def test_shards_are_balanced_despite_small_sample_and_hot_key(spark, spread_out):
    rows = numbered(
        [prose(i, 1 + i % 40) if i % 3 else prose("hot", 20) for i in range(3000)]
    )
    result = apply_and_check_passthrough(
        spark, assign_shards, rows, 8, samples_per_shard=2
    )
    sizes = [
        sum(len(text_or_empty(row).encode()) + 1 for row in group)
        for group in group_by_shard(result, 8)
    ]
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.08)


@pytest.mark.parametrize("shards", [1, 40])
def test_assigns_slots_to_all_edge_case_rows(spark, shards):
    group_by_shard(
        apply_and_check_passthrough(spark, assign_shards, edge_case_rows(), shards),
        shards,
    )


def test_sharding_is_idempotent_and_writes_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(make_corpus(spark, numbered(map(prose, range(90)))), 3)
    assert_same_rows(
        collect_as_dicts(assign_shards(sharded_df.repartition(7), 3)),
        collect_as_dicts(sharded_df),
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(len(slots))) != []


def test_query_balances_shards_and_colocates_identical_texts(spark, medium_dir):
    result = collect_as_dicts(queries.document_shards(spark, medium_dir))
    sizes = [sum(row["size"] for row in group) for group in group_by_shard(result, 8)]
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.08)
    shards_by_checksum = defaultdict(set)
    for row in result:
        shards_by_checksum[row["text_crc32"]].add(row["shard"])
    assert all(len(shards) == 1 for shards in shards_by_checksum.values())
