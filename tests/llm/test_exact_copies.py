"""Test exact deduplication against a simple group-by reference."""

import hashlib
from collections import defaultdict

import duckdb
import pytest

from deskloom.llm import queries
from deskloom.llm.exact_copies import mark_exact_copies
from deskloom.sql_text import sql_text
from tests.llm.corpora import (
    apply_and_check_passthrough,
    id_order,
    numbered,
    edge_case_rows,
    prose,
    text_or_empty,
)
from tests.support import assert_same_rows, collect_as_dicts


@pytest.mark.parametrize("hash_bytes", [16, 1], ids=["full hash", "colliding hash"])
def test_groups_identical_texts_ignoring_ascii_whitespace(
    spark, spread_out, hash_bytes
):
    variants = ["a b", "ab", "a\tb", " a b ", "a b", "A b", "é é", "éé  "]
    rows = (
        numbered([*variants, *[prose(i % 300, 3) for i in range(400)]])
        + edge_case_rows()
    )
    groups = defaultdict(list)
    for row in apply_and_check_passthrough(spark, mark_exact_copies, rows, hash_bytes):
        groups[b"".join(text_or_empty(row).encode().split())].append(row)

    for content, members in groups.items():
        canonical = min(
            members, key=lambda row: (-len(text_or_empty(row)), id_order(row))
        )
        for row in members:
            assert (row["keep_id"], row["group_size"]) == (
                canonical["doc_id"],
                len(members),
            )
            assert row["kept"] == (row["doc_id"] == canonical["doc_id"])
            assert row["text_sha256"] == hashlib.sha256(content).hexdigest()


def test_query_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
        )
        expected = connection.sql(
            sql_text(queries, "exact_copy_groups")
        ).to_arrow_table()
    assert_same_rows(
        collect_as_dicts(queries.exact_copy_groups(spark, medium_dir)),
        expected.to_pylist(),
    )
