"""Test the corpus pipeline and behaviour common to all corpus queries."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from deskloom.catalog import discover_queries
from deskloom.llm import queries
from deskloom.sources.workspace import materialize
from tests.llm.corpora import (
    make_corpus,
    replace_random_words,
    numbered,
    edge_case_rows,
    prose,
    write_corpus,
)

QUERIES = {**discover_queries(queries), "pipeline": corpus_pipeline.run}


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert QUERIES[name](spark, write_corpus(tmp_path)).collect() == []


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # "zuzzwort" is a made-up toxic word.
    texts = [prose(i) + " zuzzwort" * (i % 4 == 0) for i in range(200)]
    texts += [
        replace_random_words(texts[1], 0, 1),
        prose(4),
        f"{prose('a')} {prose('item', 20)} {prose('b')}",
    ]
    rows = numbered(texts) + edge_case_rows()
    data_dir = write_corpus(
        tmp_path,
        documents=rows,
        labels=[{"doc_id": i, "toxic": int(i % 4 == 0)} for i in range(160)],
        benchmark=[{"item_id": 1, "text": prose("item", 20)}],
    )
    output_columns = (
        "score",
        "kept",
        "matches",
        "contaminated",
        "size",
        "target",
        "finish",
    )
    docs = input_docs = make_corpus(spark, rows).withColumns(
        {name: F.lit("own") for name in output_columns}
    )

    id_counts = [Counter(row["doc_id"] for row in rows)]
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.columns == input_docs.columns + ["shard", "slot"] * (
            name == "sharding"
        )
        stage_rows = docs.collect()
        assert {row[column] for row in stage_rows for column in output_columns} == {
            "own"
        }
        id_counts.append(Counter(row.doc_id for row in stage_rows))

    assert id_counts[0] - id_counts[1] == Counter(range(0, 200, 4))
    assert id_counts[1] - id_counts[2] == Counter([200, -1, 9004, 9020, 9020, None])
    assert id_counts[2] - id_counts[3] == Counter([202])
    assert set(id_counts[4]) <= set(id_counts[3]) and 2 in id_counts[4].values()
    assert id_counts[5] == id_counts[4]
