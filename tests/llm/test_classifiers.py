"""Test the quality and toxicity models on held-out documents and degenerate training data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deskloom.llm import queries
from deskloom.llm.quality import add_text_statistics, fit_quality, text_statistics
from deskloom.llm.toxicity import fit_toxicity, sample_labelled_documents
from tests.llm.corpora import (
    apply_and_check_passthrough,
    make_corpus,
    numbered,
    edge_case_rows,
    prose,
    read_rows,
    write_corpus,
)
from tests.support import collect_as_dicts, make_dataframe

QUERIES = {
    "quality": (queries.quality_scores, 0.5),
    "toxic": (queries.toxicity_scores, 0.7),
}


def every_fourth_doc_label():
    return (F.col("doc_id") % 4 == 0).cast("int")


def is_held_out(row):
    return zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1


@pytest.mark.parametrize("name, least", [("quality", 0.9), ("toxic", 0.75)])
def test_holdout_balanced_accuracy_meets_minimum(spark, medium_dir, name, least):
    query, threshold = QUERIES[name]
    scored = {row["doc_id"]: row for row in collect_as_dicts(query(spark, medium_dir))}
    assert len(scored) == len(read_rows(medium_dir, "documents"))
    for row in scored.values():
        assert (row["held_out"], row["predicted"]) == (
            is_held_out(row),
            row["score"] >= threshold,
        )

    holdout = [row for row in read_rows(medium_dir, "labels") if is_held_out(row)]
    recalls = [
        np.mean(
            [
                scored[r["doc_id"]]["predicted"] == label
                for r in holdout
                if r[name] == label
            ]
        )
        for label in (0, 1)
    ]
    assert np.mean(recalls) >= least


@pytest.mark.parametrize("name", QUERIES)
def test_scores_ignore_holdout_labels_and_metadata_columns(
    spark, small_dir, tmp_path, name
):
    docs = read_rows(small_dir, "documents")
    labels = read_rows(small_dir, "labels")
    changed_dir = write_corpus(
        tmp_path,
        documents=[row | {"lang": None, "source": "x"} for row in docs],
        labels=[
            row | {name: 1 - row[name]} if is_held_out(row) else row for row in labels
        ],
    )
    before, after = (
        {row.doc_id: row.score for row in QUERIES[name][0](spark, data_dir).collect()}
        for data_dir in (small_dir, changed_dir)
    )
    assert after == pytest.approx(before, abs=1e-6)


def test_quality_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    texts = [prose(i, 30 + i % 50 + 20 * (i % 4 == 0)) for i in range(200)]
    model = fit_quality(
        add_text_statistics(make_corpus(spark, numbered(texts))),
        every_fourth_doc_label(),
        0.2,
        0.1,
    )
    features = text_statistics(pa.array(texts))
    is_positive = np.arange(200) % 4 == 0

    classes = [(features[~is_positive], 151 / 202), (features[is_positive], 51 / 202)]
    pooled = sum(prior * np.cov(samples.T, bias=True) for samples, prior in classes)
    densities = []
    for samples, prior in classes:
        covariance = 0.9 * (0.8 * np.cov(samples.T, bias=True) + 0.2 * pooled)
        covariance += np.diag(0.1 * pooled.diagonal() + 1e-6)
        deviations = features - samples.mean(axis=0)
        distances = (deviations @ np.linalg.inv(covariance) * deviations).sum(axis=1)
        densities.append(
            prior * np.exp(-distances / 2) / np.sqrt(np.linalg.det(covariance))
        )
    assert model.probabilities(features) == pytest.approx(
        densities[1] / sum(densities), abs=1e-6
    )

    scored = apply_and_check_passthrough(
        spark, lambda docs: model.score(add_text_statistics(docs)), edge_case_rows()
    )
    assert all(0 <= row["score"] <= 1 for row in scored)


def test_toxicity_model_learns_subwords_and_scores_full_text(spark):
    # "Zuzzwort" is a made-up toxic word.
    texts = [prose(i) + f" Zuzzwort{'syx'[i % 3]}" * (i % 4 == 0) for i in range(200)]
    model = fit_toxicity(
        make_corpus(spark, numbered(texts) + edge_case_rows()[:3]),
        every_fourth_doc_label(),
    )
    long_text = prose("b", 9000)
    unseen = [f"ZUZZWORTING {prose('a')}", long_text + " zuzzwort" * 20, long_text, ""]
    probs = model.probabilities(pa.array(unseen))
    assert (probs >= 0.7).tolist() == [True, True, False, False]
    assert [
        model.probabilities(pa.array([text]))[0] for text in unseen
    ] == pytest.approx(probs)
    assert all(
        0 <= row["score"] < 0.7
        for row in apply_and_check_passthrough(spark, model.score, edge_case_rows())
    )


@pytest.mark.parametrize("label, expected", [(None, 0.5), (0, 0.1), (1, 0.9)])
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, label, expected
):
    docs = make_corpus(spark, numbered(map(prose, range(8))))
    label = F.lit(label).cast("int")
    texts = pa.array(["", prose("new")])
    quality = fit_quality(add_text_statistics(docs), label).probabilities(
        text_statistics(texts)
    )
    toxicity = fit_toxicity(docs, label).probabilities(texts)
    assert [*quality, *toxicity] == pytest.approx([expected] * 4)


def test_sampling_respects_max_examples_and_skips_invalid_labels(spark):
    docs = make_corpus(spark, numbered(map(prose, range(30))) * 2)
    label_rows = [(0, None), (None, 1), (1, 7), (2, 0), *[(i, 1) for i in range(2, 20)]]
    labels = make_dataframe(spark, "doc_id long, label int", label_rows)
    sampled = sorted(
        (row.doc_id, row.label)
        for row in sample_labelled_documents(docs, labels).collect()
    )
    assert sampled == [(i, 1) for i in range(2, 20)]
    assert sample_labelled_documents(docs, labels, max_examples=5).count() == 5
