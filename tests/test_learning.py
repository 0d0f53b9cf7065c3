"""Test the ML jobs for holdout quality, test set leakage and degenerate inputs."""

import math
import re
from collections import Counter
from random import Random
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskloom.functions import scores
from deskloom.plans.learning import classifiers, queries
from deskloom.plans.learning.close_time import learn_close_time
from deskloom.plans.learning.themes import find_themes
from deskloom.sources.batch_table import published_folder
from deskloom.sources.tables import read_table, read_tables
from deskloom.sql_text import sql_text
from tests.support import collect_as_dicts, make_dataframe, result, run_sql, ticket

SCORE_JOBS = [
    (queries.learned_sentiment, scores.SENTIMENT, 0.25),
    (queries.learned_product_quality, scores.QUALITY, 0.4),
    (queries.learned_client_experience, scores.EXPERIENCE, 0.15),
]


def held_out(rows):
    holdout_rows = [row for row in rows if row["split_name"] == "test"]
    assert len(holdout_rows) >= 400
    return holdout_rows


@pytest.mark.parametrize(("query", "score", "lead"), SCORE_JOBS)
def test_score_classifiers_beat_majority_baseline(
    spark, medium_dir, query, score, lead
):
    holdout_rows = held_out(collect_as_dicts(query(spark, medium_dir)))
    baseline_accuracy = max(
        Counter(row["label"] for row in holdout_rows).values()
    ) / len(holdout_rows)
    assert (
        mean(row["label"] == row["predicted"] for row in holdout_rows)
        >= baseline_accuracy + lead
    )


def test_feature_request_classifier_meets_f1_threshold(spark, medium_dir):
    holdout_rows = held_out(
        collect_as_dicts(queries.learned_feature_requests(spark, medium_dir))
    )
    true_positives = sum(row["label"] and row["predicted"] for row in holdout_rows)
    assert (
        2
        * true_positives
        / sum(row["label"] + row["predicted"] for row in holdout_rows)
        >= 0.7
    )


def test_close_time_model_beats_median_baseline(spark, medium_dir):
    assert_beats_median_baseline(
        collect_as_dicts(queries.learned_close_time(spark, medium_dir))
    )


def test_close_time_model_handles_high_cardinality_owners(spark, tmp_path):
    minutes = [round(Random(owner).lognormvariate(5, 1)) + 1 for owner in range(3001)]
    assignments = [(n, n % 3001) for n in range(36_000)]
    rows = [
        ticket(n, ticket_owner=str(owner), ttc=f"{minutes[owner]}:00")
        for n, owner in assignments
    ]
    assert_beats_median_baseline(
        collect_as_dicts(
            learn_close_time(make_dataframe(spark, "tickets", rows), str(tmp_path))
        )
    )


def test_close_time_model_fits_only_real_training_rows(spark, tmp_path):
    tickets = make_dataframe(spark, "tickets", [ticket(1, ttc="2:00"), ticket(5)])
    predictions = learn_close_time(tickets, str(tmp_path)).collect()
    assert [row.predicted_seconds for row in predictions] == [120, 120]


def assert_beats_median_baseline(rows):
    train_median = median(
        row["ttc_seconds"] for row in rows if row["split_name"] == "train"
    )

    def log_mae(predict):
        return mean(
            abs(math.log(predict(row) / row["ttc_seconds"])) for row in held_out(rows)
        )

    assert log_mae(lambda row: row["predicted_seconds"]) <= 0.85 * log_mae(
        lambda row: train_median
    )


@pytest.mark.parametrize(("query", "score", "lead"), SCORE_JOBS)
def test_edge_case_rows_get_label_split_and_valid_prediction(
    spark, awkward_dir, query, score, lead
):
    tickets = run_sql(sql_text(queries, "current_tickets"), awkward_dir)
    results = run_sql(sql_text(queries, "current_results"), awkward_dir)
    labels = {
        r["ticket_id"]: r[score]
        for r in results
        if r[score] in scores.VALID_SCORES[score]
    }
    rows = collect_as_dicts(query(spark, awkward_dir))
    scorable_ids = [row["ticket_id"] for row in tickets if row["has_transcript"]]
    assert sorted(row["ticket_id"] for row in rows) == sorted(scorable_ids)
    for row in rows:
        split = "train" if row["ticket_id"] % 5 else "test"
        assert row["label"] == labels.get(row["ticket_id"])
        assert row["split_name"] == (split if row["label"] else "unlabelled")
        assert row["predicted"] in scores.VALID_SCORES[score]


def test_classifier_is_independent_of_holdout_labels_and_partitioning(
    spark, tmp_path, small_dir
):
    tickets, results = read_tables(spark, small_dir, "tickets", "ticket_results")
    modified_label = F.expr(f"if(ticket_id % 5 = 0, 'neutral', {scores.SENTIMENT})")
    relabelled = results.withColumn(scores.SENTIMENT, modified_label)
    inputs = [(tickets, results), (tickets.repartition(7), relabelled)]
    first, second = (
        classifiers.learn(*tables, classifiers.SENTIMENT, f"{tmp_path}/{index}")
        .select("ticket_id", "predicted")
        .collect()
        for index, tables in enumerate(inputs)
    )
    assert dict(first) == dict(second)


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_close_time_model_is_independent_of_holdout_targets_and_partitioning(
    spark, request, tmp_path, data
):
    tickets = read_table(spark, request.getfixturevalue(data), "tickets")
    modified_tickets = tickets.withColumn(
        "ttc", F.expr("if(ticket_id % 5 = 0, '99:00:00', ttc)")
    )
    columns = ["ticket_id", "predicted_seconds"]
    first = learn_close_time(tickets, str(tmp_path)).select(*columns)
    request.getfixturevalue("spread_out")
    second = learn_close_time(modified_tickets, str(tmp_path)).select(*columns)
    assert dict(first.collect()) == dict(second.collect())
    assert all(0 < seconds < math.inf for _, seconds in first.collect())


def test_saved_model_scores_new_tickets(spark, tmp_path):
    # The conversations are synthetic.
    examples = {1: ("Lovely, thanks", "positive"), 2: ("Awful service", "negative")}
    tickets = [ticket(n, query_transcript=text) for n, (text, _) in examples.items()]
    results = [
        result(n, sentiment_score=sentiment) for n, (_, sentiment) in examples.items()
    ]
    tables = make_dataframe(spark, "tickets", tickets), make_dataframe(
        spark, "ticket_results", results
    )
    classifiers.learn(*tables, classifiers.SENTIMENT, str(tmp_path))

    new_tickets = [
        ticket(n, query_transcript=t) for n, t in enumerate(["awful", "THANKS", None])
    ]
    predictions = classifiers.predict(
        make_dataframe(spark, "tickets", new_tickets), classifiers.SENTIMENT, tmp_path
    )
    assert dict(predictions.collect()) == {0: "negative", 1: "positive"}
    metrics = spark.read.parquet(published_folder(spark, f"{tmp_path}/test_figures"))
    assert metrics.first()["test_rows"] == 0


@pytest.mark.parametrize(
    "query",
    [
        queries.learned_feature_requests,
        queries.learned_close_time,
        queries.feature_request_themes,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_empty_training_set_still_produces_predictions(spark, tmp_path):
    tickets = make_dataframe(spark, "tickets", [ticket(5)])
    results = make_dataframe(spark, "ticket_results", [])
    predictions = classifiers.learn(
        tickets, results, classifiers.QUALITY, f"{tmp_path}/a"
    )
    assert predictions.first()["predicted"] in scores.VALID_SCORES[scores.QUALITY]
    assert learn_close_time(tickets, f"{tmp_path}/b").first()["predicted_seconds"] > 0


def make_large_vocabulary_requests(spark):
    """Build synthetic feature requests on 30 topics with 6,000 words; the rarer half is topic-specific."""

    def make_word(prefix, index):
        return prefix + "".join(chr(ord("a") + int(digit)) for digit in str(index))

    def make_request_text(n):
        topic_words = [make_word("t", 100 * (n % 30) + i) for i in range(100)]
        return " ".join(
            topic_words + [make_word("c", (n * 125 + i * 7) % 3001) for i in range(125)]
        )

    rows = [
        result(n, **{scores.FLAG: "1", scores.DESCRIPTION: make_request_text(n)})
        for n in range(420)
    ]
    return make_dataframe(spark, "ticket_results", rows)


@pytest.mark.parametrize("wordy", [False, True])
def test_theme_clusters_are_cohesive_and_numbered_by_size(
    spark, tmp_path, medium_dir, wordy
):
    results = (
        make_large_vocabulary_requests(spark)
        if wordy
        else read_table(spark, medium_dir, "ticket_results")
    )
    rows = collect_as_dicts(find_themes(results, str(tmp_path)))
    word_sets = [
        frozenset(re.findall(r"[^\W\d_]+", row["feature_request"].lower()))
        for row in rows
    ]
    themes = np.array([row["theme"] for row in rows])
    sizes = Counter(themes.tolist())
    assert (
        len(rows) >= 400
        and set(sizes) == set(range(1, len(sizes) + 1))
        and len(sizes) <= 30
    )
    assert all(
        row["theme_size"] == sizes[row["theme"]] >= sizes[row["theme"] + 1]
        for row in rows
    )
    assert len(set(zip(word_sets, themes))) == len(set(word_sets))

    doc_freq = Counter(word for word_set in word_sets for word in word_set)
    idf = np.log(len(rows) / np.array(list(doc_freq.values())))
    vectors = (
        np.array([[word in word_set for word in doc_freq] for word_set in word_sets])
        * idf
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    def inertia(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert sum(inertia(vectors[themes == theme]) for theme in sizes) <= 0.75 * inertia(
        vectors
    )
    saved_themes = collect_as_dicts(
        spark.read.parquet(published_folder(spark, f"{tmp_path}/themes"))
    )
    assert {
        row["theme"]: row["theme_size"] for row in saved_themes if row["typical_words"]
    } == sizes


@pytest.mark.parametrize(
    "texts",
    [
        ["Dark theme", "theme, DARK!"],
        ["Dark theme", "dark theme", "80%", "?", " ", None],
    ],
)
def test_find_themes_handles_small_inputs_and_requests_without_words(
    spark, tmp_path, texts
):
    rows = [
        result(n, **{scores.FLAG: "1", scores.DESCRIPTION: t})
        for n, t in enumerate(texts)
    ]
    themes = find_themes(make_dataframe(spark, "ticket_results", rows), str(tmp_path))
    theme_by_ticket = dict(themes.select("ticket_id", "theme").collect())
    assert len(theme_by_ticket) == min(len(texts), 4)
    assert theme_by_ticket[0] == theme_by_ticket[1] and theme_by_ticket.get(
        2
    ) == theme_by_ticket.get(3)
