"""Test operators against brute-force results, using hot keys and multi-partition input."""

from bisect import bisect_right
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskloom.operators.components import connected_components
from deskloom.operators.intervals import count_covering, first_covering
from deskloom.operators.latest import get_latest_records
from deskloom.operators.lookup import (
    FEW_KEYS,
    skew_aware_join,
    key_pruning_predicate,
    range_pruning_predicate,
    prefilter_by_keys,
)
from deskloom.operators.naive_bayes import classify, count_terms
from deskloom.operators.ordering import number_rows, running_total
from deskloom.operators.percentiles import compute_approx_scale, compute_exact_scale
from deskloom.operators.ranking import top_and_bottom
from deskloom.operators.ridge import fit_crossed_effects, fit_term_effects
from deskloom.operators.substrings import find_substrings_aho_corasick, substring_join
from tests.support import BASE_TIME, assert_same_rows, collect_as_dicts, make_dataframe

pytestmark = pytest.mark.usefixtures("spread_out")


def compute_ranks(spark, scale, values):
    df = make_dataframe(spark, "place int, v bigint", list(enumerate(values)))
    return [row["rank"] for row in sorted(scale.rank(df, F.col("v"), "rank").collect())]


@pytest.mark.parametrize("how", ["left", "left_semi"])
def test_skew_aware_join_splits_hot_key_across_tasks(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = session.range(0, 90_000, 1, 8).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = skew_aware_join(df, df.groupBy("key").count(), ["key"], how)
    actual = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert len(actual) == 90_000
    assert len({row["task"] for row in actual if row["key"] == 0}) > 1


def test_prefilter_broadcasts_only_small_key_sets(spark):
    df, keys_df = spark.range(10), spark.range(3)
    assert prefilter_by_keys(df, keys_df, 3).count() == 3
    assert prefilter_by_keys(df, keys_df, FEW_KEYS + 1) is df


def test_unseen_terms_fall_back_to_majority_class(spark):
    train_rows = [([1, 2], "common")] * 30 + [([2, 3], "rare")] * 6
    model = count_terms(
        make_dataframe(spark, "terms array<int>, label string", train_rows),
        ["rare", "common"],
    )
    test_rows = [(1, [3]), (2, []), (3, list(range(100, 400))), (4, [1])]
    predictions_df = classify(
        make_dataframe(spark, "id int, terms array<int>", test_rows), "id", model
    )
    assert dict(predictions_df.collect()) == {
        1: "rare",
        2: "common",
        3: "common",
        4: "common",
    }


@pytest.mark.parametrize("value_type", ["int", "string"])
def test_latest_record_preserves_nulls(spark, value_type):
    df = make_dataframe(
        spark, "id int, version int, value int", [(1, 1, 5), (1, 2, None), (1, 2, None)]
    )
    df = df.withColumn("value", F.col("value").cast(value_type))
    assert collect_as_dicts(get_latest_records(df, ["id"], "version")) == [
        {"id": 1, "version": 2, "value": None}
    ]


def test_row_numbers_are_contiguous_in_skewed_group(spark):
    rng = Random(1)
    rows = [(rng.choice([0, 0, rng.randrange(40)]), n) for n in range(3000)]
    df = make_dataframe(spark, "g int, n int", rows)
    group_sizes = Counter(g for g, _ in rows)
    numbered_df = number_rows(df, [F.desc("n")], "place", ["g"], size="rows")
    expected = {
        (g, n, sum(h == g and m >= n for h, m in rows), group_sizes[g]) for g, n in rows
    }
    assert set(map(tuple, numbered_df.collect())) == expected


def test_running_totals_carry_across_blocks(spark):
    rows = [(n % 3, n, n % 7 - 3) for n in range(300)]
    df = make_dataframe(spark, "g int, n int, x int", rows)
    totals_df = running_total(df, "x", "n", F.expr("n div 20"), ["g"])
    for row in collect_as_dicts(totals_df):
        group = [(n, x) for g, n, x in rows if g == row["g"]]
        assert row["running"] == sum(x for n, x in group if n <= row["n"])
        assert row["total"] == sum(x for _, x in group)


@pytest.mark.parametrize("count", [0, 1, 3, 4, 6, 7])
def test_top_and_bottom_tiers_are_disjoint(spark, count):
    df = make_dataframe(spark, "name int, score int", [(n, 1) for n in range(count)])
    ranked_df = top_and_bottom(df, F.col("score"), "name", 3).select(
        "tier", "place", "name"
    )
    names = list(range(count))
    expected = [("top", index + 1, name) for index, name in enumerate(names[:3])]
    expected += [
        ("bottom", index + 1, name) for index, name in enumerate(names[3:][::-1][:3])
    ]
    assert sorted(map(tuple, ranked_df.collect())) == sorted(expected)


@pytest.mark.parametrize("count", [1, 16, 4000])
def test_exact_percentiles_round_half_to_even(spark, count):
    rng = Random(count)
    samples = [rng.choice([600, rng.randrange(1, 10**12)]) for _ in range(count - 1)]
    values = sorted([1, *samples])
    scale = compute_exact_scale(
        make_dataframe(spark, "v bigint", [(v,) for v in [*values, None]]), "v"
    )
    expected = [
        round(Fraction(1000 * bisect_right(values, v), count)) / 10 for v in values
    ]
    assert compute_ranks(spark, scale, [*values, None]) == [*expected, None]


def test_approx_percentiles_are_monotonic_and_within_tolerance(spark):
    rng = Random(2)
    samples = [
        rng.choice([600, 1 + int(rng.lognormvariate(8, 2))]) for _ in range(30_000)
    ]
    values = sorted(samples)
    scale = compute_approx_scale(
        make_dataframe(spark, "v bigint", [(v,) for v in values]).repartition(8), "v"
    )
    ranks = compute_ranks(spark, scale, values)
    assert ranks == sorted(ranks)
    assert ranks == pytest.approx(
        [bisect_right(values, v) / 300 for v in values], abs=0.16
    )


@pytest.mark.parametrize("keep", [1, 10])
def test_interval_joins_match_brute_force(spark, keep):
    rng = Random(keep)

    def make_timestamp():
        return BASE_TIME + timedelta(
            minutes=rng.randrange(rng.choice([300, 5000, 200_000]))
        )

    def make_interval(entry):
        start = make_timestamp()
        duration = timedelta(minutes=rng.choice([-5, 0, 1, 7, 90, 720, 3000, 100_000]))
        return rng.randrange(2), start, start + duration, entry

    points = [(rng.randrange(3), make_timestamp()) for _ in range(900)]
    intervals = [make_interval(entry) for entry in range(700)] + [
        (0, BASE_TIME, BASE_TIME.replace(year=9999), 700)
    ]
    input_dfs = (
        make_dataframe(spark, "g int, at timestamp_ntz", points),
        make_dataframe(
            spark,
            "g int, opens timestamp_ntz, closes timestamp_ntz, entry int",
            intervals,
        ),
    )
    matches_by_point = {
        (g, ts): [e for h, start, end, e in intervals if h == g and start <= ts < end]
        for g, ts in points
    }
    first_matches = {
        (g, ts): matches
        for g, ts, matches in first_covering(*input_dfs, ["g"], keep).collect()
    }
    assert first_matches == {
        point: matches[:keep] for point, matches in matches_by_point.items() if matches
    }
    counts = {
        (g, ts): count for g, ts, count in count_covering(*input_dfs, ["g"]).collect()
    }
    assert counts == {
        point: len(matches) for point, matches in matches_by_point.items()
    }


def test_interval_joins_handle_sparse_and_dense_groups(spark):
    rng = Random(7)
    range_minutes = {"quiet": 30_000, "crowded": 200, "long": 30_000, None: 30_000}

    def make_timestamp(group):
        return BASE_TIME + timedelta(minutes=rng.randrange(0, range_minutes[group], 60))

    def make_interval(group):
        start = make_timestamp(group)
        duration = timedelta(hours=rng.choice([-1, 0, 1, 12, 100]))
        return group, start, start + duration, rng.randrange(20)

    points = [
        (g, ts) for g in range_minutes for ts in [None, *map(make_timestamp, [g] * 60)]
    ]
    intervals = [make_interval(g) for g in range_minutes for _ in range(120)]
    intervals += [
        *intervals[::3],
        ("long", BASE_TIME, BASE_TIME + timedelta(days=32), 0),
        ("quiet", BASE_TIME, None, 0),
    ]
    input_dfs = (
        make_dataframe(
            spark,
            "g string, at timestamp_ntz",
            [*points, *points[::2], ("alone", BASE_TIME)],
        ),
        make_dataframe(
            spark,
            "g string, opens timestamp_ntz, closes timestamp_ntz, entry int",
            intervals,
        ),
    )
    matches_by_point = {
        (g, ts): [
            (e, start, end)
            for h, start, end, e in intervals
            if h == g and end and start <= ts < end
        ]
        for g, ts in [*points, ("alone", BASE_TIME)]
        if g and ts
    }
    expected = [
        (*p, [e for e, *_ in sorted(set(matches))[:3]])
        for p, matches in matches_by_point.items()
        if matches
    ]
    assert sorted(first_covering(*input_dfs, ["g"], 3).collect()) == sorted(expected)
    for distinct, collection_type in ((False, list), (True, set)):
        counts = [
            (*point, len(collection_type(matches)))
            for point, matches in matches_by_point.items()
        ]
        assert sorted(count_covering(*input_dfs, ["g"], distinct).collect()) == sorted(
            counts
        )


def test_substring_searches_match_brute_force(spark):
    rng = Random(4)

    def make_string(length_limit):
        return "".join(rng.choices("aab%😀", k=rng.randrange(length_limit)))

    texts = [make_string(40) for _ in range(200)]
    patterns = [make_string(7) for _ in range(60)] + [text[3:17] for text in texts[:60]]
    texts_df = make_dataframe(
        spark, "text string", [(text,) for text in [*texts, None]]
    )
    patterns_df = make_dataframe(
        spark, "needle string", [(pattern,) for pattern in [*patterns, None]]
    )
    matches_col = find_substrings_aho_corasick(
        F.col("text"), list(filter(None, patterns))
    )
    expected = {
        (text, pattern)
        for text in texts
        for pattern in patterns
        if pattern and pattern in text
    }
    assert sorted(
        substring_join(texts_df, "text", patterns_df, "needle").collect()
    ) == sorted(expected)
    assert sorted(
        texts_df.distinct().select("text", F.explode(matches_col)).collect()
    ) == sorted(expected)


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    chain = [(f"c{n:04d}", f"c{n + 1:04d}") for n in range(1500)]
    star = [("s-hub", f"s{n}") for n in range(500)]
    ring = [(f"r{n}", f"r{(n + 1) % 9}") for n in range(9)]
    edges_df = make_dataframe(
        spark, "a string, b string", chain + star + ring * 2 + [("x", "x")]
    )
    actual = collect_as_dicts(connected_components(edges_df))
    assert len(actual) == len({row["node"] for row in actual}) == 1501 + 501 + 9
    assert len({row["component"] for row in actual}) == 3
    assert all(row["node"][0] == row["component"][0] for row in actual)


def test_crossed_effects_solve_the_normal_equations(spark):
    rng = Random(5)
    pairs = {
        (rng.choice([0, rng.randrange(60)]), rng.randrange(12)) for _ in range(200)
    }
    cells = [
        (a, b, n := rng.choice([1, 2, 900]), n * rng.uniform(-1, 1)) for a, b in pairs
    ]
    cells.append((60, 12, 3, 1.5))
    matrix, sums = 5 * np.eye(74), np.zeros(74)
    for a, b, n, total in cells:
        matrix[np.ix_([a, 61 + b], [a, 61 + b])] += n
        sums[[a, 61 + b]] += total
    expected = np.linalg.solve(matrix, sums)

    a_effects, b_effects = fit_crossed_effects(
        make_dataframe(spark, "a int, b int, n long, total double", cells), 5.0
    )
    assert dict(a_effects.collect()) == pytest.approx(
        {a: expected[a] for a, *_ in cells}, abs=1e-8
    )
    assert dict(b_effects.collect()) == pytest.approx(
        {c[1]: expected[61 + c[1]] for c in cells}, abs=1e-8
    )


def test_term_effects_solve_the_normal_equations(spark):
    rng = Random(9)
    rows = [(n, rng.sample(range(6), 3), rng.random()) for n in range(40)]
    train_df = make_dataframe(spark, "row int, terms array<int>, value double", rows)
    actual = dict(fit_term_effects(train_df, penalty=2, tolerance=1e-9).collect())
    design = np.array(
        [[term in terms for term in range(6)] for _, terms, _ in rows], float
    )
    expected = np.linalg.solve(
        design.T @ design + 2 * np.eye(6), design.T @ [r[2] for r in rows]
    )
    assert [actual[term] for term in range(6)] == pytest.approx(expected)


@pytest.mark.parametrize("count", [0, 5, 200])
def test_pruning_predicates_keep_all_keys_and_are_exact_for_small_sets(spark, count):
    keys = set(Random(1).sample(range(5000), count))
    keys_df = make_dataframe(spark, "id long", [(key,) for key in keys])
    for predicate in (
        key_pruning_predicate(keys_df),
        range_pruning_predicate("id", zip(keys, keys)),
    ):
        matched_ids = {row.id for row in spark.range(5000).filter(predicate).collect()}
        assert matched_ids == keys if count < 200 else matched_ids > keys


@pytest.mark.parametrize(
    "run", [100, 4000], ids=["short runs", "more keys than are inspected"]
)
def test_pruning_predicate_excludes_values_outside_contiguous_key_ranges(spark, run):
    keys = {start + offset for start in (100, 20_000, 45_000) for offset in range(run)}
    keys_df = make_dataframe(spark, "id long", [(key,) for key in [*keys, None]])
    assert {
        row.id
        for row in spark.range(60_000).filter(key_pruning_predicate(keys_df)).collect()
    } == keys


def test_string_pruning_predicate_is_bounded_by_max_key(spark):
    names_df = spark.range(1000).select(
        F.format_string("name %03d", "id").alias("name")
    )
    keys_df = names_df.filter(
        "name = 'name 007' OR name BETWEEN 'name 200' AND 'name 299'"
    )
    assert_same_rows(
        collect_as_dicts(names_df.filter(key_pruning_predicate(keys_df))),
        collect_as_dicts(keys_df),
    )
