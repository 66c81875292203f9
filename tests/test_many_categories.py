"""Tests that category jobs return complete, exact results at any category cardinality."""

import random

import numpy as np
import pytest

from termselect.analysis import categories, coverage, profiles
from termselect.models.ridge import RidgeClassifier
from termselect.operators import agglomeration, shuffles
from termselect.operators.counting import Counts
from termselect.operators.evaluation import create_local_dataframe
from termselect.operators.selection import select_from_counts
from termselect.queries import relations
from termselect.sources.scratch import materialize
from tests.comparing import assert_same_rows, rows_of

PAIRS_SCHEMA = "category STRING, term STRING, n_tc BIGINT"


def create_pairs_df(spark, matrix):
    rows = [(f"c{c:04}", f"t{t}", int(matrix[c, t])) for c, t in np.argwhere(matrix)]
    return materialize(create_local_dataframe(spark, rows, PAIRS_SCHEMA))


def reference_merges(matrix):
    vectors = dict(enumerate(matrix.astype(float)))
    sizes = [1] * len(matrix)
    merges = []
    while len(vectors) > 1:
        cluster_ids, rows = list(vectors), np.array(list(vectors.values()))
        dot_products = rows @ rows.T
        cosine_sq = dot_products**2 / np.outer(
            dot_products.diagonal(), dot_products.diagonal()
        )
        np.fill_diagonal(cosine_sq, -1)
        a, b = (
            cluster_ids[index] for index in divmod(cosine_sq.argmax(), len(cluster_ids))
        )
        vectors[a], sizes[a] = vectors[a] + vectors.pop(b), sizes[a] + sizes[b]
        merges.append(
            (len(merges) + 1, f"c{a:04}", f"c{b:04}", cosine_sq.max() ** 0.5, sizes[a])
        )
    return merges


def check_merges(spark, matrix):
    pairs_df = create_pairs_df(spark, matrix)
    merges_df = categories.build_category_tree(
        Counts(pairs_df, pairs_df), pairs_df.select("term")
    )
    assert_same_rows(rows_of(merges_df), reference_merges(matrix))


def test_category_tree_with_1001_categories(spark):
    check_merges(
        spark, np.random.default_rng(0).poisson(3, (1001, 6)) + np.eye(1, 6, dtype=int)
    )


def test_category_tree_over_multiple_rounds_with_ties_and_unrelated_categories(
    spark, monkeypatch
):
    monkeypatch.setattr(agglomeration, "GROUPS_PER_TURN", 6)
    rng = np.random.default_rng(1)
    matrix = np.eye(18, 11, -7, dtype=int)
    matrix[:10, :3] += rng.integers(1, 3, (10, 3))
    check_merges(spark, rng.permutation(matrix))


def test_correspondence_axes_with_1001_categories(spark):
    rng = np.random.default_rng(2)
    matrix = rng.poisson(rng.gamma(0.5, 8, (1001, 5)) @ rng.gamma(0.5, 1, (5, 70))) + 1
    joint_probs = matrix / matrix.sum()
    row_masses = joint_probs.sum(axis=1)
    expected_probs = np.outer(row_masses, joint_probs.sum(axis=0))
    u, sigma, _ = np.linalg.svd(
        (joint_probs - expected_probs) / np.sqrt(expected_probs), False
    )
    actual = sorted(
        rows_of(categories.correspondence_axes(create_pairs_df(spark, matrix)))
    )
    for axis in range(3):
        _, inertia, coordinate = np.array([row[2:] for row in actual[axis::3]]).T
        expected = u[:, axis] * sigma[axis] / np.sqrt(row_masses)
        assert inertia == pytest.approx(sigma[axis] ** 2)
        assert coordinate == pytest.approx(
            expected * np.sign(expected @ coordinate), abs=1e-5
        )


@pytest.mark.parametrize(
    ("matrix", "inertias"),
    [([[0]], []), ([[9, 5]], []), ([[9, 5], [18, 10]], []), (7 * np.eye(3), [1, 1])],
    ids=["no category", "one", "two alike", "three unrelated"],
)
def test_correspondence_analysis_with_fewer_than_three_axes(spark, matrix, inertias):
    axes = categories.correspondence_axes(
        create_pairs_df(spark, np.array(matrix))
    ).collect()
    assert [row.inertia for row in axes if row.category == "c0000"] == pytest.approx(
        inertias
    )


def test_validate_statistics_with_1001_files(spark):
    rows = [(f"file{i}", f'{{"a": {i}}}') for i in range(1001)]
    files_df = create_local_dataframe(
        spark, rows, "stats_name STRING, stats_json STRING"
    )
    sizes_df = create_local_dataframe(
        spark, [("a", 7), ("b", 1)], "category STRING, n_c BIGINT"
    )
    status_counts = dict(
        rows_of(
            profiles.validate_statistics(files_df, sizes_df).groupBy("status").count()
        )
    )
    assert status_counts == {"missing": 1001, "too_low": 7, "equal": 1, "too_high": 993}


def test_tiled_cross_join_emits_each_pair_once_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(shuffles, "_ROWS_PER_TILE_SIDE", 10)
    pairs_df = shuffles.tiled_cross_join(
        spark.range(35).toDF("a"), spark.range(22).toDF("b")
    )
    assert sorted(rows_of(pairs_df)) == [(a, b) for a in range(35) for b in range(22)]
    assert pairs_df.selectExpr("spark_partition_id()").distinct().count() > 4


def test_ridge_classifier_with_260_categories_of_75_terms_each(spark):
    rng = random.Random(0)
    rows = [
        (i, f"c{i % 260}", [f"t{i % 260}_{word}" for word in rng.sample(range(80), 30)])
        for i in range(260 * 9)
    ]
    schema = "review_id BIGINT, category STRING, tokens ARRAY<STRING>"
    reviews_df = materialize(spark.createDataFrame(rows, schema))
    test_df = reviews_df.filter("review_id < 260")
    train_df = reviews_df.filter("review_id >= 260")
    model = RidgeClassifier.train(
        train_df, materialize(select_from_counts(Counts.of(train_df)))
    )
    assert 19_000 < model.weights.count() <= 260 * 75
    assert_same_rows(
        rows_of(model.predict(test_df)), [(i, c, c) for i, c, _ in rows[:260]]
    )


def test_greedy_cover_matches_between_distributed_and_single_task(
    spark, odd_dir, monkeypatch
):
    expected = rows_of(relations.greedy_cover_terms(spark, odd_dir))
    monkeypatch.setattr(coverage, "PATTERNS_PER_TASK", 3)
    assert_same_rows(rows_of(relations.greedy_cover_terms(spark, odd_dir)), expected)
