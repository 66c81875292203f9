"""Tests for quality scoring: pairwise preference ranking and the corpus-wide quantile threshold."""

import numpy as np
import pyarrow as pa
import pytest

from termselect.llm import quality, queries
from termselect.llm.kernels.descent import sigmoid
from termselect.llm.kernels.text_features import N_FEATURES, compute_text_measures
from tests.llm import tables

LABELS_SCHEMA = "doc_id BIGINT, quality INT"
TEXTS = [
    (
        tables.generate_low_quality_text(i)
        if i % 4 == 0
        else tables.generate_prose(i, 40 + i)
    )
    for i in range(120)
]


@pytest.fixture
def labels(spark):
    rows = [(i, int(i % 4 > 0)) for i in range(60)]
    edge_case_rows = [
        rows[0],
        (60, None),
        (None, 0),
        (61, 0),
        (61, 1),
        (62, 7),
        (9999, 0),
    ]
    return tables.with_conflicting_columns(
        tables.create_df(spark, rows + edge_case_rows, LABELS_SCHEMA)
    )


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = rng.normal(0, 0.2, N_FEATURES)
    differences = rng.normal(size=(8000, N_FEATURES))
    prefers_first = rng.random(len(differences)) < sigmoid(differences @ true_weights)
    fitted_weights = quality._fit_bradley_terry(
        differences * np.where(prefers_first, 1, -1)[:, None]
    )
    assert np.corrcoef(fitted_weights, true_weights)[0, 1] > 0.97


def test_text_measures_are_bounded_and_batch_independent():
    texts = [*tables.EDGE_CASE_TEXTS, "a a", "a", *TEXTS[:8]]
    batched = compute_text_measures(pa.array(texts))
    assert ((batched >= 0) & (batched <= 1)).all()
    assert (
        batched
        == np.vstack([compute_text_measures(pa.array([t], pa.string())) for t in texts])
    ).all()


def test_ranker_learns_order_from_pairwise_preferences(spark):
    docs = tables.documents(spark, TEXTS)
    pairs = {
        "better": [*range(1, 60, 4), None, 5],
        "worse": [*range(0, 60, 4), 1, 9999],
    }
    strength = quality.QualityRanker.fit(docs, pa.table(pairs)).strength()
    held_out_strengths = np.array(
        [row[1] for row in tables.collect_sorted(docs.select("doc_id", strength))[60:]]
    )
    assert (
        held_out_strengths[::4].max() < np.delete(held_out_strengths, np.s_[::4]).min()
    )


def test_classifies_unlabelled_documents_and_scores_edge_cases(spark, labels):
    edge_case_rows = [(200, text) for text in tables.EDGE_CASE_TEXTS] + [
        (201, tables.generate_prose(0, 40_000))
    ]
    rows = [*enumerate(TEXTS), (None, TEXTS[1]), (1, TEXTS[1]), *edge_case_rows]
    docs = tables.with_conflicting_columns(tables.create_documents_df(spark, rows))
    scored_rows = quality.score_quality(docs, labels).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    assert all(
        tables.preserves_conflicting_columns(row, {"score"}) for row in scored_rows
    )
    scores = {row.text: row.score for row in scored_rows}
    assert (
        all(row.score == scores[row.text] for row in scored_rows)
        and scores[None] == scores[""]
    )
    assert [scores[text] >= 0.3 for text in TEXTS] == [i % 4 > 0 for i in range(120)]


@pytest.mark.parametrize(("share", "n_kept"), [(0, 120), (0.25, 90), (1, 0)])
def test_rejects_configured_fraction(spark, labels, share, n_kept):
    scored_df = quality.score_quality(
        tables.documents(spark, TEXTS), labels, reject_share=share
    )
    assert scored_df.filter("predicted = 1").count() == n_kept


@pytest.mark.parametrize("condition", ["false", "quality = 0"])
def test_missing_label_class_keeps_all_documents_with_equal_scores(
    spark, labels, condition
):
    scored_df = quality.score_quality(
        tables.documents(spark, TEXTS), labels.filter(condition)
    )
    (row,) = scored_df.select("score", "predicted").distinct().collect()
    assert row.predicted == 1


def test_empty_input(spark, labels):
    assert quality.score_quality(tables.documents(spark, []), labels).collect() == []


def test_held_out_accuracy_on_large_sample(spark, large_dir):
    true_labels = dict(tables.read(large_dir, "labels", "doc_id", "quality"))
    rows = tables.collect_sorted(queries.quality_scores(spark, large_dir))
    assert [row.held_out for row in rows] == [
        tables.fold(i, 5) == 0 for i in range(len(rows))
    ]
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        > 0.99
    )
