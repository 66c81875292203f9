"""The classifier detects sparse insults in long texts, even misspelt. All insults are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from termselect.llm import queries
from termselect.llm.kernels.subword_bags import SubwordBags
from termselect.llm.toxicity import ToxicityClassifier
from tests.llm import tables

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
INSULTS = ["blorfwhack", "zwyxjerk"]


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [
        f"{tables.generate_prose(i, 50)} {(INSULTS + ['', ''])[i % 4]}"
        for i in range(400)
    ]
    rows = [(i, int(i % 4 < 2)) for i in range(400)] + [
        (0, 1),
        (1, 0),
        (None, 1),
        (2, None),
    ]
    docs_df = tables.documents(spark, texts)
    labels_df = tables.create_df(spark, rows, LABELS_SCHEMA)
    return ToxicityClassifier.fit(
        tables.with_conflicting_columns(docs_df),
        tables.with_conflicting_columns(labels_df),
    )


def test_bags_contain_all_ngrams_of_space_padded_words():
    def get_buckets(text):
        return SubwordBags(pa.array([text]), range(3, 5), 30).buckets.tolist()

    assert len(get_buckets("abc")) == len([" ab", "abc", "bc ", " abc", "abc "])
    assert get_buckets("Été, é!") == get_buckets("été") + get_buckets("É")
    assert len(set(get_buckets("abcd")) & set(get_buckets("abce"))) == len(
        [" ab", "abc", " abc"]
    )


def test_gradient_is_transpose_of_averaging():
    rng = np.random.default_rng(0)
    bags = SubwordBags(
        pa.array([*tables.EDGE_CASE_TEXTS, tables.generate_prose(0, 99)]),
        range(1, 4),
        8,
    )
    values = rng.normal(size=256)
    errors = rng.normal(size=len(bags))
    assert errors @ bags.average(values) == pytest.approx(
        bags.gradient(errors, 256) @ values
    )


def test_detects_unseen_misspellings_and_insults_at_end_of_long_text(spark, classifier):
    long_text = tables.generate_prose(1, 30_000) + " zwyxjerk" * 600
    suffixes = ["BLORFWHAK", "zwyxjerrk", "bl0rfwhacks", "harmless", ""]
    texts = [
        long_text,
        *(f"{tables.generate_prose(500, 30)} {suffix}" for suffix in suffixes),
    ]
    rows = tables.collect_sorted(classifier.predict(tables.documents(spark, texts)))
    assert [row.predicted for row in rows] == [1, 1, 1, 1, 0, 0]


def test_edge_case_texts_are_non_toxic_and_duplicates_score_equally(spark, classifier):
    docs_df = tables.create_documents_df(
        spark, [(None, text) for text in tables.EDGE_CASE_TEXTS * 2]
    )
    rows = classifier.predict(tables.with_conflicting_columns(docs_df)).collect()
    assert all(
        0 <= row.score < 0.5 and tables.preserves_conflicting_columns(row, {"score"})
        for row in rows
    )
    assert len(rows) == 2 * len({(row.text, row.score) for row in rows})


def test_fit_and_predict_handle_empty_input(spark, classifier):
    docs_df = tables.documents(spark, ["some text"])
    assert classifier.predict(docs_df.limit(0)).collect() == []
    (row,) = (
        ToxicityClassifier.fit(docs_df, tables.create_df(spark, [], LABELS_SCHEMA))
        .predict(docs_df)
        .collect()
    )
    assert (row.score, row.predicted) == (0, 0)


def test_training_on_texts_without_words(spark):
    docs_df = tables.documents(spark, [None, "?"])
    labels_df = tables.create_df(spark, [(0, 0), (1, 0)], LABELS_SCHEMA)
    assert (
        ToxicityClassifier.fit(docs_df, labels_df)
        .predict(docs_df)
        .filter("predicted = 1")
        .isEmpty()
    )


def test_held_out_accuracy_on_large_sample(spark, large_dir):
    true_labels = dict(tables.read(large_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, large_dir).filter("held_out").collect()
    assert all(tables.fold(row.doc_id, 5) == 0 for row in rows)
    predictions_by_label = [
        [row.predicted for row in rows if true_labels.get(row.doc_id) == label]
        for label in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[0]) < 0.015
        and np.mean(predictions_by_label[1]) > 0.88
    )
