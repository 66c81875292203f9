"""Tests for language identification: codeword distance, error correction and mixed-language text."""

import numpy as np
import pytest

from termselect.llm import queries
from termselect.llm.kernels.output_codes import OutputCodeClassifier, build_codebook
from termselect.llm.language_id import LanguageIdentifier
from tests.llm import tables

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
# Syllables for four synthetic languages.
LANGUAGE_SYLLABLES = {
    "aa": "ka to mi ra",
    "bb": "sch ung ein ät",
    "cc": "жи ша ко лю",
    "dd": "山 川 の に",
}


def generate_language_text(language, seed, n_words=40):
    return tables.generate_prose(seed, n_words, LANGUAGE_SYLLABLES[language].split())


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (i, generate_language_text(lang, i), lang)
        for i, lang in enumerate(list(LANGUAGE_SYLLABLES) * 20)
    ]
    rows += [
        rows[0],
        (100, None, "aa"),
        (101, "unlabelled", None),
        (None, "no id", "ee"),
    ]
    return LanguageIdentifier.fit(
        tables.with_conflicting_columns(tables.create_df(spark, rows, LABELLED_SCHEMA))
    )


@pytest.mark.parametrize("n_classes", [4, 6, 7, 40, 200])
def test_decode_corrects_errors_in_one_eighth_of_bits(n_classes):
    codes = build_codebook(n_classes)
    n_bits = codes.shape[1]
    assert (np.abs(codes.sum(axis=0)) < n_classes).all()
    model = OutputCodeClassifier(
        codes, np.empty((n_bits, 0)), np.full(codes.shape, 1 / n_bits)
    )
    corrupted_margins = 5 * codes * np.where(np.arange(n_bits) % 8 == 0, -1, 1)
    assert model.decode(corrupted_margins).argmax(axis=1).tolist() == list(
        range(n_classes)
    )


def test_decode_applies_bit_weights():
    codes = np.array([[1.0, 1], [-1, -1]])
    margins = np.array([[1.0, -3]])
    predictions = [
        OutputCodeClassifier(codes, np.empty((2, 0)), np.array([bit_weights] * 2))
        .decode(margins)
        .argmax()
        for bit_weights in ([0.5, 0.5], [0.9, 0.1])
    ]
    assert predictions == [1, 0]


def test_predicts_from_full_text_and_flags_balanced_mixtures_as_ambiguous(
    spark, identifier
):
    texts = [generate_language_text(lang, 999, 12) for lang in LANGUAGE_SYLLABLES]
    texts.append(
        f"{generate_language_text('aa', 1, 2000)} {generate_language_text('bb', 1, 40_000)}"
    )
    mixed_texts = [
        f"{generate_language_text('aa', 1, n)} {generate_language_text('cc', 1, 100 - n)}"
        for n in range(101)
    ]
    rows = tables.collect_sorted(
        identifier.predict(tables.documents(spark, texts + mixed_texts))
    )
    assert [row.lang_pred for row in rows[:5]] == [*LANGUAGE_SYLLABLES, "bb"]
    ambiguous_indices = [row.doc_id - len(texts) for row in rows if row.ambiguous]
    assert (
        ambiguous_indices
        and 25 < min(ambiguous_indices)
        and max(ambiguous_indices) < 75
    )


def test_predict_handles_edge_cases(spark, identifier):
    docs = tables.create_documents_df(
        spark, [(None, text) for text in tables.EDGE_CASE_TEXTS * 2]
    )
    rows = identifier.predict(tables.with_conflicting_columns(docs)).collect()
    assert len(rows) == 2 * len({(row.text, row.lang_pred, row.score) for row in rows})
    for row in rows:
        assert tables.preserves_conflicting_columns(row, {"score"})
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in LANGUAGE_SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.ambiguous) == ("und", 0, True)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], ("und", 0, True)),
        ([(1, "ka", "aa")], ("aa", 1, False)),
        ([(1, "", "bb"), (2, "", "aa")], ("aa", 0.5, True)),
    ],
    ids=["no language", "one language", "a tie"],
)
def test_insufficient_training_data(spark, rows, expected):
    model = LanguageIdentifier.fit(tables.create_df(spark, rows, LABELLED_SCHEMA))
    docs = tables.documents(spark, ["word"])
    assert model.predict(docs).first()[2:] == expected
    assert model.predict(docs.limit(0)).collect() == []


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    true_labels = dict(tables.read(data_dir, "documents", "doc_id", "lang"))
    rows = queries.language_predictions(spark, data_dir).collect()
    assert all(row.held_out == (tables.fold(row.doc_id, 3) == 1) for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.99
    )
