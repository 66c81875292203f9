"""Tests for term selection invariants and agreement with the brute-force reference."""

import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st

from termselect import select_terms
from termselect.operators.evaluation import create_local_dataframe
from termselect.queries import steps
from tests import brute_force
from tests.comparing import assert_same_rows, rows_of

CORPUS = [
    ("Audio", "Bass, bass and TREBLE!"),
    ("Audio", "bass cable woofer"),
    ("Audio", ""),
    ("Garden", "hose cable"),
    ("Garden", "the hose 2x nozzle"),
    ("apps", "Straße STRASSE cable"),
    ("Silent", None),
    (None, "orphan"),
    ("", "orphan"),
]
STOP_WORDS = ["the", "and"]

words = st.sampled_from(["aa", "BB", "bb", "cc", "ß", "the", "x"])
text_strategy = st.lists(words, max_size=5).map(" ".join)
corpus_strategy = st.lists(
    st.tuples(st.sampled_from([None, "", "a", "A", "b"]), st.none() | text_strategy)
)


def selected(spark, corpus, n_partitions=1, **options):
    df = create_local_dataframe(
        spark, corpus, "category STRING, text STRING"
    ).repartition(n_partitions)
    return sorted(rows_of(select_terms(df, STOP_WORDS, **options)))


def test_small_corpus_matches_hand_computed_scores(spark):
    assert selected(spark, CORPUS) == sorted(
        [
            ("Audio", "bass", 1, 56 / 15),
            ("Audio", "woofer", 2, 14 / 9),
            ("Audio", "treble", 3, 14 / 9),
            ("Audio", "cable", 4, 7 / 36),
            ("Garden", "hose", 1, 7.0),
            ("Garden", "nozzle", 2, 35 / 12),
            ("Garden", "cable", 3, 7 / 120),
            ("apps", "strasse", 1, 7.0),
            ("apps", "cable", 2, 14 / 9),
        ]
    )


def test_supplied_statistics_override_category_sizes_but_not_term_totals(spark):
    category_sizes = [("Audio", 3), ("Garden", 2), ("Extra", 5)]
    statistics_df = create_local_dataframe(
        spark, category_sizes, "category STRING, n_c BIGINT"
    )
    rows = selected(spark, CORPUS, statistics=statistics_df)
    assert {category for category, *_ in rows} == {"Audio", "Garden"}
    assert [chi2 for _, term, _, chi2 in rows if term == "cable"] == [10 / 441, 10 / 21]


def test_selection_is_invariant_to_order_partitioning_case_and_duplicate_tokens(spark):
    altered = [
        (category, text and f"{text.upper()} {text}") for category, text in CORPUS[::-1]
    ]
    assert selected(spark, altered, n_partitions=5) == selected(spark, CORPUS)


def test_doubling_the_corpus_doubles_every_score(spark):
    doubled = [(*entry, 2 * chi2) for *entry, chi2 in selected(spark, CORPUS)]
    assert selected(spark, CORPUS * 2) == doubled


def test_smaller_top_n_is_prefix_of_larger_top_n(spark):
    top_three = selected(spark, CORPUS, top_n=3)
    assert selected(spark, CORPUS, top_n=2) == [row for row in top_three if row[2] <= 2]


def test_non_string_labels_are_cast_to_string(spark):
    df = create_local_dataframe(
        spark, [(0, "calm"), (1, "rude"), (None, "lost")], "toxic INT, body STRING"
    )
    rows = rows_of(select_terms(df, label="toxic", text="body"))
    assert sorted(rows) == [("0", "calm", 1, 2.0), ("1", "rude", 1, 2.0)]


def test_top_n_must_be_positive(spark):
    with pytest.raises(ValueError):
        selected(spark, CORPUS, top_n=0)


@example_settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(corpus_strategy, st.integers(1, 4))
def test_selection_matches_brute_force_on_generated_corpora(spark, corpus, top_n):
    documents = [
        (c, brute_force.tokenize_text(text, STOP_WORDS)) for c, text in corpus if c
    ]
    expected = brute_force.selection_rows(documents, top_n)
    assert selected(spark, corpus, top_n=top_n) == sorted(expected)


def test_dataset_scores_match_brute_force_exactly(spark, any_dir):
    expected = brute_force.selection_rows(brute_force.load_labelled_documents(any_dir))
    assert_same_rows(rows_of(steps.top_terms(spark, any_dir)), expected, tolerance=0)
