"""Tests for grouping co-occurring terms using posting lists built per block."""

import random

import pytest

from termselect.analysis import term_groups as grouping
from termselect.operators.evaluation import create_local_dataframe
from tests.comparing import assert_same_rows, rows_of
from tests.test_analysis import reference_term_groups
from tests.traffic import shuffled

REVIEWS_SCHEMA = "review_id BIGINT, tokens ARRAY<STRING>"


def test_term_occurrences_are_shuffled_as_compact_lists(spark, tmp_path):
    rng = random.Random(0)
    words = [f"word{i}" for i in range(400)]
    phrase_tokens = [["new", "york"], ["new", "york"], ["new"], []]
    rows = [
        (review_id, rng.sample(words, 50) + phrase_tokens[review_id % 4])
        for review_id in range(3000)
    ]
    with shuffled(spark, tmp_path) as shuffle_metrics:
        groups = rows_of(
            grouping.group_cooccurring_terms(
                create_local_dataframe(spark, rows, REVIEWS_SCHEMA)
            )
        )
    assert sorted(groups) == [("new", "new", 2), ("york", "new", 2)]
    assert (
        0 < shuffle_metrics["rows"] < 3000 * 50 / 4
        and shuffle_metrics["bytes"] < 3000 * 50 * 50
    )


def test_groups_terms_with_overlapping_or_identical_postings_across_small_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(grouping, "_USES_PER_BLOCK", 700)
    monkeypatch.setattr(grouping, "_CHUNKS_PER_PART", 2)
    rng = random.Random(0)
    token_lists = [[] for _ in range(3000)]
    for pair_id in range(100):
        n_shared = rng.choice([3, 5, 16, 32, 100, 256, 500])
        review_ids = rng.sample(range(3000), 2 * n_shared + pair_id % 2)
        for review_id in review_ids:
            token_lists[review_id] += [f"first{pair_id}", f"twin{pair_id}"]
        for review_id in review_ids[:n_shared]:
            token_lists[review_id].append(f"second{pair_id}")
    rows = list(enumerate(token_lists))
    rows += rng.choices(rows, k=500)
    expected = reference_term_groups(rows)
    assert {size for _, _, size in expected} == {2, 3}
    assert_same_rows(
        rows_of(
            grouping.group_cooccurring_terms(
                create_local_dataframe(spark, rows, REVIEWS_SCHEMA)
            )
        ),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(1, []), (2, None)]])
def test_reviews_without_terms_have_no_groups(spark, rows):
    assert (
        rows_of(
            grouping.group_cooccurring_terms(
                create_local_dataframe(spark, rows, REVIEWS_SCHEMA)
            )
        )
        == []
    )
