"""Tests for blockwise counting of permuted labels."""

import random

import numpy as np
import pytest

from termselect.analysis import permutation
from termselect.operators.evaluation import create_local_dataframe
from termselect.operators.lists import pack, unpack
from termselect.queries import diagnostics, diagnostics_sql
from tests.comparing import assert_same_rows, rows_of, run_sql, arrow_to_tuples
from tests.traffic import shuffled

REVIEWS_SCHEMA = "review_id BIGINT, category STRING, tokens ARRAY<STRING>"


def test_does_not_shuffle_one_row_per_term_occurrence(spark, tmp_path):
    rng = random.Random(0)
    words = [f"word{i}" for i in range(400)]
    rows = [(i, f"c{i % 3}", rng.sample(words, 200)) for i in range(1000)]
    with shuffled(spark, tmp_path) as shuffle_metrics:
        cutoffs = rows_of(
            permutation.permutation_cutoffs(
                create_local_dataframe(spark, rows, REVIEWS_SCHEMA)
            )
        )
    assert len(cutoffs) == 3
    assert 0 < shuffle_metrics["rows"] < 1000 * 200 / 4


@pytest.mark.usefixtures("nothing_is_small")
def test_counts_aggregate_across_many_small_blocks(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(permutation, "_ENTRIES_PER_BLOCK", 200)
    monkeypatch.setattr(permutation, "_CELLS_PER_TASK", 150)
    monkeypatch.setattr(permutation, "_REVIEWS_PER_TASK", 100)
    actual = rows_of(diagnostics.permutation_cutoffs(spark, odd_dir))
    assert_same_rows(
        actual, arrow_to_tuples(run_sql(odd_dir, diagnostics_sql.PERMUTATION_CUTOFFS))
    )


@pytest.mark.parametrize("rows", [[], [(1, "a", []), (2, "b", None)]])
def test_reviews_without_terms_have_no_cutoffs(spark, rows):
    assert (
        rows_of(
            permutation.permutation_cutoffs(
                create_local_dataframe(spark, rows, REVIEWS_SCHEMA)
            )
        )
        == []
    )


def test_pack_round_trips_integers_of_every_bit_length():
    values = [
        2**63 - 1,
        *(2**bits + offset for bits in range(63) for offset in (-1, 0)),
    ]
    packed = pack(np.array(values), np.array([0, 1, 1, 9]))
    assert [len(row) for row in packed[:3].to_pylist()] == [9, 0, 8]
    assert (
        unpack(packed).tolist() == values and unpack(packed[3:]).tolist() == values[9:]
    )
