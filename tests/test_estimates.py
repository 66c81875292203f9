"""Sketch- and sample-based estimates stay within their documented error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pyarrow as pa
import pytest

from termselect.analysis import sketches
from termselect.operators.evaluation import create_local_dataframe
from termselect.operators.tokens import tokenize
from termselect.queries import diagnostics, selections
from termselect.queries.inputs import DataSet
from tests.brute_force import count_pairs, load_labelled_documents, pearson, select
from tests.comparing import assert_same_rows, rows_of, settings, arrow_to_tuples
from tests.odd_rows import WORDS


def test_vocabulary_size(spark, any_dir):
    terms = defaultdict(set)
    bigrams = defaultdict(set)
    for category, tokens in load_labelled_documents(any_dir):
        for key in (category, ""):
            terms[key].update(tokens)
            bigrams[key].update(zip(tokens, tokens[1:]))
    estimates = rows_of(diagnostics.approx_vocabulary_size(spark, any_dir))
    assert sorted(row[0] for row in estimates) == sorted(terms)
    for category, *sizes in estimates:
        for estimate, exact in zip(
            sizes, (len(terms[category]), len(bigrams[category]))
        ):
            assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def check_frequent_terms(actual, documents, share=0.02, tolerance=0.005):
    counts = count_pairs(documents)
    required = {
        pair for pair, (_, n_c, _, n_tc) in counts.items() if n_tc >= share * n_c
    }
    assert required and required <= {row[:2] for row in actual}
    for category, term, estimate, category_size in actual:
        _, n_c, _, n_tc = counts[category, term]
        assert category_size == n_c
        assert (
            n_tc >= (share - 2 * tolerance) * n_c
            and abs(estimate - n_tc) <= tolerance * n_c
        )


def test_frequent_terms(spark, any_dir):
    actual = rows_of(diagnostics.approx_frequent_terms(spark, any_dir))
    check_frequent_terms(actual, load_labelled_documents(any_dir))


@pytest.mark.parametrize("n_rare", [5, 700], ids=["short texts", "long texts"])
def test_frequent_terms_when_vocabulary_exceeds_sketch_capacity(spark, n_rare):
    rng = random.Random(0)
    documents = [
        ("a", [word for i, word in enumerate(WORDS[:20]) if rng.random() < 1 / (i + 1)])
        for _ in range(min(5000, 400_000 // n_rare))
    ]
    for _, tokens in documents:
        tokens += ["".join(rng.sample(WORDS, 2)) for _ in range(n_rare)]
    rows = [(category, " ".join(tokens)) for category, tokens in documents]
    tokenized_df = tokenize(
        create_local_dataframe(spark, rows, "category STRING, text STRING")
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 70}):
        actual = rows_of(
            sketches.estimate_frequent_terms(tokenized_df, share=0.2, tolerance=0.05)
        )
    check_frequent_terms(actual, documents, share=0.2, tolerance=0.05)


def test_lossy_count_prunes_rare_terms():
    rows = [
        {"category": "ab"[i % 2], "terms": ["common", f"rare{i}"]} for i in range(4000)
    ]
    batches = pa.Table.from_pylist(rows).to_batches(500)
    partial_counts = pa.Table.from_batches(sketches._lossy_count(0.005, iter(batches)))
    assert sorted(arrow_to_tuples(partial_counts)) == [
        ("a", "common", 2000),
        ("b", "common", 2000),
    ]


def test_score_quantiles(spark, any_dir):
    selection = select(load_labelled_documents(any_dir), top_n=None)
    scores = {
        category: sorted(score for score, _ in selection[category])
        for category in selection
    }
    quantiles = sorted(rows_of(diagnostics.approx_score_quantiles(spark, any_dir)))
    assert [row[:2] for row in quantiles] == [
        (category, permille)
        for category in sorted(scores)
        for permille in (500, 900, 990, 999)
    ]
    for category, permille, n_pairs, chi2 in quantiles:
        min_rank = bisect_left(scores[category], chi2) + 1
        max_rank = bisect_right(scores[category], chi2)
        rank_tolerance = 0.0005 * n_pairs + 1
        assert n_pairs == len(scores[category]) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= n_pairs * permille / 1000
            <= max_rank + rank_tolerance
        )


def test_sampled_top_terms_uses_deterministic_ten_percent_sample(spark, any_dir):
    full_counts = count_pairs(load_labelled_documents(any_dir))
    sampled_terms = rows_of(selections.sampled_top_terms(spark, any_dir))
    assert sampled_terms
    for category, term, _, *counts, chi2 in sampled_terms:
        assert chi2 == float(pearson(*counts))
        for sampled_count, full_count in zip(counts, full_counts[category, term]):
            assert (
                abs(sampled_count - full_count / 10)
                <= 6 * math.sqrt(full_count / 10) + 6
            )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 50_000}):
        assert_same_rows(
            rows_of(selections.sampled_top_terms(spark, any_dir)), sampled_terms
        )


def test_sampled_top_terms_includes_all_frequent_high_scoring_terms(spark, large_dir):
    required = {
        (row.category, row.term)
        for row in DataSet(spark, large_dir).selection.collect()
        if row.rank <= 5 and row.n_tc >= 500 and row.chi2 >= 1000
    }
    sampled_terms = rows_of(selections.sampled_top_terms(spark, large_dir))
    assert required and required <= {row[:2] for row in sampled_terms}
