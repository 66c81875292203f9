"""Compare exact queries that cannot be expressed in SQL with brute-force references."""

import math
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from termselect.analysis import avoidance, measures, permutation
from termselect.analysis import term_groups as grouping
from termselect.operators import shuffles
from termselect.operators.counting import Counts
from termselect.operators.evaluation import create_local_dataframe
from termselect.queries import (
    diagnostics,
    diagnostics_sql,
    relations,
    selections,
    selections_sql,
)
from termselect.queries.inputs import DataSet
from tests import brute_force
from tests.brute_force import (
    count_pairs,
    build_inverted_index,
    load_labelled_documents,
    pearson,
    select,
)
from tests.comparing import assert_same_rows, rows_of, run_sql, arrow_to_tuples


def test_hashed_term_scores(spark, any_dir):
    hashed_documents = [
        (category, [zlib.crc32(token.encode()) % 262144 for token in tokens])
        for category, tokens in load_labelled_documents(any_dir)
    ]
    actual = rows_of(selections.hashed_term_scores(spark, any_dir))
    assert_same_rows(actual, brute_force.selection_rows(hashed_documents))


def test_significant_terms(spark, any_dir):
    results = [
        (
            *pair,
            chi2 := float(pearson(n, n_c, n_t, n_tc)),
            math.erfc(math.sqrt(chi2 / 2)),
        )
        for pair, (n, n_c, n_t, n_tc) in count_pairs(
            load_labelled_documents(any_dir)
        ).items()
        if min(n_t, n - n_t) * min(n_c, n - n_c) >= 5 * n
    ]
    results.sort(key=lambda row: -row[2])
    cutoff = max(
        i for i, row in enumerate(results, start=1) if row[3] <= 0.05 * i / len(results)
    )
    assert cutoff < len(results)
    assert_same_rows(
        rows_of(selections.significant_terms(spark, any_dir)), results[:cutoff]
    )


def test_greedy_cover_terms(spark, any_dir):
    documents = load_labelled_documents(any_dir)
    postings = build_inverted_index(documents)
    expected = []
    for category, entries in select(documents).items():
        covered = set()
        for pick_no in range(1, 21):
            n_added, term = max(
                (len(postings[category, t] - covered), t) for _, t in entries
            )
            if n_added:
                covered |= postings[category, term]
                expected.append((category, pick_no, term, n_added, len(covered)))
    assert_same_rows(rows_of(relations.greedy_cover_terms(spark, any_dir)), expected)


def test_nonredundant_terms(spark, any_dir):
    documents = load_labelled_documents(any_dir)
    postings = build_inverted_index(documents)
    expected = []
    for category, entries in select(documents).items():
        nonredundant = {}
        for rank, (_, term) in enumerate(entries, start=1):
            doc_ids = postings[category, term]
            overlapping = (
                t
                for t, other_ids in nonredundant.items()
                if 2 * len(doc_ids & other_ids) >= len(doc_ids | other_ids)
            )
            covering_term = next(overlapping, None)
            if covering_term is None:
                nonredundant[term] = doc_ids
            expected.append(
                (category, term, rank, covering_term is None, covering_term)
            )
    assert_same_rows(rows_of(relations.nonredundant_terms(spark, any_dir)), expected)


def reference_term_groups(reviews):
    postings = defaultdict(set)
    for review_id, tokens in reviews:
        for term in tokens:
            postings[term].add(review_id)
    frequent = [(term, ids) for term, ids in postings.items() if len(ids) >= 5]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(frequent, 2)
        if 3 * len(x & y) >= len(x) + len(y)
    ]
    groups = brute_force.connected_components(edges)
    sizes = Counter(groups.values())
    return [(term, group, sizes[group]) for term, group in groups.items()]


def test_term_groups(spark, any_dir):
    reviews = [
        (row["review_id"], row["tokens"]) for row in brute_force.reviews_in(any_dir)
    ]
    expected = reference_term_groups(reviews)
    assert expected
    assert_same_rows(rows_of(relations.term_groups(spark, any_dir)), expected)


@pytest.mark.parametrize("chunk_bits", [0, grouping._CHUNK_BITS])
def test_pairs_at_similarity_threshold_are_grouped_at_any_frequency(
    spark, monkeypatch, chunk_bits
):
    monkeypatch.setattr(grouping, "_CHUNK_BITS", chunk_bits)
    monkeypatch.setattr(grouping, "_STEPS_PER_TASK", 1000)
    rng = random.Random(chunk_bits)
    tokens_by_review = defaultdict(list)
    for pair_id in range(300):
        n_shared = rng.choice([3, 4, 5, 8, 16, 31, 32, 33, 64, 100, 256, 500])
        ids = rng.sample(range(3000), 2 * n_shared + pair_id % 2)
        n_first_only = rng.choice([0, 1, n_shared // 2])
        for review_id in ids[: n_shared + n_first_only]:
            tokens_by_review[review_id].append(f"first{pair_id}")
        for review_id in ids[:n_shared] + ids[n_shared + n_first_only :]:
            tokens_by_review[review_id].append(f"second{pair_id}")
    reviews_df = create_local_dataframe(
        spark, list(tokens_by_review.items()), "review_id BIGINT, tokens ARRAY<STRING>"
    )
    expected = reference_term_groups(tokens_by_review.items())
    assert 200 < len(expected) <= 300
    assert_same_rows(rows_of(grouping.group_cooccurring_terms(reviews_df)), expected)


@pytest.mark.parametrize("tier_bits", [1, grouping._TIER_BITS])
def test_term_groups_with_heavily_duplicated_texts(spark, monkeypatch, tier_bits):
    monkeypatch.setattr(grouping, "_TIER_BITS", tier_bits)
    rng, texts = random.Random(tier_bits), []
    for _ in range(500):
        tokens = [f"word{i}" for i in rng.sample(range(600), rng.randint(1, 4))]
        texts += [tokens] * rng.choice([1, 1, 1, 2, 3, 5, 63, 64, 65, 130])
    reviews_df = create_local_dataframe(
        spark, list(enumerate(texts)), "review_id BIGINT, tokens ARRAY<STRING>"
    )
    expected = reference_term_groups(enumerate(texts))
    assert len({group for _, group, _ in expected}) > 50
    assert_same_rows(rows_of(grouping.group_cooccurring_terms(reviews_df)), expected)


def test_term_centrality(spark, any_dir):
    weights, strengths = Counter(), Counter()
    for category, tokens in load_labelled_documents(any_dir):
        for a, b in [*zip(tokens, tokens[1:]), *zip(tokens[1:], tokens)]:
            if a != b:
                weights[(category, a), (category, b)] += 1
                strengths[category, a] += 1
    scores = dict.fromkeys(strengths, 1.0)
    for _ in range(20):
        previous, scores = scores, dict.fromkeys(strengths, 0.15)
        for (a, b), weight in weights.items():
            scores[b] += 0.85 * previous[a] * weight / strengths[a]
    expected = [(*node, strengths[node], scores[node]) for node in strengths]
    assert_same_rows(rows_of(relations.term_centrality(spark, any_dir)), expected)


def test_merge_similar_categories(spark, any_dir):
    documents = load_labelled_documents(any_dir)
    selection = select(documents)
    postings = build_inverted_index(documents)
    vocabulary = {term for entries in selection.values() for _, term in entries}
    vectors = {
        c: np.array([len(postings[c, term]) for term in vocabulary]) for c in selection
    }
    sizes, expected = dict.fromkeys(vectors, 1), []

    def squared_cosine(pair):
        x, y = (vectors[name] for name in pair)
        return Fraction(int(x @ y) ** 2, int(x @ x) * int(y @ y))

    while len(vectors) > 1:
        a, b = max(combinations(sorted(vectors), 2), key=squared_cosine)
        sizes[a] += sizes[b]
        expected.append(
            (len(expected) + 1, a, b, math.sqrt(squared_cosine((a, b))), sizes[a])
        )
        vectors[a] += vectors.pop(b)
    assert_same_rows(
        rows_of(relations.merge_similar_categories(spark, any_dir)), expected
    )


def test_correspondence_axes(spark, any_dir):
    counts = {
        pair: c[3]
        for pair, c in count_pairs(load_labelled_documents(any_dir)).items()
        if c[2] >= 5
    }
    categories, terms = (sorted(set(labels)) for labels in zip(*counts))
    proportions = np.array(
        [[counts.get((c, t), 0) for t in terms] for c in categories], float
    )
    proportions /= proportions.sum()
    masses = proportions.sum(axis=1)
    independent = np.outer(masses, proportions.sum(axis=0))
    left_vectors, singular_values, _ = np.linalg.svd(
        (proportions - independent) / np.sqrt(independent), False
    )

    actual = sorted(rows_of(relations.correspondence_axes(spark, any_dir)))
    assert [row[:2] for row in actual] == [
        (c, axis) for c in categories for axis in (1, 2, 3)
    ]
    for axis in range(3):
        mass, inertia, coordinate = np.array([row[2:] for row in actual[axis::3]]).T
        expected = left_vectors[:, axis] * singular_values[axis] / np.sqrt(masses)
        assert mass == pytest.approx(masses) and inertia == pytest.approx(
            singular_values[axis] ** 2
        )
        assert coordinate == pytest.approx(
            expected * np.sign(expected @ coordinate), abs=1e-8
        )


def test_global_chi_square_is_correctly_rounded_to_preserve_ties(spark):
    rng = random.Random(0)
    sizes = {f"c{i}": rng.choice([3, 6, 7, 10**6 + 3, 10**11 + 3]) for i in range(12)}
    n = sum(sizes.values())
    pairs = [
        (category, f"t{term}", rng.choice([1, 2, rng.randint(1, sizes[category])]))
        for term in range(400)
        for category in rng.sample(sorted(sizes), rng.randint(1, 12))
    ]
    cells = {(category, term): n_tc for category, term, n_tc in pairs}
    counts = Counts(
        create_local_dataframe(
            spark, pairs, "category STRING, term STRING, n_tc BIGINT"
        ),
        create_local_dataframe(
            spark, list(sizes.items()), "category STRING, n_c BIGINT"
        ),
    )
    scores = rows_of(measures.global_chi_square(counts))
    assert len(scores) == 400
    for term, n_t, chi2 in scores:
        contributions = (
            Fraction(
                (n * cells.get((category, term), 0) - n_t * n_c) ** 2,
                n_c * n_t * (n - n_t),
            )
            for category, n_c in sizes.items()
        )
        assert chi2 == float(sum(contributions))


def test_finds_underused_terms_across_multiple_blocks(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(avoidance, "_BLOCK_SIZE", 4)
    actual = avoidance.find_underused_terms(DataSet(spark, odd_dir).labelled, top_n=3)
    expected = run_sql(
        odd_dir, f"FROM ({selections_sql.AVOIDED_TERMS}) WHERE rank <= 3"
    )
    assert_same_rows(rows_of(actual), arrow_to_tuples(expected))


def test_permutation_cutoffs_with_terms_split_across_tasks_and_wide_spans(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(permutation, "_USES_PER_TASK", 4)
    monkeypatch.setattr(shuffles, "_MAX_TASKS", 9)
    monkeypatch.setattr(permutation, "_N_SPANS", 7)
    actual = rows_of(diagnostics.permutation_cutoffs(spark, odd_dir))
    assert_same_rows(
        actual, arrow_to_tuples(run_sql(odd_dir, diagnostics_sql.PERMUTATION_CUTOFFS))
    )
