"""Tests for trained models, evaluated on held-out reviews or labels."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from termselect.functions.reviews import N_FOLDS
from termselect.models import metrics, word_vectors
from termselect.models.clustering import cluster_and_label
from termselect.models.linear import LinearClassifier
from termselect.models.ridge import RidgeClassifier
from termselect.models.topics import category_topics
from termselect.operators.evaluation import create_local_dataframe
from termselect.queries import learning
from tests.brute_force import (
    count_pairs,
    load_labelled_documents,
    reviews_in,
    select,
    selection_rows,
)
from tests.comparing import assert_same_rows, rows_of
from tests.odd_rows import WORDS, make_review, write_data_set

POLARITY_BY_RATING = {1.0: "low", 2.0: "low", 4.0: "high", 5.0: "high"}
TOPICS = [WORDS[start : start + 10] for start in range(0, 60, 10)]
TOPIC_BY_WORD = {
    word: topic_id for topic_id, words in enumerate(TOPICS) for word in words
}
TOKENIZED_SCHEMA = "review_id BIGINT, category STRING, tokens ARRAY<STRING>"


@pytest.fixture
def themed(spark):
    """Return reviews that each mix common words with one of six topics (three per category)."""
    rng = random.Random(0)
    rows = []
    for review_id in range(1200):
        tokens = rng.sample(TOPICS[review_id % 6], 5) + rng.sample(WORDS[100:130], 3)
        rows.append((review_id, "ab"[review_id % 2], rng.sample(tokens, len(tokens))))
    return create_local_dataframe(spark, rows, TOKENIZED_SCHEMA)


def load_reviews_by_id(dataset_dir):
    return {row["review_id"]: row for row in reviews_in(dataset_dir)}


def assert_same_output_for_same_text(reviews, outputs):
    outputs_by_text = defaultdict(set)
    for review_id, output in outputs:
        outputs_by_text[reviews[review_id]["review_text"]].add(output)
    assert all(
        len(distinct_outputs) == 1 for distinct_outputs in outputs_by_text.values()
    )


def test_linear_classifier(spark, any_dir, caplog):
    caplog.set_level("INFO", "termselect")
    reviews = load_reviews_by_id(any_dir)
    predictions = rows_of(learning.linear_category_classifier(spark, any_dir))
    held_out = {
        i: r["category"]
        for i, r in reviews.items()
        if i % N_FOLDS == 0 or not r["category"]
    }
    assert_same_rows([row[:2] for row in predictions], held_out.items())
    train_labels = {row["category"] for i, row in reviews.items() if i not in held_out}
    assert {predicted for *_, predicted in predictions} <= train_labels
    assert_same_output_for_same_text(
        reviews, [(i, predicted) for i, _, predicted in predictions]
    )

    labelled = [(label, predicted) for _, label, predicted in predictions if label]
    accuracy = sum(label == predicted for label, predicted in labelled) / len(labelled)
    assert (
        accuracy
        >= max(Counter(label for label, _ in labelled).values()) / len(labelled) + 0.15
    )
    assert str(accuracy) in caplog.text


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    training = [
        make_review(i, "ab"[i % 2], ["aa", "bb"][i % 2])
        for i in range(40)
        if i % N_FOLDS
    ]
    held_out = [make_review(i * N_FOLDS, "secret", "bb hint") for i in range(60)]
    dataset_dir = write_data_set(tmp_path, reviews=training + held_out)
    predictions = learning.linear_category_classifier(spark, dataset_dir).collect()
    assert [row.predicted for row in predictions] == ["b"] * 60


def test_classifier_trains_with_one_category_and_no_terms(spark):
    documents_df = create_local_dataframe(
        spark, [("only", ["aa"])] * 3, "category STRING, tokens ARRAY<STRING>"
    )
    model = LinearClassifier.train(
        documents_df, create_local_dataframe(spark, [], "term STRING")
    )
    assert {row.predicted for row in model.predict(documents_df).collect()} == {"only"}


def test_classifier_save_and_load_preserves_terms_and_predictions(
    spark, themed, tmp_path
):
    terms = sorted(TOPIC_BY_WORD)
    trained = LinearClassifier.train(
        themed, create_local_dataframe(spark, list(zip(terms)), "term STRING")
    )
    trained.save(str(tmp_path / "model"))
    reloaded = LinearClassifier.load(str(tmp_path / "model"))
    assert reloaded.terms == terms
    assert rows_of(reloaded.predict(themed)) == rows_of(trained.predict(themed))


def test_ridge_weights_match_closed_form_solution(spark, themed, tmp_path):
    terms = [*TOPICS[0], *TOPICS[1][:3], *WORDS[100:104]]
    selection_df = create_local_dataframe(
        spark, [("a", term) for term in terms], "category STRING, term STRING"
    )
    extra_df = create_local_dataframe(spark, [(0, "a", TOPICS[1])], TOKENIZED_SCHEMA)
    RidgeClassifier.train(themed.union(extra_df), selection_df, penalty=2).save(
        str(tmp_path)
    )
    rows = rows_of(themed.union(extra_df))
    features = np.array(
        [[term in tokens for term in terms] for *_, tokens in rows], float
    )
    features /= np.maximum(np.linalg.norm(features, axis=1, keepdims=True), 1)
    targets = [category == "a" for _, category, _ in rows]
    expected = np.linalg.solve(
        features.T @ features + 2 * np.eye(len(terms)), features.T @ targets
    )
    weights = rows_of(RidgeClassifier.load(spark, str(tmp_path)).weights)
    assert_same_rows(weights, [("a", *entry) for entry in zip(terms, expected)])


def test_empty_training_set_still_reports_all_held_out_reviews(spark, tmp_path):
    held_out = [make_review(i * N_FOLDS, "a", "word", overall=1.0) for i in range(6)]
    dataset_dir = write_data_set(tmp_path, reviews=held_out)
    assert [row[1:] for row in rows_of(learning.tune_top_n(spark, dataset_dir))] == [
        (0, 6, 0)
    ] * 4
    predictions = rows_of(learning.linear_category_classifier(spark, dataset_dir))
    assert [row[1:] for row in predictions] == [("a", None)] * 6
    probs = rows_of(learning.rating_polarity_model(spark, dataset_dir))
    assert [row[1:] for row in probs] == [("low", 0.5)] * 6


def test_precision_and_recall(spark):
    rows = [("a", "a"), ("a", "a"), ("a", "c"), ("b", "a"), (None, "a"), ("", "b")]
    predictions_df = create_local_dataframe(
        spark, rows, "category STRING, predicted STRING"
    )
    metrics_df = metrics.precision_and_recall(predictions_df)
    expected = [
        ("a", 3, 3, 2, 2 / 3, 2 / 3),
        ("b", 1, 0, 0, None, 0.0),
        ("c", 0, 1, 0, 0.0, None),
    ]
    assert_same_rows(rows_of(metrics_df), expected)
    assert metrics.accuracy(metrics_df) == 0.5


def check_polarity(spark, dataset_dir):
    reviews = load_reviews_by_id(dataset_dir)
    probs = rows_of(learning.rating_polarity_model(spark, dataset_dir))
    held_out = [
        (i, POLARITY_BY_RATING.get(row["overall"]))
        for i, row in reviews.items()
        if i % N_FOLDS == 0
    ]
    assert_same_rows([row[:2] for row in probs], [row for row in held_out if row[1]])
    assert all(0 <= p_low <= 1 for *_, p_low in probs)
    assert_same_output_for_same_text(reviews, [(i, p_low) for i, _, p_low in probs])
    return probs


def test_polarity_model_meets_auc_threshold(spark, data_dir):
    probs = check_polarity(spark, data_dir)
    low, high = (
        [p for _, label, p in probs if label == polarity]
        for polarity in ("low", "high")
    )
    auc = sum((a > b) + (a == b) / 2 for a in low for b in high) / (
        len(low) * len(high)
    )
    assert auc >= 0.75


def test_polarity_model_on_edge_cases(spark, odd_dir):
    check_polarity(spark, odd_dir)


def test_clusters_are_labelled_with_their_top_terms(spark, any_dir):
    reviews = load_reviews_by_id(any_dir)
    rows = rows_of(learning.cluster_and_name_reviews(spark, any_dir))
    assert sorted(i for i, *_ in rows) == sorted(
        i for i, row in reviews.items() if row["tokens"]
    )
    assert {cluster for _, cluster, _ in rows} <= set(range(1, 23))
    assert_same_output_for_same_text(reviews, [row[:2] for row in rows])
    top_terms = select(
        [(cluster, reviews[i]["tokens"]) for i, cluster, _ in rows], 5, True
    )
    for _, cluster, terms in rows:
        assert terms == [term for _, term in top_terms.get(cluster, [])]


def test_clusters_recover_topics_without_labels(themed):
    topic_counts = defaultdict(Counter)
    for review_id, cluster, _ in rows_of(
        cluster_and_label(themed.drop("category"), n_clusters=12)
    ):
        topic_counts[cluster][review_id % 6] += 1
    assert sum(max(counts.values()) for counts in topic_counts.values()) >= 0.95 * 1200


def purity_and_largest_share(clusters_df, categories):
    counts_by_cluster = defaultdict(Counter)
    for review_id, cluster, _ in rows_of(clusters_df):
        if categories[review_id]:
            counts_by_cluster[cluster][categories[review_id]] += 1
    sizes = sum(counts_by_cluster.values(), Counter())
    n_majority = sum(max(counts.values()) for counts in counts_by_cluster.values())
    return n_majority / sizes.total(), max(sizes.values()) / sizes.total()


def test_cluster_purity_beats_majority_baseline_on_large_sample(spark, large_dir):
    categories = {row["review_id"]: row["category"] for row in reviews_in(large_dir)}
    clusters_df = learning.cluster_and_name_reviews(spark, large_dir)
    purity, majority_baseline = purity_and_largest_share(clusters_df, categories)
    assert purity >= majority_baseline + 0.2


def test_clustering_uses_discriminative_terms_rarer_than_noise_terms(spark):
    rng, rows = random.Random(0), []
    for review_id in range(20_020):
        category_terms = [
            f"own{review_id % 22}_{word}" for word in rng.sample(range(200), 6)
        ]
        noise_terms = [f"filler{word}" for word in rng.sample(range(8500), 30)]
        rows.append((review_id, f"c{review_id % 22}", category_terms + noise_terms))
    clusters_df = cluster_and_label(
        create_local_dataframe(spark, rows, TOKENIZED_SCHEMA).drop("category")
    )
    assert purity_and_largest_share(clusters_df, [row[1] for row in rows])[0] >= 0.8


@pytest.mark.parametrize(
    "seeds_per_pass", [1000, 2], ids=["one pass", "several passes"]
)
def test_proposed_terms_share_seed_term_topic(
    spark, themed, monkeypatch, seeds_per_pass
):
    monkeypatch.setattr(word_vectors, "_SEEDS_PER_PASS", seeds_per_pass)
    vectors_df = word_vectors.learn_word_vectors(themed)
    seeds = [words[0] for words in TOPICS]
    dictionary_df = create_local_dataframe(
        spark, list(zip([*seeds, "unseen"])), "term STRING"
    )
    proposals = rows_of(word_vectors.propose_similar_terms(vectors_df, dictionary_df))
    assert all(
        TOPIC_BY_WORD[term] == TOPIC_BY_WORD.get(proposal)
        for term, proposal, *_ in proposals
    )

    unit_vectors = {
        term: vector / np.linalg.norm(vector) for term, vector, _ in rows_of(vectors_df)
    }
    expected = []
    for term in seeds:
        cosines = [
            (unit_vectors[term] @ unit_vectors[other], other)
            for other in unit_vectors
            if other not in seeds
        ]
        nearest = enumerate(sorted(cosines, reverse=True)[:5], start=1)
        expected += [(term, other, rank, cosine) for rank, (cosine, other) in nearest]
    assert_same_rows(proposals, expected, tolerance=1e-6)


def test_expand_dictionary_proposes_new_terms_for_every_term(spark, any_dir):
    dictionary = {
        term for _, term, *_ in selection_rows(load_labelled_documents(any_dir))
    }
    proposals = rows_of(learning.expand_dictionary(spark, any_dir))
    assert len({row[:2] for row in proposals}) == len(proposals)
    assert {term for term, *_ in proposals} == dictionary
    for term, proposal, rank, similarity in proposals:
        assert term in dictionary and proposal not in dictionary
        assert 1 <= rank <= 5 and -1 <= similarity <= 1


def test_proposed_terms_match_seed_category_above_chance(spark, data_dir):
    associations = defaultdict(list)
    for (category, term), (n, n_c, n_t, n_tc) in count_pairs(
        load_labelled_documents(data_dir)
    ).items():
        associations[term].append(
            ((n * n_tc - n_t * n_c) / (n_c * (n - n_c)) ** 0.5, category)
        )
    top_category = {term: max(scores)[1] for term, scores in associations.items()}
    proposals = rows_of(learning.expand_dictionary(spark, data_dir))
    # With roughly 25 categories, a random proposal would match about 5% of the time.
    assert (
        np.mean(
            [
                top_category[term] == top_category.get(proposal)
                for term, proposal, *_ in proposals
            ]
        )
        > 0.3
    )


def test_category_topics_recovers_ground_truth_topics(themed):
    topics = defaultdict(set)
    for row in category_topics(themed, n_topics=3, top_n=30).collect():
        assert set(row.topic_name.split()) <= set(TOPICS[TOPIC_BY_WORD[row.term]])
        topics[row.category, row.topic_no].add(row.term)
    assert sorted(map(sorted, topics.values())) == sorted(map(sorted, TOPICS))


def test_topics_group_terms_linked_only_by_low_ranking_terms(spark):
    rng, rows = random.Random(0), []
    for review_id in range(3000):
        topic_id = review_id // 2 % 3
        tokens = [f"link{topic_id}_{word}" for word in rng.sample(range(20), 5)]
        if review_id % 2 == 0:
            mid_rank_terms = [f"middling{word}" for word in rng.sample(range(300), 3)]
            tokens += [rng.choice(TOPICS[topic_id]), *mid_rank_terms]
        rows.append((review_id, "ab"[review_id % 2], tokens))
    top_terms = [term for _, term in select([row[1:] for row in rows], 200)["a"]]
    assert not any(term.startswith("link") for term in top_terms)

    topics = defaultdict(set)
    topics_df = category_topics(
        create_local_dataframe(spark, rows, TOKENIZED_SCHEMA), n_topics=3, top_n=30
    )
    for row in topics_df.filter("category = 'a'").collect():
        topics[row.topic_no].add(row.term)
    assert sorted(map(sorted, topics.values())) == sorted(map(sorted, TOPICS[:3]))


def test_every_selected_term_is_assigned_one_topic(spark, any_dir):
    topics = learning.category_topics(spark, any_dir).collect()
    selection = [row[:3] for row in selection_rows(load_labelled_documents(any_dir))]
    assert_same_rows([(row.category, row.term, row.rank) for row in topics], selection)
    assert all(1 <= row.topic_no <= 5 and row.weight >= 0 for row in topics)
