"""Tests for language model scoring: exact word counts, held-out data leakage and word order."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit

from termselect.llm import queries
from termselect.llm.lm_scoring import score_texts
from tests.llm import plain, tables


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_tokenizer()


def check_baseline(rows, texts):
    doc_tokens = [[*plain.words(text), None] for text in texts]
    counts = Counter(
        token
        for row, tokens in zip(rows, doc_tokens)
        if not row.held_out
        for token in tokens
    )
    total = counts.total() + len(counts) + 1
    for row, tokens in zip(rows, doc_tokens, strict=True):
        n_known = sum(token in counts for token in tokens)
        assert (row.n_tokens, row.n_known) == (len(tokens), n_known)
        assert row.train_tokens == total - len(counts) - 1
        expected = sum(math.log10((counts[token] + 1) / total) for token in tokens)
        assert row.base_score == pytest.approx(expected, rel=1e-9)
        assert -math.inf < row.score < 0 and row.n_subwords >= row.n_tokens


@pytest.mark.parametrize("max_broadcast_words", [10**6, 15, 0])
def test_scores_edge_cases_at_any_broadcast_limit(
    spark, tokenizer, max_broadcast_words
):
    texts = [
        *tables.EDGE_CASE_TEXTS,
        *tables.EDGE_CASE_TEXTS,
        "</s> <end>",
        tables.generate_prose(0, 40_000),
    ]
    docs = tables.with_conflicting_columns(tables.documents(spark, texts))
    held_out = expr("nullif(doc_id % 3, 1) = 2")
    scored_df = score_texts(
        docs, held_out, tokenizer, max_broadcast_words=max_broadcast_words
    )
    rows = tables.collect_sorted(scored_df)
    assert [row.held_out for row in rows] == [i % 3 == 2 for i in range(len(texts))]
    check_baseline(rows, texts)
    scores = [row.score for row in rows]
    n_edge_cases = len(tables.EDGE_CASE_TEXTS)
    assert scores[:n_edge_cases] == pytest.approx(
        scores[n_edge_cases : 2 * n_edge_cases], rel=1e-5
    )


def test_rows_with_null_or_duplicate_ids_are_scored_separately(spark, tokenizer):
    docs = tables.create_documents_df(
        spark, [(1, "a"), (1, "a"), (1, "a b"), (None, "a b c")]
    )
    scored_df = score_texts(docs, lit(False), tokenizer, max_broadcast_words=1)
    check_baseline(scored_df.sort("n_tokens").collect(), ["a", "a", "a b", "a b c"])


def test_held_out_texts_are_excluded_from_training(spark, tokenizer):
    texts = ["word " * 500] * 20
    rows = score_texts(tables.documents(spark, texts), lit(True), tokenizer).collect()
    check_baseline(rows, texts)
    assert rows[0].score == pytest.approx(
        -501 * math.log10(tokenizer.n_tokens + 1), rel=1e-5
    )


def test_empty_input(spark, tokenizer):
    assert (
        score_texts(tables.documents(spark, []), lit(False), tokenizer).collect() == []
    )


def test_model_is_sensitive_to_word_order_unlike_baseline(spark, tokenizer):
    words = "one two three four five six seven eight nine ten".split() * 100
    shuffled_words = random.Random(0).sample(words, len(words))
    docs = tables.documents(spark, [" ".join(shuffled_words), *[" ".join(words)] * 200])
    shuffled_row, ordered_row, *_ = tables.collect_sorted(
        score_texts(docs, col("doc_id") < 2, tokenizer)
    )
    assert shuffled_row.base_score == pytest.approx(ordered_row.base_score)
    assert shuffled_row.score < ordered_row.base_score < 3 * ordered_row.score


def test_bigram_counts_apply_with_zero_epochs_and_exclude_held_out_texts(
    spark, tokenizer
):
    docs = tables.documents(
        spark, ["one three two " * 3000, *["one two three " * 100] * 20]
    )
    scored_df = score_texts(docs, col("doc_id") < 2, tokenizer, epochs=0)
    unseen_score, seen_score, *_ = (
        row.score / row.n_subwords for row in tables.collect_sorted(scored_df)
    )
    assert seen_score > math.log10(0.9) and unseen_score < math.log10(0.01)


def test_model_outperforms_baseline_on_held_out_texts(spark, large_dir):
    held_out_df = queries.language_model_scores(spark, large_dir).filter("held_out")
    assert held_out_df.selectExpr("sum(score) > sum(base_score)").first()[0]


def test_query_scores_on_sample_data(spark, data_dir):
    ids, texts = zip(*tables.read(data_dir, "documents", "doc_id", "text"))
    rows = tables.collect_sorted(queries.language_model_scores(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (doc_id, tables.fold(doc_id, 7) == 2) for doc_id in ids
    ]
    check_baseline(rows, texts)
    held_out_rows = [row for row in rows if row.held_out]
    # Without attention, unigram counts score about -2.44 per subword and bigram counts -1.85.
    assert (
        sum(row.score for row in held_out_rows)
        / sum(row.n_subwords for row in held_out_rows)
        > -1.82
    )
