"""Tests for the attention model: normalization, parity with a reference, and gradients."""

import math
from itertools import pairwise

import numpy as np
import pytest

from termselect.llm.kernels import attention, ragged
from termselect.llm.kernels.attention import AttentionModel, TokenBlocks, Shape
from termselect.llm.kernels.pair_bias import encode_bigrams

TOKEN_COUNTS = np.array([50, 0, 7, 7, 300, 1, 20])
END_TOKEN_ID = len(TOKEN_COUNTS) - 1
SHAPE = Shape(dimensions=4, window=6, stride=4)


@pytest.fixture
def model():
    model = AttentionModel(TOKEN_COUNTS, SHAPE)
    model.weights[:] = np.random.default_rng(1).normal(0, 0.6, model.weights.shape)
    model.pair_bias.values[:] = np.random.default_rng(5).normal(
        0, 1, len(model.pair_bias.values)
    )
    return model


def flatten_texts(texts):
    ids = np.array([token for text in texts for token in text], int)
    return ids, ragged.bounds_of([len(text) for text in texts])


def reference_next_token_probs(model, context):
    """Return the next-token distribution for a context that fits in the attention window."""
    layers = model._layers(model.weights)
    vectors = layers.embeddings[context]
    bias = layers.distance_bias.ravel()[: len(context)][::-1]
    exp_scores = np.exp(vectors[-1] @ layers.query_key @ vectors.T + bias)
    state = vectors[-1] + exp_scores / exp_scores.sum() @ vectors @ layers.value
    output_bias = model._tree.log_odds + model.pair_bias.at(
        np.arange(END_TOKEN_ID), context[-1]
    )
    right_probs = 1 / (1 + np.exp(-layers.nodes[:END_TOKEN_ID] @ state - output_bias))
    branch_probs = np.column_stack([1 - right_probs, right_probs]).ravel()
    return np.array(
        [
            branch_probs[model._tree.paths([token])].prod()
            for token in range(END_TOKEN_ID + 1)
        ]
    )


def reference_score(model, text):
    inputs, total = [END_TOKEN_ID, *text], 0
    for position, token in enumerate([*text, END_TOKEN_ID]):
        start = max(
            0, position - position % SHAPE.stride - (SHAPE.window - SHAPE.stride)
        )
        probabilities = reference_next_token_probs(model, inputs[start : position + 1])
        assert probabilities.sum() == pytest.approx(1, abs=1e-5)
        total += math.log10(probabilities[token])
    return total


@pytest.mark.parametrize("tokens_at_once", [2**20, 12])
def test_scores_match_causal_reference(model, monkeypatch, tokens_at_once):
    monkeypatch.setattr(attention, "_TOKENS_SCORED_AT_ONCE", tokens_at_once)
    monkeypatch.setattr(attention, "_TOKENS_PER_STEP", tokens_at_once // 2)
    rng = np.random.default_rng(2)
    texts = [
        rng.integers(0, END_TOKEN_ID, length).tolist()
        for length in (5, 0, 1, 3, 4, 8, 0, 41)
    ]
    expected = [reference_score(model, text) for text in texts]
    assert model.log10_probabilities(*flatten_texts(texts)) == pytest.approx(
        expected, rel=1e-4
    )


@pytest.mark.parametrize("branches_at_once", [2**20, 50])
def test_repeated_bigrams_share_bias_but_not_hidden_states(
    model, monkeypatch, branches_at_once
):
    monkeypatch.setattr(attention, "_BRANCHES_AT_ONCE", branches_at_once)
    skewed = np.random.default_rng(6).choice([0, 1, 4], 300, p=[0.2, 0.1, 0.7]).tolist()
    texts = [skewed, [4] * 100, [], [1, 5] * 33]
    expected = [reference_score(model, text) for text in texts]
    assert model.log10_probabilities(*flatten_texts(texts)) == pytest.approx(
        expected, rel=1e-4
    )


def test_untrained_model_predicts_smoothed_unigram_probabilities():
    (score,) = AttentionModel(TOKEN_COUNTS, SHAPE).log10_probabilities(
        *flatten_texts([[4, 1]])
    )
    assert 10**score == pytest.approx(
        301 * 1 * 21 / (TOKEN_COUNTS + 1).sum() ** 3, rel=1e-4
    )


@pytest.mark.parametrize("end", [3, 15, 255, 65_535, 200_000])
def test_encoded_bigrams_do_not_span_texts_or_overflow(end):
    texts = [[], [end - 1, 0, end - 1], [], [1]]
    expected = [pair for text in texts for pair in pairwise([end, *text, end])]
    assert [
        divmod(code, end + 1)
        for code in encode_bigrams(*flatten_texts(texts), end).tolist()
    ] == expected


def test_gradients_match_finite_differences(model):
    weights = model.weights.astype(float)
    rng = np.random.default_rng(3)
    blocks = TokenBlocks.of(
        *flatten_texts([rng.integers(0, END_TOKEN_ID, 14), [2]]),
        SHAPE.stride,
        END_TOKEN_ID,
    )
    batch = blocks.batch(np.arange(1, 5))
    targets = batch.targets.ravel()
    branches = model._tree.random_branches(targets.clip(0), rng)

    def loss(params):
        layers = model._layers(params)
        logits = (
            model._forward(layers, batch).states * layers.nodes[branches >> 1]
        ).sum(axis=1)
        logits += model.pair_bias.at(branches >> 1, batch.inputs[1:].ravel())
        neg_margins = (logits + model._tree.log_odds[branches >> 1]) * (
            1 - 2 * (branches & 1)
        )
        return np.logaddexp(0, neg_margins) @ (
            model._tree.depths[targets] * (targets >= 0)
        )

    gradients = np.zeros_like(weights)
    updated_rows = model._backward(
        model._layers(weights), model._layers(gradients), batch, branches
    )
    perturbations = 1e-6 * np.eye(weights.size).reshape(-1, *weights.shape)
    expected = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6
        for delta in perturbations
    ]
    assert gradients.ravel() == pytest.approx(expected, abs=1e-5)
    assert not np.delete(gradients, updated_rows, axis=0).any()


def test_attention_learns_dependencies_beyond_previous_token():
    rng = np.random.default_rng(4)
    texts = [[*rng.integers(0, END_TOKEN_ID, 2)] * 20 for _ in range(6100)]
    model = AttentionModel(np.full(END_TOKEN_ID + 1, 100), Shape())
    model.learn(*flatten_texts(texts[100:]), rng)
    assert model.log10_probabilities(
        *flatten_texts(texts[:100])
    ).mean() > 41 * math.log10(0.5)
