"""A linear softmax classifier over averaged n-gram embeddings, based on Joulin et al. (2017)."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa

from termselect.llm.kernels.descent import Adam, softmax
from termselect.llm.kernels.subword_bags import SubwordBags

_NGRAM_ORDERS = range(3, 7)
_HASH_BITS = 20
_BLANKS = 600
_PRIOR_COUNT = 50
_MIN_CONTRAST = 1e-3
_EMBEDDING_RATE = 3.0
_OUTPUT_RATE = 0.01
_BIAS_RATE = 0.1


def build_subword_bags(texts: pa.Array) -> SubwordBags:
    """Build the model's input features from character n-grams of length 3 to 6."""
    return SubwordBags(texts, _NGRAM_ORDERS, _HASH_BITS, _BLANKS)


def _bucket_contrasts(
    batches: list[tuple[SubwordBags, np.ndarray]], n_buckets: int
) -> np.ndarray:
    """Score each bucket by the cubed absolute log ratio of its frequencies in the two classes.

    Additive smoothing shrinks the scores of rare buckets towards zero.
    """
    counts = np.array(
        [
            sum(bags.frequencies(labels == c, n_buckets) for bags, labels in batches)
            for c in (0, 1)
        ]
    )
    totals = counts.sum(axis=1, keepdims=True) + 1
    smoothed_counts = counts * totals.sum() / totals + _PRIOR_COUNT
    return (np.abs(np.log(smoothed_counts[1] / smoothed_counts[0])) ** 3).astype(
        np.float32
    )


@dataclass(frozen=True)
class SubwordSoftmax:
    """A binary classifier whose logits are ``mean(embeddings) @ output + bias``."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Iterable[tuple[pa.Array, np.ndarray]],
        embedding_dim: int,
        steps: int,
    ) -> SubwordSoftmax:
        """Jointly train the embeddings, output weights and bias on batches of texts and 0/1 labels.

        A few words determine a text's class, and averaging dilutes their signal. Each embedding's
        learning rate therefore scales with how discriminative its bucket is, which keeps the
        embeddings of uninformative words near zero.
        """
        output = np.random.default_rng(0).normal(
            0, embedding_dim**-0.5, (embedding_dim, 2)
        )
        model = cls(
            np.zeros((2**_HASH_BITS, embedding_dim), "f4"),
            output.astype("f4"),
            np.zeros(2, "f4"),
        )
        batches = [(build_subword_bags(texts), labels) for texts, labels in examples]
        if not batches:
            model.bias[1] = -np.inf
            return model

        is_seen = np.zeros(2**_HASH_BITS, bool)
        for bags, _ in batches:
            is_seen[bags.buckets] = True
        compact_indices = np.cumsum(is_seen, dtype=np.int32) - 1
        for bags, _ in batches:
            bags.buckets = compact_indices[bags.buckets]
        embeddings = np.zeros((is_seen.sum(), embedding_dim), np.float32)

        learning_rates = _EMBEDDING_RATE * (
            _bucket_contrasts(batches, len(embeddings))[:, None] + _MIN_CONTRAST
        )
        optimizers = (
            Adam(embeddings, learning_rates),
            Adam(model.output, _OUTPUT_RATE),
            Adam(model.bias, _BIAS_RATE),
        )
        for bags, labels in islice(cycle(batches), steps):
            # Averaging and the output layer are both linear, so project first to average fewer
            # dimensions.
            logits = np.column_stack(
                [bags.average(row) for row in model.output.T @ embeddings.T]
            )
            errors = (softmax(logits + model.bias)[:, 1] - labels) / len(labels)
            grad_logits = np.outer(
                bags.gradient(errors, len(embeddings)), [-1, 1]
            ).astype(np.float32)
            grad_bias = errors.sum() * np.array([-1, 1])
            gradients = (
                grad_logits @ model.output.T,
                embeddings.T @ grad_logits,
                grad_bias,
            )
            for optimizer, gradient in zip(optimizers, gradients):
                optimizer.step(gradient)
        model.embeddings[is_seen] = embeddings
        return model

    def log_odds(self) -> tuple[np.ndarray, float]:
        """Return the per-bucket weights and the intercept for the log odds of class 1."""
        return self.embeddings @ np.diff(self.output).ravel(), np.diff(self.bias).item()
