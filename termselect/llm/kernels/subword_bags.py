"""Bag-of-subwords text features built from the hashed character n-grams of each word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from termselect.llm.kernels import ragged
from termselect.llm.kernels.words import NOT_ALPHANUMERIC, SPACE, Words

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _hashed_ngrams(
    words: pa.Array, orders: range, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash buckets and their per-word offsets. Spaces mark word boundaries."""
    joined_words = (
        ragged.from_binary(words)[0].tobytes().decode(errors="replace").lower()
    )
    code_points = np.frombuffer(
        (joined_words + " " * orders[-1]).encode("utf-32-le"), np.uint32
    )
    buckets = np.empty((len(joined_words), len(orders)), np.int32)
    is_valid = np.empty(buckets.shape, bool)
    hashes = np.zeros(len(joined_words), np.uint32)
    within_word = np.ones(len(joined_words), bool)
    n_valid = np.zeros(len(joined_words), np.int64)
    for order in range(1, orders[-1] + 1):
        last_chars = code_points[order - 1 :][: len(joined_words)]
        hashes = (hashes ^ hashes >> 15 ^ last_chars) * _HASH_MULTIPLIER
        if order in orders:
            buckets[:, orders.index(order)] = hashes >> (32 - bits)
            is_valid[:, orders.index(order)] = within_word
            n_valid += within_word
        if order > 1:
            within_word &= last_chars != SPACE
    word_bounds = np.flatnonzero(code_points[: len(joined_words) + 1] == SPACE)
    return buckets[is_valid], ragged.bounds_of(
        ragged.segment_sums(n_valid, word_bounds)
    )


class SubwordBags:
    """A sparse matrix of relative n-gram bucket frequencies for each text in a batch.

    The matrix is factored into two mappings, texts to distinct words and words to buckets, so each
    word's n-grams are processed once regardless of how often it occurs. ``smoothing`` is added to
    each text's total n-gram count, so very short texts provide only weak evidence.

    Attributes:
        buckets: The hash bucket of every n-gram of every distinct word.
    """

    def __init__(self, texts: pa.Array, orders: range, bits: int, smoothing: int = 30):
        words = Words.of(texts, NOT_ALPHANUMERIC)
        vocabulary, self._word_nos = words.numbered()
        self._text_bounds = words.bounds
        self.buckets, self._word_bounds = _hashed_ngrams(vocabulary, orders, bits)
        n_ngrams = ragged.segment_sums(
            np.diff(self._word_bounds).take(self._word_nos), words.bounds
        )
        self._sizes = (n_ngrams + smoothing).astype(np.float32)

    def __len__(self) -> int:
        return len(self._sizes)

    def average(self, weights: np.ndarray) -> np.ndarray:
        """Return the smoothed mean of the bucket weights over each text's n-grams."""
        word_totals = ragged.segment_sums(weights.take(self.buckets), self._word_bounds)
        return (
            ragged.segment_sums(word_totals.take(self._word_nos), self._text_bounds)
            / self._sizes
        )

    def gradient(self, grad_output: np.ndarray, n_buckets: int) -> np.ndarray:
        """Backpropagate the gradient from each text's ``average`` to the bucket weights."""
        grad_words = np.repeat(grad_output / self._sizes, np.diff(self._text_bounds))
        return self._to_buckets(self._word_nos, grad_words, n_buckets)

    def frequencies(self, text_mask: np.ndarray, n_buckets: int) -> np.ndarray:
        """Count bucket occurrences in the selected texts, counting each word once per text."""
        text_indices = ragged.parent_indices(self._text_bounds)
        pairs = np.sort((text_indices << 32 | self._word_nos)[text_mask[text_indices]])
        return self._to_buckets(
            pairs % 2**32, np.diff(pairs, prepend=-1) != 0, n_buckets
        )

    def _to_buckets(
        self, word_ids: np.ndarray, weights: np.ndarray, n_buckets: int
    ) -> np.ndarray:
        word_totals = np.bincount(word_ids, weights, len(self._word_bounds) - 1)
        return np.bincount(
            self.buckets, np.repeat(word_totals, np.diff(self._word_bounds)), n_buckets
        )
