"""Error-correcting output codes over n-gram classifiers, with loss-weighted decoding.

The codes follow Dietterich and Bakiri (1995), and the decoding follows Escalera et al. (2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa

from termselect.llm.kernels.descent import Adam, sigmoid, softmax
from termselect.llm.kernels.subword_bags import SubwordBags

_NGRAM_ORDERS = range(1, 5)
_HASH_BITS = 17
_MAX_EXHAUSTIVE_CLASSES = 6
_N_RANDOM_CODEBOOKS = 50
_LEARNING_RATE = 1.0


def build_codebook(n_classes: int) -> np.ndarray:
    """Build a +1/-1 codeword for each class, where each column is a binary split of the classes.

    Small class counts use an exhaustive code. Larger ones use the random candidate codebook with
    the largest minimum Hamming distance.
    """
    if n_classes <= _MAX_EXHAUSTIVE_CLASSES:
        splits = np.arange(1, 2 ** (n_classes - 1))
        return 2.0 * (splits >> np.arange(n_classes)[:, None] & 1) - 1
    balanced_split = np.resize([1.0, -1.0], n_classes)[:, None]
    columns = np.tile(balanced_split, math.ceil(10 * math.log2(n_classes)))
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(columns, axis=0) for _ in range(_N_RANDOM_CODEBOOKS))
    return min(
        candidates,
        key=lambda codes: (codes @ codes.T)[np.triu_indices(n_classes, 1)].max(),
    )


@dataclass(frozen=True)
class OutputCodeClassifier:
    """A multiclass classifier with one logistic regression per codeword bit.

    Attributes:
        codes: The codebook.
        weights: The n-gram bucket weights for each bit.
        trust: Decoding weights, proportional to each bit's accuracy on each class. Rows sum to 1.
    """

    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    @classmethod
    def fit(
        cls, examples: Iterable[tuple[pa.Array, np.ndarray]], n_classes: int, steps: int
    ) -> OutputCodeClassifier:
        """Train on batches of texts and their class indices."""
        codes = build_codebook(n_classes)
        model = cls(
            codes,
            np.zeros((codes.shape[1], 2**_HASH_BITS), np.float32),
            np.ones(codes.shape),
        )
        batches = [
            (SubwordBags(texts, _NGRAM_ORDERS, _HASH_BITS), labels)
            for texts, labels in examples
        ]
        for weights, bits in zip(model.weights, codes.T > 0):
            optimizer = Adam(weights, _LEARNING_RATE)
            for bags, labels in islice(cycle(batches), steps):
                errors = (sigmoid(bags.average(weights)) - bits[labels]) / len(labels)
                optimizer.step(bags.gradient(errors, len(weights)))
        for bags, labels in batches:
            np.add.at(model.trust, labels, model._margins(bags) * codes[labels] > 0)
        model.trust[:] /= model.trust.sum(axis=1, keepdims=True)
        return model

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the class probabilities for each text."""
        return self.decode(self._margins(SubwordBags(texts, _NGRAM_ORDERS, _HASH_BITS)))

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert per-bit margins to class probabilities using each codeword's weighted loss."""
        pos_weights = self.trust * (self.codes > 0)
        neg_weights = self.trust * (self.codes < 0)
        distances = (
            np.logaddexp(0, -margins) @ pos_weights.T
            + np.logaddexp(0, margins) @ neg_weights.T
        )
        # Two codewords differ in about half their bits, so doubling the distance puts it on the
        # scale of a single classifier's log odds.
        return softmax(-2 * distances)

    def _margins(self, bags: SubwordBags) -> np.ndarray:
        margins = np.empty((len(bags), len(self.weights)))
        for bit, weights in enumerate(self.weights):
            margins[:, bit] = bags.average(weights)
        return margins
