"""A hierarchical softmax output bias conditioned on the previous token.

A low-dimensional model cannot memorize subword bigram statistics and wastes capacity trying. The
bias is therefore estimated from bigram counts, so training only has to model the longer context.
"""

from __future__ import annotations

import numpy as np

from termselect.llm.kernels.token_tree import TokenTree

_N_SLOTS = 2**21


def encode_bigrams(
    token_ids: np.ndarray, bounds: np.ndarray, end_token: int
) -> np.ndarray:
    """Encode each token and end-of-text marker as ``prev_token * (end_token + 1) + token``."""
    code_dtype = np.min_scalar_type((end_token + 1) ** 2)
    tokens = np.insert(token_ids.astype(code_dtype), bounds[1:], end_token)
    return np.roll(tokens, 1) * (end_token + 1) + tokens


class BigramBias:
    """Log-odds biases for (node, previous token) pairs, hashed into a fixed-size table.

    Attributes:
        values: The bias table, initialized to zeros.
    """

    def __init__(self, tree: TokenTree):
        n_tokens = len(tree.depths)
        self._tree = tree
        self._starts = np.random.default_rng(0).integers(_N_SLOTS, size=n_tokens)
        # Give frequent tokens adjacent slots within each node to improve CPU cache locality.
        self._offsets = tree.ranks
        self.values = np.zeros(_N_SLOTS + n_tokens, np.float32)

    def at(self, nodes: np.ndarray, prev_tokens: np.ndarray) -> np.ndarray:
        """Look up the bias for each node and previous token, broadcasting the two arrays."""
        return self.values.take(self._slots(nodes, prev_tokens), mode="wrap")

    def evidence(
        self, bigram_codes: np.ndarray, counts: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Aggregate counts of ``encode_bigrams`` codes by the ``slot`` of each node on their paths.

        ``visits`` is the slot's total count, ``ones`` is the count that took side 1, and
        ``expected`` is the side 1 count predicted by unigram frequencies. Results from multiple
        calls can be summed by slot.
        """
        prev_tokens, tokens = np.divmod(bigram_codes, len(self._tree.depths))
        branches = self._tree.all_branches(tokens)
        depths = self._tree.depths.take(tokens)
        nodes = branches >> 1
        visits = counts.repeat(depths)
        slots, slot_indices = np.unique(
            self._slots(nodes, prev_tokens.repeat(depths)), return_inverse=True
        )
        prior_probs = 1 / (1 + np.exp(-self._tree.log_odds.astype(float)))
        return {
            "slot": slots,
            "visits": np.bincount(slot_indices, visits),
            "ones": np.bincount(slot_indices, visits * (branches & 1)),
            "expected": np.bincount(slot_indices, visits * prior_probs.take(nodes)),
        }

    def _slots(self, nodes: np.ndarray, prev_tokens: np.ndarray) -> np.ndarray:
        return self._starts.take(nodes) + self._offsets.take(prev_tokens)
