"""A Huffman tree over a vocabulary, for the hierarchical softmax of Morin and Bengio (2005)."""

from __future__ import annotations

import heapq

import numpy as np

from termselect.llm.kernels import ragged


class TokenTree:
    """Encodes each token as a path of binary decisions, with shorter paths for frequent tokens.

    Each branch has the id ``2 * node + side``.

    Attributes:
        depths: The length of each token's path.
        by_depth: The tokens sorted by depth.
        ranks: Each token's index in ``by_depth``.
        depth_bounds: The starting rank of each depth from 0, followed by the number of tokens.
        log_odds: Each node's log odds of side 1, from unigram counts with add-one smoothing.
    """

    def __init__(self, counts: np.ndarray):
        n_tokens = len(counts)
        heap = [(count + 1, token) for token, count in enumerate(counts.tolist())]
        heapq.heapify(heap)
        merges = []
        while len(heap) > 1:
            left = heapq.heappop(heap)
            right = heapq.heappop(heap)
            heapq.heappush(heap, (left[0] + right[0], n_tokens + len(merges)))
            merges.append((left, right))
        weights, children = np.array(merges).transpose(2, 0, 1)
        self.log_odds = np.log(weights[:, 1] / weights[:, 0]).astype(np.float32)

        parent_branch = np.append(np.argsort(children.ravel()), -1).astype(np.int32)
        levels = [parent_branch[:n_tokens]]
        while (levels[-1] >= 0).any():
            levels.append(
                np.where(levels[-1] >= 0, parent_branch[n_tokens + levels[-1] // 2], -1)
            )
        paths = np.column_stack(levels)
        self.depths = (paths >= 0).sum(axis=1, dtype=np.int16)
        self._branches, self._starts = paths[paths >= 0], ragged.bounds_of(self.depths)
        self.by_depth = np.argsort(self.depths, kind="stable")
        self.ranks = np.argsort(self.by_depth)
        self.depth_bounds = ragged.bounds_of(np.bincount(self.depths))

    def paths(self, tokens: np.ndarray) -> np.ndarray:
        """Return a matrix with one row of branches per token. All tokens must have equal depth."""
        return self._branches.take(
            self._starts[tokens, None] + np.arange(self.depths[tokens[0]])
        )

    def all_branches(self, tokens: np.ndarray) -> np.ndarray:
        """Return the concatenated paths of the tokens, which may have different depths."""
        return self._branches.take(
            ragged.concat_ranges(self._starts[tokens], self.depths[tokens])
        )

    def random_branches(
        self, tokens: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample one branch uniformly from each token's path."""
        path_offsets = (rng.random(len(tokens)) * self.depths.take(tokens)).astype(
            np.int32
        )
        return self._branches.take(self._starts.take(tokens) + path_offsets)
