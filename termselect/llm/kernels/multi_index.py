"""Exact nearest neighbours in Hamming space by multi-index hashing (Norouzi et al., 2014)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from termselect.llm.kernels import ragged

_NARROWEST_SEGMENT, _WIDEST_SEGMENT = 4, 22
_CANDIDATES_AT_ONCE = 2**18
# Neighbours are packed as distance << 32 | row, which sorts by distance and then by row.
_VACANT = np.iinfo(np.int64).max


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)


def _positions_in_runs(sorted_labels: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_labels)) - np.searchsorted(sorted_labels, sorted_labels)


def _first_k_per_code(codes: np.ndarray, k: int) -> np.ndarray:
    """Return the first ``k`` row indices per code. Later duplicates can never rank in the top k."""
    _, code_ids = np.unique(
        codes.view(f"V{codes.shape[1]}").ravel(), return_inverse=True
    )
    order = np.argsort(code_ids, kind="stable")
    return np.sort(order[_positions_in_runs(code_ids[order]) < k])


def _admit(best: np.ndarray, query_indices: np.ndarray, neighbours: np.ndarray) -> None:
    """Merge scored neighbours into each query's sorted top-k in ``best``, dropping duplicates."""
    k = best.shape[1]
    is_closer = neighbours < best[query_indices, -1]
    updated_queries = np.unique(query_indices[is_closer])
    query_indices = np.concatenate(
        [query_indices[is_closer], np.repeat(updated_queries, k)]
    )
    neighbours = np.concatenate([neighbours[is_closer], best[updated_queries].ravel()])
    order = np.lexsort((neighbours, query_indices))
    query_indices = query_indices[order]
    neighbours = neighbours[order]
    is_distinct = (np.diff(query_indices, prepend=-1) != 0) | (
        np.diff(neighbours, prepend=0) != 0
    )
    query_indices = query_indices[is_distinct]
    neighbours = neighbours[is_distinct]
    ranks = _positions_in_runs(query_indices)
    best[query_indices[ranks < k], ranks[ranks < k]] = neighbours[ranks < k]


class _SegmentIndex:
    """Inverted index from bits ``start`` to ``stop`` of a code to the rows with that value."""

    def __init__(self, codes: np.ndarray, start: int, stop: int):
        self._bits = range(start, stop)
        values = self.values(codes)
        self._rows = np.argsort(values, kind="stable")
        self._bounds = ragged.bounds_of(
            np.bincount(values, minlength=2 ** len(self._bits))
        )
        self._radii = np.bitwise_count(np.arange(2 ** len(self._bits), dtype=np.int32))

    def values(self, codes: np.ndarray) -> np.ndarray:
        """Extract this segment from each code as an integer."""
        values = np.zeros(len(codes), np.int64)
        for bit in self._bits:
            values = values << 1 | codes[:, bit // 8] >> bit % 8 & 1
        return values

    def shell(
        self, values: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of all (``values`` index, row) pairs exactly ``radius`` bits apart."""
        flip_masks = np.flatnonzero(self._radii == radius)
        for query_slice in ragged.slices_by_size(
            np.full(len(values), len(flip_masks)), _CANDIDATES_AT_ONCE
        ):
            buckets = (values[query_slice, None] ^ flip_masks).ravel()
            positions = np.repeat(
                np.arange(query_slice.start, query_slice.stop), len(flip_masks)
            )
            starts = self._bounds[buckets]
            sizes = self._bounds[buckets + 1] - starts
            for chunk in ragged.slices_by_size(sizes, _CANDIDATES_AT_ONCE):
                rows = self._rows[ragged.concat_ranges(starts[chunk], sizes[chunk])]
                yield np.repeat(positions[chunk], sizes[chunk]), rows


class MultiIndex:
    """Finds the ``k`` nearest rows in a byte matrix of codes, breaking ties by lowest row index."""

    def __init__(self, codes: np.ndarray, k: int):
        self._rows = _first_k_per_code(codes, k)
        self._k = min(k, len(codes))
        indexed_codes = codes[self._rows]
        self._words = _to_uint64_words(indexed_codes)
        n_bits = 8 * codes.shape[1]
        segment_bits = min(
            max(len(indexed_codes).bit_length(), _NARROWEST_SEGMENT), _WIDEST_SEGMENT
        )
        offsets = np.linspace(
            0, n_bits, math.ceil(n_bits / segment_bits) + 1, dtype=int
        ).tolist()
        self._segments = [
            _SegmentIndex(indexed_codes, start, stop)
            for start, stop in pairwise(offsets)
        ]

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and distances of each query's neighbours, nearest first.

        Each step increases one segment's search radius by one. A row not seen in steps 0 to
        ``step`` lies outside the radius in every segment, so its total distance exceeds ``step``.
        """
        query_words = _to_uint64_words(queries)
        segment_values = [segment.values(queries) for segment in self._segments]
        best = np.full((len(queries), self._k), _VACANT)
        active_queries, step = np.arange(len(queries)), 0
        while len(active_queries):
            radius, segment_id = divmod(step, len(self._segments))
            for positions, rows in self._segments[segment_id].shell(
                segment_values[segment_id][active_queries], radius
            ):
                query_indices = active_queries[positions]
                word_distances = np.bitwise_count(
                    query_words[query_indices] ^ self._words[rows]
                )
                _admit(
                    best,
                    query_indices,
                    word_distances.sum(axis=1, dtype=np.int64) << 32 | rows,
                )
            active_queries = active_queries[best[active_queries, -1] >> 32 > step]
            step += 1
        return self._rows[best % 2**32], best >> 32
