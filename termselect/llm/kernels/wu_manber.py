"""Multi-pattern search over sequences of word ids, based on Wu and Manber (1994)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_BLOCK_LENGTH = 3
_SLOTS_PER_PATTERN = 8
_LANE_LENGTH = 256


class WuManber:
    """Finds all occurrences of distinct, equal-length patterns, one per row of ``patterns``."""

    def __init__(self, patterns: np.ndarray):
        self._patterns = patterns
        self.length = patterns.shape[1]
        self._block = block_length = min(_MAX_BLOCK_LENGTH, (self.length + 1) // 2)
        self._bits = max(16, (_SLOTS_PER_PATTERN * len(patterns)).bit_length())

        # Shift table: how far a window ending in a given block can advance without missing a match.
        max_shift = self.length - block_length + 1
        self._shifts = np.full(2**self._bits, max_shift, np.min_scalar_type(max_shift))
        for end in range(block_length, self.length + 1):
            self._shifts[self._hash(patterns[:, end - block_length : end])] = (
                self.length - end
            )

        keys = self._bucket_keys(patterns)
        self._in_bucket_order = np.argsort(keys)
        self._keys = keys[self._in_bucket_order]

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of each match."""
        if len(symbols) < self.length:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        windows = sliding_window_view(symbols, self.length)
        starts = self._possible_starts(windows)
        keys = self._bucket_keys(windows[starts])
        cursors = np.searchsorted(self._keys, keys)
        ends = np.searchsorted(self._keys, keys, "right")
        matches = np.full(len(starts), -1)
        pending = np.flatnonzero(cursors < ends)
        while len(pending):
            candidates = self._in_bucket_order[cursors[pending]]
            is_match = (windows[starts[pending]] == self._patterns[candidates]).all(
                axis=1
            )
            matches[pending[is_match]] = candidates[is_match]
            cursors[pending] += 1
            pending = pending[~is_match & (cursors[pending] < ends[pending])]
        return starts[matches >= 0], matches[matches >= 0]

    def _possible_starts(self, windows: np.ndarray) -> np.ndarray:
        """Return the start positions of candidate windows, which have a shift of 0.

        The input is split into fixed-length lanes, scanned in lockstep with one cursor per lane.
        """
        cursors = np.arange(0, len(windows), _LANE_LENGTH)
        ends = np.minimum(cursors + _LANE_LENGTH, len(windows))
        candidate_starts = []
        while len(cursors):
            shifts = self._shifts[self._hash(windows[cursors, -self._block :])]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < ends
            cursors = cursors[is_active]
            ends = ends[is_active]
        return np.concatenate(candidate_starts)

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        """Build keys that sort by suffix hash (the bucket), then by prefix hash."""
        suffixes = windows[:, -self._block :]
        prefixes = windows[:, : self._block]
        return self._hash(suffixes) << self._bits | self._hash(prefixes)

    def _hash(self, blocks: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(blocks), np.uint64)
        for symbols in blocks.T:
            hashes = (hashes + symbols.astype(np.uint64)) * _HASH_MULTIPLIER
        return (hashes >> (64 - self._bits)).astype(np.int64)
