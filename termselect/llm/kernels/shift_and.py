"""A bit-parallel automaton that matches many wildcard patterns at once (Shift-And)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from termselect.llm.kernels import ragged

ANY_BYTE = bytes(range(256))

_MAX_STATE_WORDS_PER_BATCH = 2**17


class State(NamedTuple):
    """A state in a pattern's automaton.

    Attributes:
        enters: The bytes that trigger a transition from the previous state to this one.
        stays: The bytes that trigger a self-loop.
    """

    enters: bytes
    stays: bytes = b""


class ShiftAnd:
    """Matches entire byte strings against patterns packed into a bit vector, one bit per state.

    Each pattern starts in its first state, which has no transition from a previous state, and
    accepts in its last state.
    """

    def __init__(self, patterns: Sequence[Sequence[State]]):
        bounds = ragged.bounds_of(
            np.array([len(pattern) for pattern in patterns], np.int64)
        )
        self._n_words = int(bounds[-1]) // 64 + 1
        self._enters = np.zeros((256, self._n_words), np.uint64)
        self._stays = np.zeros((256, self._n_words), np.uint64)
        for position, state in enumerate(
            state for pattern in patterns for state in pattern
        ):
            word, bit = divmod(position, 64)
            self._enters[np.frombuffer(state.enters, np.uint8), word] |= np.uint64(
                1 << bit
            )
            self._stays[np.frombuffer(state.stays, np.uint8), word] |= np.uint64(
                1 << bit
            )
        self._last_states = bounds[1:] - 1
        self._starting = self._mask(bounds[:-1])
        self._accepting = self._mask(self._last_states)
        self._undecided = ~(self._accepting & np.bitwise_and.reduce(self._stays))

    def first_match(self, strings: pa.Array) -> np.ndarray:
        """Return the index of the first matching pattern for each string, or -1 if none match."""
        data, bounds = ragged.from_binary(strings)
        matches = np.empty(len(strings), np.int64)
        for rows in ragged.slices_by_size(
            np.full(len(strings), self._n_words), _MAX_STATE_WORDS_PER_BATCH
        ):
            accepted = (
                self._run(data, bounds[:-1][rows], bounds[1:][rows]) & self._accepting
            )
            word = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(accepted)), word]
            lowest_set_bit = 64 * word + np.bitwise_count(~bits & (bits - np.uint64(1)))
            matches[rows] = np.where(
                bits != 0, np.searchsorted(self._last_states, lowest_set_bit), -1
            )
        return matches

    def _run(
        self, data: np.ndarray, cursors: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return each string's final states, stopping early once its result cannot change."""
        final_states = np.empty((len(cursors), self._n_words), np.uint64)
        rows, states = np.arange(len(cursors)), np.tile(
            self._starting, (len(cursors), 1)
        )
        while len(rows):
            is_active = (cursors < ends) & (states & self._undecided).any(axis=1)
            if not is_active.all():
                final_states[rows[~is_active]] = states[~is_active]
                rows, states, cursors, ends = (
                    x[is_active] for x in (rows, states, cursors, ends)
                )
            shifted = states << 1
            shifted[:, 1:] |= states[:, :-1] >> 63
            input_bytes = data[cursors]
            states = (
                shifted & self._enters[input_bytes] | states & self._stays[input_bytes]
            )
            cursors = cursors + 1
        return final_states

    def _mask(self, positions: np.ndarray) -> np.ndarray:
        bits = np.zeros(64 * self._n_words, bool)
        bits[positions] = True
        return np.packbits(bits, bitorder="little").view("<u8")
