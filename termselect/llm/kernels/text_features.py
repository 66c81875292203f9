"""Language-agnostic surface features that distinguish prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from termselect.llm.kernels import ragged
from termselect.llm.kernels.words import Words, to_utf8_bytes

# Byte classes whose relative frequencies are measured.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+=@^_`~",
    b"/<>[\\]{|}",
)
_BYTE_CLASS_MASK = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)], float
)
_LONGEST_SHORT_WORD, _SHORTEST_LONG_WORD = 3, 16
_RAMPS_PER_MEASURE = 8

N_MEASURES = len(_BYTE_CLASSES) + 7
N_FEATURES = N_MEASURES * _RAMPS_PER_MEASURE


def _find_excess_repeats(
    text_indices: np.ndarray, values: np.ndarray, lag: int = 1
) -> np.ndarray:
    """Flag occurrences of each value beyond the first ``lag`` within a text.

    Flags follow sorted order within each text, so they do not align with the input positions.
    """
    keys = np.sort(text_indices << 40 | values % 2**40)
    return np.append(np.zeros(min(lag, len(keys)), bool), keys[lag:] == keys[:-lag])


def compute_text_measures(texts: pa.Array) -> np.ndarray:
    """Compute a row of ``N_MEASURES`` byte and word ratios in [0, 1] for each text."""
    byte_arrays = (np.frombuffer(text, np.uint8) for text in to_utf8_bytes(texts))
    byte_counts = np.array(
        [np.bincount(byte_array, minlength=256) for byte_array in byte_arrays]
    )
    byte_ratios = (
        byte_counts
        @ _BYTE_CLASS_MASK
        / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1)
    )

    words = Words.of(texts)
    word_ids = words.numbered()[1].astype(np.int64)
    text_indices = ragged.parent_indices(words.bounds)
    lengths = np.diff(ragged.from_binary(words.values)[1]) - 1
    prev_word_ids = np.roll(word_ids, 1)
    prev_word_ids[words.bounds[:-1][words.counts > 0]] = -1
    word_masks = (
        lengths <= _LONGEST_SHORT_WORD,
        lengths >= _SHORTEST_LONG_WORD,
        word_ids == prev_word_ids,
        _find_excess_repeats(text_indices, word_ids),
        _find_excess_repeats(text_indices, word_ids, lag=8),
        _find_excess_repeats(
            text_indices, (prev_word_ids + 1) * (word_ids.max(initial=0) + 1) + word_ids
        ),
    )
    match_counts = [
        ragged.segment_sums(mask.astype(np.int32), words.bounds) for mask in word_masks
    ]
    word_ratios = np.column_stack(match_counts) / np.maximum(words.counts, 1)[:, None]
    return np.column_stack([byte_ratios, word_ratios, 1 / (1 + words.counts)])


def features(measures: np.ndarray) -> np.ndarray:
    """Apply piecewise linear (ramp) encoding to the square root of each measure.

    This lets a linear model give its highest score to mid-range values.
    """
    ramps = _RAMPS_PER_MEASURE * np.sqrt(measures)[:, :, None] - np.arange(
        _RAMPS_PER_MEASURE
    )
    return ramps.clip(0, 1).reshape(len(measures), N_FEATURES)
