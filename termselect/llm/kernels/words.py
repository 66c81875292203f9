"""Vectorized word tokenization that avoids creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from termselect.llm.kernels import ragged

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text. Nulls count as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each string."""
    return np.fromiter(map(xxh3_64_intdigest, to_utf8_bytes(values)), np.uint64).view(
        np.int64
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, with ASCII letters lowercased.

    Attributes:
        values: All words in order. Each has one leading space, so consecutive words concatenate
            into a phrase.
        bounds: Per-text offsets. The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``.
    """

    values: pa.LargeBinaryArray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
        """Split texts on runs of ASCII ``separators``, which must include the space character."""
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        encoded_texts = to_utf8_bytes(texts)
        data = np.frombuffer(
            b" ".join([b"", *encoded_texts]).translate(translation_table), np.uint8
        )
        keep_mask = data != SPACE
        is_leading_space = keep_mask[1:] & ~keep_mask[:-1]
        keep_mask[:-1] |= is_leading_space
        joined_words = data[keep_mask]
        word_bounds = np.append(
            np.flatnonzero(joined_words == SPACE), len(joined_words)
        )
        text_bounds = ragged.bounds_of(
            np.fromiter(map(len, encoded_texts), np.int64) + 1
        )
        bounds = np.searchsorted(np.flatnonzero(is_leading_space), text_bounds)
        return cls(ragged.binary_array(joined_words, word_bounds), bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def numbered(self) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()
