"""Distributed duplicate detection with two Bloom filters: hashes seen once and hashes seen twice.

Each hash sets one bit in each 16-bit lane of a single 64-bit word. A bit is added to the seen-twice
filter when it is already set in the seen-once filter. The same rule merges partial filters in any
order, so duplicates split across tasks are never missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, size

from termselect.llm.kernels import ragged
from termselect.llm.tasks import configure_workers

# With at most four hashes per word, the false positive rate is about 1 in 200.
_HASHES_PER_WORD = 4
_WORDS_PER_SLICE = 2**14
_PARTIAL_FILTER_SCHEMA = (
    "slice BIGINT, words ARRAY<SMALLINT>, once ARRAY<BIGINT>, twice ARRAY<BIGINT>"
)


def _hash_to_word_bits(
    hashes: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index in a filter of ``n_words`` and the mask of its four bits."""
    bitmasks = np.zeros(len(hashes), np.int64)
    for lane in range(4):
        bitmasks |= 1 << (16 * lane + (hashes >> 4 * lane & 15))
    return (hashes >> 16) % n_words, bitmasks


def _insert_bits(
    seen_once: np.ndarray,
    seen_twice: np.ndarray,
    word_indices: np.ndarray,
    bitmasks: np.ndarray,
) -> None:
    """Set bits in ``seen_once`` in place, adding any that were already set to ``seen_twice``."""
    while len(word_indices):
        unique_indices, first_positions = np.unique(word_indices, return_index=True)
        seen_twice[unique_indices] |= (
            seen_once[unique_indices] & bitmasks[first_positions]
        )
        seen_once[unique_indices] |= bitmasks[first_positions]
        # Entries already in both filters are no-ops. Skipping them bounds the loop for hot hashes.
        is_pending = seen_twice[word_indices] & bitmasks != bitmasks
        is_pending[first_positions] = False
        word_indices = word_indices[is_pending]
        bitmasks = bitmasks[is_pending]


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    """Build both filters for each batch and yield their nonzero words, one row per slice."""
    for batch in batches:
        word_indices, bitmasks = _hash_to_word_bits(
            batch[0].flatten().to_numpy(), n_words
        )
        unique_indices, inverse_indices = np.unique(word_indices, return_inverse=True)
        seen_once, seen_twice = np.zeros((2, len(unique_indices)), np.int64)
        _insert_bits(seen_once, seen_twice, inverse_indices, bitmasks)
        slice_ids, slice_sizes = np.unique(
            unique_indices // _WORDS_PER_SLICE, return_counts=True
        )
        columns = (
            (unique_indices % _WORDS_PER_SLICE).astype(np.int16),
            seen_once,
            seen_twice,
        )
        list_columns = [
            ragged.list_array(column, ragged.bounds_of(slice_sizes))
            for column in columns
        ]
        yield pa.record_batch(
            [slice_ids, *list_columns], ["slice", "words", "once", "twice"]
        )


def _merge_slice(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge one slice's partial filters and yield the seen-twice words that could match a hash."""
    seen_once, seen_twice = np.zeros((2, _WORDS_PER_SLICE), np.int64)
    for batch in batches:
        word_indices = batch["words"].flatten().to_numpy()
        np.bitwise_or.at(seen_twice, word_indices, batch["twice"].flatten().to_numpy())
        _insert_bits(
            seen_once, seen_twice, word_indices, batch["once"].flatten().to_numpy()
        )
    word_indices = np.flatnonzero(seen_twice.view(np.uint16).reshape(-1, 4).all(axis=1))
    yield pa.record_batch(
        {
            "word": key[0].as_py() * _WORDS_PER_SLICE + word_indices,
            "bits": seen_twice[word_indices],
        }
    )


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """Bloom filter of duplicate hashes, with a few false positives and no false negatives."""

    words: np.ndarray

    @classmethod
    def build(cls, hashes_df: DataFrame, max_bytes: int) -> DuplicateBloomFilter:
        """Build the filter from a materialized DataFrame with one array column of 64-bit hashes.

        Both filters are sized for all hashes and merged per slice, so the full seen-once filter
        is never collected. The sparse seen-twice filter is then folded to at most ``max_bytes``.
        Folding can add false positives but never false negatives.
        """
        configure_workers(hashes_df.sparkSession)
        n_hashes = hashes_df.select(F.sum(size(hashes_df[0]))).first()[0] or 0
        n_words = 2 ** (n_hashes // _HASHES_PER_WORD).bit_length()
        words = np.zeros(min(n_words, 2 ** (max_bytes // 16).bit_length()), np.int64)
        folded_filter = (
            hashes_df.mapInArrow(
                partial(_build_partial_filters, n_words=n_words), _PARTIAL_FILTER_SCHEMA
            )
            .groupBy("slice")
            .applyInArrow(_merge_slice, "word BIGINT, bits BIGINT")
            .groupBy(col("word") % len(words))
            .agg(bit_or("bits"))
            .toArrow()
        )
        words[folded_filter[0].to_numpy()] = folded_filter[1].to_numpy()
        return cls(words)

    def suspects(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be duplicates."""
        word_indices, bitmasks = _hash_to_word_bits(hashes, len(self.words))
        return self.words[word_indices] & bitmasks == bitmasks
