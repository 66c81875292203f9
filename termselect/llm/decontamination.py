"""Detect benchmark contamination in training documents by n-gram overlap."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
)

from termselect.llm.kernels import ragged
from termselect.llm.kernels.words import NOT_ALPHANUMERIC, Words
from termselect.llm.kernels.wu_manber import WuManber
from termselect.llm.rows import (
    with_lookup_column,
    unique_column_name,
    with_struct_fields,
)
from termselect.llm.tasks import apply_text_kernel, record
from termselect.sources.scratch import materialize, release

_MATCH_SCHEMA = "n_words BIGINT, hit_words ARRAY<BIGINT>, item_ids ARRAY<STRING>"


class _NgramIndex:
    """Index from the distinct benchmark n-grams of one length to the items that contain them."""

    def __init__(self, windows: np.ndarray, item_indices: np.ndarray):
        patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
        self.search = WuManber(patterns)
        self._items = item_indices[np.argsort(pattern_ids, kind="stable")]
        self._bounds = ragged.bounds_of(np.bincount(pattern_ids))

    def sources(self, text_indices: np.ndarray, pattern_ids: np.ndarray) -> np.ndarray:
        """Map (text, pattern) matches to (text, item) pairs, packed as ``text << 32 | item``."""
        text_indices, pattern_ids = np.divmod(
            np.unique(text_indices << 32 | pattern_ids), 2**32
        )
        starts = self._bounds[pattern_ids]
        counts = self._bounds[pattern_ids + 1] - starts
        return (
            np.repeat(text_indices, counts) << 32
            | self._items[ragged.concat_ranges(starts, counts)]
        )


class _BenchmarkMatcher:
    """Searches batches of texts for the n-grams of the given benchmark items."""

    def __init__(self, items: Sequence[Row], window_words: int):
        self._item_ids = pa.array([item.id for item in items], pa.string())
        words = Words.of(
            pa.array([item.text for item in items], pa.string()), NOT_ALPHANUMERIC
        )
        self._vocabulary, word_ids = words.numbered()
        lengths = np.minimum(words.counts, window_words)
        self._by_length = []
        for length in np.unique(lengths[lengths > 0]):
            item_indices = np.flatnonzero(lengths == length)
            n_windows = words.counts[item_indices] - length + 1
            starts = ragged.concat_ranges(words.bounds[item_indices], n_windows)
            windows = sliding_window_view(word_ids, length)[starts]
            self._by_length.append(
                _NgramIndex(windows, np.repeat(item_indices, n_windows))
            )

    def hits(self, texts: pa.Array) -> pa.StructArray:
        """Return one ``_MATCH_SCHEMA`` struct per text."""
        words = Words.of(texts, NOT_ALPHANUMERIC)
        word_ids = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        is_hit = np.zeros(len(word_ids), bool)
        text_item_pairs = np.empty(0, np.int64)
        for ngram_index in self._by_length:
            starts, pattern_ids = ngram_index.search.find(word_ids)
            text_indices = np.searchsorted(words.bounds, starts, "right") - 1
            within_text = (
                starts + ngram_index.search.length <= words.bounds[text_indices + 1]
            )
            for offset in range(ngram_index.search.length):
                is_hit[starts[within_text] + offset] = True
            matched_pairs = ngram_index.sources(
                text_indices[within_text], pattern_ids[within_text]
            )
            text_item_pairs = np.union1d(text_item_pairs, matched_pairs)

        hit_words = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hit_words, words.bounds)
        hit_words -= words.bounds[ragged.parent_indices(hit_offsets)]
        item_offsets = np.searchsorted(text_item_pairs >> 32, np.arange(len(texts) + 1))
        return record(
            n_words=words.counts,
            hit_words=ragged.list_array(hit_words, hit_offsets),
            item_ids=ragged.list_array(
                self._item_ids.take(text_item_pairs % 2**32), item_offsets
            ),
        )


def _portions(benchmark: DataFrame, max_bytes: int) -> Iterator[list[Row]]:
    """Yield one or more chunks of items. Only a single-item chunk can exceed ``max_bytes``."""
    items = benchmark.selectExpr("string(item_id) AS id", "string(text) AS text")
    sized_items = items.filter("text != ''").selectExpr(
        "*", "octet_length(concat_ws('', id, text)) size"
    )
    chunk, chunk_bytes = [], 0
    for item in sized_items.toLocalIterator():
        if chunk and chunk_bytes + item.size > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(item)
        chunk_bytes += item.size
    yield chunk


def _match_column(matcher: Broadcast, text_col: str) -> Column:
    return apply_text_kernel(
        lambda texts: matcher.value.hits(texts), text_col, _MATCH_SCHEMA
    )


def _text_digest(text_col: str) -> Column:
    return unhex(sha2(col(text_col).cast("string"), 256))


def _materialize_matches(
    docs: DataFrame, matcher: Broadcast, text_col: str
) -> DataFrame:
    """Scan the documents once and materialize the results for texts with at least one match."""
    # A plain filter would be pushed below the projection and run the search a second time.
    non_empty_hits = F.filter(array("hits"), lambda hits: size(hits["hit_words"]) > 0)
    matches = docs.select(
        _text_digest(text_col), _match_column(matcher, text_col)
    ).toDF("digest", "hits")
    return materialize(matches.select("digest", inline(non_empty_hits)).distinct())


def _join_stored_matches(
    matches: DataFrame, chunk_matches: list[DataFrame], text_col: str
) -> DataFrame:
    array_cols = ("hit_words", "item_ids")
    collected = struct(
        *(flatten(collect_list(name)).alias(name) for name in array_cols)
    )
    lookup = materialize(
        reduce(DataFrame.union, chunk_matches)
        .groupBy("digest")
        .agg(collected.alias("all"))
    )
    release(*chunk_matches)
    lookup_col = unique_column_name(matches, "earlier")
    merged = {
        name: coalesce(array_union(name, col(lookup_col)[name]), name)
        for name in array_cols
    }
    return (
        with_lookup_column(matches, _text_digest(text_col), lookup, lookup_col)
        .withColumns(merged)
        .drop(lookup_col)
    )


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    words_per_hit: int = 20,
    max_benchmark_bytes: int = 8 * 2**20,
    text_col: str = "text",
) -> DataFrame:
    """Mark the words in each document that are part of an n-gram from a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. N-grams
    are matched by Wu-Manber search within each partition, so no text is shuffled.

    Args:
        docs: The documents. Rows are evaluated independently, so duplicates get identical results.
        benchmark: ``item_id`` and ``text``. Duplicate ids count once. An item with a null id is
            matched but not listed, and an item with no words matches nothing.
        window_words: The n-gram length in words. A shorter item is treated as a single n-gram.
        words_per_hit: A document is contaminated if at least one in this many words is matched.
        max_benchmark_bytes: Maximum size of the benchmark text indexed in a single broadcast.
            A larger benchmark requires one pass over the documents per chunk of this size.
        text_col: The column of ``docs`` to search, with no length limit. Null is treated as empty.

    Returns:
        The rows of ``docs``, if any, with these columns added or replaced: ``n_words``, the
        sorted positions ``hit_words`` and their count ``n_hit``, the sorted strings
        ``item_ids`` and their count ``n_items``, and ``contaminated``.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    sc = docs.sparkSession.sparkContext
    chunks = _portions(benchmark, max_benchmark_bytes)
    matcher = sc.broadcast(_BenchmarkMatcher(next(chunks), window_words))
    chunk_matches = []
    for chunk in chunks:
        chunk_matches.append(_materialize_matches(docs, matcher, text_col))
        matcher.destroy()
        matcher = sc.broadcast(_BenchmarkMatcher(chunk, window_words))

    matches = with_struct_fields(docs, _match_column(matcher, text_col))
    if chunk_matches:
        matches = _join_stored_matches(matches, chunk_matches, text_col)
    item_ids = sort_array(array_distinct(array_compact("item_ids")))
    n_hit = size("hit_words").cast("long")
    return matches.withColumns(
        {
            "hit_words": sort_array("hit_words"),
            "n_hit": n_hit,
            "item_ids": item_ids,
            "n_items": size(item_ids).cast("long"),
            "contaminated": (n_hit > 0) & (words_per_hit * n_hit >= col("n_words")),
        }
    )
