"""Cross-document line deduplication for boilerplate such as menus, footers and licence notices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline_outer,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from termselect.llm.kernels import ragged
from termselect.llm.kernels.words import hash_strings
from termselect.llm.repeat_filter import DuplicateBloomFilter
from termselect.llm.rows import with_lookup_column, lookup, row_key, unique_column_name
from termselect.llm.tasks import apply_text_kernel, record
from termselect.sources.scratch import materialize, materialized

_CANDIDATES_SCHEMA = "ARRAY<STRUCT<key: STRING, line_nos: ARRAY<INT>>>"


class _LineOccurrences:
    """The distinct non-empty line keys of each text in a batch, with their line numbers."""

    def __init__(self, texts: pa.Array):
        lines = pc.split_pattern(pc.ascii_lower(texts.fill_null("")), "\n")
        encoded = pc.ascii_trim_whitespace(lines.flatten()).dictionary_encode()
        self._keys = encoded.dictionary
        key_ids = encoded.indices.to_numpy()
        self._n_texts = len(texts)
        bounds = lines.offsets.to_numpy()

        non_empty = np.flatnonzero(pc.binary_length(self._keys).to_numpy()[key_ids])
        text_indices = ragged.parent_indices(bounds)[non_empty]
        pairs = text_indices << 32 | key_ids[non_empty]
        self._line_nos = (non_empty - bounds[text_indices])[
            np.argsort(pairs, kind="stable")
        ]
        pairs, self._n_lines = np.unique(pairs, return_counts=True)
        self._text_nos, self._key_nos = np.divmod(pairs, 2**32)
        self._hashes = hash_strings(self._keys)[self._key_nos]

    def hashes(self) -> pa.ListArray:
        """Return the hashes of each text's line keys."""
        return self._by_text(self._hashes, self._text_nos)

    def suspects(self, bloom_filter: DuplicateBloomFilter) -> pa.ListArray:
        """Return each text's keys that may occur in another text, with ascending line numbers."""
        indices = np.flatnonzero(bloom_filter.suspects(self._hashes))
        line_nos = ragged.list_array(
            self._line_nos.astype(np.int32), ragged.bounds_of(self._n_lines)
        )
        candidates = record(
            key=self._keys.take(self._key_nos[indices]), line_nos=line_nos.take(indices)
        )
        return self._by_text(candidates, self._text_nos[indices])

    def _by_text(
        self, values: np.ndarray | pa.Array, text_indices: np.ndarray
    ) -> pa.ListArray:
        return ragged.list_array(
            values, np.searchsorted(text_indices, np.arange(self._n_texts + 1))
        )


def find_duplicate_line_candidates(
    docs: DataFrame,
    max_filter_bytes: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the ``row``, ``key`` and ``line_nos`` of all lines that occur in multiple documents.

    The result may also include Bloom filter false positives.
    """
    hashes = apply_text_kernel(
        lambda texts: _LineOccurrences(texts).hashes(), text_col, "ARRAY<BIGINT>"
    )
    with materialized(docs.select(hashes.alias("hashes"))) as hashes_df:
        bloom_filter = DuplicateBloomFilter.build(hashes_df, max_filter_bytes)
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)
    candidates = apply_text_kernel(
        lambda texts: _LineOccurrences(texts).suspects(broadcast_filter.value),
        text_col,
        _CANDIDATES_SCHEMA,
    )
    candidates_df = docs.select(
        row_key(id_col, text_col).alias("row"), candidates.alias("suspects")
    )
    return candidates_df.select("row", inline_outer("suspects")).filter(
        "key IS NOT NULL"
    )


def _lines_to_drop(
    candidates: DataFrame, min_documents: int, min_length: int, keep_first: bool
) -> DataFrame:
    """Verify candidates by their full keys and materialize the line numbers to drop per row."""
    first_occurrence = F.min(struct("row", col("line_nos")[0].alias("line_no"))).alias(
        "first"
    )
    duplicate_keys = (
        candidates.groupBy("key")
        .agg(count("*").alias("n_documents"), first_occurrence)
        .filter((col("n_documents") >= min_documents) & (length("key") >= min_length))
        .select(["key", "first"] if keep_first else ["key"])
    )
    with materialized(duplicate_keys) as keys_df:
        lines = candidates.join(lookup(keys_df), "key").withColumn(
            "line_no", explode("line_nos")
        )
        if keep_first:
            lines = lines.filter(struct("row", "line_no") != col("first"))
        line_nos = sort_array(collect_set("line_no"))
        return materialize(lines.groupBy("row").agg(line_nos.alias("line_nos")))


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
    max_filter_bytes: int = 64 * 2**20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every line whose key occurs in at least ``min_documents`` documents.

    Texts are split on line feeds. A key is the line with ASCII whitespace trimmed and ASCII letters
    lowercased. Bloom filters discard nearly all unique lines map-side. Only candidate duplicates
    are shuffled, and they are counted by their full keys, so the result is exact.

    Args:
        docs: The input documents, which may be empty. Every row counts as one document, even if it
            is a duplicate or has a null id.
        min_documents: Minimum number of documents a key must occur in. Must be at least 2.
        min_length: Keys with fewer code points than this are kept. Blank lines are always kept.
        keep_first: Keep the first occurrence of each key in the document with the smallest id. Null
            ids sort last, and rows with the same id and text are treated identically.
        max_filter_bytes: Maximum size of the broadcast Bloom filter. Allow about two bytes per
            distinct duplicated line. A smaller filter shuffles more lines but gives the same result.
        id_col: The id column.
        text_col: The text column, with no length limit. A null or empty text counts as one empty
            line and is left unchanged.

    Returns:
        All rows of ``docs`` with the repeated lines removed from their text, and these columns
        added or replaced: ``dropped_lines`` (0-based line numbers), ``n_lines`` and ``n_dropped``.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    with materialized(
        find_duplicate_line_candidates(docs, max_filter_bytes, id_col, text_col)
    ) as candidates:
        lines_to_drop = _lines_to_drop(
            candidates, min_documents, min_length, keep_first
        )

    lines_col = unique_column_name(docs, "lines")
    dropped_line_nos = col("dropped_lines")
    text = col(text_col).cast("string")
    retained_line_nos = array_except(
        sequence(lit(0), size(lines_col) - 1), dropped_line_nos
    )
    deduped_text = array_join(
        transform(retained_line_nos, lambda line_no: col(lines_col)[line_no]), "\n"
    )
    dropped_or_empty = coalesce(dropped_line_nos, array().cast("array<int>"))
    return (
        with_lookup_column(
            docs, row_key(id_col, text_col), lines_to_drop, "dropped_lines"
        )
        .withColumn(lines_col, split(coalesce(text, lit("")), "\n"))
        .withColumns(
            {
                text_col: when(dropped_line_nos.isNull(), text).otherwise(deduped_text),
                "dropped_lines": dropped_or_empty,
                "n_lines": size(lines_col).cast("long"),
                "n_dropped": size(dropped_or_empty).cast("long"),
            }
        )
        .drop(lines_col)
    )
