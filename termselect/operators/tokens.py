"""Tokenizing a corpus and filtering tokens by stop word lists and dictionaries."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sort_array,
    struct,
    when,
    xxhash64,
)

from termselect.functions.text import term_frequencies, words
from termselect.operators.shuffles import prepare_skewed_join

MAX_INLINE_WORDS = 20_000


def _sql_string_literal(word: str) -> str:
    """Return a SQL literal that needs no escaping, regardless of the session's parser settings."""
    return (
        f"'{word}'" if word.isalnum() else f"CAST(X'{word.encode().hex()}' AS STRING)"
    )


class WordSet:
    """A stop word list or dictionary, built from strings or a single-column DataFrame.

    Entries are matched exactly. A table of up to ``MAX_INLINE_WORDS`` rows is inlined in the query
    plan as a hash set, so filtering needs no shuffle. A larger one stays distributed and is joined.
    """

    def __init__(self, entries: DataFrame | Iterable[str]):
        self._table: DataFrame | None = None
        if isinstance(entries, str):
            raise TypeError("expected a collection of words, not one string")
        if isinstance(entries, DataFrame):
            table = entries.toDF("word").filter("word IS NOT NULL")
            entries = [row.word for row in table.take(MAX_INLINE_WORDS + 1)]
            if len(entries) > MAX_INLINE_WORDS:
                self._table, entries = table, []
        self._literals = ", ".join(map(_sql_string_literal, sorted(set(entries))))

    @property
    def is_inline(self) -> bool:
        """Whether the words are inlined in the query plan."""
        return self._table is None

    def digest(self) -> str:
        """Return a short fingerprint of the distinct words."""
        content = self._literals
        if self._table is not None:
            summary = self._table.distinct().selectExpr(
                "count(*)", "bit_xor(xxhash64(word))"
            )
            content = repr(tuple(summary.first()))
        return hashlib.sha256(content.encode()).hexdigest()[:16]

    def keep_in(self, documents: DataFrame, column: str = "tokens") -> DataFrame:
        """Filter an array column to the tokens in this set, preserving order and duplicates."""
        return self._filter(documents, column, members=True)

    def remove_from(self, documents: DataFrame, column: str = "tokens") -> DataFrame:
        """Filter an array column to the tokens not in this set, preserving order and duplicates."""
        return self._filter(documents, column, members=False)

    def _filter(self, documents: DataFrame, column: str, members: bool) -> DataFrame:
        if self._table is not None:
            return self._filter_by_join(documents, column, members)
        if not self._literals:
            return (
                documents.withColumn(column, F.slice(column, 1, 0))
                if members
                else documents
            )
        # Use a single SQL expression because ``isin`` makes several JVM calls per word.
        predicate = f"token {'IN' if members else 'NOT IN'} ({self._literals})"
        return documents.withColumn(
            column, expr(f"filter(`{column}`, token -> {predicate})")
        )

    def _filter_by_join(
        self, documents: DataFrame, column: str, members: bool
    ) -> DataFrame:
        """Explode once, join and regroup. Only the first token's row carries the other columns."""
        # Sort first so that a retried task assigns the same row IDs to each token array.
        sorted_docs = documents.sortWithinPartitions(xxhash64(column))
        indexed_docs = sorted_docs.withColumn("_row", monotonically_increasing_id())
        values = [
            F.slice(c, 1, 0) if c == column else documents[c] for c in documents.columns
        ]
        is_first = coalesce("_position", lit(0)) == 0
        passthrough_cols = {
            f"_{i}": when(is_first, value) for i, value in enumerate(values)
        }
        lookup = self._table.distinct().selectExpr("word AS _word", "true AS _listed")
        predicate = col("_word").isNotNull() & (col("_listed").isNotNull() == members)
        filtered = sort_array(
            collect_list(when(predicate, struct("_position", "_word")))
        )
        original_cols = [
            first(f"_{i}", True).alias(c) for i, c in enumerate(documents.columns)
        ]
        return (
            indexed_docs.select(
                "*", posexplode_outer(column).alias("_position", "_word")
            )
            .withColumns(passthrough_cols)
            .join(prepare_skewed_join(lookup), "_word", "left")
            .groupBy("_row")
            .agg(*original_cols, filtered["_word"].alias("_staying"))
            .withColumn(column, concat(column, "_staying"))
            .drop("_row", "_staying")
        )


StopWords = WordSet | DataFrame | Iterable[str]


def as_word_set(entries: StopWords) -> WordSet:
    """Convert ``entries`` to a ``WordSet`` if needed, so it can be reused across filters."""
    return entries if isinstance(entries, WordSet) else WordSet(entries)


def remove_stopwords(
    documents: DataFrame, stop_words: StopWords, column: str = "tokens"
) -> DataFrame:
    """Remove tokens that exactly match a stop word. Stop words are not trimmed or case-folded."""
    return as_word_set(stop_words).remove_from(documents, column)


def tokenize(
    documents: DataFrame, stop_words: StopWords = (), text: str = "text"
) -> DataFrame:
    """Add ``tokens``: the case-folded words of ``text`` in order, excluding stop words."""
    return remove_stopwords(
        documents.withColumn("tokens", words(col(text))), stop_words
    )


def explode_token_pairs(documents: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per token with the ``keep`` columns, ``term`` and ``next_term``.

    ``next_term`` is null for the last token. A document without tokens yields one row in which
    both ``term`` and ``next_term`` are null.
    """
    exploded = documents.select(
        *keep, "tokens", posexplode_outer("tokens").alias("at", "term")
    )
    return exploded.selectExpr(*keep, "term", "get(tokens, at + 1) AS next_term")


def document_terms(documents: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return per-document term frequencies: ``keep`` columns, ``term`` and ``n_occurrences``."""
    return documents.select(*keep, inline(term_frequencies(col("tokens"))))
