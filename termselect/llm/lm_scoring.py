"""Score document log probabilities with a language model trained on the same corpus."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    size,
)

from termselect.llm.attention_training import id_type, train_attention
from termselect.llm.kernels import ragged
from termselect.llm.kernels.attention import Shape
from termselect.llm.kernels.byte_bpe import ByteBpe
from termselect.llm.kernels.words import Words, hash_strings, to_utf8_bytes
from termselect.llm.rows import with_struct_fields
from termselect.llm.tasks import apply_kernel, apply_text_kernel, record
from termselect.llm.word_counts import WordCounts
from termselect.sources.scratch import materialize, release

_ENCODED_TEXT_SCHEMA = (
    "n_words BIGINT, frequent_log_sum DOUBLE, rare_words ARRAY<BINARY>, subwords BINARY"
)


class _FrequentWordLexicon:
    """Lookup table of counts and subword ids for frequent words, which cover most of any text."""

    def __init__(self, frequent_df: DataFrame, tokenizer: ByteBpe):
        subwords_expr = apply_kernel(
            lambda batch: tokenizer.encode_each(to_utf8_bytes(batch)),
            col("word"),
            "ARRAY<INT>",
        )
        table = frequent_df.select("word", "count", subwords_expr).toArrow()
        hashes = hash_strings(table["word"].combine_chunks())
        self._hashes, order = np.unique(hashes, return_index=True)
        words, counts, subwords = (
            column.combine_chunks() for column in table.take(order).columns
        )
        self._words = words.cast(pa.large_binary())
        self._subwords = subwords.cast(pa.list_(pa.int32()))
        self._log_counts = np.append(np.log10(counts.to_numpy() + 1), 0)
        self._tokenizer = tokenizer

    def read(self, texts: pa.Array) -> pa.StructArray:
        """Encode texts as ``_ENCODED_TEXT_SCHEMA``: word statistics, rare words and subword ids."""
        words = Words.of(texts)
        distinct_words, word_indices = words.numbered()
        lexicon_indices = self._places(distinct_words)
        log_sums = ragged.segment_sums(
            self._log_counts.take(lexicon_indices).take(word_indices), words.bounds
        )
        is_rare = lexicon_indices < 0
        rare_positions = np.flatnonzero(is_rare.take(word_indices))
        rare_words = words.values.take(rare_positions).cast(pa.binary())

        frequent_subwords = self._subwords.take(lexicon_indices[~is_rare])
        rare_subwords = self._tokenizer.encode_each(
            to_utf8_bytes(distinct_words.filter(is_rare))
        )
        row_indices = (
            np.where(
                is_rare, len(frequent_subwords) + is_rare.cumsum(), (~is_rare).cumsum()
            )
            - 1
        )
        subwords = pa.concat_arrays([frequent_subwords, rare_subwords]).take(
            row_indices.take(word_indices)
        )
        token_ids = (
            subwords.flatten().to_numpy().astype(id_type(self._tokenizer.n_tokens))
        )
        packed_ids = ragged.binary_array(
            token_ids, subwords.offsets.to_numpy()[words.bounds].astype(np.int64)
        )
        return record(
            n_words=words.counts,
            frequent_log_sum=log_sums,
            rare_words=ragged.list_array(
                rare_words, np.searchsorted(rare_positions, words.bounds)
            ),
            subwords=packed_ids.cast(pa.binary()),
        )

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return each word's lexicon index, or -1. Hash matches are verified by comparing bytes."""
        sorted_hashes, inverse_indices = np.unique(
            hash_strings(words), return_inverse=True
        )
        indices = np.searchsorted(self._hashes, sorted_hashes).take(inverse_indices)
        candidates = self._words.take(
            pa.array(indices, mask=indices == len(self._hashes))
        )
        return np.where(pc.equal(candidates, words).fill_null(False), indices, -1)


def _materialize_encoded_texts(
    texts_df: DataFrame, lexicon: _FrequentWordLexicon
) -> DataFrame:
    """Replace each text with its encoded fields, add a row id ``no`` and materialize the result."""
    broadcast_lexicon = texts_df.sparkSession.sparkContext.broadcast(lexicon)
    encoded_df = with_struct_fields(
        texts_df,
        apply_text_kernel(
            lambda batch: broadcast_lexicon.value.read(batch),
            "text",
            _ENCODED_TEXT_SCHEMA,
        ),
    )
    materialized_df = materialize(
        encoded_df.drop("text").withColumn("no", monotonically_increasing_id())
    )
    broadcast_lexicon.destroy()
    return materialized_df


def _rare_word_sums(encoded_df: DataFrame, word_counts: WordCounts) -> DataFrame:
    """Aggregate counts of out-of-lexicon words per document. Only these words are shuffled."""
    occurrences_df = encoded_df.select("no", explode("rare_words").alias("word"))
    return (
        occurrences_df.join(word_counts.table, "word")
        .groupBy("no")
        .agg(
            expr("count(*) AS n_rare_known"),
            expr("sum(log10(count + 1)) AS rare_log_sum"),
        )
    )


def _model_score(
    encoded_df: DataFrame, n_tokens: int, shape: Shape, epochs: int
) -> Column:
    model = train_attention(encoded_df.filter("NOT held_out"), n_tokens, shape, epochs)
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(model)

    def score_batch(packed_ids: pa.Array) -> pa.Array:
        token_ids, offsets = ragged.from_binary(packed_ids, id_type(n_tokens))
        return pa.array(broadcast_model.value.log10_probabilities(token_ids, offsets))

    return apply_kernel(score_batch, col("subwords"), "DOUBLE")


def score_texts(
    docs: DataFrame,
    held_out: Column,
    tokenizer: ByteBpe,
    shape: Shape = Shape(),
    epochs: int = 1,
    max_broadcast_words: int = 400_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train a causal self-attention model on the training split and score every document.

    Texts are split into words on ASCII whitespace, and A-Z is lowercased. The model input is the
    subword sequence followed by an end token, and its output bias comes from subword bigram counts.
    The baseline is a unigram model over whole words and the end token, with add-one smoothing.
    Texts are scanned twice and never shuffled. Trained weights vary slightly with the partitioning
    of ``docs``; all columns other than ``score`` are exact.

    Args:
        docs: Input documents. Every row is used, including duplicates and rows with a null id.
            Identical texts get identical scores. Columns not named by an argument are ignored.
        held_out: True for rows to exclude from training. Null is treated as false. If all rows are
            held out, the baseline score is 0 and the model is uniform over subwords.
        tokenizer: Subword tokenizer.
        shape: Model dimensions. The default is small enough to train on CPUs.
        epochs: Number of passes over the training tokens.
        max_broadcast_words: Maximum number of word counts to broadcast. The rest are joined.
        id_col: Name of the id column.
        text_col: Column of texts of any length. A null or wordless text has only the end token.

    Returns:
        One row per input row, with the id, ``held_out``, ``n_tokens`` (words plus the end token),
        ``n_known`` (tokens seen in training), ``train_tokens`` (total over all training rows), the
        log10 probabilities ``base_score`` and ``score``, and ``n_subwords`` (including the end
        token).
    """
    columns = id_col, coalesce(held_out, lit(False)), col(text_col).cast("string")
    texts_df = docs.select(*columns).toDF("id", "held_out", "text")
    word_counts = WordCounts.of(texts_df.filter("NOT held_out").select("text"))
    encoded_df = _materialize_encoded_texts(
        texts_df,
        _FrequentWordLexicon(word_counts.frequent(max_broadcast_words), tokenizer),
    )
    rare_sums_df = materialize(_rare_word_sums(encoded_df, word_counts))
    (n_words, n_distinct), n_end_tokens = (
        word_counts.totals(),
        encoded_df.filter("NOT held_out").count(),
    )
    release(word_counts.table)

    has_end_token = int(n_end_tokens > 0)
    log_total = math.log10(n_words + n_end_tokens + n_distinct + has_end_token + 1)
    scored_df = encoded_df.select(
        "no",
        "id",
        "held_out",
        (col("n_words") + 1).alias("n_tokens"),
        (col("n_words") - size("rare_words") + has_end_token).alias("n_frequent"),
        (col("frequent_log_sum") + math.log10(n_end_tokens + 1)).alias("log_sum"),
        _model_score(encoded_df, tokenizer.n_tokens, shape, epochs).alias("score"),
        expr(
            f"length(subwords) DIV {id_type(tokenizer.n_tokens).itemsize} + 1 AS n_subwords"
        ),
    )
    log_sum = expr("log_sum + coalesce(rare_log_sum, 0)")
    return scored_df.join(rare_sums_df, "no", "left").select(
        col("id").alias(id_col),
        "held_out",
        "n_tokens",
        expr("n_frequent + coalesce(n_rare_known, 0) AS n_known"),
        lit(n_words + n_end_tokens).cast("long").alias("train_tokens"),
        (log_sum - col("n_tokens") * log_total).alias("base_score"),
        "score",
        "n_subwords",
    )
