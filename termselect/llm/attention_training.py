"""Distributed training of the attention model on a full corpus, using local SGD and averaging."""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log, pmod

from termselect.llm.kernels import ragged
from termselect.llm.kernels.attention import AttentionModel, Shape
from termselect.llm.kernels.pair_bias import BigramBias, encode_bigrams
from termselect.llm.tasks import bounded_batches, configure_workers
from termselect.sources.scratch import materialized

_TOKENS_PER_WORKER = 2_000_000
_MAX_PACKED_BATCH_BYTES = 2 * 2**20
_BATCHES_PER_AGGREGATION = 8
# Added to both observed and expected counts to keep the bias of rare bigrams near zero.
_SMOOTHING = 0.5
# Each epoch splits the texts into 64 buckets and averages the weights at these bucket boundaries.
# Workers diverge most early in training, so the first rounds are the shortest.
_AVERAGING_POINTS = (0, 1, 4, 16, 64)

_Batches = Iterator[pa.RecordBatch]


def id_type(n_tokens: int) -> np.dtype:
    """Return the integer dtype used to pack token ids for the given vocabulary size."""
    return np.min_scalar_type(n_tokens)


def _unpack_token_ids(
    batches: _Batches, n_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for packed in bounded_batches(batch["subwords"], _MAX_PACKED_BATCH_BYTES):
            yield ragged.from_binary(packed, id_type(n_tokens))


def _partial_bigram_counts(batches: _Batches, n_tokens: int) -> _Batches:
    codes = (
        encode_bigrams(ids, offsets, n_tokens)
        for ids, offsets in _unpack_token_ids(batches, n_tokens)
    )
    for batch_counts in batched(map(np.unique_counts, codes), _BATCHES_PER_AGGREGATION):
        bigram_codes, counts = (
            np.concatenate(column, dtype=np.int64) for column in zip(*batch_counts)
        )
        by_code = pa.table({"code": bigram_codes, "count": counts}).group_by(
            "code", use_threads=False
        )
        sums = by_code.aggregate([("count", "sum")])
        yield from sums.rename_columns({"count_sum": "count"}).to_batches()


def _count_bigrams(texts: DataFrame, n_tokens: int) -> DataFrame:
    """Return the ``count`` of each bigram ``code``, pre-aggregating within each task."""
    count_partition = partial(_partial_bigram_counts, n_tokens=n_tokens)
    partial_counts = texts.select("subwords").mapInArrow(
        count_partition, "code BIGINT, count BIGINT"
    )
    return partial_counts.groupBy("code").agg(F.sum("count").alias("count"))


def _count_unigrams(bigram_counts: DataFrame, n_tokens: int) -> np.ndarray:
    """Return the count of each token, with the end-of-text token last."""
    totals = bigram_counts.groupBy(col("code") % (n_tokens + 1)).sum("count").toArrow()
    counts = np.zeros(n_tokens + 1, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _init_bias(bias: BigramBias, bigram_counts: DataFrame) -> None:
    """Set each slot to observed minus expected log odds. Only per-slot results are collected."""
    broadcast_bias = bigram_counts.sparkSession.sparkContext.broadcast(bias)

    def compute_evidence(batches: _Batches) -> _Batches:
        for batch in batches:
            yield pa.record_batch(
                broadcast_bias.value.evidence(batch[0].to_numpy(), batch[1].to_numpy())
            )

    def log_odds(count_col: str) -> Column:
        return log(
            (F.sum(count_col) + _SMOOTHING)
            / (F.sum("visits") - F.sum(count_col) + _SMOOTHING)
        )

    evidence = bigram_counts.mapInArrow(
        compute_evidence, "slot BIGINT, visits DOUBLE, ones DOUBLE, expected DOUBLE"
    )
    slots, values = (
        evidence.groupBy("slot").agg(log_odds("ones") - log_odds("expected")).toArrow()
    )
    broadcast_bias.destroy()
    bias.values[slots.to_numpy()] = values.to_numpy()


def _train_partition(
    batches: _Batches, start: Broadcast, n_tokens: int, seed: int
) -> _Batches:
    """Train a copy of the broadcast model on one partition and yield the updated weight rows."""
    model = copy.deepcopy(start.value)
    rng = np.random.default_rng(seed)
    n_seen = 0
    for ids, offsets in _unpack_token_ids(batches, n_tokens):
        model.learn(ids, offsets, rng)
        n_seen += len(ids) + len(offsets) - 1
    rows = np.flatnonzero(model.squares != start.value.squares)
    state = np.column_stack([model.squares[rows], model.weights[rows]])
    state_array = ragged.list_array(
        state.ravel(), state.shape[1] * np.arange(len(rows) + 1)
    )
    yield pa.record_batch(
        {"row": rows, "n_seen": np.full(len(rows), n_seen), "state": state_array}
    )


def _train_and_average(
    model: AttentionModel, texts: DataFrame, n_tokens: int, seed: int
) -> None:
    """Train all partitions from the same weights and average each row over those that update it."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast(model)
    train_partition = partial(
        _train_partition, start=broadcast_model, n_tokens=n_tokens, seed=seed
    )
    updates = texts.mapInArrow(
        train_partition, "row BIGINT, n_seen BIGINT, state ARRAY<FLOAT>"
    )
    state_indices = range(1 + model.weights.shape[1])
    means = (
        expr(f"sum(n_seen * double(state[{i}])) / sum(n_seen)") for i in state_indices
    )
    rows, squared_grads, *weights = (
        c.to_numpy() for c in updates.groupBy("row").agg(*means).toArrow()
    )
    broadcast_model.destroy()
    model.squares[rows], model.weights[rows] = squared_grads, np.column_stack(weights)


def train_attention(
    texts: DataFrame, n_tokens: int, shape: Shape, epochs: int
) -> AttentionModel:
    """Train on a materialized table of packed ``subwords`` and evenly distributed integers ``no``.

    The output bias is initialized from exact bigram counts. Each epoch then trains on every token
    of every text once. Texts are never shuffled. Only counts and weights are transferred, and the
    number of weights is fixed by the vocabulary and ``shape``. Tasks are stateless and start from
    broadcast weights, so a failed task can safely be retried.
    """
    configure_workers(texts.sparkSession)
    with materialized(_count_bigrams(texts, n_tokens)) as bigram_counts:
        counts = _count_unigrams(bigram_counts, n_tokens)
        model = AttentionModel(counts, shape)
        n_buckets = _AVERAGING_POINTS[-1]
        _init_bias(model.pair_bias, bigram_counts)
    for seed, (start, stop) in enumerate(epochs * list(pairwise(_AVERAGING_POINTS))):
        round_texts = texts.filter(pmod("no", lit(n_buckets)).between(start, stop - 1))
        n_workers = math.ceil(
            (counts.sum() + 1) * (stop - start) / n_buckets / _TOKENS_PER_WORKER
        )
        _train_and_average(
            model, round_texts.select("subwords").coalesce(n_workers), n_tokens, seed
        )
    return model
