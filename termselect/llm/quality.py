"""Rank documents by quality with a model trained on pairwise preferences."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp

from termselect.llm.kernels import ragged
from termselect.llm.kernels.descent import sigmoid
from termselect.llm.kernels.text_features import (
    N_FEATURES,
    N_MEASURES,
    features,
    compute_text_measures,
)
from termselect.llm.sampling import balanced_sample, fetch_texts, get_valid_labels
from termselect.llm.tasks import apply_text_kernel
from termselect.operators.shuffles import prepare_skewed_join

_PAIRS_PER_DOCUMENT = 2
_NEWTON_STEPS = 20
_L2_PENALTY = 0.05
# Quantiles are accurate to this bin width. Strengths are bounded, so the bin count is too.
_SCORE_BIN_WIDTH = 1 / 32


def preferences_from_labels(sample: pa.Table) -> pa.Table:
    """Pair label-1 ids (``better``) with label-0 ids (``worse``), sampling evenly within labels."""
    ids_by_label = [sample.filter(pc.field("label") == label)["id"] for label in (1, 0)]
    n_pairs = _PAIRS_PER_DOCUMENT * len(sample) if all(map(len, ids_by_label)) else 0
    rng = np.random.default_rng(0)
    sampled_ids = [
        ids.take(rng.permutation(np.resize(np.arange(len(ids)), n_pairs)))
        for ids in ids_by_label
    ]
    return pa.table(sampled_ids, ["better", "worse"])


def _compute_measure_lists(texts: pa.Array) -> pa.ListArray:
    return ragged.list_array(
        compute_text_measures(texts).ravel(), N_MEASURES * np.arange(len(texts) + 1)
    )


def _fit_bradley_terry(feature_diffs: np.ndarray) -> np.ndarray:
    """Fit weights that minimize logistic loss on feature differences (better minus worse)."""
    weights = np.zeros(N_FEATURES)
    for _ in range(_NEWTON_STEPS):
        misrank_probs = sigmoid(-(feature_diffs @ weights))
        hessian = (
            feature_diffs.T * (misrank_probs * (1 - misrank_probs))
        ) @ feature_diffs
        gradient = misrank_probs @ feature_diffs - _L2_PENALTY * weights
        weights += np.linalg.solve(hessian + _L2_PENALTY * np.eye(N_FEATURES), gradient)
    return weights


@dataclass(frozen=True)
class QualityRanker:
    """Bradley-Terry model: the log odds of preferring a text equal the difference in strength."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        preferences: pa.Table,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> QualityRanker:
        """Fit the ranker on a sample of (``better``, ``worse``) id pairs.

        Only text measures are collected to the driver, not the texts. Pairs with a null or
        unknown id are ignored. If no pairs remain, every strength is 0.
        """
        id_columns = preferences["better"], preferences["worse"]
        ids = pa.chunked_array(
            [*id_columns[0].chunks, *id_columns[1].chunks], id_columns[0].type
        ).unique()
        texts_df = fetch_texts(docs, pa.table({"id": ids}), id_col, text_col)
        measures = texts_df.select(
            "id", apply_text_kernel(_compute_measure_lists, "text", "ARRAY<DOUBLE>")
        ).toArrow()
        feature_matrix = features(
            pc.list_flatten(measures[1]).to_numpy().reshape(-1, N_MEASURES)
        )
        pair_indices = pa.table(
            [pc.index_in(column, measures[0]) for column in id_columns],
            ["better", "worse"],
        )
        better, worse = (
            column.to_numpy() for column in pair_indices.drop_null().columns
        )
        return cls(_fit_bradley_terry(feature_matrix[better] - feature_matrix[worse]))

    def strength(self, text_col: str = "text") -> Column:
        """Return the Bradley-Terry strength of each full text, treating null as empty."""

        def compute_strengths(texts: pa.Array) -> pa.Array:
            return pa.array(
                (features(compute_text_measures(texts)) * self.weights).sum(axis=1)
            )

        return apply_text_kernel(compute_strengths, text_col, "DOUBLE")


class _ScoreHistogram:
    """Histogram of document strengths, for the whole corpus and per label."""

    def __init__(self, strengths_df: DataFrame, labels: DataFrame):
        histogram_df = (
            strengths_df.join(prepare_skewed_join(labels), "id", "left")
            .groupBy(F.round(col("strength") / _SCORE_BIN_WIDTH).alias("step"))
            .agg(count("*"), count_if(col("label") == 1), count_if(col("label") == 0))
        )
        bins, *counts = (
            column.to_numpy()
            for column in histogram_df.toArrow().sort_by("step").columns
        )
        self._n_below, self._good_below, self._bad_below = map(ragged.bounds_of, counts)
        bin_values = _SCORE_BIN_WIDTH * bins
        padded_values = (
            [bin_values.min(initial=0) - 2],
            bin_values,
            [bin_values.max(initial=0) + 2],
        )
        # Cutoff i is the midpoint of strengths i and i + 1 in this array.
        self._values = np.concatenate(padded_values)

    def quantile(self, fraction: float) -> float:
        """Return the highest strength cutoff with at most ``fraction`` of documents below it."""
        cutoff_index = (
            np.searchsorted(
                self._n_below / max(self._n_below[-1], 1), fraction, "right"
            )
            - 1
        )
        return self._values[cutoff_index : cutoff_index + 2].mean().item()

    def separating_share(self) -> float:
        """Return the rejection rate that minimizes misclassifications, with the widest margin."""
        if not (self._good_below[-1] and self._bad_below[-1]):
            return 0.0
        errors = self._good_below - self._bad_below
        best_index = errors.argmin()
        n_tied = np.argmax(np.append(errors[best_index:] != errors[best_index], True))
        midpoint = (self._values[best_index] + self._values[best_index + n_tied]) / 2
        return (
            self._n_below[np.searchsorted(self._values, midpoint) - 1]
            / self._n_below[-1]
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    threshold: float = 0.3,
    max_rows: int = 10_000,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score all documents with a ``QualityRanker`` and reject those below a quantile cutoff.

    The ranker is fitted on a sample. The quantile is computed over all documents in a separate
    pass that shuffles only ids and strengths. The final scoring pass requires no shuffle.

    Args:
        docs: Input documents. Every row is scored and counted; identical texts get the same result.
        labels: Ids labelled 1 (good) or 0 (bad). Null, invalid and conflicting labels are ignored.
            If either class is missing, all documents get the same score and are kept.
        reject_share: Quantile to reject below, from 0 to 1. Defaults to the best fit to all labels.
        threshold: Score that the quantile is mapped to, strictly between 0 and 1.
        max_rows: Maximum number of labelled documents to sample preference pairs from.
        label_col: Name of the label column in ``labels``.
        id_col: Name of the id column in both tables.
        text_col: Column of texts of any length. Null is scored as an empty text.

    Returns:
        The rows of ``docs`` with two columns added or replaced: ``score``, which increases from
        0 to 1 with strength, and ``predicted``, which is 1 when ``score >= threshold``.
    """
    if not (0 < threshold < 1 and 0 <= (reject_share or 0) <= 1):
        raise ValueError("threshold and reject_share must lie between 0 and 1")
    valid_labels_df = get_valid_labels(labels, id_col, label_col).filter(
        "label IN (0, 1)"
    )
    preferences = preferences_from_labels(
        balanced_sample(docs, valid_labels_df, max_rows, id_col)
    )
    strength = QualityRanker.fit(docs, preferences, id_col, text_col).strength(text_col)
    histogram = _ScoreHistogram(
        docs.select(id_col, strength).toDF("id", "strength"), valid_labels_df
    )
    cutoff = histogram.quantile(
        histogram.separating_share() if reject_share is None else reject_share
    )
    log_odds = strength - cutoff + math.log(threshold / (1 - threshold))
    scored_df = docs.withColumn("score", 1 / (1 + exp(-log_odds)))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
