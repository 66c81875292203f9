"""A linear classifier for any number of categories, with weights stored in a sparse table.

Each category is fitted one-vs-rest on its own selected terms using ridge regression. This only
requires sums of products over the reviews, so training is a single, non-iterative pass followed
by solving one linear system per category, with one equation per selected term.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    coalesce,
    desc,
    explode,
    explode_outer,
    expr,
    size,
)

from termselect.operators.documents import deduplicate_reviews
from termselect.operators.evaluation import runs_in_tasks
from termselect.operators.gram import gram_matrix
from termselect.operators.selection import (
    filter_to_selected_terms,
    prefilter_to_selected_terms,
)
from termselect.operators.shuffles import broadcast_if_small
from termselect.sources.scratch import materialize, materialized
from termselect.sources.stored_tables import SnapshotStore

_SCHEMAS = {
    "weights": "category STRING, term STRING, weight DOUBLE",
    "largest": "category STRING",
}


@runs_in_tasks
def _solve_normal_equations(entries: pd.DataFrame, penalty: float) -> pd.DataFrame:
    """Solve for one category's weights, given the entries of its normal equations."""
    diagonal = entries[entries["term"] == entries["other"]].sort_values("term")
    get_indices = pd.Index(diagonal["term"]).get_indexer
    gram = penalty * np.eye(len(diagonal))
    gram[get_indices(entries["term"]), get_indices(entries["other"])] += entries[
        "product"
    ]
    weights = np.linalg.solve(gram, diagonal["target"])
    return diagonal.assign(weight=weights)[["category", "term", "weight"]]


@dataclass(frozen=True)
class RidgeClassifier:
    """Classifier that scores each category by summing the weights of a review's distinct terms.

    Attributes:
        weights: The dictionary of ``category`` and ``term`` pairs, each with its ``weight``.
        largest: The most frequent training ``category``, predicted when no score is positive.
    """

    weights: DataFrame
    largest: DataFrame

    @classmethod
    def train(
        cls, documents: DataFrame, selection: DataFrame, penalty: float = 1.0
    ) -> RidgeClassifier:
        """Train on labelled documents and their materialized term selection.

        Each document vector is normalized to unit length.
        """
        selected = selection.select("category", "term")
        doc_terms = filter_to_selected_terms(documents, selection).selectExpr(
            "category", "array_distinct(tokens)"
        )
        with materialized(doc_terms.toDF("category", "terms")) as training_docs:
            rows = training_docs.withColumn(
                "value", expr("1 / sqrt(greatest(size(terms), 1))")
            )
            features = rows.withColumn("product", array_repeat("value", size("terms")))
            products = gram_matrix(features, "terms", ["product"]).withColumnRenamed(
                "item", "term"
            )
            targets = (
                rows.withColumn("term", explode("terms"))
                .groupBy("category", "term")
                .agg(F.sum("value").alias("target"))
            )
            entries = (
                selected.join(targets, ["category", "term"])
                .join(selected.withColumnRenamed("term", "other"), "category")
                .join(products, ["term", "other"])
            )
            weights = entries.groupBy("category").applyInPandas(
                lambda group: _solve_normal_equations(group, penalty),
                _SCHEMAS["weights"],
            )
            largest = (
                training_docs.groupBy("category")
                .count()
                .sort(desc("count"), "category")
                .limit(1)
            )
            return cls(materialize(weights), materialize(largest.drop("count")))

    def save(self, path: str) -> None:
        """Save the dictionary and the model as one snapshot, superseding earlier versions."""
        store = SnapshotStore(self.weights.sparkSession, path, **_SCHEMAS)
        store.write(weights=self.weights, largest=self.largest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RidgeClassifier:
        """Load the latest model written by ``save``."""
        store = SnapshotStore(spark, path, **_SCHEMAS)
        if not store.versions():
            raise FileNotFoundError(f"there is no model at {path}")
        return cls(store.read("weights"), store.read("largest"))

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Return each distinct ``review_id`` with its actual ``category`` and ``predicted`` label.

        Scores are rounded to nine decimals, and ties are broken by ascending category name.
        A model trained on no rows predicts null.
        """
        best = expr("min(struct(-score, candidate)) FILTER (WHERE score > 0)")[
            "candidate"
        ]
        weights = broadcast_if_small(
            self.weights.withColumnRenamed("category", "candidate")
        )
        return (
            deduplicate_reviews(
                prefilter_to_selected_terms(reviews, self.weights),
                ["category", "tokens"],
            )
            .withColumn("term", explode_outer(array_distinct("tokens")))
            .join(weights, "term", "left")
            .groupBy("review_id", "category", "candidate")
            .agg(expr("rint(sum(weight) * 1e9) AS score"))
            .groupBy("review_id", "category")
            .agg(best.alias("predicted"))
            .withColumn("predicted", coalesce("predicted", self.largest.scalar()))
        )
