"""Logistic regression on binary features of selected terms, with class probabilities.

The coefficients form one dense matrix, so this suits few labels and a small vocabulary. Use
``ridge`` for an arbitrary number of categories.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, IndexToString, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, map_from_arrays

from termselect.operators.counting import Counts
from termselect.operators.evaluation import collect_bounded
from termselect.operators.scoring import chi_square_scores
from termselect.operators.selection import ranking_order
from termselect.sources.scratch import materialized

# Spark ML sends all coefficients to every executor in each iteration.
MAX_COEFFICIENTS = 5_000_000
MAX_CATEGORIES = 10_000


def _collect_sorted_values(df: DataFrame, column: str, max_values: int) -> list[str]:
    values = collect_bounded(
        df.select(column).distinct(), max_values, f"values of {column}"
    )
    return sorted(value for (value,) in values)


def top_terms_by_max_score(counts: Counts, n_terms: int) -> DataFrame:
    """Return the top ``n_terms`` terms by maximum chi-square score across categories."""
    max_scores = (
        chi_square_scores(counts).groupBy("term").agg(F.max("chi2").alias("chi2"))
    )
    return max_scores.orderBy(*ranking_order()).limit(n_terms)


@dataclass(frozen=True)
class LinearClassifier:
    """A Spark ML pipeline, including its vocabulary, that predicts a category from ``tokens``."""

    stages: PipelineModel

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        terms: DataFrame,
        penalty: float = 0.05,
        iterations: int = 20,
    ) -> LinearClassifier:
        """Train on labelled documents, using the ``term`` column of ``terms`` as the vocabulary."""
        labels = _collect_sorted_values(documents, "category", MAX_CATEGORIES)
        if not labels:
            raise ValueError("there are no labelled documents to learn from")
        # The vectorizer rejects an empty vocabulary, so fall back to "", which is never a token.
        vocabulary = _collect_sorted_values(
            terms, "term", MAX_COEFFICIENTS // len(labels)
        ) or [""]
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "tokens", "_presence", binary=True
        )
        normalizer = Normalizer(inputCol="_presence", outputCol="_features")
        label_index = array_position(lit(labels), col("category")) - 1
        examples = normalizer.transform(vectorizer.transform(documents))
        estimator = LogisticRegression(
            featuresCol="_features",
            predictionCol="_label",
            rawPredictionCol="_margins",
            probabilityCol="_probabilities",
            regParam=penalty,
            maxIter=iterations,
        )
        with materialized(
            examples.select("_features", label_index.alias("label"))
        ) as training_data:
            model = estimator.fit(training_data)
        label_converter = IndexToString(
            inputCol="_label", outputCol="predicted", labels=labels
        )
        return cls(PipelineModel([vectorizer, normalizer, model, label_converter]))

    def save(self, path: str) -> None:
        """Save the vocabulary and the model to a new directory."""
        self.stages.save(path)

    @classmethod
    def load(cls, path: str) -> LinearClassifier:
        """Load a model written by ``save``."""
        return cls(PipelineModel.load(path))

    @property
    def terms(self) -> list[str]:
        """The vocabulary, in feature order."""
        return self.stages.stages[0].vocabulary

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add the ``predicted`` category and a ``probabilities`` map keyed by category."""
        labels = self.stages.stages[-1].getLabels()
        probability_array = F.slice(vector_to_array("_probabilities"), 1, len(labels))
        probabilities = map_from_arrays(lit(labels), probability_array).alias(
            "probabilities"
        )
        scored = self.stages.transform(documents)
        return scored.select(*documents.columns, "predicted", probabilities)
