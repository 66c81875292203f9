"""Document toxicity scoring with a classifier over within-word character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from termselect.llm.kernels.descent import sigmoid
from termselect.llm.kernels.subword_softmax import SubwordSoftmax, build_subword_bags
from termselect.llm.sampling import sample_minibatches, get_valid_labels
from termselect.llm.tasks import apply_text_kernel


@dataclass(frozen=True)
class ToxicityClassifier:
    """Linear softmax classifier over a text's mean-pooled character n-gram embeddings.

    An unseen misspelling of an insult still shares most of its n-grams with the known spelling.
    """

    model: SubwordSoftmax

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 20_000,
        max_bytes: int = 16 * 2**20,
        dimensions: int = 8,
        steps: int = 200,
        label_col: str = "toxic",
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> ToxicityClassifier:
        """Jointly train the embeddings and the softmax layer on a class-balanced sample.

        Args:
            docs: Input documents. Rows with the same id count as one example.
            labels: Ids labelled 1 for toxic or 0 for clean. Null, invalid and conflicting labels
                are ignored, as are extra columns in both DataFrames. If no valid labels remain,
                every score is 0.
            max_rows: Maximum number of documents in the sample.
            max_bytes: Maximum bytes of sampled text. Training needs about 12 times that in memory.
            dimensions: Embedding size.
            steps: Number of training minibatches, each with about 256 kB of text.
            label_col: The label column of ``labels``.
            id_col: The id column of both DataFrames.
            text_col: The text column of ``docs``.
        """
        valid_labels = get_valid_labels(labels, id_col, label_col).filter(
            "label IN (0, 1)"
        )
        batches = sample_minibatches(
            docs, valid_labels, max_rows, max_bytes, id_col, text_col
        )
        examples = [(batch["text"], batch["label"].to_numpy()) for batch in batches]
        return cls(SubwordSoftmax.fit(examples, dimensions, steps))

    def predict(
        self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Add or replace ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``).

        Each row is scored independently on its full text, without a shuffle. Texts that are
        null, empty or have no words are scored from the softmax bias alone.
        """
        log_odds, bias = self.model.log_odds()
        log_odds_bc = docs.sparkSession.sparkContext.broadcast(log_odds)

        def score(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    build_subword_bags(texts).average(log_odds_bc.value).astype(float)
                    + bias
                )
            )

        scored = docs.withColumn("score", apply_text_kernel(score, text_col, "DOUBLE"))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
