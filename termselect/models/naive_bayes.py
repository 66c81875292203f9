"""Naive Bayes on binary features of dictionary terms.

Training reuses the counts computed for term selection, so it reads no text. The model is kept in
DataFrames, so it scales to any number of terms and categories.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    log,
    struct,
)

from termselect.operators.counting import Counts
from termselect.operators.documents import deduplicate_reviews
from termselect.operators.evaluation import create_local_dataframe
from termselect.operators.selection import (
    DEFAULT_TOP_N,
    select_from_counts,
    prefilter_to_selected_terms,
)
from termselect.operators.shuffles import broadcast_if_small
from termselect.sources.scratch import materialize
from termselect.sources.stored_tables import SnapshotStore

_SCHEMAS = {
    "dictionary": "top_n INT, term STRING, counts ARRAY<STRUCT<category: STRING, n_tc: BIGINT>>",
    "categories": "top_n INT, category STRING, log_prior DOUBLE, log_total DOUBLE, n_terms INT",
}

# Round scores to nine decimals so that ties do not depend on floating-point summation order.
_BEST_CATEGORY_EXPR = (
    "min(struct(-rint(log_score * 1e9) AS place, category, log_score)) AS best"
)


@dataclass(frozen=True)
class NaiveBayes:
    """One classifier per ``top_n`` cutoff, with add-one smoothing.

    A review with ``k`` dictionary terms scores ``log_prior + sum(ln(n_tc + 1)) - k * log_total``.

    Attributes:
        dictionary: Each selected term's ``counts`` for the categories it occurs in.
        categories: Each category's ``log_prior`` and ``log_total``, and the dictionary size.
    """

    dictionary: DataFrame
    categories: DataFrame

    @classmethod
    def train(
        cls, counts: Counts, top_ns: Sequence[int] = (DEFAULT_TOP_N,)
    ) -> NaiveBayes:
        """Select terms from materialized counts and train one classifier per ``top_n``."""
        exploded_top_n = explode(lit(sorted(set(top_ns))))
        selection = select_from_counts(counts, max(top_ns)).withColumn(
            "top_n", exploded_top_n
        )
        terms = selection.filter("rank <= top_n").select("top_n", "term").distinct()
        dictionary = materialize(
            counts.pairs.join(terms, "term")
            .groupBy("top_n", "term")
            .agg(collect_list(struct("category", "n_tc")).alias("counts"))
        )
        dictionary_sizes = dictionary.groupBy("top_n").agg(
            count("*").cast("int").alias("n_terms")
        )
        grouped_counts = dictionary.selectExpr("top_n", "inline(counts)").groupBy(
            "top_n", "category"
        )
        n_reviews = counts.categories.select(F.sum("n_c")).scalar()
        categories = (
            counts.categories.withColumn("log_prior", log(col("n_c") / n_reviews))
            .withColumn("top_n", exploded_top_n)
            .join(
                grouped_counts.agg(F.sum("n_tc").alias("n_uses")),
                ["top_n", "category"],
                "left",
            )
            .join(dictionary_sizes, "top_n", "left")
            .fillna(0, ["n_uses", "n_terms"])
            .withColumn("log_total", expr("ln(greatest(n_uses + n_terms, 1))"))
            .drop("n_c", "n_uses")
        )
        return cls(dictionary, categories)

    def save(self, path: str) -> None:
        """Save the dictionary and the model as one snapshot that supersedes earlier versions."""
        store = SnapshotStore(self.dictionary.sparkSession, path, **_SCHEMAS)
        store.write(dictionary=self.dictionary, categories=self.categories)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NaiveBayes:
        """Load the latest snapshot written by ``save``."""
        store = SnapshotStore(spark, path, **_SCHEMAS)
        if not store.versions():
            raise FileNotFoundError(f"there is no model at {path}")
        return cls(store.read("dictionary"), store.read("categories"))

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Return the ``predicted`` category and ``log_score`` per distinct review and ``top_n``.

        A review is scored only against categories that share a term with it, plus the best
        baseline category, which depends only on its term count. Ties are broken by category
        name in ascending order.
        """
        known_terms = materialize(self._known_terms(reviews))
        matched_scores = (
            known_terms.withColumn("term", explode("terms"))
            .join(broadcast_if_small(self.dictionary), ["top_n", "term"])
            .selectExpr("review_id", "top_n", "k", "inline(counts)")
            .groupBy("review_id", "top_n", "k", "category")
            .agg(expr("sum(ln(n_tc + 1)) AS evidence"))
            .join(broadcast_if_small(self.categories), ["top_n", "category"])
            .withColumn("log_score", expr("log_prior - k * log_total + evidence"))
        )
        baseline_scores = known_terms.join(
            broadcast_if_small(self._best_by_length(known_terms)), ["top_n", "k"]
        )
        columns = ("review_id", "top_n", "category", "log_score")
        return (
            matched_scores.select(*columns)
            .unionByName(baseline_scores.select(*columns))
            .groupBy("review_id", "top_n")
            .agg(expr(_BEST_CATEGORY_EXPR))
            .selectExpr(
                "review_id", "top_n", "best.category AS predicted", "best.log_score"
            )
        )

    def accuracy(self, reviews: DataFrame, top_ns: Sequence[int]) -> DataFrame:
        """Return ``n_terms``, ``n_tested`` and ``n_correct`` for each ``top_n``.

        All distinct labelled reviews are evaluated, even for a model with no training rows,
        whose ``n_correct`` is 0.
        """
        test_labels = deduplicate_reviews(reviews, ["category"])
        correct_counts = (
            self.predict(reviews)
            .join(test_labels, "review_id")
            .groupBy("top_n")
            .agg(expr("count_if(predicted = category) AS n_correct"))
        )
        return (
            create_local_dataframe(reviews.sparkSession, list(zip(top_ns)), "top_n INT")
            .join(
                self.categories.select("top_n", "n_terms").distinct(), "top_n", "left"
            )
            .withColumn("n_tested", test_labels.select(count("*")).scalar())
            .join(correct_counts, "top_n", "left")
            .fillna(0)
        )

    def _known_terms(self, reviews: DataFrame) -> DataFrame:
        """Return the ``k`` distinct dictionary ``terms`` per distinct review and ``top_n``."""
        top_ns = self.categories.select(collect_set("top_n")).scalar()
        selected = self.dictionary.selectExpr("top_n", "term", "term AS selected")
        return (
            deduplicate_reviews(
                prefilter_to_selected_terms(reviews, self.dictionary), ["tokens"]
            )
            .withColumn("top_ns", top_ns)
            .selectExpr("review_id", "explode(top_ns) AS top_n", "tokens")
            .withColumn("term", explode_outer(array_distinct("tokens")))
            .join(broadcast_if_small(selected), ["top_n", "term"], "left")
            .groupBy("review_id", "top_n")
            .agg(collect_list("selected").alias("terms"), count("selected").alias("k"))
        )

    def _best_by_length(self, known_terms: DataFrame) -> DataFrame:
        """Return the best category per ``top_n`` and term count, assuming no terms match."""
        return (
            known_terms.select("top_n", "k")
            .distinct()
            .join(self.categories, "top_n")
            .withColumn("log_score", expr("log_prior - k * log_total"))
            .groupBy("top_n", "k")
            .agg(expr(_BEST_CATEGORY_EXPR))
            .select("top_n", "k", "best.category", "best.log_score")
        )
