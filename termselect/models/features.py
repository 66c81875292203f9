"""Sparse TF-IDF vectors over the merged dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

from termselect.operators.documents import deduplicate_reviews
from termselect.operators.selection import number_terms, prefilter_to_selected_terms
from termselect.operators.shuffles import broadcast_if_small
from termselect.operators.tokens import document_terms


def build_idf_dictionary(selection: DataFrame) -> DataFrame:
    """Return selected terms with ``term_no`` and smoothed inverse document frequency ``idf``."""
    return number_terms(
        selection.selectExpr("term", "1 + ln((n + 1) / (n_t + 1)) idf").distinct()
    )


def encode_reviews(reviews: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Encode each distinct review as rows of ``term_no``, ``tf`` and L2-normalized ``weight``."""
    deduplicated = deduplicate_reviews(
        prefilter_to_selected_terms(reviews, dictionary), ["tokens"]
    )
    tf_idf = col("n_occurrences") * col("idf")
    l2_norm = sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy("review_id")))
    return (
        document_terms(deduplicated, keep=["review_id"])
        .join(broadcast_if_small(dictionary), "term")
        .withColumn("weight", tf_idf / l2_norm)
        .selectExpr("review_id", "term_no", "n_occurrences AS tf", "weight")
    )
