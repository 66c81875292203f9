"""Term selection queries that use alternative labels, features and scoring measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termselect.analysis import avoidance, contrasts, measures, robustness, significance
from termselect.functions.reviews import rating_polarity
from termselect.functions.text import hash_buckets, phrases
from termselect.operators.counting import Counts
from termselect.operators.documents import labelled_documents
from termselect.operators.selection import (
    SELECTION_COLUMNS,
    select_from_counts,
    select_terms,
)
from termselect.operators.shuffles import sparse_left_join
from termselect.operators.tokens import tokenize
from termselect.queries.inputs import DOCUMENT_STOP_WORDS, DataSet

TERMS_PER_PRODUCT = 10
N_HASH_BUCKETS = 2**18
PREVIEW_FRACTION = 0.1


def _reviews_with_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataSet(spark, data_dir).labelled.withColumn(
        "side", rating_polarity(col("overall"))
    )


def _select_features(documents: DataFrame, feature_column: str) -> DataFrame:
    selection = select_from_counts(Counts.of(documents)).select(*SELECTION_COLUMNS)
    return selection.withColumnRenamed("term", feature_column)


def top_terms_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 75 terms that best distinguish each language in the ``documents`` table."""
    documents = DataSet(spark, data_dir).text_table("documents")
    return select_terms(documents, DOCUMENT_STOP_WORDS, label="lang")


def top_terms_many_labellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top document terms by source, by quality and by toxicity in one run."""
    dataset = DataSet(spark, data_dir)
    labelled = sparse_left_join(
        dataset.text_table("documents"), dataset.table("labels"), "doc_id"
    )
    documents = tokenize(labelled, DOCUMENT_STOP_WORDS)
    return contrasts.select_per_label_column(documents, ["source", "quality", "toxic"])


def top_terms_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ten terms that best distinguish each product from the rest of its category."""
    reviews = DataSet(spark, data_dir).labelled
    return contrasts.select_within_categories(reviews, "product_id", TERMS_PER_PRODUCT)


def hierarchy_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select top terms for each family versus the others and each category versus its siblings."""
    dataset = DataSet(spark, data_dir)
    return contrasts.select_in_hierarchy(
        dataset.labelled, dataset.table("category_families")
    )


def rating_terms_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the terms associated with high and low ratings within each category."""
    return contrasts.select_within_categories(
        _reviews_with_polarity(spark, data_dir), "side"
    )


def adjusted_rating_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms associated with low or high ratings.

    Stratifies by category so that product words are not mistaken for sentiment.
    """
    return measures.stratified_side_terms(_reviews_with_polarity(spark, data_dir))


def yearly_term_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top terms per year, with each term's rank in the previous year, if any."""
    return contrasts.select_per_year(DataSet(spark, data_dir).labelled)


def top_terms_by_reviewer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select top terms using distinct reviewer counts, so prolific accounts cannot skew them."""
    return contrasts.select_by_unit(DataSet(spark, data_dir).labelled, "reviewer_id")


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 75 bigrams that best distinguish each category."""
    reviews = DataSet(spark, data_dir).labelled
    return _select_features(
        reviews.withColumn("tokens", phrases(col("tokens"))), "phrase"
    )


def hashed_term_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each category's top hash buckets, for vocabularies too large to store."""
    reviews = DataSet(spark, data_dir).labelled
    buckets = hash_buckets(col("tokens"), N_HASH_BUCKETS)
    return _select_features(reviews.withColumn("tokens", buckets), "bucket")


def avoided_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 75 most underrepresented terms per category, including those with a zero count."""
    return avoidance.find_underused_terms(DataSet(spark, data_dir).labelled)


def significant_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term-category pairs that are significant at a 5% false discovery rate."""
    return significance.significant_pairs(DataSet(spark, data_dir).counts)


def global_chi_square_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top 2,000 terms by chi-square computed across all categories."""
    return measures.top_global_terms(DataSet(spark, data_dir).counts)


def information_gain_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each category's top terms by information gain, with their chi-square ranks."""
    return measures.select_by_information_gain(DataSet(spark, data_dir).counts)


def sampled_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the selection cheaply on a reproducible 10% random sample of the reviews."""
    dataset = DataSet(spark, data_dir)
    sample = robustness.sample_stored_rows(dataset.table("reviews"), PREVIEW_FRACTION)
    counts = Counts.of(
        tokenize(labelled_documents(sample), dataset.stop_words, text="review_text")
    )
    return select_from_counts(counts).select(
        "category", "term", "rank", "n", "n_c", "n_t", "n_tc", "chi2"
    )
