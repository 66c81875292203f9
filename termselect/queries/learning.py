"""Feature extraction and model training on reviews. Models are saved to the scratch directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from termselect.functions.reviews import is_held_out, rating_polarity
from termselect.models import clustering, features, metrics, topics, word_vectors
from termselect.models.linear import LinearClassifier, top_terms_by_max_score
from termselect.models.naive_bayes import NaiveBayes
from termselect.models.ridge import RidgeClassifier
from termselect.operators.counting import Counts, count_document_frequencies
from termselect.operators.documents import deduplicate_reviews, labelled_documents
from termselect.operators.selection import select_from_counts
from termselect.queries.inputs import DataSet
from termselect.sources.results import write_results
from termselect.sources.scratch import materialize, materialized, new_scratch_path

log = logging.getLogger(__name__)

TOP_N_CANDIDATES = (5, 25, 75, 250)
N_POLARITY_TERMS = 500


def _training_split(reviews: DataFrame) -> DataFrame:
    return reviews.filter(~is_held_out(col("review_id")))


def _held_out_split(reviews: DataFrame) -> DataFrame:
    return reviews.filter(is_held_out(col("review_id")))


def _fit_and_reload_naive_bayes(
    spark: SparkSession, dataset: DataSet, **options
) -> NaiveBayes:
    counts = Counts.from_tally(
        materialize(count_document_frequencies(_training_split(dataset.labelled)))
    )
    model_path = new_scratch_path(spark, "naive-bayes")
    NaiveBayes.train(counts, **options).save(model_path)
    return NaiveBayes.load(spark, model_path)


def dictionary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the IDF-weighted dictionary and a sparse TF-IDF vector for each review."""
    dataset = DataSet(spark, data_dir)
    output_dir = new_scratch_path(spark, "features")
    idf_weights = features.build_idf_dictionary(select_from_counts(dataset.counts))
    dictionary = write_results(idf_weights, f"{output_dir}/dictionary")
    return write_results(
        features.encode_reviews(dataset.reviews, dictionary), f"{output_dir}/vectors"
    )


def naive_bayes_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for held-out reviews with a saved naive Bayes model."""
    dataset = DataSet(spark, data_dir)
    return (
        _fit_and_reload_naive_bayes(spark, dataset)
        .predict(_held_out_split(dataset.reviews))
        .drop("top_n")
    )


def tune_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate held-out accuracy for several ``top_n`` values, to choose how many terms to keep."""
    dataset = DataSet(spark, data_dir)
    model = _fit_and_reload_naive_bayes(spark, dataset, top_ns=TOP_N_CANDIDATES)
    return model.accuracy(_held_out_split(dataset.labelled), TOP_N_CANDIDATES)


def linear_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for held-out and unlabelled reviews with a ridge classifier.

    Held-out accuracy is logged, and precision and recall per category are saved as a table.
    """
    dataset = DataSet(spark, data_dir)
    train_df = _training_split(dataset.labelled)
    model_path = new_scratch_path(spark, "linear-model")
    with materialized(select_from_counts(Counts.of(train_df))) as selection:
        RidgeClassifier.train(train_df, selection).save(model_path)

    is_unlabelled = expr("category IS NULL OR category = ''")
    inference_df = dataset.reviews.filter(is_held_out(col("review_id")) | is_unlabelled)
    predictions = materialize(
        RidgeClassifier.load(spark, model_path).predict(inference_df)
    )
    metrics_dir = new_scratch_path(spark, "precision-recall")
    metrics_df = write_results(
        metrics.precision_and_recall(predictions), metrics_dir, "json"
    )
    log.info(
        "Held-out accuracy is %s, with details in %s",
        metrics.accuracy(metrics_df),
        metrics_dir,
    )
    return predictions


def rating_polarity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a low rating for each held-out review from the top 500 terms.

    The probability defaults to 0.5 if the training set is empty.
    """
    rated_df = labelled_documents(
        DataSet(spark, data_dir).reviews, rating_polarity(col("overall"))
    )
    train_df = _training_split(rated_df)
    held_out_df = _held_out_split(rated_df)
    p_low = lit(0.5)
    if not train_df.select("category").isEmpty():
        terms = top_terms_by_max_score(Counts.of(train_df), N_POLARITY_TERMS)
        model_path = new_scratch_path(spark, "polarity-model")
        LinearClassifier.train(train_df, terms).save(model_path)
        held_out_df = LinearClassifier.load(model_path).predict(held_out_df)
        p_low = expr("coalesce(probabilities['low'], 0)")
    predictions = held_out_df.withColumns({"side": col("category"), "p_low": p_low})
    return deduplicate_reviews(predictions, ["side", "p_low"]).drop("copies")


def cluster_and_name_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reviews by text alone and label each cluster with its most distinctive terms."""
    return clustering.cluster_and_label(DataSet(spark, data_dir).reviews)


def expand_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar unselected terms for each dictionary term, using word vectors."""
    dataset = DataSet(spark, data_dir)
    vectors = word_vectors.learn_word_vectors(dataset.reviews)
    return word_vectors.propose_similar_terms(vectors, dataset.selection)


def category_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each category's selected terms by the topics learned from its reviews."""
    return topics.category_topics(DataSet(spark, data_dir).labelled)
