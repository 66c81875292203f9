"""Diagnostic queries for a corpus, its auxiliary files and its selected terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termselect.analysis import (
    coverage,
    permutation,
    profiles,
    robustness,
    sketches,
    stop_lists,
)
from termselect.operators.counting import Counts, category_counts
from termselect.operators.documents import labelled_documents
from termselect.operators.tokens import tokenize
from termselect.queries.inputs import DataSet
from termselect.sources.json_lines import parse_reviews
from termselect.sources.text_files import read_stopword_entries


def corpus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews and categories used in the statistics, and the reviews with terms."""
    return profiles.corpus_funnel(DataSet(spark, data_dir).reviews, text="review_text")


def check_supplied_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each saved statistics file against the reviews, since scoring does not check it."""
    dataset = DataSet(spark, data_dir)
    actual_counts = category_counts(labelled_documents(dataset.table("reviews")))
    return profiles.validate_statistics(dataset.table("category_stats"), actual_counts)


def vocabulary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile vocabulary size and review length per category."""
    return profiles.vocabulary_profile(DataSet(spark, data_dir).labelled)


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly vocabulary growth per category, to help decide when to rerun selection."""
    return profiles.vocabulary_growth(DataSet(spark, data_dir).labelled)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply estimate the number of distinct terms and phrases a run must process."""
    return sketches.estimate_vocabulary_size(DataSet(spark, data_dir).labelled)


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which terms occur in at least 2% of a category's reviews, without a full count."""
    return sketches.estimate_frequent_terms(DataSet(spark, data_dir).labelled)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper score quantiles per category, to help choose a threshold."""
    return sketches.estimate_score_quantiles(DataSet(spark, data_dir).counts)


def stop_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens removed by each stop list entry, to identify entries that never match."""
    dataset = DataSet(spark, data_dir)
    reviews = tokenize(dataset.text_table("reviews"), text="review_text")
    return stop_lists.stop_word_hits(
        reviews, read_stopword_entries(spark, dataset.stop_words_file())
    )


def stop_list_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top terms suppressed by the stop list and the terms that replace them."""
    dataset = DataSet(spark, data_dir)
    reviews = tokenize(
        labelled_documents(dataset.text_table("reviews")), text="review_text"
    )
    return stop_lists.stop_list_effect(Counts.of(reviews), dataset.table("stop_words"))


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new stop words: frequent terms with no strong association to any category."""
    return stop_lists.stop_word_candidates(DataSet(spark, data_dir).counts)


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review coverage of each category's top 1 to 75 terms, to help choose ``top_n``."""
    dataset = DataSet(spark, data_dir)
    return coverage.dictionary_coverage(dataset.labelled, dataset.selection)


def term_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most helpful reviews containing each selected term, per category."""
    dataset = DataSet(spark, data_dir)
    return coverage.term_examples(dataset.labelled, dataset.selection)


def selection_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure term selection stability over five runs that each leave out one fold."""
    return robustness.selection_stability(DataSet(spark, data_dir).labelled)


def dev_set_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between terms selected from the delivered files and from all reviews."""
    dataset = DataSet(spark, data_dir)
    delivered_df = tokenize(
        parse_reviews(dataset.text_table("review_lines")), dataset.stop_words
    )
    return robustness.selection_agreement(delivered_df, dataset.labelled)


def permutation_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a permutation test cutoff per category and count the observed scores above it."""
    return permutation.permutation_cutoffs(DataSet(spark, data_dir).labelled)
