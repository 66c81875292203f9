"""Queries that replay a dataset's history through the streaming jobs and return the results.

A replay feeds the rows in several batches, stopping and restarting the job between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termselect.queries.inputs import DataSet
from termselect.sources.scratch import new_scratch_path
from termselect.streaming.counts import CategoryCounts, ChangedCategoryCounts
from termselect.streaming.dictionary import DictionaryUsage, ReviewRouter
from termselect.streaming.feeds import replay_line_files, replay_table
from termselect.streaming.terms import NewTerms, TopTerms, TrendingTerms


def stream_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update category statistics incrementally as JSON files arrive."""
    job = CategoryCounts(spark, new_scratch_path(spark, "category-counts"))
    return replay_line_files(job, DataSet(spark, data_dir).text_table("review_lines"))


def stream_review_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category sizes before and after applying an out-of-order change feed."""
    dataset = DataSet(spark, data_dir)
    job = ChangedCategoryCounts(
        spark, new_scratch_path(spark, "changes"), dataset.table("reviews")
    )
    return replay_table(job, dataset.table("review_changes"))


def stream_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each category's top terms incrementally from deduplicated reviews."""
    dataset = DataSet(spark, data_dir)
    job = TopTerms(spark, new_scratch_path(spark, "top-terms"), dataset.stop_words)
    return replay_table(job, dataset.text_table("reviews"))


def stream_trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 trending terms per month, excluding reviews that arrive over a week late."""
    dataset = DataSet(spark, data_dir)
    job = TrendingTerms(spark, new_scratch_path(spark, "trending"), dataset.stop_words)
    return replay_table(job, dataset.text_table("reviews"))


def stream_new_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event when a term first reaches the minimum review count in a category."""
    dataset = DataSet(spark, data_dir)
    job = NewTerms(spark, new_scratch_path(spark, "new-terms"), dataset.stop_words)
    return replay_table(job, dataset.text_table("reviews"))


def stream_route_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each unlabelled review based on the selected terms it contains."""
    dataset = DataSet(spark, data_dir)
    job = ReviewRouter(
        spark, new_scratch_path(spark, "routing"), dataset.selection, dataset.stop_words
    )
    return replay_table(job, dataset.text_table("reviews"))


def stream_dictionary_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure dictionary coverage of the incoming text over sliding four-week windows."""
    dataset = DataSet(spark, data_dir)
    job = DictionaryUsage(
        spark, new_scratch_path(spark, "usage"), dataset.selection, dataset.stop_words
    )
    return replay_table(job, dataset.text_table("reviews"))
