"""Queries on relationships between terms and between categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termselect.analysis import categories, centrality, cooccurrence, coverage
from termselect.analysis.term_groups import group_cooccurring_terms as group_terms
from termselect.operators.selection import select_from_counts
from termselect.queries.inputs import DataSet


def dictionary_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each dictionary term, return the ten others that co-occur most strongly with it."""
    dataset = DataSet(spark, data_dir)
    return cooccurrence.top_cooccurring_terms(dataset.labelled, dataset.selection)


def nonredundant_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag selected terms whose reviews largely overlap with those of a higher-ranked term."""
    dataset = DataSet(spark, data_dir)
    return cooccurrence.flag_redundant_terms(dataset.labelled, dataset.selection)


def greedy_cover_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily pick up to 20 selected terms per category to maximize review coverage."""
    dataset = DataSet(spark, data_dir)
    return coverage.greedy_cover(dataset.labelled, dataset.selection)


def term_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group terms that usually co-occur, such as the words of a name."""
    return group_terms(DataSet(spark, data_dir).reviews)


def term_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's centrality in its category's graph of neighbouring words."""
    return centrality.term_centrality(DataSet(spark, data_dir).labelled)


def category_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise category similarity from vocabularies and selected terms."""
    counts = DataSet(spark, data_dir).stored_counts
    return categories.category_similarity(counts, select_from_counts(counts))


def merge_similar_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster categories hierarchically by term usage and return the sequence of merges."""
    counts = DataSet(spark, data_dir).stored_counts
    return categories.build_category_tree(counts, select_from_counts(counts))


def correspondence_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the categories onto the top three correspondence analysis axes."""
    return categories.correspondence_axes(DataSet(spark, data_dir).counts.pairs)
