"""Per-category topic modelling based on the co-occurrence patterns of selected terms."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    concat_ws,
    explode,
    expr,
    struct,
)

from termselect.operators.counting import Counts, count_document_frequencies
from termselect.operators.evaluation import runs_in_tasks
from termselect.operators.gram import gram_matrix
from termselect.operators.selection import (
    DEFAULT_TOP_N,
    keep_own_selected,
    select_from_counts,
)
from termselect.operators.shuffles import broadcast_if_small
from termselect.sources.scratch import materialize, materialized

_ITERATIONS = 200
_TOPIC_NAME_LENGTH = 3
_SCHEMA = "category STRING, topic_no INT, topic_name STRING, term STRING, rank INT, weight DOUBLE"


def _factorize(affinity: np.ndarray, n_topics: int) -> np.ndarray:
    """Find non-negative loadings ``W`` such that ``W @ W.T`` approximates the affinity matrix.

    Uses symmetric NMF (Ding et al., 2005), initialized from the leading eigenvectors so that the
    result is deterministic.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(affinity)
    leading = eigenvectors[:, -n_topics:] * np.sqrt(np.abs(eigenvalues[-n_topics:]))
    loadings = (
        np.maximum(leading * np.where((leading**3).sum(axis=0) < 0, -1, 1), 0) + 0.01
    )
    for _ in range(_ITERATIONS):
        loadings *= 0.5 + 0.5 * (affinity @ loadings) / (
            loadings @ (loadings.T @ loadings) + 1e-12
        )
    return loadings


@runs_in_tasks
def _assign_topics(entries: pd.DataFrame, n_topics: int) -> pd.DataFrame:
    """Factorize one category's term affinity matrix and assign each selected term to a topic."""
    terms = entries[entries["rank"] == entries["other_rank"]].sort_values("rank")
    affinity = np.zeros((len(terms), len(terms)))
    affinity[entries["rank"] - 1, entries["other_rank"] - 1] = entries["tie"]
    affinity /= np.sqrt(np.outer(terms["tie"], terms["tie"]))
    # Self-similarity is uninformative, so replace it with the similarity to the nearest neighbour.
    np.fill_diagonal(affinity, 0)
    np.fill_diagonal(affinity, affinity.max(axis=1))
    loadings = _factorize(affinity, n_topics)

    selected = terms.assign(topic=loadings.argmax(axis=1), weight=loadings.max(axis=1))
    sorted_by_weight = selected.sort_values("weight", ascending=False, kind="stable")
    names = sorted_by_weight.groupby("topic")["term"].agg(
        lambda t: " ".join(t[:_TOPIC_NAME_LENGTH])
    )
    return selected.assign(
        topic_no=pd.factorize(selected["topic"])[0] + 1,
        topic_name=selected["topic"].map(names),
    )[["category", "topic_no", "topic_name", "term", "rank", "weight"]]


def _term_correlations(
    documents: DataFrame, counts: Counts, selection: DataFrame
) -> DataFrame:
    """For each term in a category, list the positively correlated selected terms as ``items``.

    ``tie`` holds the correlations. Each discounts one co-occurrence, since any two terms may
    appear together once by chance.
    """
    filtered_docs = keep_own_selected(
        documents.withColumn("all", array_distinct("tokens")), selection
    )
    correlation_sql = (
        "(count - 1 - n_tc / n_c * n_context) / sqrt(double(n_tc) * n_context)"
    )
    contexts = counts.pairs.selectExpr(
        "category", "term AS context", "n_tc AS n_context"
    )
    return (
        filtered_docs.select("category", "all", explode("tokens").alias("term"))
        .select("category", "term", explode("all").alias("context"))
        .groupBy("category", "term", "context")
        .count()
        .where("count > 1 OR term = context")
        .join(broadcast_if_small(selection), ["category", "term"])
        .join(contexts, ["category", "context"])
        .withColumn("tie", expr(f"if(term = context, 1, {correlation_sql})"))
        .where("tie > 0")
        .groupBy("category", "context")
        .agg(collect_list(struct("item", "tie")).alias("ties"))
        .selectExpr("ties.item AS items", "ties.tie")
    )


def category_topics(
    documents: DataFrame, n_topics: int = 5, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Cluster each category's selected terms into at most ``n_topics`` topics.

    Spark correlates each selected term with every term in its category, across all the category's
    documents. Two selected terms are similar if they share context terms, even if they never
    co-occur. Each category's similarity matrix has ``top_n`` rows and is factorized in one task.

    Returns:
        ``category``, ``topic_no`` (ordered by each topic's top-ranked term), ``topic_name`` (built
        from its highest-weighted terms), ``term``, ``rank`` and the term's ``weight`` in the topic.
    """
    with materialized(count_document_frequencies(documents)) as frequencies:
        counts = Counts.from_tally(frequencies)
        item = concat_ws(" ", "rank", "category")
        selection = materialize(
            select_from_counts(counts, top_n).withColumn("item", item)
        )
        products = materialize(
            gram_matrix(
                _term_correlations(documents, counts, selection), "items", ["tie"]
            )
        )
    other_ranks = selection.selectExpr("item AS other", "rank AS other_rank")
    entries = products.join(selection, "item").join(other_ranks, "other")
    return (
        entries.select("category", "term", "rank", "other_rank", "tie")
        .groupBy("category")
        .applyInPandas(lambda group: _assign_topics(group, n_topics), _SCHEMA)
    )
