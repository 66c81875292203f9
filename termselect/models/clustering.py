"""Unsupervised term selection: cluster reviews by their terms, then label the clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from termselect.models.latent import LatentSpace, hash_review_terms
from termselect.operators.counting import Counts, category_counts, term_category_counts
from termselect.operators.evaluation import create_local_dataframe
from termselect.operators.selection import ranked_term_lists, select_from_counts
from termselect.operators.shuffles import broadcast_if_small
from termselect.sources.scratch import materialize, materialized

_SCHEMA = "review_id BIGINT, cluster_no INT, cluster_terms ARRAY<STRING>"


def _build_feature_vectors(
    space: LatentSpace, hashed_reviews: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    return space.embed(hashed_reviews, keep_cols).select(
        *keep_cols, array_to_vector("vector").alias("features")
    )


def cluster_and_label(
    reviews: DataFrame, n_clusters: int = 22, n_label_terms: int = 5, seed: int = 0
) -> DataFrame:
    """Assign a ``cluster_no`` and its ``cluster_terms`` to each distinct review that has terms.

    Runs k-means on latent vectors built from all of a review's terms. Each cluster is labelled with
    its most overrepresented terms, in rank order. Tokens are materialized once and never joined.
    """
    with materialized(hash_review_terms(reviews)) as hashed_reviews:
        if hashed_reviews.isEmpty():
            return create_local_dataframe(reviews.sparkSession, [], _SCHEMA)
        space = LatentSpace.learn(hashed_reviews, seed=seed)
        with materialized(
            _build_feature_vectors(space, hashed_reviews, ["review_id"])
        ) as features:
            model = KMeans(k=n_clusters, seed=seed, predictionCol="category").fit(
                features
            )
            assignments = materialize(model.transform(features).drop("features"))
        pairs = term_category_counts(
            model.transform(_build_feature_vectors(space, hashed_reviews, ["tokens"]))
        )
        counts = Counts(pairs, category_counts(assignments))
        term_lists = ranked_term_lists(
            select_from_counts(counts, n_label_terms, overused_only=True)
        )
        cluster_labels = materialize(
            term_lists.selectExpr("category", "terms.term AS names")
        )
    return assignments.join(
        broadcast_if_small(cluster_labels), "category", "left"
    ).selectExpr(
        "review_id",
        "category + 1 AS cluster_no",
        "coalesce(names, array()) AS cluster_terms",
    )
