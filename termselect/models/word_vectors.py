"""Word vectors and dictionary expansion by similarity search.

A term's vector is the mean embedding of the reviews that contain it, so two terms are similar if
they appear in similar contexts, even if they never co-occur. Unlike Spark's Word2Vec, this never
holds the vocabulary on one machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, desc, explode, expr

from termselect.models.latent import LatentSpace, hash_review_terms
from termselect.operators.evaluation import runs_in_tasks, create_local_dataframe
from termselect.operators.ranking import top_per_group
from termselect.sources.scratch import materialize, materialized

_SEEDS_PER_PASS = 100_000
_SIMILARITIES_AT_ONCE = 4_000_000


def learn_word_vectors(reviews: DataFrame, dimensions: int = 32) -> DataFrame:
    """Return a materialized table of ``term``, ``vector`` and ``n_reviews`` (distinct reviews)."""
    means = [expr(f"sum(vector[{i}]) / count(*)") for i in range(dimensions)]
    with materialized(hash_review_terms(reviews)) as hashed_reviews:
        return materialize(
            LatentSpace.learn(hashed_reviews, dimensions)
            .embed(hashed_reviews, ["tokens"])
            .select(explode("tokens").alias("term"), "vector")
            .groupBy("term")
            .agg(array(*means).alias("vector"), count("*").alias("n_reviews"))
        )


def _normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


@runs_in_tasks
def _top_k_similar(
    seeds: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each seed's ``k`` most similar candidates per batch, including ties."""
    terms, vectors = seeds.value
    for batch in batches:
        candidates = _normalize_rows(batch["vector"])
        top_k = min(k, batch.num_rows)
        chunk_size = _SIMILARITIES_AT_ONCE // batch.num_rows + 1
        for start in range(0, len(terms), chunk_size):
            # Round to nine decimals so ties do not depend on floating-point summation order.
            similarities = (
                np.rint(vectors[start : start + chunk_size] @ candidates.T * 1e9) / 1e9
            )
            thresholds = np.partition(similarities, -top_k, axis=1)[:, [-top_k]]
            seed_idx, candidate_idx = np.nonzero(similarities >= thresholds)
            yield pa.record_batch(
                {
                    "term": terms.take(start + seed_idx),
                    "proposal": batch["term"].take(candidate_idx),
                    "similarity": similarities[seed_idx, candidate_idx],
                }
            )


def _portions(seeds: DataFrame) -> Iterator[pa.Table]:
    """Collect all seeds to the driver in bounded batches, using keyset pagination on ``term``."""
    remaining = seeds
    while (
        batch := remaining.orderBy("term").limit(_SEEDS_PER_PASS).toArrow()
    ).num_rows:
        yield batch
        if batch.num_rows < _SEEDS_PER_PASS:
            return
        remaining = seeds.filter(col("term") > batch["term"][-1].as_py())


def propose_similar_terms(
    vectors: DataFrame, dictionary: DataFrame, k: int = 5, min_reviews: int = 5
) -> DataFrame:
    """Find the ``k`` most similar non-dictionary terms for each dictionary term in the corpus.

    A proposed term must appear in at least ``min_reviews`` reviews, or in as many as the ``k``-th
    most frequent candidate if that is lower. Dictionary terms have no minimum frequency.

    The search is exact. Candidates stay distributed, and the dictionary vectors are broadcast
    one bounded batch at a time. Returns ``term``, ``proposal``, ``rank`` and the cosine
    ``similarity``.
    """
    spark = vectors.sparkSession
    schema = "term STRING, proposal STRING, similarity DOUBLE"
    new_terms = vectors.join(dictionary, "term", "anti")
    top_counts = new_terms.select("n_reviews").sort(desc("n_reviews")).take(k)
    threshold = min([min_reviews, *(row.n_reviews for row in top_counts)])
    candidates = new_terms.filter(col("n_reviews") >= threshold)
    order_by = [desc("similarity"), desc("proposal")]
    proposals = create_local_dataframe(spark, [], f"{schema}, rank INT")
    for batch in _portions(
        vectors.select("term", "vector").join(dictionary, "term", "semi")
    ):
        terms, seed_vectors = (column.combine_chunks() for column in batch.columns)
        seeds = spark.sparkContext.broadcast((terms, _normalize_rows(seed_vectors)))
        matches = candidates.mapInArrow(partial(_top_k_similar, seeds, k), schema)
        proposals = proposals.union(
            materialize(top_per_group(matches, ["term"], order_by, k))
        )
        seeds.destroy()
    return proposals.select("term", "proposal", "rank", "similarity")
