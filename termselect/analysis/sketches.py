"""Approximate statistics using mergeable sketches to avoid shuffling the vocabulary."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from termselect.operators.counting import Counts, category_counts
from termselect.operators.evaluation import runs_in_tasks
from termselect.operators.scoring import chi_square_scores
from termselect.operators.tokens import explode_token_pairs

ALL_CATEGORIES = ""

# 2^15 registers give a standard error of 0.6%.
_HLL_PRECISION = 15

_SKETCHES_PER_MERGE = 512


def _group_for_partial_merge(df: DataFrame) -> GroupedData:
    """Group rows for a two-level merge, so no single task receives every sketch."""
    merge_group = expr(f"spark_partition_id() DIV {_SKETCHES_PER_MERGE}")
    return df.withColumn("tasks", merge_group).groupBy("category", "tasks")


def estimate_vocabulary_size(documents: DataFrame) -> DataFrame:
    """Estimate ``n_terms`` and ``n_phrases`` per category and overall (``ALL_CATEGORIES``)."""
    hashes = explode_token_pairs(documents, keep=["category"]).selectExpr(
        "category",
        "nvl2(term, xxhash64(term), NULL) AS term",
        "nvl2(next_term, xxhash64(term, next_term), NULL) AS phrase",
    )
    sketches = _group_for_partial_merge(hashes).agg(
        hll_sketch_agg("term", _HLL_PRECISION).alias("n_terms"),
        hll_sketch_agg("phrase", _HLL_PRECISION).alias("n_phrases"),
    )
    overall = lit(ALL_CATEGORIES).alias("category")
    estimates = [
        hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
        for name in ("n_terms", "n_phrases")
    ]
    return (
        sketches.withColumn("category", explode(array("category", overall)))
        .unionByName(
            documents.sparkSession.range(1).select(overall), allowMissingColumns=True
        )
        .groupBy("category")
        .agg(*estimates)
    )


@runs_in_tasks
def _lossy_count(
    tolerance: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the terms in a partition, evicting each once its ``credit`` is exhausted.

    Each occurrence adds one credit, and each document in the category subtracts ``tolerance``.
    """
    n_seen: Counter[str] = Counter()
    tracked: list[pa.RecordBatch] = []
    for batch in batches:
        terms = batch["terms"].flatten()
        term_categories = batch["category"].take(batch["terms"].value_parent_indices())
        ones = pa.repeat(1, len(terms))
        names = ["category", "term", "estimate", "credit"]
        totals = (
            pa.Table.from_batches(
                [*tracked, pa.record_batch([term_categories, terms, ones, ones], names)]
            )
            .group_by(["category", "term"], use_threads=False)
            .aggregate([("estimate", "sum"), ("credit", "sum")])
        )
        categories, doc_counts = batch["category"].value_counts().flatten()
        decrements = []
        for category, n_docs in zip(categories.to_pylist(), doc_counts.to_pylist()):
            previous_bucket = int(tolerance * n_seen[category])
            n_seen[category] += n_docs
            decrements.append(int(tolerance * n_seen[category]) - previous_bucket)
        row_decrements = (
            pa.array(decrements)
            .take(pc.index_in(totals["category"], categories))
            .fill_null(0)
        )
        credit = pc.subtract(totals["credit_sum"], row_decrements)
        updated = pa.table(
            [*totals.select(["category", "term", "estimate_sum"]), credit], names
        )
        tracked = updated.filter(pc.greater(credit, 0)).to_batches()
    for batch in tracked:
        yield batch.drop_columns("credit")


def estimate_frequent_terms(
    documents: DataFrame, share: float = 0.02, tolerance: float = 0.005
) -> DataFrame:
    """Return frequent terms per category, with an ``estimate`` of ``n_tc`` and the exact ``n_c``.

    Every term in at least ``share`` of a category's documents is returned, and none in less than
    ``share - tolerance``. Estimates undercount by at most ``tolerance * n_c``.

    Uses lossy counting (Manku and Motwani, 2002), which needs no capacity setting. Each task tracks
    only the terms required by the error bound, so memory scales with the number of terms per
    document rather than with vocabulary size.
    """
    count_partition = partial(_lossy_count, tolerance)
    # Lower the threshold slightly so rounding cannot exclude an estimate that exactly meets it.
    min_share = (share - tolerance) * (1 - 1e-12)
    return (
        documents.selectExpr("category", "array_distinct(tokens) AS terms")
        .mapInArrow(count_partition, "category STRING, term STRING, estimate BIGINT")
        .groupBy("category", "term")
        .agg(F.sum("estimate").alias("estimate"))
        .join(category_counts(documents), "category")
        .filter(col("estimate") >= min_share * col("n_c"))
    )


def estimate_score_quantiles(
    counts: Counts,
    permilles: Sequence[int] = (500, 900, 990, 999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate score quantiles per category, with rank error at most ``n_pairs / accuracy``."""
    quantiles = percentile_approx(
        "chi2", [permille / 1000 for permille in permilles], accuracy
    )
    return (
        chi_square_scores(counts)
        .groupBy("category")
        .agg(count("*").alias("n_pairs"), quantiles.alias("chi2"))
        .withColumn("permille", lit(list(permilles)))
        .select("category", "n_pairs", inline(arrays_zip("permille", "chi2")))
        .select("category", "permille", "n_pairs", "chi2")
    )
