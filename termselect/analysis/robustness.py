"""Measure how sensitive term selection is to the input reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    shiftrightunsigned,
    xxhash64,
)

from termselect.functions.reviews import N_FOLDS, assign_fold
from termselect.operators.counting import Counts, explode_terms_with_doc_marker
from termselect.operators.selection import DEFAULT_TOP_N, select_from_counts


def _count_leave_one_fold_out(
    df: DataFrame, keys: list[str], count_col: str, n_folds: int
) -> DataFrame:
    """Count rows per key, excluding each ``fold`` in turn. ``run`` is the excluded fold."""
    counts = [count_if(col("fold") != fold) for fold in range(n_folds)]
    return (
        df.groupBy(*keys)
        .agg(array(*counts).alias("counts"))
        .select(*keys, posexplode("counts").alias("run", count_col))
        .filter(col(count_col) > 0)
    )


def selection_stability(
    reviews: DataFrame, top_n: int = DEFAULT_TOP_N, n_folds: int = N_FOLDS
) -> DataFrame:
    """Run leave-one-fold-out selection and return each pair's ``n_runs``, best and worst rank.

    Counts for all runs are computed in a single pass over the texts.
    """
    with_folds = reviews.withColumn("fold", assign_fold(col("review_id"), n_folds))
    term_rows = explode_terms_with_doc_marker(with_folds, ["category", "fold"]).filter(
        "term IS NOT NULL"
    )
    counts = Counts(
        pairs=_count_leave_one_fold_out(
            term_rows, ["category", "term"], "n_tc", n_folds
        ),
        categories=_count_leave_one_fold_out(with_folds, ["category"], "n_c", n_folds),
        scope=["run"],
    )
    return (
        select_from_counts(counts, top_n)
        .groupBy("category", "term")
        .agg(
            count("*").cast("int").alias("n_runs"),
            F.min("rank").alias("best_rank"),
            F.max("rank").alias("worst_rank"),
        )
    )


def selection_agreement(
    dev: DataFrame, full: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Compare the terms selected from the development and full corpora, per category."""
    combined = dev.selectExpr("true AS is_dev", "category", "tokens").unionByName(
        full.selectExpr("false AS is_dev", "category", "tokens")
    )
    term_lists = (
        select_from_counts(Counts.of(combined, scope=["is_dev"]), top_n)
        .groupBy("category")
        .agg(
            expr("collect_list(term) FILTER (WHERE is_dev) AS dev"),
            expr("collect_list(term) FILTER (WHERE NOT is_dev) AS whole"),
        )
    )
    return term_lists.selectExpr(
        "category",
        "size(dev) AS n_dev",
        "size(whole) AS n_full",
        "size(array_intersect(dev, whole)) AS n_shared",
        "size(array_intersect(dev, whole)) / size(array_union(dev, whole)) AS jaccard",
    )


def sample_stored_rows(table: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Return a deterministic Bernoulli sample of a table read directly from Parquet.

    Rows are sampled by a hash of their file position. Unlike ``DataFrame.sample``, this does not
    depend on cluster size, and unlike hashing the id, it samples duplicates independently.
    """
    row_hash = xxhash64(
        lit(seed), "_metadata.file_name", "_metadata.row_index", table.columns[0]
    )
    return table.filter(shiftrightunsigned(row_hash, 11) < fraction * 2**53)
