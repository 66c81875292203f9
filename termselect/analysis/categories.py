"""Vocabulary-based similarity, clustering and correspondence analysis of categories.

All results derive from the Gram matrix of the term-by-category matrix. It has one entry per pair
of categories that share a term, and is kept distributed as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, posexplode, sqrt, struct

from termselect.operators.agglomeration import merge_by_cosine
from termselect.operators.counting import Counts, with_term_totals
from termselect.operators.eigen import leading_eigenvectors
from termselect.operators.gram import gram_matrix
from termselect.operators.shuffles import tiled_cross_join
from termselect.sources.scratch import materialize, materialized

MIN_INERTIA = 1e-12


def _group_by_term(pairs: DataFrame, *value_cols: str) -> DataFrame:
    """Return one row per term, with parallel arrays of its categories and ``value_cols``."""
    grouped = pairs.groupBy("term").agg(
        collect_list(struct("category", *value_cols)).alias("cells")
    )
    return grouped.select(
        *[col(f"cells.{name}").alias(name) for name in ("category", *value_cols)]
    )


def _category_dot_products(pairs: DataFrame, *value_cols: str) -> DataFrame:
    """Compute a dot product per value column for each category pair (``item``, ``other``)."""
    return gram_matrix(_group_by_term(pairs, *value_cols), "category", value_cols)


def category_similarity(counts: Counts, selection: DataFrame) -> DataFrame:
    """Compute cosine similarity and shared term counts (all and selected) per category pair.

    Categories without terms are excluded.
    """
    selected_pairs = selection.selectExpr("category", "term", "1 AS selected")
    pairs = counts.pairs.join(selected_pairs, ["category", "term"], "left").fillna(
        0, ["selected"]
    )
    squared_norm = expr("sum(double(n_tc) * n_tc)")
    squared_norms = materialize(
        counts.pairs.groupBy("category").agg(squared_norm.alias("square"))
    )
    return (
        tiled_cross_join(
            squared_norms.toDF("item", "square"),
            squared_norms.toDF("other", "other_square"),
        )
        .filter("item < other")
        .join(
            _category_dot_products(pairs, "n_tc", "selected"), ["item", "other"], "left"
        )
        .fillna(0)
        .selectExpr(
            "item AS category_a",
            "other AS category_b",
            "n_tc / sqrt(square * other_square) AS cosine",
            "n_both AS n_shared_terms",
            "int(selected) AS n_shared_selected",
        )
    )


def build_category_tree(counts: Counts, selection: DataFrame) -> DataFrame:
    """Cluster categories agglomeratively by the cosine similarity of their selected-term counts."""
    dot_products = _category_dot_products(
        counts.pairs.join(selection, "term", "semi"), "n_tc"
    )
    merges = merge_by_cosine(dot_products.withColumnRenamed("n_tc", "product"))
    return merges.withColumnRenamed("size", "n_categories")


def correspondence_axes(
    pairs: DataFrame, n_axes: int = 3, min_documents: int = 5
) -> DataFrame:
    """Compute each category's principal coordinates by correspondence analysis of term counts."""
    frequent_pairs = with_term_totals(pairs).filter(col("n_t") >= min_documents)
    scaled = frequent_pairs.withColumn("scaled", col("n_tc") / sqrt("n_t"))
    with materialized(_category_dot_products(scaled, "scaled")) as dot_products:
        # Summing n_tc * n_tc' / n_t over all c' gives n_tc, so each row sums to its category total.
        totals = materialize(
            dot_products.groupBy("item").agg(F.sum("scaled").alias("total"))
        )
        masses = totals.withColumn(
            "mass", col("total") / totals.select(F.sum("total")).scalar()
        )
        normalised = (
            dot_products.join(totals, "item")
            .join(totals.toDF("other", "other_total"), "other")
            .selectExpr("item", "other", "scaled / sqrt(total * other_total) AS value")
        )
        with materialized(normalised) as matrix:
            trivial_axis = masses.selectExpr("item", "sqrt(mass) AS value")
            inertias, eigenvectors = leading_eigenvectors(matrix, trivial_axis, n_axes)

    axis_inertias = lit([value for value in inertias if value >= MIN_INERTIA]).cast(
        "array<double>"
    )
    return (
        eigenvectors.join(masses, "item")
        .select("*", posexplode(axis_inertias).alias("place", "inertia"))
        .selectExpr(
            "item AS category",
            "place + 1 AS axis",
            "mass",
            "inertia",
            "vector[place] * sqrt(inertia / mass) AS coordinate",
        )
    )
