"""Corpus profiling and data quality checks for assessing the reliability of a term selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, size, when

from termselect.functions.reviews import month_start
from termselect.operators.counting import (
    count_document_frequencies,
    explode_terms_with_doc_marker,
)
from termselect.operators.shuffles import tiled_cross_join
from termselect.sources.statistics import parse_statistics


def corpus_funnel(df: DataFrame, text: str = "text") -> DataFrame:
    """Return one row counting all tokenized rows, labelled rows, and those with text and terms."""
    label_counts = df.groupBy("category").agg(
        count("*").alias("n_rows"),
        count_if(col(text) != "").alias("n_with_text"),
        count_if(size("tokens") > 0).alias("n_with_terms"),
    )

    def sum_labelled_sql(column: str) -> str:
        return f"coalesce(sum({column}) FILTER (WHERE category != ''), 0)"

    return label_counts.selectExpr(
        "coalesce(sum(n_rows), 0) AS n_rows",
        f"{sum_labelled_sql('n_rows')} AS n",
        "count_if(category != '') AS n_categories",
        f"{sum_labelled_sql('n_with_text')} AS n_with_text",
        f"{sum_labelled_sql('n_with_terms')} AS n_with_terms",
    )


def vocabulary_profile(documents: DataFrame) -> DataFrame:
    """Compute document, token and term counts and the median document length per category.

    Term counts cover distinct, single-document and category-exclusive terms. One aggregation
    yields both the term counts and, in the rows with a null term, a histogram of document
    lengths. The exact median is computed from that histogram.
    """
    frequencies = (
        explode_terms_with_doc_marker(
            documents.withColumn("length", size("tokens")), ["category", "length"]
        )
        .groupBy(
            "category", "term", expr("if(term IS NULL, length, NULL)").alias("length")
        )
        .agg(count("*").alias("n_docs"))
        .withColumn(
            "n_categories", count("*").over(Window.partitionBy("term", "length"))
        )
    )
    return frequencies.groupBy("category").agg(
        expr("sum(n_docs) FILTER (WHERE term IS NULL) AS n_c"),
        expr("sum(length * n_docs) AS n_tokens"),
        expr("count(term) AS n_terms"),
        expr("count(term) FILTER (WHERE n_docs = 1) AS n_once"),
        expr("count(term) FILTER (WHERE n_categories = 1) AS n_exclusive"),
        expr("percentile(length, 0.5, n_docs) AS median_tokens"),
    )


def vocabulary_growth(reviews: DataFrame) -> DataFrame:
    """Count reviews and distinct, new and cumulative terms per category and review month."""
    dated = reviews.filter("reviewed_at IS NOT NULL").withColumn(
        "month_start", month_start(col("reviewed_at"))
    )
    first_month = F.min("month_start").over(Window.partitionBy("category", "term"))
    cumulative_terms = F.sum("n_new").over(
        Window.partitionBy("category").orderBy("month_start")
    )
    return (
        count_document_frequencies(dated, by=["category", "month_start"])
        .withColumn("first_month", first_month)
        .groupBy("category", "month_start")
        .agg(
            expr("sum(n_docs) FILTER (WHERE term IS NULL) AS n_reviews"),
            expr("count(term) AS n_terms"),
            expr("count(term) FILTER (WHERE month_start = first_month) AS n_new"),
        )
        .withColumn("n_so_far", cumulative_terms)
    )


def validate_statistics(stats_files: DataFrame, categories: DataFrame) -> DataFrame:
    """Reconcile statistics files, given as ``stats_name`` and ``stats_json``, with actual counts.

    For each file and category, ``status`` is ``missing``, ``equal``, ``unused``, ``too_low`` or
    ``too_high``, whichever applies first.
    """
    actual_counts = tiled_cross_join(
        stats_files.select("stats_name"), categories.select("category", "n_c")
    )
    supplied_counts = explode(parse_statistics(col("stats_json"))).alias(
        "category", "supplied"
    )
    status = (
        when(col("supplied").isNull(), "missing")
        .when(col("supplied") == col("actual"), "equal")
        .when(col("actual") == 0, "unused")
        .when(col("supplied") < col("actual"), "too_low")
        .otherwise("too_high")
    )
    return (
        stats_files.select("stats_name", supplied_counts)
        .join(actual_counts, ["stats_name", "category"], "full")
        .selectExpr("stats_name", "category", "supplied", "coalesce(n_c, 0) AS actual")
        .withColumn("status", status)
    )
