"""Filtering and deduplication of corpus documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, first


def labelled_documents(df: DataFrame, label: str | Column = "category") -> DataFrame:
    """Cast ``label`` to the string column ``category`` and drop rows where it is null or empty.

    Labels are compared verbatim, without trimming or case folding. Rows without text are kept
    because they count towards the size of their category.
    """
    category = col(label) if isinstance(label, str) else label
    return df.withColumn("category", category.cast("string")).filter("category != ''")


def nonempty_documents(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Keep the rows whose text is neither null nor empty."""
    return documents.filter(col(text_column) != "")


def deduplicate_reviews(reviews: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate by ``review_id``, recording each review's original row count in ``copies``.

    Duplicates are aggregated map-side, so a heavily duplicated review does not cause skew. The
    result is partitioned by ``review_id``, so later per-review operations need no extra shuffle.
    """
    return reviews.groupBy("review_id").agg(
        *[first(column).alias(column) for column in columns], count("*").alias("copies")
    )
