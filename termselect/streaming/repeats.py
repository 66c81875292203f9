"""Deduplicate reviews across micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from termselect.operators.documents import deduplicate_reviews
from termselect.sources.stored_tables import AppendTable


class ReviewDeduplicator:
    """Stores all seen review IDs to detect duplicates regardless of how late they arrive.

    A streaming ``dropDuplicates`` would keep every ID in executor state indefinitely and send all
    duplicates of a review to one task. Here, duplicates are combined before the shuffle. They share
    the same ``received_at``, so each batch only scans history back to its own earliest timestamp.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._seen = AppendTable(
            spark, folder, "review_id BIGINT, received_at TIMESTAMP_NTZ"
        )

    def first_deliveries(
        self, batch_df: DataFrame, batch_id: int, keep: Sequence[str]
    ) -> DataFrame:
        """Record the batch's review IDs and return one row per previously unseen review."""
        ids_df = self._seen.append(
            batch_id, batch_df.select("review_id", "received_at").distinct()
        )
        min_received_at = ids_df.select(F.min("received_at")).scalar()
        seen_df = self._seen.read(before=batch_id).filter(
            col("received_at") >= min_received_at
        )
        return deduplicate_reviews(batch_df, keep).join(seen_df, "review_id", "anti")
