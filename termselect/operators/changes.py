"""Apply a change data capture (CDC) feed of upserts and deletes to reviews.

A change has ``review_id``, ``changed_at``, ``change_id``, ``change_type`` and the review's full
new state. For each review, the latest ``changed_at`` takes precedence, with ties broken by the
highest ``change_id``. The result is therefore unaffected by out-of-order or duplicate changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

CHANGE_SCHEMA = (
    "review_id BIGINT, changed_at TIMESTAMP_NTZ, change_id BIGINT, change_type STRING"
)

_PRECEDENCE_COLUMNS = ("changed_at", "change_id")


def latest_changes(changes: DataFrame, state_columns: Sequence[str]) -> DataFrame:
    """Return the latest change for each review, including ``state_columns``."""
    latest = F.max(struct(*_PRECEDENCE_COLUMNS, "change_type", *state_columns)).alias(
        "winner"
    )
    return changes.groupBy("review_id").agg(latest).select("review_id", "winner.*")


def newer_changes(incoming: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the incoming changes that are newer than every change applied to the same review."""
    applied_versions = applied.select(
        col("review_id").alias("_id"), struct(*_PRECEDENCE_COLUMNS).alias("_at")
    )
    is_stale = (col("review_id") == col("_id")) & (
        struct(*_PRECEDENCE_COLUMNS) <= col("_at")
    )
    return incoming.join(applied_versions, is_stale, "anti")


def _select_upserts(latest: DataFrame, columns: Sequence[str]) -> DataFrame:
    return latest.filter("change_type = 'upsert'").select(*columns)


def apply_changes(reviews: DataFrame, latest: DataFrame) -> DataFrame:
    """Remove all rows of each changed review, and add one row for each upsert."""
    unchanged = reviews.join(latest.select("review_id"), "review_id", "anti")
    return unchanged.unionByName(_select_upserts(latest, reviews.columns))


def compute_change_deltas(reviews: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the rows that the changes remove (``sign`` -1) and add (``sign`` 1)."""
    removed = reviews.join(latest.select("review_id"), "review_id", "semi")
    added = _select_upserts(latest, reviews.columns)
    return removed.withColumn("sign", lit(-1)).unionByName(
        added.withColumn("sign", lit(1))
    )
