"""Streaming jobs that maintain review counts per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from termselect.operators.changes import latest_changes
from termselect.operators.counting import category_counts
from termselect.operators.documents import deduplicate_reviews, labelled_documents
from termselect.sources.json_lines import parse_reviews
from termselect.sources.scratch import materialized
from termselect.sources.statistics import write_statistics
from termselect.sources.stored_tables import KeyedTable, SnapshotStore
from termselect.streaming.job import StreamJob

_PRECEDENCE_TYPE = "STRUCT<changed_at: TIMESTAMP_NTZ, change_id: BIGINT>"
_LABELS_SCHEMA = (
    f"review_id BIGINT, category STRING, copies BIGINT, set_by {_PRECEDENCE_TYPE}"
)


class CategoryCounts(StreamJob):
    """Counts streamed JSON reviews by category, overwriting the statistics file after each batch.

    Output columns: ``category``, ``n_c`` and ``n_with_text``.
    """

    output_mode = "complete"
    has_small_state = True

    def __init__(
        self, spark: SparkSession, folder: str, statistics_path: str | None = None
    ):
        super().__init__(spark, folder)
        self.statistics_path = statistics_path or f"{folder}/statistics.json"
        self._published = SnapshotStore(
            spark,
            f"{folder}/published",
            counts="category STRING, n_c BIGINT, n_with_text BIGINT",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            parse_reviews(stream_df)
            .groupBy("category")
            .agg(
                count("*").alias("n_c"),
                count_if(col("text") != "").alias("n_with_text"),
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._published.write(batch_id, counts=batch_df)
        write_statistics(self.result(), self.statistics_path)

    def result(self) -> DataFrame:
        return self._published.read("counts")


class ChangedCategoryCounts(StreamJob):
    """Maintains category counts from a static reviews table and a CDC stream.

    Upserts and deletes may arrive in any order. The job stores each review's current label and the
    change that set it, range-partitioned by ID. A deleted review remains as a tombstone with zero
    ``copies``, so a stale upsert cannot restore it. Each batch looks up only the affected reviews
    and adjusts the stored counts by the deltas of the changes it applies.
    Output columns: ``category``, ``n_before`` and ``n_after``.
    """

    def __init__(self, spark: SparkSession, folder: str, reviews: DataFrame):
        super().__init__(spark, folder)
        self._reviews = reviews.select("review_id", "category")
        self._labels = KeyedTable(
            spark, f"{folder}/labels", _LABELS_SCHEMA, ["review_id"]
        )
        self._published = SnapshotStore(
            spark,
            f"{folder}/published",
            counts="category STRING, n_before BIGINT, n_after BIGINT",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # The initial load is batch 0 of the labels table, so stream batch IDs are offset by 1.
        if self._labels.is_new():
            initial_df = deduplicate_reviews(self._reviews, ["category"])
            self._labels.replace(
                0, initial_df.withColumn("set_by", lit(None).cast(_PRECEDENCE_TYPE))
            )
        latest_changes_df = latest_changes(batch_df, ["category"]).selectExpr(
            "review_id",
            "category",
            "bigint(change_type = 'upsert') AS copies",
            "(changed_at, change_id) AS set_by",
        )
        with materialized(latest_changes_df) as incoming_df:
            current_df = self._labels.lookup(incoming_df, before=batch_id + 1)
            old_df = current_df.select("review_id", struct("*").alias("old"))
            newer_changes_df = incoming_df.join(old_df, "review_id", "left").filter(
                "(set_by > old.set_by) IS NOT FALSE"
            )
            with materialized(newer_changes_df) as changes_df:
                self._labels.replace(batch_id + 1, changes_df.drop("old"))
                self._published.write(
                    batch_id, counts=self._counts_after(changes_df, batch_id)
                )

    def result(self) -> DataFrame:
        return self._counts()

    def _counts_after(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        deltas_expr = "stack(2, category, copies, old.category, -old.copies) AS (category, n_after)"
        return (
            labelled_documents(changes_df.selectExpr(deltas_expr, "0L AS n_before"))
            .unionByName(self._counts(before=batch_id))
            .groupBy("category")
            .agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"))
            .filter("n_before > 0 OR n_after > 0")
        )

    def _counts(self, before: int | None = None) -> DataFrame:
        if self._published.versions(before):
            return self._published.read("counts", before)
        initial_counts_df = category_counts(labelled_documents(self._reviews))
        return initial_counts_df.selectExpr(
            "category", "n_c AS n_before", "n_c AS n_after"
        )
