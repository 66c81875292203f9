"""Streaming jobs that apply a precomputed term selection to incoming reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, posexplode_outer, struct

from termselect.operators.selection import dictionary_terms
from termselect.operators.shuffles import broadcast_if_small
from termselect.operators.tokens import StopWords
from termselect.sources.scratch import materialized
from termselect.sources.stored_tables import AppendTable, SnapshotStore
from termselect.streaming.job import TextStreamJob
from termselect.streaming.repeats import ReviewDeduplicator


class ReviewRouter(TextStreamJob):
    """Suggests a category exactly once for each unlabelled review.

    The suggestion is the category with the most hits: distinct review terms that are selected for
    and overrepresented in that category. Ties are broken by ascending category name. ``selection``
    is a materialized table of ``category``, ``term`` and ``leaning``.
    Output columns: ``review_id``, ``suggested`` and ``n_hits``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        selection: DataFrame,
        stop_words: StopWords = (),
    ):
        super().__init__(spark, folder, stop_words)
        self._cues = broadcast_if_small(
            selection.filter("leaning > 0").select("term", "category")
        )
        self._seen = ReviewDeduplicator(spark, f"{folder}/seen")
        self._suggestions = AppendTable(
            spark,
            f"{folder}/suggestions",
            "review_id BIGINT, suggested STRING, n_hits INT",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        unlabelled_df = stream_df.filter("category IS NULL OR category = ''")
        return unlabelled_df.select("review_id", "received_at", "review_text")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_reviews_df = self._seen.first_deliveries(
            batch_df, batch_id, keep=["review_text"]
        )
        best_match = F.min(
            struct((-col("n_hits")).alias("order"), "category", "n_hits")
        )
        suggestions_df = (
            self.tokenized(new_reviews_df)
            .selectExpr("review_id", "explode_outer(array_distinct(tokens)) AS term")
            .join(self._cues, "term", "left")
            .groupBy("review_id", "category")
            .agg(count("category").cast("int").alias("n_hits"))
            .groupBy("review_id")
            .agg(best_match.alias("best"))
            .selectExpr("review_id", "best.category AS suggested", "best.n_hits")
        )
        self._suggestions.append(batch_id, suggestions_df)

    def result(self) -> DataFrame:
        return self._suggestions.read()


class DictionaryUsage(TextStreamJob):
    """Measures how much of the incoming text a materialized selection's dictionary covers.

    Uses 28-day sliding windows over ``received_at``, starting every Thursday. Each batch updates
    stored weekly totals, which are rolled up into four-week windows. No watermark is needed, and
    late rows are always counted.
    Output columns: ``window_start``, ``n_reviews``, ``n_tokens`` and ``n_hits``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        selection: DataFrame,
        stop_words: StopWords = (),
    ):
        super().__init__(spark, folder, stop_words)
        self._dictionary = broadcast_if_small(
            dictionary_terms(selection).selectExpr("*", "1 hit")
        )
        metrics_schema = "n_reviews BIGINT, n_tokens BIGINT, n_hits BIGINT"
        self._published = SnapshotStore(
            spark,
            f"{folder}/published",
            weeks=f"week DATE, {metrics_schema}",
            windows=f"window_start DATE, {metrics_schema}",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts_df = (
            self.tokenized(batch_df)
            .selectExpr("next_day(date(received_at), 'THU') - 7 AS week", "tokens")
            .select("week", posexplode_outer("tokens").alias("position", "term"))
            .join(self._dictionary, "term", "left")
            .groupBy("week")
            .agg(
                expr("count_if(coalesce(position, 0) = 0) AS n_reviews"),
                count("term").alias("n_tokens"),
                count("hit").alias("n_hits"),
            )
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("n_reviews", "n_tokens", "n_hits")
        ]
        previous_df = self._published.read("weeks", before=batch_id)
        with materialized(
            batch_counts_df.unionByName(previous_df).groupBy("week").agg(*sum_exprs)
        ) as weekly_df:
            window_starts = expr("explode(array(week, week - 7, week - 14, week - 21))")
            windows_df = (
                weekly_df.withColumn("window_start", window_starts)
                .groupBy("window_start")
                .agg(*sum_exprs)
            )
            self._published.write(batch_id, weeks=weekly_df, windows=windows_df)

    def result(self) -> DataFrame:
        return self._published.read("windows")
