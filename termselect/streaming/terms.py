"""Streaming jobs that track top, trending and new terms in incoming reviews."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_distinct,
    bool_or,
    col,
    collect_list,
    expr,
    flatten,
    get,
    lit,
    size,
    sort_array,
    struct,
)

from termselect.functions.reviews import month_start
from termselect.operators.counting import (
    Counts,
    merge_document_frequencies,
    count_document_frequencies,
)
from termselect.operators.documents import deduplicate_reviews, labelled_documents
from termselect.operators.ranking import top_per_group
from termselect.operators.selection import (
    DEFAULT_TOP_N,
    SELECTION_COLUMNS,
    select_from_counts,
)
from termselect.operators.tokens import StopWords
from termselect.sources.scratch import materialized
from termselect.sources.stored_tables import AppendTable, KeyedTable, SnapshotStore
from termselect.sources.tables import SCHEMAS
from termselect.streaming.job import TextStreamJob
from termselect.streaming.repeats import ReviewDeduplicator

_PAIR_KEYS = ["category", "term"]
_TERM_STATE_SCHEMA = (
    "category STRING, term STRING, "
    "sightings ARRAY<STRUCT<received_at: TIMESTAMP_NTZ, review_id: BIGINT>>, announced BOOLEAN"
)


def _select_labelled_texts(stream_df: DataFrame) -> DataFrame:
    return labelled_documents(stream_df).select(
        "review_id", "received_at", "category", "review_text"
    )


class TopTerms(TextStreamJob):
    """Publishes the current top terms per category after each batch of reviews.

    Each review is counted once, even with duplicate or late deliveries. Text is processed once and
    retained only as counts. Output columns: ``category``, ``term``, ``rank`` and ``chi2``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_words: StopWords = (),
        top_n: int = DEFAULT_TOP_N,
    ):
        super().__init__(spark, folder, stop_words)
        self._top_n = top_n
        self._seen = ReviewDeduplicator(spark, f"{folder}/seen")
        self._state = SnapshotStore(
            spark,
            f"{folder}/state",
            counts="category STRING, term STRING, n_docs BIGINT",
        )
        self._published = SnapshotStore(
            spark,
            f"{folder}/published",
            selection="category STRING, term STRING, rank INT, chi2 DOUBLE",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _select_labelled_texts(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_reviews_df = self._seen.first_deliveries(
            batch_df, batch_id, keep=["category", "review_text"]
        )
        batch_counts_df = count_document_frequencies(self.tokenized(new_reviews_df))
        previous_df = self._state.read("counts", before=batch_id)
        self._state.write(
            batch_id,
            counts=merge_document_frequencies(batch_counts_df.unionByName(previous_df)),
        )
        selection_df = select_from_counts(
            Counts.from_tally(self._state.read("counts")), self._top_n
        )
        self._published.write(
            batch_id, selection=selection_df.select(*SELECTION_COLUMNS)
        )

    def result(self) -> DataFrame:
        return self._published.read("selection")


class TrendingTerms(TextStreamJob):
    """Reports terms overrepresented in each ``reviewed_at`` month relative to the previous month.

    Reviews that lack a timestamp, or arrive more than ``max_delay_hours`` after ``reviewed_at``,
    are quarantined in the ``set_aside`` table. Lateness is computed from each row's two timestamps
    rather than a watermark, so it is independent of batch boundaries. Each batch rescores only the
    affected months. Output columns: ``month_start``, ``term``, ``rank``, ``n_tc`` and ``chi2``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_words: StopWords = (),
        top_n: int = 20,
        max_delay_hours: int = 168,
    ):
        super().__init__(spark, folder, stop_words)
        self._top_n = top_n
        self._in_time = (
            f"received_at <= reviewed_at + INTERVAL {max_delay_hours:d} HOURS"
        )
        self.set_aside = AppendTable(spark, f"{folder}/set_aside", SCHEMAS["reviews"])
        self._tallies = AppendTable(
            spark, f"{folder}/tallies", "month DATE, term STRING, n_docs BIGINT"
        )
        self._published = SnapshotStore(
            spark,
            f"{folder}/published",
            trends="month_start DATE, term STRING, rank INT, n_tc BIGINT, chi2 DOUBLE",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.set_aside.append(
            batch_id, batch_df.filter(f"({self._in_time}) IS NOT TRUE")
        )
        on_time_df = batch_df.filter(self._in_time).withColumn(
            "month", month_start(col("reviewed_at"))
        )
        batch_counts_df = self._tallies.append(
            batch_id,
            count_document_frequencies(self.tokenized(on_time_df), by=["month"]),
        )

        start_month, end_month = batch_counts_df.selectExpr(
            "min(month)", "add_months(max(month), 1)"
        ).first()
        if start_month is not None:
            is_affected = col("month_start").between(start_month, end_month)
            unchanged_df = self._published.read("trends", before=batch_id).filter(
                ~is_affected
            )
            trends_df = self._surges(start_month, end_month).filter(is_affected)
            self._published.write(batch_id, trends=trends_df.unionByName(unchanged_df))

    def result(self) -> DataFrame:
        return self._published.read("trends")

    def _surges(self, start_month: date, end_month: date) -> DataFrame:
        """Score each month in the inclusive range, using it and the prior month as the corpus."""
        month_filter = col("month").between(add_months(lit(start_month), -1), end_month)
        periods_expr = "stack(2, month, 'this', add_months(month, 1), 'before') AS (month_start, category)"
        partial_counts_df = (
            self._tallies.read()
            .filter(month_filter)
            .selectExpr(periods_expr, "term", "n_docs")
        )
        merged_df = merge_document_frequencies(
            partial_counts_df, by=["month_start", "category"]
        )
        counts = Counts.from_tally(merged_df, scope=["month_start"])
        return (
            select_from_counts(counts, self._top_n, overused_only=True)
            .filter("category = 'this'")
            .select("month_start", "term", "rank", "n_tc", "chi2")
        )


class NewTerms(TextStreamJob):
    """Emits a term once per category, when it has appeared in five of that category's reviews.

    The state has one row per category and term, holding its first five occurrences ordered by
    ``received_at`` and ``review_id``. These also serve to deduplicate redelivered reviews. The next
    batch may contain more reviews with the latest timestamp, so a term stays pending until a later
    timestamp arrives or ``finish`` is called. Input therefore only needs to be ordered by
    ``received_at`` for results to be independent of batch boundaries. An out-of-order review is
    counted unless its term has already been emitted. Output columns: ``category``, ``term``,
    ``first_day``, ``established_day`` and ``fifth_review_id``.
    """

    ESTABLISHED_AT = 5

    def __init__(self, spark: SparkSession, folder: str, stop_words: StopWords = ()):
        super().__init__(spark, folder, stop_words)
        self._sighted = KeyedTable(
            spark, f"{folder}/sighted", _TERM_STATE_SCHEMA, _PAIR_KEYS
        )
        self._waiting = SnapshotStore(
            spark, f"{folder}/waiting", pairs=_TERM_STATE_SCHEMA
        )
        self._announced = AppendTable(
            spark,
            f"{folder}/announced",
            "category STRING, term STRING, first_day DATE, established_day DATE, "
            "fifth_review_id BIGINT",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _select_labelled_texts(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        order_cols = ["received_at", "review_id"]
        reviews_df = deduplicate_reviews(
            self.tokenized(batch_df), ["category", "received_at", "tokens"]
        )
        occurrences_df = reviews_df.selectExpr(
            "category", "explode(array_distinct(tokens)) AS term", *order_cols
        )
        earliest_df = (
            top_per_group(occurrences_df, _PAIR_KEYS, order_cols, self.ESTABLISHED_AT)
            .groupBy(_PAIR_KEYS)
            .agg(
                collect_list(struct(*order_cols)).alias("sightings"),
                expr("false AS announced"),
            )
        )
        max_received_at = lit(
            batch_df.selectExpr("string(max(received_at))").first()[0]
        )
        is_final = self._fifth("received_at") < max_received_at.cast("timestamp_ntz")
        # Batches use even versions, reserving the following odd version for ``finish``.
        with materialized(earliest_df) as incoming_df:
            pending_df = self._waiting.read("pairs", before=2 * batch_id)
            self._advance(2 * batch_id, incoming_df.unionByName(pending_df), is_final)

    def finish(self) -> None:
        pending_df = self._waiting.read("pairs")
        if not pending_df.isEmpty():
            self._advance(self._waiting.versions()[-1] + 1, pending_df, lit(True))

    def result(self) -> DataFrame:
        return self._announced.read()

    def _fifth(self, field: str) -> Column:
        return get("sightings", self.ESTABLISHED_AT - 1)[field]

    def _advance(self, version: int, updates_df: DataFrame, is_final: Column) -> None:
        """Merge occurrences into the state and emit the terms whose fifth occurrence is final."""
        sorted_occurrences = sort_array(
            array_distinct(flatten(collect_list("sightings")))
        )
        first_five = F.slice(sorted_occurrences, 1, self.ESTABLISHED_AT).alias(
            "sightings"
        )
        merged_df = (
            updates_df.unionByName(self._sighted.lookup(updates_df, before=version))
            .groupBy(_PAIR_KEYS)
            .agg(first_five, bool_or("announced").alias("announced"))
            .filter("NOT announced")
            .withColumn("announced", is_final.eqNullSafe(True))
        )
        stored_df = self._sighted.replace(version, merged_df)
        new_terms_df = stored_df.filter("announced").select(
            *_PAIR_KEYS,
            expr("date(sightings[0].received_at) AS first_day"),
            self._fifth("received_at").cast("date").alias("established_day"),
            self._fifth("review_id").alias("fifth_review_id"),
        )
        self._announced.append(version, new_terms_df)
        is_pending = ~col("announced") & (size("sightings") == self.ESTABLISHED_AT)
        self._waiting.write(version, pairs=stored_df.filter(is_pending))
