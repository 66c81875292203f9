"""A persisted corpus with counts maintained incrementally across inserts, updates and deletes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from termselect.operators.changes import (
    CHANGE_SCHEMA,
    apply_changes,
    compute_change_deltas,
    latest_changes,
    newer_changes,
)
from termselect.operators.counting import (
    Counts,
    merge_document_frequencies,
    count_document_frequencies,
    explode_terms_with_doc_marker,
)
from termselect.operators.documents import labelled_documents
from termselect.operators.tokens import StopWords, tokenize
from termselect.sources.filesystem import FileSystem
from termselect.sources.scratch import materialize
from termselect.sources.stored_tables import SnapshotStore, pin_stop_words

log = logging.getLogger(__name__)

_STATE_COLUMNS = ("category", "review_text")
_STATE_SCHEMA = "category STRING, review_text STRING"


class CorpusStore:
    """A merge-on-read store for reviews and their counts under one folder.

    The base reviews are written once. The latest change to each review is stored separately and
    applied at read time, so an update neither rewrites nor retokenizes the corpus. Changes and
    counts are committed atomically. The stop word list cannot change.
    """

    def __init__(self, spark: SparkSession, folder: str, stop_words: StopWords = ()):
        self._spark = spark
        self._reviews_path = f"{folder}/reviews"
        self._stop_words = pin_stop_words(spark, folder, stop_words)
        self._state = SnapshotStore(
            spark,
            f"{folder}/state",
            changes=f"{CHANGE_SCHEMA}, {_STATE_SCHEMA}",
            counts="category STRING, term STRING, n_docs BIGINT",
        )

    def create(self, reviews: DataFrame) -> None:
        """Write ``review_id``, ``category`` and ``review_text``, then compute the initial counts.

        If a previous run failed between these steps, the reviews it wrote are counted instead.
        """
        if self._state.versions():
            raise FileExistsError(f"there already is a corpus at {self._reviews_path}")
        fs = FileSystem(self._spark, self._reviews_path)
        with fs.finished_folder(self._reviews_path) as staging_path:
            reviews.select("review_id", *_STATE_COLUMNS).write.parquet(staging_path)
        counts = count_document_frequencies(self._tokenized(self.corpus()))
        self._state.write(changes=self._state.read("changes"), counts=counts)

    def apply(self, changes: DataFrame) -> int:
        """Apply a batch of changes and return the number of reviews that had a newer change."""
        applied = self._state.read("changes")
        new_changes = materialize(
            newer_changes(latest_changes(changes, _STATE_COLUMNS), applied)
        )
        n_changed = new_changes.count()
        if n_changed:
            doc_deltas = self._tokenized(
                compute_change_deltas(self.corpus(), new_changes)
            )
            count_deltas = explode_terms_with_doc_marker(
                doc_deltas, ["category", "sign"]
            ).withColumnRenamed("sign", "n_docs")
            self._state.write(
                changes=latest_changes(
                    applied.unionByName(new_changes), _STATE_COLUMNS
                ),
                counts=merge_document_frequencies(
                    self._state.read("counts").unionByName(count_deltas)
                ),
            )
        log.info("Changed %d reviews", n_changed)
        return n_changed

    def corpus(self) -> DataFrame:
        """Return the current reviews, with all stored changes applied."""
        reader = self._spark.read.schema(f"review_id BIGINT, {_STATE_SCHEMA}")
        return apply_changes(
            reader.parquet(self._reviews_path), self._state.read("changes")
        )

    def counts(self) -> Counts:
        """Return the category and term counts of the current corpus."""
        return Counts.from_tally(self._state.read("counts"))

    def _tokenized(self, reviews: DataFrame) -> DataFrame:
        return tokenize(
            labelled_documents(reviews), self._stop_words, text="review_text"
        )
