"""Persisted term counts, updated incrementally as review files (deliveries) are ingested."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from termselect.operators.counting import Counts, count_document_frequencies
from termselect.operators.tokens import StopWords, tokenize
from termselect.sources.json_lines import parse_reviews
from termselect.sources.scratch import materialize
from termselect.sources.stored_tables import SnapshotStore, pin_stop_words
from termselect.sources.text_files import Paths, list_files, read_lines_with_file_name

log = logging.getLogger(__name__)

_MAX_NAMES_IN_FILTER = 5000


class DeliveryCounts:
    """Term and category counts over all ingested files, with a manifest of those files.

    Counts and manifest are committed atomically, so a failed run leaves the previous state intact
    and no file is counted twice. A run whose stop words differ from the first run's is rejected.
    """

    def __init__(self, spark: SparkSession, folder: str, stop_words: StopWords = ()):
        self._spark = spark
        self._stop_words = pin_stop_words(spark, folder, stop_words)
        self._store = SnapshotStore(
            spark,
            folder,
            counts="category STRING, term STRING, n_docs BIGINT, n_files BIGINT",
            deliveries="file_name STRING",
        )

    def merge(self, lines: DataFrame) -> int:
        """Ingest new files from a table of ``file_name`` and ``line``, and return their count.

        All lines of a file must be passed in the same call.
        """
        return self._merge(lines, lines.select("file_name"))

    def merge_files(self, paths: Paths) -> int:
        """Ingest the JSON Lines files whose paths are new, and return their count."""
        input_files = list_files(self._spark, paths).select("file_name")
        return self._merge(read_lines_with_file_name(self._spark, paths), input_files)

    def deliveries(self) -> DataFrame:
        """Return the ``file_name`` of every ingested file."""
        return self._store.read("deliveries")

    def counts(self) -> Counts:
        """Return the stored counts. ``n_files`` is the number of files containing each pair."""
        return Counts.from_tally(self._store.read("counts"))

    def _merge(self, lines: DataFrame, input_files: DataFrame) -> int:
        ingested = self.deliveries()
        new_files = materialize(
            input_files.distinct().join(ingested, "file_name", "anti")
        )
        file_names = [name for (name,) in new_files.take(_MAX_NAMES_IN_FILTER + 1)]
        if len(file_names) <= _MAX_NAMES_IN_FILTER:
            # Unlike a join, a filter is pushed down to the scan, which then skips ingested files.
            n_new = len(file_names)
            new_lines = lines.filter(col("file_name").isin(file_names))
        else:
            n_new = new_files.count()
            new_lines = lines.join(new_files, "file_name", "semi")
        if n_new:
            self._store.write(
                counts=self._added(new_lines),
                deliveries=ingested.unionByName(new_files),
            )
        log.info("Merged %d new deliveries", n_new)
        return n_new

    def _added(self, lines: DataFrame) -> DataFrame:
        """Return the stored counts merged with the counts from ``lines``."""
        reviews = tokenize(parse_reviews(lines, keep=["file_name"]), self._stop_words)
        return (
            count_document_frequencies(reviews, by=["file_name", "category"])
            .selectExpr("category", "term", "n_docs", "1L AS n_files")
            .unionByName(self._store.read("counts"))
            .groupBy("category", "term")
            .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_files").alias("n_files"))
        )
