"""Resumable term selection with a checkpoint after each stage."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from termselect.operators.counting import Counts, category_counts, term_category_counts
from termselect.operators.documents import labelled_documents
from termselect.operators.selection import (
    DEFAULT_TOP_N,
    SELECTION_COLUMNS,
    select_from_counts,
)
from termselect.operators.tokens import tokenize
from termselect.sources.filesystem import FileSystem
from termselect.sources.json_lines import parse_reviews
from termselect.sources.tables import read_table, read_text_table, table_path
from termselect.sources.text_files import list_files

log = logging.getLogger(__name__)

STAGES = ("category_counts", "term_counts", "selection")

_INPUT_TABLES = ("reviews", "review_lines", "stop_words")


@dataclass(frozen=True)
class ResumableSelection:
    """Selects terms from the union of a dataset's stored reviews and raw deliveries.

    Each of the ``STAGES`` is checkpointed under ``work_folder`` and skipped on later runs.
    A checkpoint is moved to its final path only once complete, and that path includes a
    fingerprint of the input files, so partial or stale results are never reused.
    """

    spark: SparkSession
    data_folder: str
    work_folder: str
    top_n: int = DEFAULT_TOP_N

    def run(self, until: str = "selection") -> DataFrame:
        """Run all stages up to and including ``until``, and return that stage's saved result."""
        if until not in STAGES:
            raise ValueError(f"the stage must be one of {STAGES}, not {until!r}")
        checkpoint_dir = f"{self.work_folder}/inputs-{self._fingerprint()}"

        category_sizes = self._stage(
            f"{checkpoint_dir}/category_counts", lambda: category_counts(self._corpus())
        )
        if until == "category_counts":
            return category_sizes
        pair_counts = self._stage(f"{checkpoint_dir}/term_counts", self._count_terms)
        if until == "term_counts":
            return pair_counts
        return self._stage(
            f"{checkpoint_dir}/selection_{self.top_n}",
            lambda: select_from_counts(
                Counts(pair_counts, category_sizes), self.top_n
            ).select(*SELECTION_COLUMNS),
        )

    def _stage(self, path: str, compute: Callable[[], DataFrame]) -> DataFrame:
        fs = FileSystem(self.spark, path)
        if fs.exists(path):
            log.info("Reusing %s", path)
        else:
            with fs.finished_folder(path) as staging_dir:
                compute().write.parquet(staging_dir)
            log.info("Finished %s", path)
        return self.spark.read.parquet(path)

    def _corpus(self) -> DataFrame:
        stored_df = labelled_documents(
            read_text_table(self.spark, self.data_folder, "reviews")
        )
        delivered_df = parse_reviews(
            read_text_table(self.spark, self.data_folder, "review_lines")
        )
        return stored_df.selectExpr("category", "review_text AS text").unionByName(
            delivered_df
        )

    def _count_terms(self) -> DataFrame:
        stop_words = read_table(self.spark, self.data_folder, "stop_words")
        return term_category_counts(tokenize(self._corpus(), stop_words))

    def _fingerprint(self) -> str:
        """Hash the input files' names, sizes and modification times without reading content."""
        paths = [table_path(self.data_folder, table) for table in _INPUT_TABLES]
        files = list_files(self.spark, paths)
        summary = files.selectExpr("count(*)", "bit_xor(xxhash64(*))")
        return hashlib.sha256(repr(tuple(summary.first())).encode()).hexdigest()[:20]
