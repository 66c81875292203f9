"""Input tables and derived DataFrames shared by the queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termselect.operators.counting import Counts, count_document_frequencies
from termselect.operators.documents import labelled_documents
from termselect.operators.selection import select_from_counts
from termselect.operators.tokens import WordSet, tokenize
from termselect.sources.filesystem import write_text_file
from termselect.sources.scratch import materialize, new_scratch_path
from termselect.sources.statistics import explode_statistics
from termselect.sources.tables import read_table, read_text_table
from termselect.sources.text_files import write_line_files, write_stopwords

# Stop words for the ``documents`` table, whose language differs from that of the reviews.
DOCUMENT_STOP_WORDS = tuple("the and of to in is that for it with as on".split())


class DataSet:
    """Provides access to the tables in a directory for a single query run."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def table(self, name: str) -> DataFrame:
        """Read a table as stored."""
        return read_table(self._spark, self._folder, name)

    def text_table(self, name: str) -> DataFrame:
        """Read a table for text parsing or tokenization."""
        return read_text_table(self._spark, self._folder, name)

    @cached_property
    def stop_words(self) -> WordSet:
        """The stop words used to tokenize reviews."""
        return WordSet(self.table("stop_words"))

    @cached_property
    def reviews(self) -> DataFrame:
        """All reviews, with a ``tokens`` column."""
        return tokenize(self.text_table("reviews"), self.stop_words, text="review_text")

    @cached_property
    def labelled(self) -> DataFrame:
        """The reviews that have a category, with a ``tokens`` column."""
        return labelled_documents(self.reviews)

    @cached_property
    def counts(self) -> Counts:
        """Counts of the labelled reviews, for queries that read them once."""
        return Counts.of(self.labelled)

    @cached_property
    def stored_counts(self) -> Counts:
        """Materialized counts of the labelled reviews, for queries that read them repeatedly."""
        return Counts.from_tally(materialize(count_document_frequencies(self.labelled)))

    @cached_property
    def selection(self) -> DataFrame:
        """The materialized top terms per category, with their counts."""
        return materialize(select_from_counts(self.counts))

    def statistics(self, name: str) -> DataFrame:
        """Return the named statistics object as rows of ``category`` and ``n_c``."""
        return explode_statistics(self._statistics_object(name), "line")

    def statistics_file(self, name: str) -> str:
        """Export the named statistics object and return the file path."""
        path = new_scratch_path(self._spark, "statistics")
        write_text_file(self._statistics_object(name), path)
        return path

    def stop_words_file(self) -> str:
        """Export the stop words, one per line, and return the file path."""
        path = new_scratch_path(self._spark, "stop-words")
        write_stopwords(self.table("stop_words"), path)
        return path

    def line_files(self, name: str) -> str:
        """Export a table of lines as one text file per file name, and return the directory."""
        output_dir = new_scratch_path(self._spark, "lines")
        write_line_files(self.text_table(name), output_dir)
        return output_dir

    def _statistics_object(self, name: str) -> DataFrame:
        stats_df = self.table("category_stats")
        return stats_df.filter(col("stats_name") == name).selectExpr(
            "stats_json AS line"
        )
