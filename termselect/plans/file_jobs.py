"""File-based batch jobs used by the CLI."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from termselect.operators.counting import (
    Counts,
    category_counts,
    corpus_totals,
    count_document_frequencies,
    word_counts,
)
from termselect.operators.report import report_lines
from termselect.operators.selection import (
    DEFAULT_TOP_N,
    ranked_term_lists,
    select_from_counts,
    select_terms,
)
from termselect.operators.tokens import StopWords, tokenize
from termselect.sources.json_lines import read_reviews
from termselect.sources.scratch import materialized
from termselect.sources.statistics import read_statistics, write_statistics
from termselect.sources.text_files import (
    Paths,
    read_lines,
    read_stopword_entries,
    write_report,
)

log = logging.getLogger(__name__)


class CorpusSize(NamedTuple):
    """The number of labelled reviews and categories counted by a job."""

    n_reviews: int
    n_categories: int


def stop_list(spark: SparkSession, path: str | None) -> StopWords:
    """Read stop words from a file. Without a path, log a warning and return an empty tuple."""
    if not path:
        log.warning(
            "No stop list was given, so even the commonest words can be selected"
        )
        return ()
    return read_stopword_entries(spark, path)


def write_report_from_counts(
    counts: Counts, report_path: str, top_n: int = DEFAULT_TOP_N
) -> None:
    """Select terms from counts and write the report, overwriting any existing one."""
    write_report(report_lines(select_from_counts(counts, top_n)), report_path)
    log.info("Wrote %s", report_path)


def run_term_report(
    spark: SparkSession,
    input_paths: Paths,
    stop_words_path: str | None,
    report_path: str,
    top_n: int = DEFAULT_TOP_N,
) -> CorpusSize:
    """Read JSON reviews and write a report of the top terms per category and their dictionary.

    The input is read and parsed once: category sizes are counted along with the terms, so no
    second pass or statistics file is needed. Materialized counts are cleaned up even on failure.
    """
    reviews = tokenize(
        read_reviews(spark, input_paths), stop_list(spark, stop_words_path)
    )
    with materialized(count_document_frequencies(reviews)) as doc_frequencies:
        counts = Counts.from_tally(doc_frequencies)
        corpus_size = CorpusSize(*corpus_totals(counts.categories).first())
        log.info("Counted %d reviews in %d categories", *corpus_size)
        write_report_from_counts(counts, report_path, top_n)
    return corpus_size


def count_categories(
    spark: SparkSession, input_paths: Paths, statistics_path: str | None = None
) -> DataFrame:
    """Count the reviews per category in JSON Lines files.

    If ``statistics_path`` is set, the counts are written to that file and read back.
    """
    counts = category_counts(read_reviews(spark, input_paths))
    if statistics_path is None:
        return counts
    write_statistics(counts, statistics_path)
    return read_statistics(spark, statistics_path)


def select_term_lists(
    spark: SparkSession,
    input_paths: Paths,
    stop_words_path: str | None,
    statistics_path: str,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return a ranked term list per category from JSON reviews and a statistics file."""
    selection = select_terms(
        read_reviews(spark, input_paths),
        stop_list(spark, stop_words_path),
        top_n,
        statistics=read_statistics(spark, statistics_path),
    )
    return ranked_term_lists(selection)


def count_words(spark: SparkSession, input_paths: Paths) -> DataFrame:
    """Count word occurrences in plain text files."""
    return word_counts(tokenize(read_lines(spark, input_paths), text="line"))
