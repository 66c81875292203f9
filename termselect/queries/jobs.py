"""Queries that run the batch jobs end to end. Outputs are written to the scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from termselect.operators.counting import Counts
from termselect.operators.selection import (
    SELECTION_COLUMNS,
    flatten_term_lists,
    select_from_counts,
)
from termselect.plans import file_jobs, ingest
from termselect.plans.corpus_store import CorpusStore
from termselect.plans.deliveries import DeliveryCounts
from termselect.plans.resumable import ResumableSelection
from termselect.queries.inputs import DataSet
from termselect.sources.results import write_results
from termselect.sources.scratch import new_scratch_path
from termselect.sources.text_files import read_report


def term_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the term report for the delivered JSON files and return its lines."""
    dataset = DataSet(spark, data_dir)
    input_dir = dataset.line_files("review_lines")
    report_path = new_scratch_path(spark, "report")
    file_jobs.run_term_report(spark, input_dir, dataset.stop_words_file(), report_path)
    return read_report(spark, report_path)


def category_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered reviews per category, write a statistics file and return its contents."""
    input_dir = DataSet(spark, data_dir).line_files("review_lines")
    return file_jobs.count_categories(
        spark, input_dir, new_scratch_path(spark, "statistics")
    )


def select_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score delivered files with the ``previous`` statistics and save a term list per category."""
    dataset = DataSet(spark, data_dir)
    term_lists = file_jobs.select_term_lists(
        spark,
        dataset.line_files("review_lines"),
        dataset.stop_words_file(),
        dataset.statistics_file("previous"),
    )
    return flatten_term_lists(
        write_results(term_lists, new_scratch_path(spark, "term-lists"), "json")
    )


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in the plain text files and return the saved counts."""
    counts = file_jobs.count_words(
        spark, DataSet(spark, data_dir).line_files("text_lines")
    )
    return write_results(counts, new_scratch_path(spark, "word-counts"))


def score_archive_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select terms from a very large archive's pre-aggregated counts, without the raw text."""
    dataset = DataSet(spark, data_dir)
    grouped_counts = dataset.table("archive_counts").groupBy("category", "term")
    counts = Counts(
        grouped_counts.agg(F.sum("n_docs").alias("n_tc")), dataset.statistics("archive")
    )
    return select_from_counts(counts).select(
        "category", "term", "rank", "n_tc", "n_t", "chi2"
    )


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw lines, quarantine invalid ones and return the typed table."""
    lines = DataSet(spark, data_dir).text_table("review_lines")
    return ingest.ingest_reviews(lines, new_scratch_path(spark, "ingested")).typed


def review_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each delivered file by validation outcome."""
    return ingest.audit_lines(DataSet(spark, data_dir).text_table("review_lines"))


def resumable_term_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint the counts of stored and delivered reviews, then resume to select terms."""
    work_dir = new_scratch_path(spark, "resumable")
    ResumableSelection(spark, data_dir, work_dir).run(until="term_counts")
    return ResumableSelection(spark, data_dir, work_dir).run()


def merge_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the first delivery, then all deliveries, and return the term counts."""
    dataset = DataSet(spark, data_dir)
    lines = dataset.text_table("review_lines")
    store = DeliveryCounts(
        spark, new_scratch_path(spark, "delivery-counts"), dataset.stop_words
    )
    first_file_name = dataset.table("review_lines").agg(F.min("file_name")).first()[0]
    store.merge(lines.filter(col("file_name") == first_file_name))
    store.merge(lines)
    return store.counts().pairs.select("term", "category", "n_tc", "n_files")


def refresh_selection_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the reviews and their counts, apply the change feed to both and rerun selection."""
    dataset = DataSet(spark, data_dir)
    store = CorpusStore(spark, new_scratch_path(spark, "corpus"), dataset.stop_words)
    store.create(dataset.text_table("reviews"))
    store.apply(dataset.table("review_changes"))
    return select_from_counts(store.counts()).select(*SELECTION_COLUMNS)
