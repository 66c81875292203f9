"""Each pipeline step from raw reviews to the report, as a table that can be inspected or reused."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from termselect.functions import text
from termselect.operators import counting, documents, report, scoring, selection, tokens
from termselect.queries.inputs import DOCUMENT_STOP_WORDS, DataSet
from termselect.sources import json_lines, text_files
from termselect.sources.results import write_results
from termselect.sources.scratch import new_scratch_path
from termselect.sources.statistics import read_statistics, write_statistics

_PAIR_COUNT_COLUMNS = ("term", "category", "n_tc", "n_t", "n_c", "n")


def _split_review_text() -> Column:
    return text.split_text(text.fold_case(col("review_text")))


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the category and text of every valid, labelled line in the input files."""
    return json_lines.read_reviews(
        spark, DataSet(spark, data_dir).line_files("review_lines")
    )


def labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled reviews, which count towards category size even without text."""
    reviews = documents.labelled_documents(DataSet(spark, data_dir).table("reviews"))
    return reviews.selectExpr("review_id", "category", "review_text AS text")


def nonempty_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled reviews with non-empty text."""
    return documents.nonempty_documents(labelled_documents(spark, data_dir))


def fold_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply full Unicode case folding to each review's text."""
    folded = text.fold_case(col("review_text")).alias("folded")
    return DataSet(spark, data_dir).text_table("reviews").select("review_id", folded)


def split_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each review's case-folded text on whitespace, digits and punctuation."""
    reviews = DataSet(spark, data_dir).text_table("reviews")
    return reviews.select("review_id", _split_review_text().alias("pieces"))


def drop_short_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each review's text and drop single-character tokens."""
    reviews = DataSet(spark, data_dir).text_table("reviews")
    return reviews.select(
        "review_id", text.drop_short_tokens(_split_review_text()).alias("tokens")
    )


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's tokens, excluding short tokens and those in the stop word file."""
    stop_words = text_files.read_stopwords(
        spark, DataSet(spark, data_dir).stop_words_file()
    )
    return tokens.remove_stopwords(drop_short_tokens(spark, data_dir), stop_words)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every row of the ``documents`` table."""
    corpus = DataSet(spark, data_dir).text_table("documents")
    return tokens.tokenize(corpus, DOCUMENT_STOP_WORDS).select("doc_id", "tokens")


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every review, labelled or not, for reuse by other text jobs."""
    return DataSet(spark, data_dir).reviews.select("review_id", "tokens")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word across all reviews, including stop words."""
    reviews = DataSet(spark, data_dir).text_table("reviews")
    return counting.word_counts(tokens.tokenize(reviews, text="review_text"))


def document_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse document-term matrix of occurrence counts for the labelled reviews."""
    return tokens.document_terms(
        DataSet(spark, data_dir).labelled, keep=["review_id", "category"]
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews in each category."""
    return counting.category_counts(labelled_documents(spark, data_dir))


def stats_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the category counts to a statistics file and read them back."""
    path = new_scratch_path(spark, "statistics")
    write_statistics(category_counts(spark, data_dir), path)
    return read_statistics(spark, path)


def with_term_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed term-category counts with each term's corpus-wide total."""
    return counting.with_term_totals(DataSet(spark, data_dir).counts.pairs)


def with_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the observed pairs with the category sizes from the ``previous`` statistics."""
    dataset = DataSet(spark, data_dir)
    return counting.with_category_stats(
        dataset.counts.pairs, dataset.statistics("previous")
    )


def term_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed term-category pair with the four counts association measures need."""
    return counting.with_totals(DataSet(spark, data_dir).counts).select(
        *_PAIR_COUNT_COLUMNS
    )


def scorable_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts of pairs that can be scored against the ``previous`` statistics."""
    dataset = DataSet(spark, data_dir)
    counts = counting.Counts(dataset.counts.pairs, dataset.statistics("previous"))
    return scoring.filter_scorable_pairs(counting.with_totals(counts)).select(
        *_PAIR_COUNT_COLUMNS
    )


def contingency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 2x2 contingency table for each observed term-category pair."""
    tables = scoring.contingency_tables(term_category_counts(spark, data_dir))
    return tables.select("category", "term", "a", "b", "c", "d")


def chi_square_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each observed pair's contingency table and score, for use with custom thresholds."""
    scores = scoring.contingency_tables(
        scoring.chi_square_scores(DataSet(spark, data_dir).counts)
    )
    exported = scores.select("category", "term", "a", "b", "c", "d", "chi2")
    return write_results(exported, new_scratch_path(spark, "scores"), replace=True)


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 75 terms that best distinguish each review category."""
    dataset = DataSet(spark, data_dir)
    return selection.select_terms(
        dataset.text_table("reviews"), dataset.stop_words, text="review_text"
    )


def select_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top review terms, scored against the ``previous`` statistics."""
    dataset = DataSet(spark, data_dir)
    return selection.select_terms(
        dataset.text_table("reviews"),
        dataset.stop_words,
        text="review_text",
        statistics=dataset.statistics("previous"),
    )


def ranked_term_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per category, with arrays of its top terms and scores in rank order."""
    term_lists = selection.ranked_term_lists(top_terms(spark, data_dir))
    return term_lists.selectExpr(
        "category", "terms.term AS terms", "terms.chi2 AS scores"
    )


def results_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top terms as one JSON record per category and read them back."""
    term_lists = selection.ranked_term_lists(top_terms(spark, data_dir))
    saved_lists = write_results(
        term_lists, new_scratch_path(spark, "term-lists"), "json"
    )
    return selection.flatten_term_lists(saved_lists)


def merged_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all selected terms into one numbered dictionary with their source categories."""
    return selection.merged_dictionary(top_terms(spark, data_dir))


def category_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each category's line of the term report."""
    return report.category_lines(top_terms(spark, data_dir))


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered lines of the term report for the reviews."""
    return report.report_lines(top_terms(spark, data_dir))


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the term report for the reviews to a single file and read it back."""
    path = new_scratch_path(spark, "report")
    text_files.write_report(report_lines(spark, data_dir), path)
    return text_files.read_report(spark, path)
