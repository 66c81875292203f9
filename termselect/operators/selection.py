"""Selecting the top terms per category and merging them into a dictionary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    asc,
    col,
    collect_list,
    desc,
    posexplode,
    sort_array,
    struct,
    transform,
)

from termselect.operators.counting import Counts, category_counts, term_category_counts
from termselect.operators.documents import labelled_documents, nonempty_documents
from termselect.operators.ranking import top_per_group, with_row_numbers
from termselect.operators.scoring import chi_square_scores
from termselect.operators.shuffles import broadcast_if_small
from termselect.operators.tokens import StopWords, WordSet, tokenize

DEFAULT_TOP_N = 75
SELECTION_COLUMNS = ("category", "term", "rank", "chi2")


def ranking_order(score_col: str = "chi2") -> list[Column]:
    """Return the sort order for ranking: score descending, with ties broken by term descending."""
    return [desc(score_col), desc("term")]


def top_terms(
    scores: DataFrame, top_n: int = DEFAULT_TOP_N, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each category's ``top_n`` highest-scoring pairs with a 1-based ``rank``."""
    return top_per_group(scores, [*scope, "category"], ranking_order(), top_n)


def select_from_counts(
    counts: Counts, top_n: int = DEFAULT_TOP_N, overused_only: bool = False
) -> DataFrame:
    """Score the counts and select the top terms, retaining the count columns and ``leaning``.

    Underrepresented terms can also score highly. ``overused_only`` keeps only overrepresented ones.
    """
    scores = chi_square_scores(counts)
    return top_terms(
        scores.filter("leaning > 0") if overused_only else scores, top_n, counts.scope
    )


def select_terms(
    corpus: DataFrame,
    stop_words: StopWords = (),
    top_n: int = DEFAULT_TOP_N,
    label: str | Column = "category",
    text: str = "text",
    statistics: DataFrame | None = None,
) -> DataFrame:
    """Select the terms that best distinguish each category of a labelled corpus.

    Args:
        corpus: One row per document. Rows with a null or empty label are ignored.
        stop_words: Words to exclude, as strings or a single-column DataFrame.
        top_n: Number of terms to keep per category.
        label: The category column or expression.
        text: Name of the text column.
        statistics: ``category`` and ``n_c``, overriding the category sizes from the corpus.
            The values are not validated, and missing categories get no terms.

    Returns:
        A DataFrame with ``category``, ``term``, ``rank`` and ``chi2``.
    """
    documents = labelled_documents(corpus, label)
    pairs = term_category_counts(
        tokenize(nonempty_documents(documents, text), stop_words, text)
    )
    category_sizes = category_counts(documents) if statistics is None else statistics
    return select_from_counts(Counts(pairs, category_sizes), top_n).select(
        *SELECTION_COLUMNS
    )


def ranked_term_lists(selection: DataFrame) -> DataFrame:
    """Collect each category's ``(term, chi2)`` entries into a ``terms`` array sorted by rank."""
    entries = sort_array(collect_list(struct("rank", "term", "chi2")))
    terms = transform(entries, lambda entry: entry.dropFields("rank"))
    return selection.groupBy("category").agg(terms.alias("terms"))


def flatten_term_lists(term_lists: DataFrame) -> DataFrame:
    """Explode the output of ``ranked_term_lists`` back to one row per category and term."""
    entries = term_lists.select(
        "category", posexplode("terms").alias("position", "entry")
    )
    return entries.selectExpr(
        "category", "entry.term", "position + 1 AS rank", "entry.chi2"
    )


def dictionary_terms(selection: DataFrame) -> DataFrame:
    """Return the distinct selected terms across all categories."""
    return selection.select("term").distinct()


def number_terms(terms: DataFrame) -> DataFrame:
    """Add a 1-based ``term_no`` to a table of distinct terms, in code-point order."""
    numbered = with_row_numbers(terms, [asc("term")], name="term_no")
    return numbered.withColumn("term_no", col("term_no").cast("int"))


def merged_dictionary(selection: DataFrame) -> DataFrame:
    """Build the numbered dictionary, with each term's ``categories`` and highest score."""
    terms = selection.groupBy("term").agg(
        sort_array(collect_list("category")).alias("categories"),
        F.max("chi2").alias("best_chi2"),
    )
    return number_terms(terms).select("term", "term_no", "categories", "best_chi2")


def filter_to_selected_terms(documents: DataFrame, selection: DataFrame) -> DataFrame:
    """Filter ``tokens`` to terms selected for any category, preserving order and duplicates."""
    return WordSet(dictionary_terms(selection)).keep_in(documents)


def prefilter_to_selected_terms(
    documents: DataFrame, selection: DataFrame
) -> DataFrame:
    """Filter like ``filter_to_selected_terms``, but keep all tokens if that would need a shuffle.

    Intended for callers that join the tokens to the selection downstream anyway.
    """
    dictionary = WordSet(dictionary_terms(selection))
    return dictionary.keep_in(documents) if dictionary.is_inline else documents


def keep_own_selected(documents: DataFrame, selection: DataFrame) -> DataFrame:
    """Filter ``tokens`` to the distinct terms selected for the row's category, in rank order.

    Rows whose category has no selected terms are dropped.
    """
    term_lists = ranked_term_lists(selection).selectExpr(
        "category", "terms.term AS _selected"
    )
    return (
        documents.join(broadcast_if_small(term_lists), "category")
        .withColumn("tokens", array_intersect("_selected", "tokens"))
        .drop("_selected")
    )
