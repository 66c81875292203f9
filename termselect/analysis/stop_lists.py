"""Stop list analysis: match counts, effect on term selection, and candidate stop words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, row_number

from termselect.operators.counting import Counts
from termselect.operators.ranking import top_per_group
from termselect.operators.scoring import chi_square_scores
from termselect.operators.selection import DEFAULT_TOP_N, ranking_order, top_terms
from termselect.operators.tokens import WordSet, document_terms


def stop_word_hits(documents: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count the matches of each stop ``word`` in documents tokenized without the stop list."""
    hits = (
        document_terms(WordSet(stop_words).keep_in(documents), keep=[])
        .groupBy(col("term").alias("word"))
        .agg(F.sum("n_occurrences").alias("n_removed"), count("*").alias("n_reviews"))
    )
    entry_counts = stop_words.groupBy("word").agg(count("*").alias("n_listed"))
    return entry_counts.join(hits, "word", "left").fillna(0)


def stop_list_effect(
    counts: Counts, stop_words: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the terms a stop list has ``suppressed`` from or ``promoted`` into each selection.

    ``counts`` must be computed without the stop list. Terms are scored independently, so both
    selections can be derived from the top listed and top unlisted terms of one scoring pass.
    """
    stop_terms = stop_words.selectExpr("word AS term", "true AS listed").distinct()
    scores = (
        chi_square_scores(counts)
        .join(stop_terms, "term", "left")
        .fillna(False, ["listed"])
    )
    unfiltered_rank = row_number().over(
        Window.partitionBy("category").orderBy(*ranking_order())
    )
    return (
        top_terms(scores, top_n, scope=["listed"])
        .withColumn("open_rank", unfiltered_rank)
        .filter(col("listed") == (col("open_rank") <= top_n))
        .selectExpr(
            "category",
            "term",
            "if(listed, 'suppressed', 'promoted') AS effect",
            "if(listed, open_rank, rank) AS rank",
            "chi2",
        )
    )


def stop_word_candidates(
    counts: Counts, n_candidates: int = DEFAULT_TOP_N, min_percent: int = 1
) -> DataFrame:
    """Return the least discriminative terms that occur in at least ``min_percent`` of documents.

    Terms are ranked by ``leaning``, their maximum score divided by ``n_t``.
    """
    frequent = chi_square_scores(counts).filter(
        100 * col("n_t") >= min_percent * col("n")
    )
    terms = frequent.groupBy("term", "n_t").agg(
        (F.max("chi2") / col("n_t")).alias("leaning")
    )
    ranked = top_per_group(terms, [], [asc("leaning"), desc("term")], n_candidates)
    return ranked.select("term", "rank", "n_t", "leaning")
