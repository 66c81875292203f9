"""Term selection over alternative groupings: label columns, hierarchies, years and units.

Each function tokenizes the corpus once, regardless of how many subcorpora it is split into.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, year

from termselect.operators.counting import (
    Counts,
    merge_document_frequencies,
    count_document_frequencies,
    explode_terms_with_doc_marker,
)
from termselect.operators.documents import labelled_documents
from termselect.operators.selection import (
    DEFAULT_TOP_N,
    SELECTION_COLUMNS,
    select_from_counts,
)
from termselect.operators.shuffles import broadcast_if_small
from termselect.sources.scratch import materialize

UNASSIGNED_FAMILY = "unplaced"


def select_per_label_column(
    documents: DataFrame, label_cols: Sequence[str], top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Select terms independently for each label column of a tokenized corpus."""
    label_structs = [
        struct(lit(name).alias("labelling"), col(name).cast("string").alias("category"))
        for name in label_cols
    ]
    labelled = labelled_documents(
        documents.select("tokens", inline(array(*label_structs)))
    )
    selection = select_from_counts(Counts.of(labelled, scope=["labelling"]), top_n)
    return selection.select("labelling", *SELECTION_COLUMNS)


def select_within_categories(
    documents: DataFrame, label_col: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Select over-represented terms for each ``label_col`` value versus the rest of its category.

    Rows with a null label are excluded. The label column may have any cardinality.
    """
    relabelled = documents.filter(col(label_col).isNotNull()).select(
        col("category").alias("corpus"), col(label_col).alias("category"), "tokens"
    )
    counts = Counts.of(relabelled, scope=["corpus"])
    selection = select_from_counts(counts, top_n, overused_only=True)
    return selection.select(
        col("corpus").alias("category"),
        col("category").alias(label_col),
        "term",
        "rank",
        "chi2",
    )


def select_in_hierarchy(
    documents: DataFrame, families: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Select terms for each family versus the others, and each category versus its siblings.

    ``families`` maps each ``category`` to at most one ``family``. Unmapped categories default to
    ``UNASSIGNED_FAMILY``. Both tiers are aggregated from the same category counts.
    """
    counts_with_family = (
        materialize(count_document_frequencies(documents))
        .join(broadcast_if_small(families), "category", "left")
        .withColumn("family", coalesce("family", lit(UNASSIGNED_FAMILY)))
    )
    tiers_sql = """stack(2,
        'family', '', family,
        'category', family, category) AS (tier, corpus, category)"""
    scope = ["tier", "corpus"]
    tier_counts = merge_document_frequencies(
        counts_with_family.selectExpr(tiers_sql, "term", "n_docs"),
        by=[*scope, "category"],
    )
    return select_from_counts(Counts.from_tally(tier_counts, scope), top_n).selectExpr(
        "tier",
        "category AS label",
        "term",
        "if(tier = 'family', category, corpus) AS family",
        "rank",
        "chi2",
    )


def select_per_year(reviews: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Select terms per calendar year of ``reviewed_at``, with each pair's previous-year rank."""
    dated = reviews.withColumn("review_year", year("reviewed_at")).dropna(
        subset="review_year"
    )
    selection = select_from_counts(Counts.of(dated, scope=["review_year"]), top_n)
    prev_year_window = (
        Window.partitionBy("category", "term")
        .orderBy("review_year")
        .rangeBetween(-1, -1)
    )
    previous_rank = F.max("rank").over(prev_year_window).alias("previous_rank")
    return selection.select("review_year", *SELECTION_COLUMNS, previous_rank)


def select_by_unit(
    documents: DataFrame, unit_col: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Select terms, treating each ``unit_col`` value (e.g. an author) as one document per category.

    A unit's texts are never collected into one row. Its terms are deduplicated with the term in
    the shuffle key, which avoids skew from very prolific authors.
    """
    docs_with_unit = documents.filter(col(unit_col).isNotNull())
    unit_terms = (
        explode_terms_with_doc_marker(docs_with_unit, [unit_col, "category"])
        .filter("term IS NOT NULL")
        .distinct()
    )
    units = docs_with_unit.select(unit_col, "category").distinct()
    counts = Counts(
        pairs=unit_terms.groupBy("category", "term").agg(count("*").alias("n_tc")),
        categories=units.groupBy("category").agg(count("*").alias("n_c")),
    )
    return select_from_counts(counts, top_n).select(
        "category", "term", "rank", "n_tc", "chi2"
    )
