"""Document-level co-occurrence of selected terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    expr,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from termselect.operators.gram import gram_matrix
from termselect.operators.ranking import top_per_group
from termselect.operators.scoring import with_chi_square
from termselect.operators.selection import keep_own_selected, filter_to_selected_terms


def top_cooccurring_terms(
    documents: DataFrame, selection: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` dictionary terms most positively associated with each dictionary term.

    ``association`` is the chi-square score of the pair's 2x2 contingency table.
    """
    doc_terms = filter_to_selected_terms(documents, selection).select(
        array_distinct("tokens").alias("terms")
    )
    cooccurrences = gram_matrix(doc_terms, "terms").filter("item != other")
    dictionary = selection.select("term", "n_t", "n").distinct()
    contingency_tables = (
        cooccurrences.selectExpr("item AS term", "other AS partner", "n_both AS n_tc")
        .join(dictionary, "term")
        .join(dictionary.selectExpr("term AS partner", "n_t AS n_c"), "partner")
    )
    positive_pairs = with_chi_square(contingency_tables).filter("leaning > 0")
    return top_per_group(
        positive_pairs, ["term"], [desc("chi2"), desc("partner")], k
    ).selectExpr("term", "partner", "rank", "n_tc AS n_both", "chi2 AS association")


def overlaps_within_categories(documents: DataFrame, selection: DataFrame) -> DataFrame:
    """Count each category's documents that contain each pair of its selected terms.

    Returns ``category``, ``n_c``, ``term``, ``rank``, ``n_tc``, the second term's ``other_rank``
    and ``other_n_tc``, and ``n_both``. Pairs appear in both orders, and self-pairs are included.
    """

    def make_key(term: Column) -> Column:
        return concat_ws(" ", term, col("category"))

    doc_keys = keep_own_selected(documents, selection).select(
        transform("tokens", make_key).alias("own")
    )
    item_key = make_key(col("term")).alias("item")
    term_stats = selection.select(item_key, "category", "n_c", "term", "rank", "n_tc")
    other_stats = term_stats.selectExpr(
        "item AS other", "rank AS other_rank", "n_tc AS other_n_tc"
    )
    cooccurrences = gram_matrix(doc_keys, "own")
    return (
        cooccurrences.join(term_stats, "item")
        .join(other_stats, "other")
        .drop("item", "other")
    )


def flag_redundant_terms(
    documents: DataFrame, selection: DataFrame, min_overlap: float = 0.5
) -> DataFrame:
    """Greedily flag selected terms that overlap a higher-ranked term already marked ``kept``.

    Overlap is the Jaccard index of the two terms' document sets within the category. For a
    redundant term, ``covered_by`` is the highest-ranked kept term that it overlaps.
    """
    is_overlapping = col("n_both") >= min_overlap * expr("n_tc + other_n_tc - n_both")
    overlapping_ranks = sort_array(
        collect_list(expr("if(other_rank < rank, other_rank, NULL)"))
    )
    terms_by_category = (
        overlaps_within_categories(documents, selection)
        .filter(is_overlapping)
        .groupBy("category", "rank", "term")
        .agg(overlapping_ranks.alias("rivals"))
        .groupBy("category")
        .agg(
            sort_array(collect_list(struct("rank", "term", "rivals"))).alias("entries")
        )
    )

    def append_covering_rank(acc: Column, entry: Column) -> Column:
        """Append the rank of the term that covers this entry, or 0 if the entry is kept."""
        kept_ranks = F.filter(entry["rivals"], lambda rank: get(acc, rank - 1) == 0)
        return array_append(acc, coalesce(get(kept_ranks, 0), lit(0)))

    covering_ranks = aggregate(
        "entries", array().cast("array<int>"), append_covering_rank
    )
    return terms_by_category.select(
        "*", posexplode(covering_ranks).alias("position", "cover")
    ).selectExpr(
        "category",
        "entries[position].term AS term",
        "position + 1 AS rank",
        "cover = 0 AS kept",
        "get(entries, cover - 1).term AS covered_by",
    )
