"""Find under-represented terms per category, including terms that never occur in it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, collect_list, expr, flatten, lit, size

from termselect.operators.counting import (
    Counts,
    count_document_frequencies,
    with_category_stats,
)
from termselect.operators.ranking import top_per_group, with_row_numbers
from termselect.operators.scoring import with_chi_square
from termselect.operators.selection import DEFAULT_TOP_N, ranking_order, top_terms
from termselect.sources.scratch import materialize

_BLOCK_SIZE = 4096


def _first_missing_positions(
    used_positions: DataFrame, categories: DataFrame, k: int
) -> DataFrame:
    """Return each category's ``k`` smallest 1-based positions missing from ``used_positions``.

    Positions are bucketed into blocks. A single empty block has at least ``k`` gaps, and the first
    empty block is either block 0 or follows a used block, so all other empty blocks can be skipped.
    """
    block_size = max(_BLOCK_SIZE, k)
    used_blocks = used_positions.groupBy(
        "category", expr(f"(position - 1) DIV {block_size}").alias("block")
    ).agg(collect_list("position").alias("taken"))
    candidate_blocks = (
        used_blocks.selectExpr(
            "category", "stack(2, block, taken, block + 1, NULL) AS (block, taken)"
        )
        .unionByName(categories.selectExpr("category", "0L AS block", "NULL AS taken"))
        .groupBy("category", "block")
        .agg(flatten(collect_list("taken")).alias("taken"))
        .filter(size("taken") < block_size)
    )
    missing_sql = f"array_except(sequence(block * {block_size} + 1, (block + 1) * {block_size}), taken)"
    gaps = top_per_group(candidate_blocks, ["category"], [asc("block")], k).selectExpr(
        "category", f"explode(slice({missing_sql}, 1, {k})) AS position"
    )
    return top_per_group(gaps, ["category"], [asc("position")], k).drop("rank")


def find_underused_terms(documents: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each category's most under-represented terms, with ``n_tc`` and ``expected`` counts.

    Avoids a cross join of terms and categories. Within a category, the score of an absent term
    increases with ``n_t`` alone, so only the ``top_n`` most frequent absent terms can qualify.
    These are the category's first missing positions in the vocabulary ranked by ``n_t``.
    """
    counts = Counts.from_tally(materialize(count_document_frequencies(documents)))
    n = counts.categories.select(F.sum("n_c")).scalar()
    term_totals = counts.pairs.groupBy("term").agg(F.sum("n_tc").alias("n_t"))
    vocabulary = with_row_numbers(
        term_totals.filter(col("n_t") < n), ranking_order("n_t")
    )

    present = counts.pairs.join(vocabulary, "term")
    gaps = _first_missing_positions(
        present.select("category", "position"), counts.categories, top_n
    )
    absent = gaps.join(vocabulary, "position").withColumn("n_tc", lit(0))
    scores = with_chi_square(
        with_category_stats(present.unionByName(absent), counts.categories)
    )
    return top_terms(scores.filter("leaning < 0"), top_n).selectExpr(
        "category", "term", "rank", "n_tc", "double(n_t) * n_c / n AS expected", "chi2"
    )
