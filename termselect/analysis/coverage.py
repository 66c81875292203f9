"""Measure how well the selected terms cover the reviews."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    col,
    count_if,
    desc,
    explode,
    expr,
    size,
    struct,
)

from termselect.functions.reviews import helpful_votes
from termselect.operators.documents import deduplicate_reviews
from termselect.operators.evaluation import runs_in_tasks
from termselect.operators.ranking import top_per_group
from termselect.operators.selection import (
    keep_own_selected,
    prefilter_to_selected_terms,
)
from termselect.operators.shuffles import broadcast_if_small
from termselect.sources.scratch import (
    materialize,
    materialized,
    release,
    new_scratch_path,
    replace_materialized,
)
from termselect.sources.stored_tables import AppendTable

PATTERNS_PER_TASK = 500_000

_PICKS = "category STRING, pick_no INT, term STRING, n_added BIGINT"


def dictionary_coverage(reviews: DataFrame, selection: DataFrame) -> DataFrame:
    """Count the in-category and out-of-category reviews covered at each ``top_n`` cutoff.

    A review is covered from the rank of its highest-ranked term onward, so each review is
    processed once and all cutoffs are derived from a cumulative sum.
    """
    first_matches = (
        deduplicate_reviews(
            prefilter_to_selected_terms(reviews, selection), ["category", "tokens"]
        )
        .withColumnRenamed("category", "own")
        .withColumn("term", explode(array_distinct("tokens")))
        .join(broadcast_if_small(selection.select("term", "category", "rank")), "term")
        .groupBy("review_id", "own", "copies", "category")
        .agg(F.min("rank").alias("rank"))
    )
    gains = first_matches.groupBy("category", "rank").agg(
        expr("sum(copies) FILTER (WHERE own = category) AS own_gain"),
        expr("sum(copies) FILTER (WHERE own != category) AS foreign_gain"),
    )
    cumulative_window = Window.partitionBy("category").orderBy("rank")
    return (
        selection.join(gains, ["category", "rank"], "left")
        .fillna(0, ["own_gain", "foreign_gain"])
        .select(
            "category",
            col("rank").alias("top_n"),
            F.sum("own_gain").over(cumulative_window).alias("n_covered"),
            (F.sum("own_gain").over(cumulative_window) / col("n_c")).alias("share"),
            F.sum("foreign_gain").over(cumulative_window).alias("n_foreign"),
        )
    )


@runs_in_tasks
def _finish_cover_locally(patterns: pa.Table, pick_numbers: range) -> pa.Table:
    """Run the remaining greedy set cover iterations for one category in memory."""
    tokens = patterns["tokens"].combine_chunks()
    uncovered_counts = patterns["n_docs"].to_numpy().copy()
    terms = tokens.flatten().unique().sort("descending")
    term_indices = pc.index_in(tokens.flatten(), terms).to_numpy()
    pattern_indices = tokens.value_parent_indices().to_numpy()
    picked_indices, picked_gains = [], []
    while len(picked_indices) < len(pick_numbers) and uncovered_counts.any():
        gains = np.bincount(term_indices, uncovered_counts[pattern_indices])
        picked_indices.append(gains.argmax())
        picked_gains.append(int(gains.max()))
        uncovered_counts[pattern_indices[term_indices == picked_indices[-1]]] = 0
    category = pa.repeat(patterns["category"][0], len(picked_indices))
    columns = [
        category,
        np.int32(pick_numbers[: len(picked_indices)]),
        terms.take(picked_indices),
        picked_gains,
    ]
    return pa.table(columns, ["category", "pick_no", "term", "n_added"])


def _pick_next_terms(patterns: DataFrame, pick_no: int) -> DataFrame:
    """Pick each category's next term with a distributed aggregation, for inputs of any size."""
    return (
        patterns.select("category", explode("tokens").alias("term"), "n_docs")
        .groupBy("category", "term")
        .agg(F.sum("n_docs").alias("n_added"))
        .groupBy("category")
        .agg(F.max(struct("n_added", "term")).alias("best"))
        .selectExpr("category", f"{pick_no} AS pick_no", "best.term", "best.n_added")
    )


def greedy_cover(
    documents: DataFrame, selection: DataFrame, max_picks: int = 20
) -> DataFrame:
    """Reorder each category's selected terms by greedy set cover of its documents.

    Documents with the same selected terms are merged into one weighted pattern. Each iteration
    runs one aggregation across all categories to pick the terms that cover the most uncovered
    documents, and carries only uncovered patterns forward. Once a category has at most
    ``PATTERNS_PER_TASK`` of those, a single task makes its remaining picks with identical results.
    """
    spark = documents.sparkSession
    picks_table = AppendTable(spark, new_scratch_path(spark, "picks"), _PICKS)
    uncovered = materialize(
        keep_own_selected(documents, selection)
        .groupBy("category", "tokens")
        .agg(count_if(size("tokens") > 0).alias("n_docs"))
        .filter("n_docs > 0")
    )
    for pick_no in range(1, max_picks + 1):
        pattern_counts = uncovered.groupBy("category").count()
        with materialized(
            pattern_counts.filter(col("count") > PATTERNS_PER_TASK)
        ) as large_categories:
            lookup, pick_numbers = broadcast_if_small(large_categories), range(
                pick_no, max_picks + 1
            )
            local_patterns, distributed_patterns = (
                uncovered.join(lookup, "category", how) for how in ("anti", "semi")
            )
            local_picks = local_patterns.groupBy("category").applyInArrow(
                lambda patterns: _finish_cover_locally(patterns, pick_numbers), _PICKS
            )
            new_picks = picks_table.append(
                pick_no,
                local_picks.unionByName(
                    _pick_next_terms(distributed_patterns, pick_no)
                ),
            )
            if large_categories.isEmpty():
                break
            latest_picks = broadcast_if_small(
                new_picks.filter(col("pick_no") == pick_no)
            )
            remaining = distributed_patterns.join(latest_picks, "category").filter(
                "NOT array_contains(tokens, term)"
            )
            uncovered = replace_materialized(
                uncovered, remaining.select(uncovered.columns)
            )
    release(uncovered)
    n_covered = F.sum("n_added").over(Window.partitionBy("category").orderBy("pick_no"))
    return picks_table.read().withColumn("n_covered", n_covered)


def term_examples(
    reviews: DataFrame, selection: DataFrame, n_examples: int = 3
) -> DataFrame:
    """Return the most helpful matching reviews for each selected (category, term) pair."""
    reviews_with_votes = reviews.withColumn("votes", helpful_votes(col("helpful")))
    occurrences = deduplicate_reviews(
        keep_own_selected(reviews_with_votes, selection),
        ["category", "tokens", "votes", "summary"],
    ).withColumn("term", explode("tokens"))
    order = [desc("votes"), asc("review_id")]
    return top_per_group(
        occurrences, ["category", "term"], order, n_examples, name="example_no"
    ).select("category", "term", "example_no", "review_id", "votes", "summary")
