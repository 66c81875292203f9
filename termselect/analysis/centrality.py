"""Keyword extraction by centrality in a term adjacency graph. Needs no comparison category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, greatest, least

from termselect.operators.graphs import page_rank
from termselect.operators.tokens import explode_token_pairs


def count_adjacent_terms(documents: DataFrame) -> DataFrame:
    """Count how often two distinct terms are adjacent in each category, as an edge ``weight``."""
    endpoints = least("term", "next_term").alias("a"), greatest(
        "term", "next_term"
    ).alias("b")
    return (
        explode_token_pairs(documents, keep=["category"])
        .filter("term != next_term")
        .groupBy("category", *endpoints)
        .agg(count("*").alias("weight"))
    )


def term_centrality(documents: DataFrame, iterations: int = 20) -> DataFrame:
    """Run TextRank (Mihalcea and Tarau, 2004) on each category's term adjacency graph."""
    ranked = page_rank(count_adjacent_terms(documents), iterations, graph=["category"])
    return ranked.selectExpr(
        "category", "node AS term", "strength", "score AS centrality"
    )
