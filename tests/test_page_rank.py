"""Tests for PageRank on multiple graphs distributed across partitions."""

import random
from collections import Counter
from itertools import combinations

import pytest

from termselect.operators import graphs
from termselect.operators.evaluation import create_local_dataframe
from tests.comparing import assert_same_rows, rows_of
from tests.traffic import shuffled

EDGES_SCHEMA = "graph INT, a INT, b INT, weight INT"


def test_shuffles_edges_once_and_few_partial_sums_per_node(
    spark, tmp_path, monkeypatch
):
    edges = [
        (graph, a, b, 1) for graph in range(8) for a, b in combinations(range(50), 2)
    ]
    monkeypatch.setattr(graphs, "_EDGES_PER_TASK", len(edges) // 8)
    with shuffled(spark, tmp_path) as shuffle_metrics:
        ranks = rows_of(
            graphs.page_rank(
                create_local_dataframe(spark, edges, EDGES_SCHEMA), 4, ["graph"]
            )
        )
    assert_same_rows(
        ranks, [(graph, node, 49, 1.0) for graph in range(8) for node in range(50)]
    )
    id_mapping_rows, iteration_rows = 10, 3
    assert (
        0
        < shuffle_metrics["rows"]
        < 2 * len(edges) + 400 * (id_mapping_rows + 4 * iteration_rows)
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_scores_are_correct_for_hubs_and_colocated_nodes(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_MAX_POINTS", 1)
    monkeypatch.setattr(graphs, "_EDGES_PER_SHARD", 6)
    monkeypatch.setattr(graphs, "_EDGES_PER_TASK", 40)
    rng, edges = random.Random(0), [(3, 0, 1, 5)]
    for graph in range(3):
        pairs = [(0, leaf) for leaf in range(1, 40)]
        pairs += rng.sample(list(combinations(range(1, 60), 2)), 30)
        edges += [(graph, a, b, rng.randint(1, 9)) for a, b in pairs]
    directed_edges = [
        ((g, x), (g, y), weight)
        for g, a, b, weight in edges
        for x, y in [(a, b), (b, a)]
    ]
    strengths = Counter()
    for src, _, weight in directed_edges:
        strengths[src] += weight
    scores = dict.fromkeys(strengths, 1.0)
    for _ in range(3):
        previous_scores, scores = scores, dict.fromkeys(strengths, 0.15)
        for src, dst, weight in directed_edges:
            scores[dst] += 0.85 * previous_scores[src] * weight / strengths[src]

    ranks = rows_of(
        graphs.page_rank(
            create_local_dataframe(spark, edges, EDGES_SCHEMA), 3, ["graph"]
        )
    )
    assert_same_rows(
        ranks, [(*node, strengths[node], scores[node]) for node in strengths]
    )


def test_empty_edge_list_returns_no_nodes(spark):
    assert (
        rows_of(
            graphs.page_rank(
                create_local_dataframe(spark, [], EDGES_SCHEMA), 1, ["graph"]
            )
        )
        == []
    )
