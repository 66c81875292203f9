"""Tests for ranking, matrix products and graph algorithms against reference implementations."""

import random
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr

from termselect.operators import gram, graphs
from termselect.operators.evaluation import collect_bounded, create_local_dataframe
from termselect.operators.ranking import (
    top_per_group,
    with_row_numbers,
    with_running_total,
)
from tests.brute_force import connected_components
from tests.comparing import assert_same_rows, rows_of, settings

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 7,
}


@pytest.fixture
def skewed(spark):
    """Return unique IDs with a skewed grouping key: most rows have key 0."""
    return spark.range(3000, numPartitions=3).selectExpr(
        "if(id % 5 = 0, id % 4, 0) AS key", "id"
    )


def places(rows):
    row_numbers = Counter()
    for key, value in sorted(rows, reverse=True):
        row_numbers[key] += 1
        yield key, value, row_numbers[key]


@pytest.mark.parametrize("k", [3, 1500], ids=["limited in tasks", "salted"])
def test_top_per_group(skewed, k):
    expected = [row for row in places(rows_of(skewed)) if row[2] <= k]
    assert_same_rows(rows_of(top_per_group(skewed, ["key"], [desc("id")], k)), expected)


def test_row_numbers_are_consecutive_across_partitions(spark, skewed):
    with settings(spark, MANY_PARTITIONS_CONF):
        actual = rows_of(with_row_numbers(skewed, [desc("id")], ["key"]))
    assert_same_rows(actual, places(rows_of(skewed)))


def test_running_totals_accumulate_across_buckets(skewed):
    totals_df = with_running_total(
        skewed, "id", "id", expr("id DIV 70"), ["key"], name="total"
    )
    for key in range(4):
        ids, sums = zip(
            *sorted(rows_of(totals_df.filter(col("key") == key).drop("key")))
        )
        assert list(sums) == list(accumulate(ids))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_gram_matrix_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(gram, "_BLOCK_ENTRIES", 40)
    rng = random.Random(0)
    item_lists = [rng.sample("abcdefghé😀", rng.randint(0, 6)) for _ in range(200)]
    rows = [(items, [rng.randint(-2, 3) for _ in items]) for items in item_lists]
    counts, sums = Counter(), Counter()
    for row in rows:
        for (a, x), (b, y) in product(zip(*row), repeat=2):
            counts[a, b] += 1
            sums[a, b] += x * y

    df = create_local_dataframe(spark, rows, "items ARRAY<STRING>, x ARRAY<INT>")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        cells = rows_of(gram.gram_matrix(df, "items", ["x"]))
    assert_same_rows(
        cells, [(*pair, counts[pair], float(sums[pair])) for pair in counts]
    )
    assert rows_of(gram.gram_matrix(df.filter("size(items) = 0"), "items")) == []


def test_connected_components_of_long_path_star_and_cycle(spark):
    path_nodes = random.Random(0).sample(range(200), 200)
    edges = list(zip(path_nodes, path_nodes[1:]))
    edges += [(700, leaf) for leaf in range(600, 700)]
    edges += [(801, 802), (802, 803), (803, 801), (900, 901), (901, 900)]
    components_df = graphs.connected_components(
        create_local_dataframe(spark, edges, "a INT, b INT")
    )
    assert_same_rows(rows_of(components_df), connected_components(edges).items())


def test_page_rank_with_sharded_hub(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_EDGES_PER_SHARD", 4)
    edges = [(0, leaf, leaf) for leaf in range(1, 30)] + [(3, 4, 9), (30, 31, 2)]
    weights = np.zeros((32, 32))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    strengths = weights.sum(axis=0)
    scores = np.ones(32)
    for _ in range(7):
        scores = 0.15 + 0.85 * weights @ (scores / strengths)

    ranks_df = graphs.page_rank(
        create_local_dataframe(spark, edges, "a INT, b INT, weight INT"), iterations=7
    )
    assert_same_rows(rows_of(ranks_df), zip(range(32), map(int, strengths), scores))
