"""Iterative graph algorithms. Materializing truncates lineage and tolerates executor loss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    least,
    lit,
    row_number,
    shiftright,
    xxhash64,
)

from termselect.operators.ranking import with_running_total
from termselect.operators.shuffles import (
    broadcast_if_small,
    join_aggregate,
    compute_num_partitions,
)
from termselect.sources.scratch import materialize, release, replace_materialized

_ITERATIONS_PER_TABLE = 4
_EDGES_PER_TASK = 2_000_000
_EDGES_PER_SHARD = 4096
_MAX_SHARDS = 1000
_MAX_POINTS = 2**48

# Hubs (high-degree nodes) and nodes with hash collisions need an ID lookup, so keep both rare.
_MAX_HUBS = 8000
_EXPECTED_CLASHES = 8000


def _with_min_neighbour(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Add ``smallest``, the minimum of ``node`` and its neighbours, to ``(node, other)`` edges."""
    minimums = neighbours.groupBy("node").agg(
        F.min(least("node", "other")).alias("smallest")
    )
    return join_aggregate(edges, minimums, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    reversed_edges = edges.selectExpr("other AS node", "node AS other")
    joined = _with_min_neighbour(reversed_edges, edges.unionByName(reversed_edges))
    return joined.selectExpr("other AS node", "smallest AS other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    joined = _with_min_neighbour(edges, edges)
    return joined.selectExpr(
        "if(other = smallest, node, other) node", "smallest other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (node, is_larger)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("any(is_larger) AND count(*) > 1").alias("moves")
    )
    return nodes.filter("moves").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge table with its ``component`` (smallest member).

    Alternates the large-star and small-star steps of Kiveris et al. (2014), so even long chains
    converge in few iterations and no component has to be collected into a single task.
    """
    stars = materialize(
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
    )
    while not _is_star_forest(stars):
        stars = replace_materialized(stars, _small_star(_large_star(stars)))
    roots = stars.selectExpr("other AS node", "other").distinct()
    return stars.unionByName(roots).withColumnRenamed("other", "component")


def _graph_key(graph: Sequence[str]) -> Column:
    return xxhash64(lit(0), *graph).alias("_graph")


def _with_id_ranges(
    df: DataFrame, id_ranges: DataFrame, graph: Sequence[str]
) -> DataFrame:
    return df.select("*", _graph_key(graph)).join(
        broadcast_if_small(id_ranges), "_graph"
    )


def _allocate_id_ranges(
    edges: DataFrame, graph: Sequence[str], slots_per_edge: int
) -> DataFrame:
    """Allocate each graph a contiguous ID range (``_start``, ``_width``) sized by edge count."""
    widths = edges.groupBy(_graph_key(graph)).agg(
        expr(f"count(*) * {slots_per_edge} _width")
    )
    ends = with_running_total(
        widths, "_width", "_graph", shiftright("_graph", 54), [], "_stop"
    )
    return ends.selectExpr("_graph", "_stop - _width AS _start", "_width")


def _hash_node_to_range(node_col: str) -> Column:
    """Hash a node to a slot in its graph's ID range."""
    return expr(f"_start + pmod(xxhash64({node_col}), _width)")


def _assign_node_ids(
    edges: DataFrame,
    id_ranges: DataFrame,
    graph: Sequence[str],
    n_slots: int,
    shard_size: int,
) -> DataFrame:
    """Compute each node's ``strength`` and a unique ``id``, which is usually its hash slot.

    ``id DIV n_slots`` encodes a hub's extra shard count and disambiguates hash collisions.
    """
    extra_shards = expr(
        f"least(count(*) DIV {shard_size}, {_MAX_SHARDS - 1}) AS extra_shards"
    )
    nodes = (
        edges.selectExpr(*graph, "explode(array(a, b)) AS node", "weight")
        .groupBy(*graph, "node")
        .agg(F.sum("weight").alias("strength"), extra_shards)
    )
    collision_index = (
        row_number().over(Window.partitionBy("id").orderBy(*graph, "node")) - 1
    )
    id_offset = (collision_index * _MAX_SHARDS + col("extra_shards")) * n_slots
    return (
        _with_id_ranges(nodes, id_ranges, graph)
        .withColumn("id", _hash_node_to_range("node"))
        .select(*graph, "node", "strength", (id_offset + col("id")).alias("id"))
    )


def _build_directed_edges(
    edges: DataFrame,
    nodes: DataFrame,
    id_ranges: DataFrame,
    graph: Sequence[str],
    n_slots: int,
) -> DataFrame:
    """Emit each edge in both directions, from ``sender`` to ``id``. Most IDs need no lookup."""
    lookup = nodes.filter(col("id") >= n_slots).drop("strength")
    not_null = " AND ".join(f"{name} IS NOT NULL" for name in [*graph, "a", "b"])
    indexed_edges = _with_id_ranges(edges.filter(not_null), id_ranges, graph)
    for end in ("a", "b"):
        indexed_edges = (
            indexed_edges.withColumn(end, col(end).cast(nodes.schema["node"].dataType))
            .join(
                broadcast_if_small(lookup.toDF(*graph, end, f"{end}_id")),
                [*graph, end],
                "left",
            )
            .withColumn(f"{end}_id", coalesce(f"{end}_id", _hash_node_to_range(end)))
        )
    return indexed_edges.selectExpr(
        "stack(2, a_id, b_id, b_id, a_id) AS (sender, id)", "weight"
    )


def page_rank(
    edges: DataFrame, iterations: int, graph: Sequence[str] = (), damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank on undirected graphs, with all scores initialized to 1.

    Args:
        edges: ``a``, ``b`` and a positive ``weight``, with each edge listed once.
        iterations: Number of synchronous score updates.
        graph: Columns that group the edges into separate graphs.
        damping: Fraction of a score that is propagated to neighbours.

    Returns:
        The ``graph`` columns, ``node``, its weighted degree as ``strength``, and ``score``.

    Edges are partitioned once and cached, so iterations shuffle only scores and partial sums.
    Each graph spans as few partitions as its size allows, which limits the partial sums per node.
    A hub's edges are sharded to avoid skew, and its score is replicated to every shard.
    """
    edges = materialize(edges)
    n_edges = max(edges.count(), 1)
    n_partitions = compute_num_partitions(edges.sparkSession, n_edges, _EDGES_PER_TASK)
    slots_per_edge = min(2 * n_edges // _EXPECTED_CLASHES, _MAX_POINTS // n_edges) + 1
    n_slots = n_edges * slots_per_edge
    shard_size = max(_EDGES_PER_SHARD, 2 * n_edges // _MAX_HUBS)
    id_ranges = materialize(_allocate_id_ranges(edges, graph, slots_per_edge))
    nodes = materialize(_assign_node_ids(edges, id_ranges, graph, n_slots, shard_size))

    base_partition = f"sender % {n_slots} DIV {n_slots // n_partitions + 1}"
    n_shards = f"least(sender DIV {n_slots} % {_MAX_SHARDS} + 1, {n_partitions})"

    def repartition(df: DataFrame, shard_expr: str) -> DataFrame:
        task = expr(f"int(({base_partition} + shard) % {n_partitions})")
        sharded = (
            df.selectExpr("*", f"{shard_expr} AS shard")
            .withColumn("task", task)
            .drop("shard")
        )
        return sharded.repartitionById(n_partitions, "task")

    def join_on_sender(
        links: DataFrame, node_values: DataFrame, value_col: str
    ) -> DataFrame:
        senders = node_values.selectExpr("id AS sender", value_col)
        replicated = repartition(senders, f"explode(sequence(0, {n_shards} - 1))")
        return links.join(replicated.hint("shuffle_hash"), ["task", "sender"])

    directed = _build_directed_edges(edges, nodes, id_ranges, graph, n_slots)
    links = (
        join_on_sender(
            repartition(directed, f"pmod(xxhash64(id), {n_shards})"), nodes, "strength"
        )
        .selectExpr("task", "sender", "id", "weight / strength AS share")
        .persist()
    )
    new_score = 1 - damping + damping * F.sum(col("score") * col("share"))
    try:
        # Populate the cache first, or Spark will not know its partitioning and will reshuffle it.
        links.count()
        checkpoint = scores = nodes.selectExpr("id", "1D AS score")
        for iteration in range(1, iterations + 1):
            scores = (
                join_on_sender(links, scores, "score")
                .groupBy("id")
                .agg(new_score.alias("score"))
            )
            if iteration % _ITERATIONS_PER_TABLE == 0 or iteration == iterations:
                checkpoint = scores = replace_materialized(checkpoint, scores)
    finally:
        links.unpersist()
        release(edges, id_ranges)
    return nodes.join(scores, "id").drop("id")
