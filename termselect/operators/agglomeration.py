"""Agglomerative clustering that always merges the two groups with the highest cosine similarity.

A group's vector is the sum of its members' vectors, so only the table of dot products is needed.
That table stays distributed. Each iteration collects the products of a bounded set of candidate
groups and merges them on the driver, then Spark validates every step against all other groups.
Steps are accepted until a pair involving a non-candidate group would have been merged first, so
the result exactly matches the naive algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    struct,
)

from termselect.operators.evaluation import runs_in_tasks, create_local_dataframe
from termselect.operators.shuffles import broadcast_if_small
from termselect.sources.scratch import (
    materialize,
    materialized,
    release,
    new_scratch_path,
    replace_materialized,
)
from termselect.sources.stored_tables import AppendTable

GROUPS_PER_TURN = 1000

_MERGES = "merge_no INT, group_a STRING, group_b STRING, cosine DOUBLE, size INT"
# Merge priority: the negated squared cosine, then the sorted group names. The lowest merges first.
_CLAIM = "remoteness DOUBLE, low STRING, high STRING"


class _MergeStep(NamedTuple):
    """A merge of the group at index ``b`` into the group at index ``a``.

    ``claim`` is the merge priority. ``square`` and ``size`` are the merged group's squared norm
    and member count.
    """

    claim: tuple[float, str, str]
    a: int
    b: int
    square: float
    size: int


def _merge_locally(
    names: list[str], sizes: list[int], products: np.ndarray
) -> list[_MergeStep]:
    """Merge groups in memory until one remains. The input must be sorted by name."""
    sq_norms = np.diag(products).copy()
    is_active = np.ones(len(names), bool)
    sq_cosines = products**2 / np.outer(sq_norms, sq_norms)
    np.fill_diagonal(sq_cosines, -1)
    steps = []
    for _ in names[1:]:
        a, b = divmod(int(sq_cosines.argmax()), len(names))
        priority = -float(sq_cosines[a, b]), names[a], names[b]
        sq_norms[a] += 2 * products[a, b] + sq_norms[b]
        products[a] = products[:, a] = products[a] + products[b]
        sizes[a], is_active[b] = sizes[a] + sizes[b], False
        updated = np.where(is_active, products[a] ** 2 / (sq_norms[a] * sq_norms), -1)
        sq_cosines[a] = sq_cosines[:, a] = updated
        sq_cosines[a, a] = sq_cosines[b] = sq_cosines[:, b] = -1
        steps.append(_MergeStep(priority, a, b, float(sq_norms[a]), sizes[a]))
    return steps


@runs_in_tasks
def _best_external_similarities(
    candidates: pa.Table, steps: list[_MergeStep], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each batch of external groups, yield its best merge with a candidate before each step."""
    names = candidates["item"].to_pylist()
    for batch in (unsorted.sort_by("item") for unsorted in batches):
        external_names, sq_norms = batch["item"].to_pylist(), batch["square"].to_numpy()
        other_names, values = batch["cells"].flatten().flatten()
        parent_indices = batch["cells"].value_parent_indices()
        products = np.zeros((len(names), len(external_names)))
        products[pc.index_in(other_names, candidates["item"]), parent_indices] = values

        def get_best_priority(index: int, sq_norm: float) -> tuple[float, str, str]:
            sq_cosines = products[index] ** 2 / (sq_norm * sq_norms)
            return -sq_cosines.max(), *sorted(
                [names[index], external_names[sq_cosines.argmax()]]
            )

        priorities = dict(
            enumerate(map(get_best_priority, count(), candidates["square"].to_pylist()))
        )
        best = []
        for step_no, step in enumerate(steps):
            best.append((step_no, *min(priorities.values())))
            products[step.a] += products[step.b]
            priorities[step.a] = get_best_priority(step.a, step.square)
            del priorities[step.b]
        yield pa.record_batch(
            list(map(list, zip(*best))), ["step", "remoteness", "low", "high"]
        )


def _pairwise_similarities(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the merge priority ``claim`` to each ``item``/``other`` pair with a non-zero product."""
    sq_norms = broadcast_if_small(groups.select("item", "square"))
    neg_sq_cosine = "-(product * product / (square * other_square))"
    return (
        entries.filter("item != other")
        .join(sq_norms, "item")
        .join(sq_norms.toDF("other", "other_square"), "other")
        .withColumn(
            "claim",
            expr(f"({neg_sq_cosine}, least(item, other), greatest(item, other))"),
        )
    )


def _select_candidate_groups(groups: DataFrame, priorities: DataFrame) -> pa.Table:
    """Collect the groups with the best merge priorities.

    The first group by name is always included, as it wins the tie when all similarities are zero.
    """
    best = groups.join(
        priorities.groupBy("item").agg(F.min("claim").alias("claim")), "item", "left"
    )
    is_first = col("item") == groups.select(F.min("item")).scalar()
    order_by = desc("is_first"), asc_nulls_last("claim"), "item"
    candidates = (
        best.withColumn("is_first", is_first).sort(*order_by).limit(GROUPS_PER_TURN)
    )
    return candidates.toArrow().select(groups.columns).sort_by("item")


def _next_safe_merges(entries: DataFrame, groups: DataFrame) -> list[_MergeStep]:
    """Return the next globally valid merges: at least one if two or more groups remain."""
    priorities = _pairwise_similarities(entries, groups)
    candidates = _select_candidate_groups(groups, priorities)
    names = broadcast(entries.sparkSession.createDataFrame(candidates.select(["item"])))
    candidate_entries = entries.join(names.toDF("other"), "other")
    collected = candidate_entries.join(names, "item").toArrow()
    products = np.zeros((len(candidates),) * 2)
    indices = (
        pc.index_in(collected[column], candidates["item"]).to_numpy()
        for column in ("item", "other")
    )
    products[tuple(indices)] = collected["product"]
    steps = _merge_locally(
        candidates["item"].to_pylist(), candidates["size"].to_pylist(), products
    )
    if len(candidates) < GROUPS_PER_TURN:
        return steps

    external_pairs = priorities.join(names, "item", "anti").join(
        names.toDF("other"), "other", "anti"
    )
    best_external = external_pairs.select(F.min("claim")).first()[0] or (1.0,)
    entries_by_item = candidate_entries.groupBy("item").agg(
        expr("collect_list((other, product)) AS cells")
    )
    best_cross_pairs = dict(
        groups.join(names, "item", "anti")
        .join(entries_by_item, "item", "left")
        .mapInArrow(
            partial(_best_external_similarities, candidates, steps),
            f"step BIGINT, {_CLAIM}",
        )
        .groupBy("step")
        .agg(F.min(struct("remoteness", "low", "high")))
        .collect()
    )
    thresholds = (
        min(best_external, best_cross_pairs.get(step_no, (1.0,))) for step_no in count()
    )
    return list(takewhile(lambda step: step.claim < next(thresholds), steps))


def _relabel_merged_groups(
    df: DataFrame, steps: list[_MergeStep], *columns: str
) -> DataFrame:
    """Replace each merged group's name with the name of its final group after all steps."""
    roots: dict[str, str] = {}
    for _, low, high in (step.claim for step in reversed(steps)):
        roots[high] = roots.get(low, low)
    mapping = create_local_dataframe(
        df.sparkSession, list(roots.items()), "name STRING, heir STRING"
    )
    for column in columns:
        joined = df.join(broadcast(mapping.toDF(column, "heir")), column, "left")
        df = joined.withColumn(column, coalesce("heir", column)).drop("heir")
    return df


def merge_by_cosine(products: DataFrame) -> DataFrame:
    """Cluster non-negative vectors, given the dot ``product`` of each ``item`` and ``other``.

    Each group is named after its first item, and ties are broken by ascending name. Returns
    ``merge_no`` (1-based), ``group_a``, ``group_b``, their ``cosine`` and the merged ``size``.
    """
    spark = products.sparkSession
    merges = AppendTable(spark, new_scratch_path(spark, "merges"), _MERGES)
    entries = materialize(products.select("item", "other", "product"))
    sizes = entries.filter("item = other").selectExpr("item", "1 AS size")
    n_done, n_merges = 0, sizes.count() - 1
    while n_done < n_merges:
        sq_norms = entries.filter("item = other").selectExpr(
            "item", "product AS square"
        )
        with materialized(sq_norms.join(sizes, "item")) as groups:
            steps = _next_safe_merges(entries, groups)
        rows = [
            (merge_no, *step.claim[1:], abs(step.claim[0]) ** 0.5, step.size)
            for merge_no, step in enumerate(steps, n_done + 1)
        ]
        merges.append(n_done, create_local_dataframe(spark, rows, _MERGES).coalesce(1))
        n_done += len(steps)
        if n_done < n_merges:
            merged = _relabel_merged_groups(sizes, steps, "item").groupBy("item")
            sizes = replace_materialized(sizes, merged.agg(F.sum("size").alias("size")))
            merged = _relabel_merged_groups(entries, steps, "item", "other").groupBy(
                "item", "other"
            )
            entries = replace_materialized(
                entries, merged.agg(F.sum("product").alias("product"))
            )
    release(entries, sizes)
    return merges.read()
