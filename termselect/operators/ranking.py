"""Ranking and row numbering without shuffling a large group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from termselect.sources.scratch import materialize

_N_SALTS = 1024


def _keep_top_k(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    name: str,
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(name, rank).filter(col(name) <= k)


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Return each group's top ``k`` rows by ``order_by``, with a 1-based rank in column ``name``.

    Each task emits only its local top ``k`` rows per group, so a large group shuffles no more
    data than a small one. Spark does this itself for small ``k``. Above its window group limit
    threshold, the groups are salted and ranked in two stages.
    """
    if k < 1:
        raise ValueError(f"the number of rows to keep must be at least 1, not {k}")
    if not group_by:
        df = df.orderBy(*order_by).limit(k)
    elif k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted = df.withColumn("_salt", pmod(xxhash64(*df.columns), lit(_N_SALTS)))
        df = _keep_top_k(salted, [*group_by, "_salt"], order_by, k, "_place").drop(
            "_salt", "_place"
        )
    return _keep_top_k(df, group_by, order_by, k, name)


def _with_offsets(slices: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Replace each slice's ``_size`` with ``_offset``, the exclusive prefix sum in its group."""
    running_total = F.sum("_size").over(Window.partitionBy(*group_by).orderBy("_slice"))
    return slices.withColumn("_offset", running_total - col("_size")).drop("_size")


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column],
    group_by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add 1-based row numbers within groups of any size.

    Rows are range-partitioned, sorted and numbered within each partition, so only the partition
    sizes go through a window. The sorted rows are materialized first, because range boundaries
    are sampled and could change if a lost partition were recomputed.
    """
    sliced = materialize(
        df.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    keys = [*group_by, "_slice"]
    slices = sliced.groupBy(*keys).agg(
        count("*").alias("_size"), F.min("_id").alias("_first")
    )
    row_number = expr("_offset + (_id - _first) + 1").alias(name)
    return sliced.join(_with_offsets(slices, group_by), keys).select(
        *df.columns, row_number
    )


def with_running_total(
    df: DataFrame,
    value: str,
    order_by: str | Column,
    slice_key: Column,
    group_by: Sequence[str],
    name: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Add the running sum of ``value`` within each group, ascending by the unique key ``order_by``.

    ``slice_key`` is an order-preserving bucketing of ``order_by``, such as a digest's prefix. It
    splits groups into slices that are summed in parallel. ``df`` is scanned twice. If
    ``n_partitions`` is set, rows are repartitioned first so a computed sort key is not shuffled.
    """
    keys = [*group_by, "_slice"]
    sliced = df.withColumn("_slice", slice_key)
    slices = sliced.groupBy(*keys).agg(F.sum(value).alias("_size"))
    offsets = _with_offsets(slices, group_by)
    if n_partitions:
        sliced = sliced.repartition(n_partitions, *keys)
        offsets = offsets.repartition(n_partitions, *keys)
    return (
        sliced.withColumn(
            "_inside", F.sum(value).over(Window.partitionBy(*keys).orderBy(order_by))
        )
        .join(offsets, keys)
        .select(*df.columns, expr("_offset + _inside").alias(name))
    )
