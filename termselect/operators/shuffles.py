"""Join and partitioning helpers that broadcast small tables and mitigate key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    expr,
    inline_outer,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

MAX_BROADCAST_ROWS = 20_000
MAX_BROADCAST_BYTES = 16 * 2**20

_MIN_ROWS_PER_TASK = 20_000
_MAX_TASKS = 100_000
_ROWS_PER_TILE_SIDE = 500
_BITMAP_WORDS = 2**20


def compute_num_partitions(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Return a partition count targeting ``rows_per_task``, increased if cores would be idle."""
    min_partitions = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK
    )
    return max(1, min_partitions, min(n_rows // rows_per_task, _MAX_TASKS))


def prepare_skewed_join(lookup: DataFrame) -> DataFrame:
    """Prepare a large lookup table for a join whose other side may have skewed keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. An aggregate would carry its own partitioning into the join, so it is rebalanced.
    """
    return lookup.hint("rebalance")


def join_aggregate(
    df: DataFrame, aggregate: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join ``df`` to an aggregate over the same keys, allowing skewed partitions to be split."""
    return df.join(prepare_skewed_join(aggregate), list(join_keys))


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Broadcast a lookup table if it is small, otherwise fall back to ``prepare_skewed_join``.

    The broadcast reuses the rows collected for the size check, so a small table is computed once.
    """
    collected = lookup.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if (
        collected.num_rows > MAX_BROADCAST_ROWS
        or collected.nbytes > MAX_BROADCAST_BYTES
    ):
        return prepare_skewed_join(lookup)
    return broadcast(lookup.sparkSession.createDataFrame(collected, lookup.schema))


def _build_key_bitmap(keys: DataFrame) -> tuple[DataFrame, Column]:
    """Build a broadcast bitmap of key hashes and a join condition that tests a row's bit."""
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) != 0)
    return broadcast(bitmap), is_set


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows matching ``keys``, plus some false positives, without shuffling ``df``.

    Broadcasts a bounded-size bitmap of key hashes (a single-hash Bloom filter). With a million
    keys, the false positive rate is about 1 in 70.
    """
    return df.join(*_build_key_bitmap(keys), "semi")


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches (see ``prefilter_by_keys``) and definite non-matches."""
    bitmap, is_set = _build_key_bitmap(keys)
    return df.join(bitmap, is_set, "semi"), df.join(bitmap, is_set, "anti")


def sparse_left_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join ``df`` to a materialized lookup table that matches few of its rows.

    The join key must have the same type on both sides. If the lookup is too large to broadcast,
    ``df`` is scanned twice and only possible matches (see ``prefilter_by_keys``) are shuffled.
    """
    if lookup.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast_if_small(lookup), key, "left")
    bitmap, is_set = _build_key_bitmap(lookup.select(key))
    matches = collect_list(struct(*lookup.drop(key).columns)).alias("_matches")
    return (
        df.join(bitmap, is_set, "semi")
        .join(prepare_skewed_join(lookup.groupBy(key).agg(matches)), key, "left")
        .unionByName(df.join(bitmap, is_set, "anti"), allowMissingColumns=True)
        .select("*", inline_outer("_matches"))
        .drop("_matches")
    )


def tiled_cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cross join two tables, for reports that need the full Cartesian product.

    The join runs in tiles of bounded size, so neither table is broadcast or collected.
    """
    n_left, n_right = (df.count() // _ROWS_PER_TILE_SIDE + 1 for df in (left, right))

    def replicate(
        df: DataFrame, axis: str, n_buckets: int, copy_axis: str, n_copies: int
    ) -> DataFrame:
        bucketed = df.withColumn(axis, pmod(xxhash64(*df.columns), lit(n_buckets)))
        replicas = bucketed.withColumn(
            copy_axis, expr(f"explode(sequence(0L, {n_copies - 1}L))")
        )
        return replicas.repartition(
            min(n_left * n_right, _MAX_TASKS), "_down", "_across"
        )

    left_tiles = replicate(left, "_down", n_left, "_across", n_right)
    right_tiles = replicate(right, "_across", n_right, "_down", n_left).hint(
        "shuffle_hash"
    )
    return left_tiles.join(right_tiles, ["_down", "_across"]).drop("_down", "_across")
