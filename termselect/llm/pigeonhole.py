"""Link 64-bit fingerprints within a small Hamming distance, following Manku et al. (2007).

Each fingerprint is split into blocks of bits. Fingerprints within distance ``d`` differ in at most
``d`` blocks, so joining on every combination of all but ``d`` blocks finds every matching pair.
"""

from __future__ import annotations

import math
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from termselect.llm.rows import lookup
from termselect.llm.tasks import configure_workers
from termselect.operators.shuffles import compute_num_partitions
from termselect.sources.scratch import materialize, materialized

MAX_JOINED_BUCKET = 32
ROWS_PER_SALT = 4096

_CHANCE_BUCKET_SIZE = 8
_MAX_MASKS = 256
_PROBES_AT_ONCE = 32
_MIDPOINTS_PER_TASK = 10_000_000


def block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bitmasks such that any pair within ``max_distance`` matches under at least one.

    More blocks require more masks but give longer join keys. The block count is chosen to limit
    random collisions between unrelated fingerprints. It does not affect which pairs are linked.
    """
    n_key_blocks = 2
    while (
        n_fingerprints
        > _CHANCE_BUCKET_SIZE * 2 ** (64 * n_key_blocks / (n_key_blocks + max_distance))
        and math.comb(n_key_blocks + 1 + max_distance, max_distance) <= _MAX_MASKS
    ):
        n_key_blocks += 1
    n_blocks = n_key_blocks + max_distance
    bit_offsets = [64 * block // n_blocks for block in range(n_blocks + 1)]
    blocks = [2**stop - 2**start for start, stop in pairwise(bit_offsets)]
    masks = [sum(key_blocks) for key_blocks in combinations(blocks, n_key_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _spanning_links(tile: pa.Table, max_distance: int) -> pa.Table:
    """Return the edges of a spanning forest over fingerprint pairs within ``max_distance``."""
    unvisited = tile["fingerprint"].to_numpy().view(np.uint64)
    roots, members = [unvisited[:0]], [unvisited[:0]]
    while len(unvisited):
        component = unvisited[:1]
        unvisited = unvisited[1:]
        n_probed = 0
        while n_probed < len(component) and len(unvisited):
            probes = component[n_probed : n_probed + _PROBES_AT_ONCE]
            is_neighbour = (
                np.bitwise_count(probes[:, None] ^ unvisited) <= max_distance
            ).any(axis=0)
            component = np.append(component, unvisited[is_neighbour])
            unvisited = unvisited[~is_neighbour]
            n_probed += len(probes)
        roots.append(np.repeat(component[0], len(component) - 1))
        members.append(component[1:])
    return pa.table(
        [np.concatenate(endpoints).view(np.int64) for endpoints in (roots, members)],
        ["a", "b"],
    )


def _link_small_buckets(entries_df: DataFrame, max_distance: int) -> DataFrame:
    left_df, right_df = (
        entries_df.selectExpr("bucket", f"fingerprint AS {alias}") for alias in "ab"
    )
    return left_df.join(right_df, "bucket").filter(
        f"a < b AND bit_count(a ^ b) <= {max_distance}"
    )


def _link_skewed_buckets(entries_df: DataFrame, max_distance: int) -> DataFrame:
    """Salt each bucket and link the fingerprints of each pair of salts independently."""
    n_salts = ceil(col("size") / ROWS_PER_SALT)
    salt = pmod(xxhash64("fingerprint"), n_salts)
    # Pair each salt with every other. A self-pair is only needed when the bucket has one salt.
    salt_offsets = sequence(least(lit(1), n_salts - 1), n_salts - 1)
    paired_salt = (salt + col("step")) % n_salts
    tiles_df = entries_df.withColumn("step", explode(salt_offsets)).select(
        "fingerprint",
        "bucket",
        least(salt, paired_salt).alias("low"),
        greatest(salt, paired_salt).alias("high"),
    )
    return tiles_df.groupBy("bucket", "low", "high").applyInArrow(
        lambda tile: _spanning_links(tile, max_distance), "a BIGINT, b BIGINT"
    )


def _largest_tiled_bucket(n_midpoints: int, n_masks: int) -> int:
    """Return the largest bucket size where tiling replicates no more rows than midpoints would."""
    return ROWS_PER_SALT * (n_midpoints // n_masks + 1)


def _link_at_midpoints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints via shared midpoints, found by flipping up to half ``max_distance`` bits.

    Two fingerprints are linked only if they are within ``max_distance``. All fingerprints at a
    midpoint link to one representative. The number of rows per midpoint is bounded by the number
    of midpoints per fingerprint.
    """
    midpoints_df = fingerprints_df.selectExpr(
        "fingerprint", "fingerprint AS midpoint", "-1 AS bit"
    )
    # Flip bits in ascending order; 64 is the sentinel for no further flips.
    for _ in range(math.ceil(max_distance / 2)):
        exploded_df = midpoints_df.withColumn(
            "bit", expr("explode(sequence(least(bit + 1, 64), 64))")
        )
        flip_mask = expr("if(bit < 64, shiftleft(1L, bit), 0)")
        midpoints_df = exploded_df.withColumn(
            "midpoint", col("midpoint").bitwiseXOR(flip_mask)
        )
    # Half of an odd distance is rounded up, so only a fingerprint with an unused flip is
    # guaranteed to be within max_distance of all others at the midpoint.
    is_close_to_all = col("bit") == 64 if max_distance % 2 else lit(True)
    representative = F.min(when(is_close_to_all, col("fingerprint"))).over(
        Window.partitionBy("midpoint")
    )
    return (
        midpoints_df.select(representative, "fingerprint")
        .toDF("a", "b")
        .filter("a != b")
    )


def link_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Materialize edges ``a``, ``b`` with the same components as all pairs within ``max_distance``.

    ``fingerprints_df`` must be materialized and deduplicated on ``fingerprint``. Small buckets are
    self-joined and filtered by distance. Skewed buckets, caused by large clusters of
    near-duplicates, are processed in bounded-size tiles that each emit a spanning forest instead
    of all pairs. The tile count is quadratic in the bucket size, so midpoint expansion is used
    whenever tiling could replicate a fingerprint more often. This keeps the work linear for any
    cluster size.
    """
    spark = fingerprints_df.sparkSession
    configure_workers(spark)
    masks = block_masks(fingerprints_df.count(), max_distance)
    n_midpoints = sum(math.comb(64, n) for n in range(math.ceil(max_distance / 2) + 1))
    max_tiled_size = _largest_tiled_bucket(n_midpoints, len(masks))
    bucket_keys = array(*(col("fingerprint").bitwiseAND(mask) for mask in masks))
    entries_df = fingerprints_df.select(
        "fingerprint", explode(bucket_keys).alias("bucket")
    )
    bucket_sizes_df = (
        entries_df.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    with (
        materialized(bucket_sizes_df) as candidate_buckets_df,
        materialized(
            entries_df.join(lookup(candidate_buckets_df), "bucket")
        ) as candidates_df,
    ):
        is_small = col("size") <= MAX_JOINED_BUCKET
        small_links_df = _link_small_buckets(
            candidates_df.filter(is_small), max_distance
        ).select("a", "b")
        is_oversized = col("size") > max_tiled_size
        skewed_links_df = _link_skewed_buckets(
            candidates_df.filter(~is_small & ~is_oversized), max_distance
        )
        links_df = small_links_df.union(skewed_links_df)
        if (
            n_oversized_entries := candidate_buckets_df.filter(is_oversized)
            .agg(F.sum("size"))
            .first()[0]
        ):
            n_partitions = compute_num_partitions(
                spark, n_oversized_entries * n_midpoints, _MIDPOINTS_PER_TASK
            )
            repartitioned_df = (
                candidates_df.filter(is_oversized)
                .select("fingerprint")
                .repartition(n_partitions, "fingerprint")
            )
            links_df = links_df.union(
                _link_at_midpoints(repartitioned_df.distinct(), max_distance)
            )
        return materialize(links_df.distinct())
