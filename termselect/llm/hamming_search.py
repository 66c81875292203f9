"""Exact top-k search over binary codes."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from termselect.llm.kernels import ragged
from termselect.llm.kernels.multi_index import MultiIndex
from termselect.llm.tasks import apply_kernel, configure_workers
from termselect.sources.scratch import materialize

_MIN_QUERIES_PER_BLOCK = 256


def _pack_sign_bits(vectors: pa.ListArray) -> pa.Array:
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    offsets = ragged.bounds_of((lengths + 7) // 8)
    bits = np.zeros(8 * offsets[-1], bool)
    bits[ragged.concat_ranges(8 * offsets[:-1], lengths)] = (
        vectors.flatten().fill_null(0).to_numpy() > 0
    )
    return ragged.binary_array(np.packbits(bits), offsets).cast(pa.binary())


def sign_code(vector_col: str) -> Column:
    """Quantize a vector to a binary code with one bit per component, set to 1 if it is positive.

    A null or NaN component maps to 0, and a null or empty vector maps to an empty code.
    """
    return apply_kernel(
        _pack_sign_bits, col(vector_col).cast("array<double>"), "BINARY"
    )


def _search_shard(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest rows in one shard. All codes must have the same length."""

    def to_code_matrix(table: pa.Table) -> np.ndarray:
        return ragged.from_binary(table["code"].combine_chunks())[0].reshape(
            len(table), -1
        )

    shard = shard.sort_by("id")
    rows = distances = np.empty((len(queries), 0), np.int64)
    if len(queries) and len(shard):
        rows, distances = MultiIndex(to_code_matrix(shard), k).search(
            to_code_matrix(queries)
        )
    repeated_queries = queries.take(np.repeat(np.arange(len(queries)), rows.shape[1]))
    return pa.table(
        {
            "query_id": repeated_queries["id"],
            "code": repeated_queries["code"],
            "neighbour_id": shard["id"].take(rows.ravel()),
            "distance": distances.ravel().astype(np.int32),
        }
    )


def nearest_codes(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    rows_per_shard: int = 1_000_000,
    queries_per_block: int = 100_000,
    id_col: str = "vec_id",
    code_col: str = "code",
) -> DataFrame:
    """Find the exact ``k`` nearest corpus rows for each query by Hamming distance.

    The corpus is split evenly into shards and the queries into blocks, so heavily duplicated codes
    cause no skew. Each task indexes one shard by code segment and expands the search radius for
    each query in its block until the ``k``-th distance is final. Spark merges the shard results.

    Args:
        queries: An id and a binary code per row. Identical rows are deduplicated.
        corpus: The same columns. Every row is a candidate, including the query's own row,
            duplicates and rows with a null id. Other columns in both tables are ignored.
        k: Neighbours per query. Fewer are returned only if there are not enough candidates.
        rows_per_shard: Approximate number of corpus rows indexed per task.
        queries_per_block: Approximate maximum number of queries per task.
        id_col: The id column in both tables.
        code_col: The code column in both tables. Only codes of equal length are compared, and rows
            with a null or empty code are skipped.

    Returns:
        ``query_id``, 1-based ``rank``, ``neighbour_id`` and ``distance``. Ties are broken by
        ascending id, nulls last. The result is empty if either table is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = corpus.sparkSession
    configure_workers(spark)
    queries = materialize(
        queries.select(id_col, code_col).toDF("id", "code").distinct()
    )
    corpus = materialize(
        corpus.select(id_col, code_col, monotonically_increasing_id()).toDF(
            "id", "code", "no"
        )
    )
    n_queries = queries.count()
    n_shards = max(1, math.ceil(corpus.count() / rows_per_shard))
    blocks_for_parallelism = min(
        spark.sparkContext.defaultParallelism // n_shards,
        n_queries // _MIN_QUERIES_PER_BLOCK,
    )
    n_blocks = max(1, blocks_for_parallelism, math.ceil(n_queries / queries_per_block))
    n_cells = n_shards * n_blocks

    def replicate_and_group(df: DataFrame, cell_ids: Column):
        replicated = df.filter("length(code) > 0").select(
            "id",
            "code",
            length("code").alias("n_bytes"),
            explode(cell_ids).alias("cell"),
        )
        return replicated.repartition(n_cells, "cell", "n_bytes").groupBy(
            "cell", "n_bytes"
        )

    block = pmod(xxhash64("id", "code"), lit(n_blocks))
    shard = pmod(xxhash64("no"), lit(n_shards))
    cogrouped = replicate_and_group(
        queries, sequence(block * n_shards, (block + 1) * n_shards - 1)
    ).cogroup(
        replicate_and_group(corpus, sequence(shard, lit(n_cells - 1), lit(n_shards)))
    )
    query_id_type, neighbour_id_type = (
        dict(df.dtypes)["id"] for df in (queries, corpus)
    )
    candidates = cogrouped.applyInArrow(
        lambda query_block, corpus_shard: _search_shard(query_block, corpus_shard, k),
        f"query_id {query_id_type}, code BINARY, neighbour_id {neighbour_id_type}, distance INT",
    )
    rank_window = Window.partitionBy("query_id", "code").orderBy(
        "distance", asc_nulls_last("neighbour_id")
    )
    ranked = candidates.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select(
        "query_id", "rank", "neighbour_id", "distance"
    )
