"""Gram matrix computation for a tall sparse matrix.

The input is either reviews by dictionary terms, or terms by categories. In both cases only the
number of rows grows with the corpus. Each task multiplies its own rows and emits partial sums,
so rows are never exploded into pairs for a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from termselect.operators.evaluation import runs_in_tasks

_BLOCK_ENTRIES = 2_000_000


def _multiply_block(block: pa.Table) -> pa.RecordBatch:
    """Compute a block's partial Gram matrix, one column at a time.

    Each entry is multiplied by itself and by the entries that follow it in its row.
    """
    items, *value_lists = (column.combine_chunks() for column in block.columns)
    encoded = items.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    values = [column.flatten().to_numpy() for column in value_lists]
    lengths = items.value_lengths().to_numpy()
    remaining_in_row = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes))
    indices_by_column = np.split(np.argsort(codes), np.cumsum(np.bincount(codes))[:-1])

    entries = []
    for code, indices in enumerate(indices_by_column):
        spans = remaining_in_row[indices]
        other_indices = np.repeat(
            indices - np.cumsum(spans) + spans, spans
        ) + np.arange(spans.sum())
        other_codes = codes[other_indices]
        counts = np.bincount(other_codes)
        nonzero = np.flatnonzero(counts)
        sums = [
            np.bincount(
                other_codes, value[other_indices] * np.repeat(value[indices], spans)
            )[nonzero]
            for value in values
        ]
        entries.append([np.full(len(nonzero), code), nonzero, counts[nonzero], *sums])
    first, second, *totals = map(np.concatenate, zip(*entries))
    columns = [encoded.dictionary.take(first), encoded.dictionary.take(second), *totals]
    return pa.record_batch(
        columns, ["item", "other", "n_both", *block.column_names[1:]]
    )


@runs_in_tasks
def _multiply_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, n_entries = [], 0
    for batch in batches:
        block.append(batch)
        n_entries += len(batch.column(0).flatten())
        if n_entries >= _BLOCK_ENTRIES:
            yield _multiply_block(pa.Table.from_batches(block))
            block, n_entries = [], 0
    if n_entries:
        yield _multiply_block(pa.Table.from_batches(block))


def gram_matrix(
    df: DataFrame, items_column: str, value_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute ``X.T @ X`` for all co-occurring columns, including both triangles and the diagonal.

    Args:
        df: The rows of ``X``.
        items_column: An array column of distinct strings naming the matrix columns in which the
            row has an entry.
        value_columns: Numeric array columns aligned with ``items_column``, each holding the
            entries of one matrix.

    Returns:
        ``item``, ``other``, the number of rows containing both as ``n_both``, and the dot product
        of the two matrix columns for each name in ``value_columns``.
    """
    double_arrays = [col(name).cast("array<double>") for name in value_columns]
    schema = "item STRING, other STRING, n_both BIGINT" + "".join(
        f", {v} DOUBLE" for v in value_columns
    )
    sum_columns = ["n_both", *value_columns]
    upper_triangle = (
        df.select(items_column, *double_arrays)
        .mapInArrow(_multiply_blocks, schema)
        .groupBy(
            least("item", "other").alias("low"), greatest("item", "other").alias("high")
        )
        .agg(*[F.sum(name).alias(name) for name in sum_columns])
    )
    return upper_triangle.selectExpr(
        "*", "explode(array_distinct(array(low, high))) AS item"
    ).selectExpr("item", "if(item = low, high, low) AS other", *sum_columns)
