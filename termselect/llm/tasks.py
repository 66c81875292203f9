"""Helpers for running vectorized Arrow kernels on DataFrame columns in Spark's Python workers."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col

from termselect.llm.kernels import ragged

BATCH_BYTES = 4 * 2**20

Kernel = Callable[[pa.Array], pa.Array]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_IMPORT_ROOT = str(Path(__file__).resolve().parents[2])


def configure_workers(spark: SparkSession) -> None:
    """Set a small Arrow batch size if none is set, and add this package to the workers' path.

    Workers without access to the package's directory still need it shipped with ``--py-files``.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _IMPORT_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _IMPORT_ROOT])


def bounded_batches(values: pa.Array, limit: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Split a text or list array into batches of at most ``limit`` bytes or elements.

    A row that exceeds the limit is yielded whole, as its own batch.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    for row_slice in ragged.slices_by_size(
        length_fn(values).fill_null(0).to_numpy(), limit
    ):
        yield values[row_slice]


def apply_kernel(
    kernel: Kernel, column: Column, result_type: str, limit: int = BATCH_BYTES
) -> Column:
    """Apply ``kernel`` to a text or list column as an Arrow UDF, one batch at a time."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, bounded_batches(batch, limit))

    configure_workers(SparkSession.active())
    return arrow_udf(process_batches, result_type)(column)


def apply_text_kernel(
    kernel: Kernel, text_col: str, result_type: str, limit: int = BATCH_BYTES
) -> Column:
    """Call ``apply_kernel`` on ``text_col``, cast to string."""
    return apply_kernel(kernel, col(text_col).cast("string"), result_type, limit)


def record(**fields: object) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
