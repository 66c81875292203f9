"""Leading eigenvectors of an arbitrarily large symmetric matrix stored as a DataFrame.

Implements the locally optimal block method (LOBPCG) of Knyazev (2001). The vectors are also a
DataFrame, with one row per item. Only their small Gram matrix is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from termselect.operators.evaluation import runs_in_tasks
from termselect.operators.shuffles import broadcast_if_small
from termselect.sources.scratch import materialize, materialized, replace_materialized

_BLOCK_SIZE = 16
# The search subspace spans the current estimates, previous search directions and residuals.
_SUBSPACE_SIZE = 3 * _BLOCK_SIZE
_TOLERANCE = 1e-7
_RANK_TOLERANCE = 1e-10
_MAX_STEPS = 1000

_Batches = Iterator[pa.RecordBatch]


def _rows(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


@runs_in_tasks
def _partial_dot_products(batches: _Batches) -> _Batches:
    for batch in batches:
        products = (_rows(batch["vector"]).T @ _rows(batch["vector"])).ravel()
        yield pa.record_batch({"cell": np.arange(len(products)), "product": products})


@runs_in_tasks
def _apply_coefficients(coefficients: np.ndarray, batches: _Batches) -> _Batches:
    for batch in batches:
        offsets = np.arange(batch.num_rows + 1) * coefficients.shape[1]
        vectors = pa.ListArray.from_arrays(
            offsets, (_rows(batch["vector"]) @ coefficients).ravel()
        )
        yield pa.record_batch({"item": batch["item"], "vector": vectors})


def _column_dot_products(matrix: DataFrame) -> np.ndarray:
    """Compute pairwise column dot products of the matrix whose rows are stored in ``vector``."""
    partial_sums = matrix.mapInArrow(
        _partial_dot_products, "cell BIGINT, product DOUBLE"
    )
    totals = partial_sums.groupBy("cell").sum("product").toArrow().sort_by("cell")
    return totals[1].to_numpy().reshape(2 * _SUBSPACE_SIZE + 1, -1)


def _with_matrix_products(
    entries: DataFrame, vectors: DataFrame, known_vector: DataFrame
) -> DataFrame:
    """Concatenate the vectors, their matrix products and the known eigenvector column-wise."""
    sums = ", ".join(f"sum(value * vector[{i}])" for i in range(_SUBSPACE_SIZE))
    paired = entries.join(
        broadcast_if_small(vectors.withColumnRenamed("item", "other")), "other"
    )
    products = paired.groupBy("item").agg(expr(f"array({sums}) AS image"))
    joined = products.join(vectors, "item").join(known_vector, "item")
    return joined.selectExpr("item", "concat(vector, image, array(value)) AS vector")


def _rayleigh_ritz(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the leading Ritz values, their residual norms and coefficients for the next vectors.

    The coefficients define linear combinations of the columns from ``_with_matrix_products``.
    """
    vectors, products = (
        np.eye(len(gram), _SUBSPACE_SIZE, -offset) for offset in (0, _SUBSPACE_SIZE)
    )
    vectors[-1] = products[-1] = -gram[-1, :_SUBSPACE_SIZE]
    scale = np.diag(1 / np.sqrt(np.maximum(np.diag(gram)[:_SUBSPACE_SIZE], 1e-30)))
    gram_eigenvalues, eigenvectors = np.linalg.eigh(
        scale @ vectors.T @ gram @ vectors @ scale
    )
    is_independent = gram_eigenvalues > _RANK_TOLERANCE
    orthonormal = (
        scale
        @ eigenvectors[:, is_independent]
        / np.sqrt(gram_eigenvalues[is_independent])
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        orthonormal.T @ vectors.T @ gram @ products @ orthonormal
    )
    eigenvalues, leading = (
        eigenvalues[::-1][:_BLOCK_SIZE],
        orthonormal @ eigenvectors[:, ::-1][:, :_BLOCK_SIZE],
    )

    residuals = products @ leading - vectors @ leading * eigenvalues
    residual_norms = np.sqrt(np.abs(np.diag(residuals.T @ gram @ residuals)))
    blocks = (
        vectors @ leading,
        vectors[:, _BLOCK_SIZE:] @ leading[_BLOCK_SIZE:],
        residuals,
    )
    coefficients = np.hstack(
        [
            np.pad(block, [(0, 0), (0, _BLOCK_SIZE - len(eigenvalues))])
            for block in blocks
        ]
    )
    return eigenvalues, residual_norms, coefficients


def leading_eigenvectors(
    entries: DataFrame, known_vector: DataFrame, count: int
) -> tuple[list[float], DataFrame]:
    """Find up to ``count`` leading eigenpairs of a matrix, excluding one known eigenpair.

    Args:
        entries: Materialized non-zero matrix entries, as ``item``, ``other`` and ``value``. Every
            item must have a diagonal entry, and no eigenvalue may exceed 1.
        known_vector: A unit eigenvector with eigenvalue 1, as a ``value`` for every ``item``.
        count: The number of eigenpairs to find, at most 16.

    Returns:
        The eigenvalues in descending order, and a ``vector`` per ``item`` that starts with its
        components in the corresponding unit eigenvectors. A matrix of up to 48 rows converges in
        one iteration.
    """
    if not 1 <= count <= _BLOCK_SIZE:
        raise ValueError(f"count must be from 1 to {_BLOCK_SIZE}")
    init_sql = f"transform(sequence(1, {_SUBSPACE_SIZE}), i -> xxhash64(item, i) / 1e19) AS vector"
    vectors = materialize(known_vector.selectExpr("item", init_sql))
    if vectors.isEmpty():
        return [], vectors
    for _ in range(_MAX_STEPS):
        with materialized(
            _with_matrix_products(entries, vectors, known_vector)
        ) as augmented:
            eigenvalues, residual_norms, coefficients = _rayleigh_ritz(
                _column_dot_products(augmented)
            )
            updated = augmented.mapInArrow(
                partial(_apply_coefficients, coefficients), vectors.schema
            )
            vectors = replace_materialized(vectors, updated)
        if residual_norms[:count].max(initial=0) < _TOLERANCE:
            return eigenvalues[:count].tolist(), vectors
    raise ArithmeticError(f"the eigenvectors have not settled in {_MAX_STEPS} steps")
