"""Low-dimensional dense review embeddings using latent semantic analysis.

Feature hashing maps terms to a fixed number of columns, so all terms contribute regardless of
vocabulary size. Each review is an L2-normalized row, with columns weighted by the inverse square
root of their frequency as in the chi-square distance. The top components of that matrix are found
by randomized subspace iteration (Halko et al., 2011). Each pass multiplies all reviews on the
executors, and only a columns-by-dimensions matrix is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, explode, lit, pmod, transform

from termselect.operators.documents import deduplicate_reviews
from termselect.operators.evaluation import runs_in_tasks

N_HASH_FEATURES = 2**18


def hash_review_terms(reviews: DataFrame) -> DataFrame:
    """Return each distinct non-empty review with its distinct ``tokens`` and hashed ``columns``."""
    review_tokens = reviews.select(
        "review_id", array_distinct("tokens").alias("tokens")
    )
    columns = transform("tokens", lambda term: pmod(F.hash(term), lit(N_HASH_FEATURES)))
    deduplicated = deduplicate_reviews(review_tokens, ["tokens"]).filter(
        "size(tokens) > 0"
    )
    return deduplicated.select("review_id", "tokens", columns.alias("columns"))


def _sparse_matmul(
    vectors: np.ndarray, input_indices, output_indices, values, output_size: int
) -> np.ndarray:
    """Multiply each vector by a sparse matrix in coordinate (COO) format."""
    return np.array(
        [
            np.bincount(output_indices, values * vector[input_indices], output_size)
            for vector in vectors
        ]
    )


@runs_in_tasks
@dataclass(frozen=True)
class LatentSpace:
    """An LSA model: basis ``directions`` over the ``used`` columns, and the mean ``centre``."""

    used: np.ndarray
    weights: np.ndarray
    directions: np.ndarray
    centre: np.ndarray

    @classmethod
    def learn(
        cls,
        hashed_reviews: DataFrame,
        dimensions: int = 32,
        n_passes: int = 3,
        seed: int = 0,
    ) -> LatentSpace:
        """Fit the latent space to the materialized output of ``hash_review_terms``."""
        column_counts = (
            hashed_reviews.select(explode("columns").alias("column"))
            .groupBy("column")
            .count()
        )
        active_columns, frequencies = (
            c.to_numpy() for c in column_counts.toArrow().sort_by("column").columns
        )
        # Smooth with the mean frequency so that one-off words, mostly typos, do not dominate.
        weights = 1 / np.sqrt(
            frequencies + frequencies.sum() / max(len(active_columns), 1)
        )
        initial_basis = np.random.default_rng(seed).standard_normal(
            (dimensions, len(active_columns)), np.float32
        )
        space = cls(active_columns, weights, initial_basis, np.zeros(dimensions))
        n_reviews = hashed_reviews.count()
        sum_cols = [f"sum{i}" for i in range(dimensions + 1)]
        schema = ", ".join(["place BIGINT", *(f"{name} DOUBLE" for name in sum_cols)])
        for _ in range(n_passes if n_reviews else 0):
            partial_sums = hashed_reviews.select("columns").mapInArrow(
                space._sharpen, schema
            )
            _, *products, totals = (
                partial_sums.groupBy("place").sum(*sum_cols).toArrow().sort_by("place")
            )
            basis = np.linalg.qr(np.column_stack(products)).Q.T.astype(np.float32)
            # Zero-pad the basis when there are fewer active columns than dimensions.
            basis = np.ascontiguousarray(
                np.pad(basis, [(0, dimensions - len(basis)), (0, 0)])
            )
            space = replace(
                space, directions=basis, centre=basis @ totals.to_numpy() / n_reviews
            )
        return space

    def embed(self, hashed_reviews: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Embed ``hash_review_terms`` output, returning ``keep_cols`` and a unit ``vector``."""
        schema = (
            f"{hashed_reviews.select(*keep_cols).schema.toDDL()}, vector ARRAY<DOUBLE>"
        )
        return hashed_reviews.select(*keep_cols, "columns").mapInArrow(
            partial(self._embed, list(keep_cols)), schema
        )

    def _project(
        self, columns: pa.ListArray
    ) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """Return a batch's latent coordinates and its sparse feature matrix in COO format."""
        col_indices = np.searchsorted(self.used, columns.flatten().to_numpy())
        row_indices = np.repeat(
            np.arange(len(columns)), columns.value_lengths().to_numpy()
        )
        values = self.weights[col_indices]
        values /= np.sqrt(np.bincount(row_indices, values**2))[row_indices]
        return _sparse_matmul(
            self.directions, col_indices, row_indices, values, len(columns)
        ), (row_indices, col_indices, values)

    def _sharpen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one partition's ``X.T @ X`` times each direction, followed by X's column sums."""
        sums = np.zeros((len(self.directions) + 1, len(self.used)))
        for batch in batches:
            projected, coo_entries = self._project(batch["columns"])
            sums += _sparse_matmul(
                [*projected, np.ones(batch.num_rows)], *coo_entries, len(self.used)
            )
        nonzero_indices = np.flatnonzero(sums[-1])
        names = ["place", *(f"sum{i}" for i in range(len(sums)))]
        yield pa.record_batch(
            [nonzero_indices, *sums.take(nonzero_indices, axis=1)], names
        )

    def _embed(
        self, keep_cols: list, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = self._project(batch["columns"])[0].T - self.centre
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
            offsets = np.arange(batch.num_rows + 1) * len(self.centre)
            vector_array = pa.ListArray.from_arrays(offsets, vectors.ravel())
            yield batch.select(keep_cols).append_column("vector", vector_array)
