"""Size-limited sampling of labelled documents for training the classifiers.

Samples depend only on ids and labels, not on row order or partitioning.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from termselect.llm.kernels import ragged
from termselect.operators.shuffles import broadcast_if_small
from termselect.sources.scratch import materialized

_MINIBATCH_BYTES = 2**18
_MAX_TEXT_FRACTION = 0.25


def get_valid_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return one ``label`` per ``id``, dropping nulls and ids with conflicting labels."""
    return (
        labels.select(id_col, label_col)
        .toDF("id", "label")
        .dropna()
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("greatest"))
        .filter("label = greatest")
        .drop("greatest")
    )


def balanced_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, id_col: str
) -> pa.Table:
    """Sample up to ``max_rows`` valid labels for ``docs``, ordered by the sampling key ``turn``.

    Classes are interleaved pseudorandomly, so minority classes keep all their rows while majority
    classes are downsampled.
    """
    matched_labels_df = labels.join(
        docs.select(col(id_col).alias("id")).distinct(), "id", "left_semi"
    )
    with materialized(matched_labels_df) as materialized_df:
        class_counts_df = broadcast_if_small(materialized_df.groupBy("label").count())
        sampling_key = (xxhash64("id") / float(2**64) + 0.5) * col("count")
        candidates_df = materialized_df.join(class_counts_df, "label").select(
            "id", "label", sampling_key.alias("turn")
        )
        return (
            candidates_df.filter(col("turn") <= max_rows)
            .sort("turn", "id")
            .limit(max_rows)
            .toArrow()
        )


def fetch_texts(
    docs: DataFrame, sample: pa.Table, id_col: str, text_col: str
) -> DataFrame:
    """Join ``text`` to a small sample, taking the minimum per ``id``, or empty if all are null."""
    texts_df = docs.select(id_col, col(text_col).cast("string")).toDF("id", "text")
    return (
        texts_df.join(broadcast(docs.sparkSession.createDataFrame(sample)), "id")
        .groupBy(sample.column_names)
        .agg(coalesce(F.min("text"), lit("")).alias("text"))
    )


def sample_minibatches(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    id_col: str,
    text_col: str,
) -> list[pa.RecordBatch]:
    """Return shuffled minibatches with the full ``text`` and ``label`` of a balanced sample.

    Total text size is capped at ``max_bytes``. Texts larger than a quarter of that are skipped.
    """
    sample_df = fetch_texts(
        docs, balanced_sample(docs, labels, max_rows, id_col), id_col, text_col
    )
    sized_df = sample_df.withColumn("size", octet_length("text"))
    with materialized(
        sized_df.filter(col("size") <= _MAX_TEXT_FRACTION * max_bytes)
    ) as candidates_df:
        sizes = (
            candidates_df.select("id", "size")
            .sort("turn", "id")
            .limit(max_rows)
            .toArrow()
        )
        selected_ids = sizes.select(["id"]).filter(
            np.cumsum(sizes["size"].to_numpy()) <= max_bytes
        )
        ids_df = broadcast(docs.sparkSession.createDataFrame(selected_ids))
        table = (
            candidates_df.join(ids_df, "id").toArrow().sort_by("id").combine_chunks()
        )
    order = np.random.default_rng(0).permutation(len(table))
    batch_slices = ragged.slices_by_size(
        table["size"].to_numpy()[order], _MINIBATCH_BYTES
    )
    return [
        batch
        for batch_slice in batch_slices
        for batch in table.take(order[batch_slice]).to_batches()
    ]
