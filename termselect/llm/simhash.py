"""Near-duplicate detection and deduplication of documents using SimHash fingerprints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull
from xxhash import xxh64_intdigest

from termselect.llm.kernels import ragged
from termselect.llm.kernels.words import Words
from termselect.llm.pigeonhole import link_fingerprints
from termselect.llm.rows import with_lookup_column, lookup, row_key, unique_column_name
from termselect.llm.tasks import apply_text_kernel
from termselect.operators.graphs import connected_components
from termselect.operators.shuffles import join_aggregate
from termselect.sources.scratch import materialize, materialized, release

# Matches the seed of Spark's xxhash64, so shingle hashes can be reproduced in SQL.
_SEED = 42
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def _shingle_hashes(words: Words, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the shingle count per text."""
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    word_indices = ragged.concat_ranges(words.bounds[:-1], counts)
    data, offsets = ragged.from_binary(words.values)
    starts = offsets[word_indices] + 1
    stops = offsets[word_indices + np.repeat(widths, counts)]
    buffer = data.tobytes()
    hashes = (
        xxh64_intdigest(buffer[a:b], _SEED) for a, b in zip(starts.data, stops.data)
    )
    return np.fromiter(hashes, np.uint64, len(word_indices)), counts


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, counts = _shingle_hashes(Words.of(texts), shingle_words)
    bin_offsets = 256 * np.repeat(np.arange(len(texts)), counts)
    majority_bits = []
    for values in hashes.view(np.uint8).reshape(-1, 8).T:
        byte_counts = np.bincount(
            bin_offsets + values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        majority_bits.append(2 * (byte_counts @ _BYTE_TO_BITS) > counts[:, None])
    return pa.array(np.packbits(np.hstack(majority_bits)).view(np.int64))


def simhash(text_col: str = "text", shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit fingerprint: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than one shingle
    is treated as a single shingle. Null texts and texts with no words get fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return apply_text_kernel(
        lambda texts: _compute_fingerprints(texts, shingle_words), text_col, "BIGINT"
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Materialize a lookup from fingerprint to its group's minimum row key, omitting singletons."""
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    stats = fingerprints.groupBy("fingerprint").agg(
        F.min("row").alias("first"), count("*").alias("n")
    )
    with materialized(stats) as distinct:
        edges = link_fingerprints(distinct, max_distance)
        components = connected_components(edges)
        release(edges)
        grouped = (
            distinct.join(
                lookup(components.toDF("fingerprint", "root")), "fingerprint", "left"
            )
            .filter("n > 1 OR root IS NOT NULL")
            .selectExpr("fingerprint", "first", "coalesce(root, fingerprint) AS root")
        )
        representatives = grouped.groupBy("root").agg(F.min("first").alias("leader"))
        joined = join_aggregate(grouped, representatives, ["root"])
        return materialize(joined.select("fingerprint", "leader"))


def _fingerprint_documents(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    columns = row_key(id_col, text_col), simhash(text_col, shingle_words)
    return docs.select(*columns).toDF("row", "fingerprint")


def near_copy_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into connected components of similar SimHash fingerprints.

    Texts are read once and never shuffled. Fingerprints are deduplicated before any join, so a
    text with millions of duplicates costs no more to link than one with two.

    Args:
        docs: Input documents. Columns other than the id and the text are ignored.
        shingle_words: Words per shingle, see ``simhash``.
        max_distance: Maximum Hamming distance at which two fingerprints are linked.
        id_col: The id column. Ids may be null or duplicated, as rows are matched on text only.
        text_col: The text column, with no length limit. Null texts and texts with no words are
            treated as duplicates of each other.

    Returns:
        One row per input row, with the id, ``fingerprint``, and ``component_id`` (the smallest id
        in the group). ``component_id`` is null only if every id in the group is null.
    """
    fingerprints = materialize(
        _fingerprint_documents(docs, shingle_words, id_col, text_col)
    )
    joined = with_lookup_column(
        fingerprints,
        col("fingerprint"),
        _find_group_representatives(fingerprints, max_distance),
        "leader",
    )
    return joined.select(
        col("row.id").alias(id_col),
        "fingerprint",
        coalesce("leader.id", "row.id").alias("component_id"),
    )


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_copy_groups`` group, preserving all columns.

    The retained row has the group's smallest id, which is null only if all its ids are null.
    """
    with materialized(
        _fingerprint_documents(docs, shingle_words, id_col, text_col)
    ) as fingerprints:
        duplicate_keys = materialize(
            fingerprints.join(
                lookup(_find_group_representatives(fingerprints, max_distance)),
                "fingerprint",
            )
            .groupBy("row")
            .agg(expr("any(row = leader) AS leads"), expr("count(*) AS n"))
            .filter("NOT leads OR n > 1")
            .select("row", "leads")
        )
    flag_col = unique_column_name(docs, "leads")
    flagged = with_lookup_column(
        docs, row_key(id_col, text_col), duplicate_keys, flag_col
    )
    deduplicated = flagged.filter(isnull(flag_col))
    if not duplicate_keys.filter("leads").isEmpty():
        # Exact duplicates of a representative share its row key, so only they need a shuffle.
        deduplicated = deduplicated.union(
            flagged.filter(col(flag_col)).dropDuplicates([id_col, text_col])
        )
    return deduplicated.drop(flag_col)
