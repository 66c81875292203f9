"""Estimate significance cutoffs for scores using deterministic label permutations."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    md5,
    row_number,
    sequence,
    size,
    struct,
    substring,
)

from termselect.operators.counting import Counts, corpus_totals, with_category_stats
from termselect.operators.documents import deduplicate_reviews
from termselect.operators.evaluation import runs_in_tasks
from termselect.operators.lists import in_blocks, pack, run_starts, unpack, uses_by_term
from termselect.operators.ranking import with_running_total
from termselect.operators.scoring import chi_square_scores, with_chi_square
from termselect.operators.shuffles import broadcast_if_small, compute_num_partitions
from termselect.sources.scratch import materialize, materialized

_ROWS_PER_SLICE = 100_000
_N_SPANS = 4096
_TICKETS_PER_TASK = 500_000
_REVIEWS_PER_TASK = 100_000
_ENTRIES_PER_BLOCK = 3_000_000

# Batch sizes within a task: term occurrences to expand into slots, and partial counts to merge.
_USES_PER_TASK = 100_000
_CELLS_PER_TASK = 500_000


def _split_intervals(
    intervals: DataFrame, length_col: str, width: int, *keep: str
) -> DataFrame:
    """Split intervals, defined by ``stop`` and ``length_col``, at multiples of ``width``."""
    start_sql = f"(stop - {length_col})"
    spans_sql = (
        f"explode(sequence({start_sql} DIV {width}, (stop - 1) DIV {width})) AS span"
    )
    return intervals.selectExpr("*", spans_sql).selectExpr(
        *keep,
        "span",
        f"greatest({start_sql}, span * {width}) AS {length_col}_from",
        f"least(stop, (span + 1) * {width}) AS {length_col}_to",
    )


def _permute_labels(
    reviews: DataFrame, labels: DataFrame, n: int, n_permutations: int
) -> DataFrame:
    """Permute the labels of ``n`` rows: ``review_id``, ``shuffle``, ``label_no`` and ``n_rows``.

    Permutation ``r`` sorts the rows by the MD5 digest of ``r:review_id`` and assigns the labels
    in sorted order. A review's duplicates and a category then each span an interval of row
    positions, and ``n_rows`` is the length of their overlap.
    """
    prefix_length = max(1, math.ceil(math.log(n / _ROWS_PER_SLICE + 1, 16)))
    span_width = n // _N_SPANS + 1
    num_partitions = compute_num_partitions(
        reviews.sparkSession, n * n_permutations, _TICKETS_PER_TASK
    )
    permutation_id = explode(sequence(lit(1), lit(n_permutations))).alias("shuffle")
    replicated_reviews = reviews.select("review_id", "copies", permutation_id)
    digest = md5(concat_ws(":", "shuffle", "review_id"))
    review_intervals = with_running_total(
        replicated_reviews,
        "copies",
        digest,
        substring(digest, 1, prefix_length),
        ["shuffle"],
        "stop",
        num_partitions,
    )
    overlap_sql = "least(copies_to, n_c_to) - greatest(copies_from, n_c_from)"
    return (
        _split_intervals(review_intervals, "copies", span_width, "review_id", "shuffle")
        .join(
            broadcast_if_small(_split_intervals(labels, "n_c", span_width, "label_no")),
            "span",
        )
        .selectExpr("review_id", "shuffle", "label_no", f"{overlap_sql} AS n_rows")
        .filter("n_rows > 0")
    )


def _with_slot_counts(
    reviews: DataFrame, labels: DataFrame, permuted_labels: DataFrame, n_labels: int
) -> DataFrame:
    """Return each review's ``tokens`` and a ``hand`` array of its row counts per slot.

    A slot identifies a (permutation, label) pair. The true labels are treated as permutation 0.
    """
    slot_counts = (
        permuted_labels.selectExpr(
            "review_id", f"shuffle * {n_labels}L + label_no AS slot", "n_rows"
        )
        .repartition("review_id")
        .groupBy("review_id")
        .agg(collect_list(struct("slot", "n_rows")).alias("hand"))
    )
    true_slot_sql = "struct(bigint(label_no) AS slot, copies AS n_rows)"
    label_lookup = broadcast_if_small(labels.selectExpr("category AS own", "label_no"))
    return (
        reviews.join(slot_counts.hint("merge"), "review_id", "left")
        .join(label_lookup, expr("category <=> own"))
        .filter("size(tokens) > 0")
        .selectExpr(
            "tokens", f"array_append(coalesce(hand, array()), {true_slot_sql}) AS hand"
        )
    )


def _sum_by_cell(
    cell_ids: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct cell ids in ascending order and the total count for each."""
    order = np.argsort(cell_ids)
    starts = run_starts(cell_ids[order])
    return cell_ids[order[starts]], np.add.reduceat(counts[order], starts)


@runs_in_tasks
def _count_terms_per_block(
    batches: Iterator[pa.RecordBatch], n_slots: int
) -> Iterator[pa.RecordBatch]:
    """Yield delta-encoded slots (``gaps``) and their ``counts`` per review block and ``term``."""
    for block in in_blocks(batches, _ENTRIES_PER_BLOCK):
        terms, term_indices, row_indices = uses_by_term(block["tokens"])
        for offset in range(0, len(row_indices), _USES_PER_TASK):
            slot_counts = block["hand"].take(
                row_indices[offset : offset + _USES_PER_TASK]
            )
            slots, n_rows = (
                field.to_numpy() for field in slot_counts.flatten().flatten()
            )
            slot_term_indices = term_indices[offset:][
                slot_counts.value_parent_indices()
            ]
            cell_ids, counts = _sum_by_cell(slot_term_indices * n_slots + slots, n_rows)
            slot_term_indices, slots = np.divmod(cell_ids, n_slots)
            starts = run_starts(slot_term_indices)
            deltas = np.diff(slots, prepend=0)
            deltas[starts] = slots[starts]
            yield pa.record_batch(
                {
                    "term": terms.take(slot_term_indices[starts]),
                    "n_entries": np.diff(starts, append=len(cell_ids)),
                    "gaps": pack(deltas, starts),
                    "counts": pack(counts, starts),
                }
            )


def _select_counts_to_score(
    terms: pa.Array, cell_ids: np.ndarray, n_tc: np.ndarray, n_labels: int, n_slots: int
) -> pa.RecordBatch:
    """Return the true counts, plus the min and max permuted counts per label and ``n_t``.

    The input must contain the complete counts for each of its terms.
    """
    term_indices, slots = np.divmod(cell_ids, n_slots)
    label_indices = slots % n_labels
    is_true = slots < n_labels
    n_t = np.add.reduceat(n_tc * is_true, run_starts(term_indices))[term_indices]
    permuted_rows = np.flatnonzero(~is_true)
    permuted_rows = permuted_rows[
        np.lexsort(
            (n_tc[permuted_rows], label_indices[permuted_rows], n_t[permuted_rows])
        )
    ]
    group_starts = run_starts(n_t[permuted_rows], label_indices[permuted_rows])
    output_rows = np.append(
        np.flatnonzero(is_true),
        np.union1d(permuted_rows[group_starts], permuted_rows[group_starts - 1]),
    )
    output_terms = terms.take(
        pa.array(term_indices[output_rows], mask=~is_true[output_rows])
    )
    columns = [
        output_terms,
        is_true[output_rows],
        label_indices[output_rows],
        n_t[output_rows],
        n_tc[output_rows],
    ]
    return pa.record_batch(columns, ["term", "is_true", "label_no", "n_t", "n_tc"])


@runs_in_tasks
def _merge_block_counts(
    batches: Iterator[pa.RecordBatch], n_labels: int, n_slots: int
) -> Iterator[pa.RecordBatch]:
    """Merge partial counts that arrive sorted by term.

    The last term of each block is buffered because it may continue in the next block.
    """
    terms = pa.array([], pa.string())
    cell_ids = np.empty(0, int)
    counts = np.empty(0, int)
    for block in in_blocks(batches, _CELLS_PER_TASK):
        encoded = pa.concat_arrays([terms, block["term"]]).dictionary_encode(
            null_encoding="encode"
        )
        term_indices = encoded.indices.to_numpy()[len(terms) :].astype(np.int64)
        sizes = block["n_entries"].to_numpy()
        cumulative_deltas = np.cumsum(unpack(block["gaps"]))
        row_offsets = np.append(0, cumulative_deltas)[np.cumsum(sizes) - sizes]
        cell_ids, counts = _sum_by_cell(
            np.append(
                cell_ids,
                np.repeat(term_indices * n_slots - row_offsets, sizes)
                + cumulative_deltas,
            ),
            np.append(counts, unpack(block["counts"])),
        )
        last_term_start = np.searchsorted(cell_ids, term_indices[-1] * n_slots)
        yield _select_counts_to_score(
            encoded.dictionary,
            cell_ids[:last_term_start],
            counts[:last_term_start],
            n_labels,
            n_slots,
        )
        terms = encoded.dictionary[-1:]
        cell_ids = cell_ids[last_term_start:] % n_slots
        counts = counts[last_term_start:]
    yield _select_counts_to_score(terms, cell_ids, counts, n_labels, n_slots)


def _count_terms_per_slot(
    reviews: DataFrame, n: int, n_labels: int, n_permutations: int
) -> DataFrame:
    """Return all true counts, and permuted counts including the extremes per label and ``n_t``.

    Terms are pre-aggregated map-side and shuffled as one packed row per term and review block.
    This avoids shuffling individual occurrences and limits skew from frequent terms.
    """
    n_slots = n_labels * (n_permutations + 1)
    return (
        reviews.withColumn("n_entries", size("tokens") + size("hand"))
        .mapInArrow(
            partial(_count_terms_per_block, n_slots=n_slots),
            "term STRING, n_entries BIGINT, gaps BINARY, counts BINARY",
        )
        .repartition(
            compute_num_partitions(reviews.sparkSession, n, _REVIEWS_PER_TASK), "term"
        )
        .sortWithinPartitions("term")
        .mapInArrow(
            partial(_merge_block_counts, n_labels=n_labels, n_slots=n_slots),
            "term STRING, is_true BOOLEAN, label_no BIGINT, n_t BIGINT, n_tc BIGINT",
        )
    )


def permutation_cutoffs(reviews: DataFrame, n_permutations: int = 19) -> DataFrame:
    """Compute each category's max score under permuted labels and count observed scores above it.

    Returns ``category``, ``cutoff`` and ``n_above``. The true labels and all permutations are
    counted in one pass. Permutations preserve ``n``, ``n_c`` and ``n_t``, and the score is convex
    in ``n_tc``, so only the extreme counts need scoring.
    """
    with_distinct_tokens = reviews.withColumn("tokens", array_distinct("tokens"))
    deduplicated = deduplicate_reviews(with_distinct_tokens, ["category", "tokens"])
    category_window = Window.orderBy("category")
    position_cols = {
        "label_no": row_number().over(category_window) - 1,
        "stop": F.sum("n_c").over(category_window),
    }
    with materialized(deduplicate_reviews(reviews, ["category"])) as review_ids:
        category_sizes = review_ids.groupBy("category").agg(
            F.sum("copies").alias("n_c")
        )
        labels = materialize(category_sizes.withColumns(position_cols))
        n, n_labels = corpus_totals(labels).first()
        reviews_with_slots = _with_slot_counts(
            deduplicated,
            labels,
            _permute_labels(review_ids, labels, n, n_permutations),
            n_labels,
        )
        term_counts = materialize(
            _count_terms_per_slot(reviews_with_slots, n, n_labels, n_permutations)
        )

    counts_with_category = term_counts.join(
        broadcast_if_small(labels.select("label_no", "category")), "label_no"
    )
    pairs = counts_with_category.filter("is_true AND term IS NOT NULL").select(
        "category", "term", "n_tc"
    )
    counts = Counts(pairs, labels.select("category", "n_c"))
    extreme_counts = counts_with_category.filter("NOT is_true").select(
        "category", "n_t", "n_tc"
    )

    permuted_scores = with_chi_square(
        with_category_stats(extreme_counts, counts.categories)
    )
    cutoffs = materialize(
        permuted_scores.groupBy("category").agg(F.max("chi2").alias("cutoff"))
    )
    observed_scores = chi_square_scores(counts).join(
        broadcast_if_small(cutoffs), "category"
    )
    n_above = (
        observed_scores.filter("chi2 > cutoff")
        .groupBy("category")
        .agg(count("*").alias("n_above"))
    )
    return cutoffs.join(n_above, "category", "left").fillna(0, ["n_above"])
