"""Find groups of co-occurring terms across the whole vocabulary.

Two terms are linked if their review sets have a Jaccard similarity of at least 0.5. Enumerating
term pairs is quadratic in review length, so links are found by a filter with no false negatives:

1. Split the reviews into chunks. Linked terms also reach the threshold in at least one chunk.
2. In that chunk, ``i`` shared reviews leave ``i + 1`` gaps (before, between and after them), and at
   most ``i`` reviews are not shared. One gap must therefore be empty, so the two sorted posting
   lists share a signature (an element of ``steps``): the same two consecutive reviews, or the same
   first or last review.
3. Only terms that share a signature are compared, using small per-chunk bitmaps that give a lower
   bound on their Hamming distance. The few remaining candidates are verified with exact counts.

Frequent terms get more chunks than rare ones, which keeps posting lists short and avoids hot keys.
The inverted index is built once, one block of reviews at a time, and individual term occurrences
are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    size,
    sort_array,
    struct,
)

from termselect.operators.documents import deduplicate_reviews
from termselect.operators.evaluation import runs_in_tasks
from termselect.operators.graphs import connected_components
from termselect.operators.lists import as_lists, in_blocks, run_starts, uses_by_term
from termselect.operators.shuffles import (
    broadcast_if_small,
    join_aggregate,
    prefilter_by_keys,
    split_by_keys,
    compute_num_partitions,
)
from termselect.sources.scratch import materialize, materialized

# At a term's base chunk count, each chunk contains 2^5 to 2^6 of its reviews on average.
_CHUNK_BITS = 5
_BITMAP_BITS = 256
_STEPS_PER_TASK = 500_000
_USES_PER_BLOCK = 2_000_000
_CHUNKS_PER_PART = 64

# A weighted row in tier t represents 2^(6t) reviews with the same token set.
_TIER_BITS = 6


def _distinct_token_sets(reviews: DataFrame) -> DataFrame:
    """Return each distinct set of ``tokens`` with its review count.

    Only reviews whose id may be duplicated are shuffled for deduplication.
    """
    duplicate_ids = (
        deduplicate_reviews(reviews, []).filter("copies > 1").select("review_id")
    )
    terms = sort_array(array_distinct("tokens")).alias("tokens")
    possible_duplicates, unique_reviews = split_by_keys(
        reviews.select("review_id", terms), duplicate_ids
    )
    return (
        unique_reviews.select("tokens")
        .union(deduplicate_reviews(possible_duplicates, ["tokens"]).select("tokens"))
        .groupBy("tokens")
        .agg(count("*").alias("n_reviews"))
    )


@runs_in_tasks
def _build_inverted_index(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build a posting list per term, tier and block. A block's id is that of its first row."""
    for block in in_blocks(batches, _USES_PER_BLOCK):
        tiers = block["tier"].to_numpy()
        for tier in np.unique(tiers):
            terms, term_indices, row_indices = uses_by_term(
                block["tokens"].filter(tiers == tier)
            )
            yield pa.record_batch(
                {
                    "term": terms,
                    "tier": np.full(len(terms), tier),
                    "block": pa.repeat(block["row"][0], len(terms)),
                    "places": as_lists(
                        row_indices.astype(np.int32), run_starts(term_indices)
                    ),
                }
            )


def _build_postings(token_sets: DataFrame) -> DataFrame:
    """Build posting lists (``places``) of weighted rows per ``term``, ``tier`` and ``block``.

    Each token set expands to only a few weighted rows, however many reviews share it: the digits of
    ``n_reviews`` give the row count for each tier. Rows within a tier have equal weight, so the
    filter is valid as long as no chunk mixes tiers. Blocks depend on row order, so the result must
    be materialized before use.
    """
    tiers = f"explode(sequence(0, int((length(bin(n_reviews)) - 1) DIV {_TIER_BITS})))"
    digit = f"int(shiftright(n_reviews, tier * {_TIER_BITS}) % {2**_TIER_BITS})"
    return (
        token_sets.selectExpr("*", f"{tiers} AS tier")
        .selectExpr("tokens", f"explode(array_repeat(tier, {digit})) AS tier")
        .selectExpr(
            "*",
            "greatest(size(tokens), 1) n_entries",
            "monotonically_increasing_id() row",
        )
        .mapInArrow(
            _build_inverted_index,
            "term STRING, tier INT, block BIGINT, places ARRAY<INT>",
        )
    )


def _frequent_terms(postings: DataFrame, min_reviews: int) -> DataFrame:
    """Return ``n_uses`` per frequent ``term`` and ``tier``, with the term's ``n_t`` and ``twin``.

    ``twin`` is the smallest of the terms that occur in exactly the same reviews, as determined by
    a 128-bit fingerprint.
    """
    term_window = Window.partitionBy("term")
    hashes = [
        expr(f"bit_xor(xxhash64({i}, block, tier, places)) AS hash{i}") for i in (1, 2)
    ]
    fingerprint = struct(*[bit_xor(f"hash{i}").over(term_window) for i in (1, 2)])
    n_t = F.sum(expr(f"shiftleft(n_uses, tier * {_TIER_BITS})")).over(term_window)
    return (
        postings.groupBy("term", "tier")
        .agg(F.sum(size("places")).alias("n_uses"), *hashes)
        .select(
            "term", "tier", "n_uses", n_t.alias("n_t"), fingerprint.alias("fingerprint")
        )
        .filter(col("n_t") >= min_reviews)
        .withColumn(
            "twin", F.min("term").over(Window.partitionBy("n_t", "fingerprint"))
        )
        .drop("fingerprint")
    )


@runs_in_tasks
def _split_posting_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in in_blocks(batches, _STEPS_PER_TASK):
        row_indices = block["ids"].value_parent_indices().to_numpy()
        ids = (
            np.sort(
                row_indices << 32 | block["ids"].flatten().to_numpy().view(np.uint32)
            )
            % 2**32
        )
        chunks = ids * block["n_chunks"].to_numpy()[row_indices] >> 32
        starts = run_starts(row_indices, chunks)
        yield (
            block.drop_columns(["ids", "n_entries"])
            .take(row_indices[starts])
            .append_column("ids", as_lists(ids.astype(np.int32), starts))
            .append_column("chunk", pa.array(chunks[starts]))
        )


def _split_into_chunks(postings: DataFrame) -> DataFrame:
    """Sort each row's ``ids`` into ``n_chunks`` equal ranges, one row per non-empty ``chunk``."""
    schema = f"{postings.drop('ids').schema.toDDL()}, ids ARRAY<INT>, chunk BIGINT"
    return postings.withColumn("n_entries", size("ids")).mapInArrow(
        _split_posting_lists, schema
    )


def _with_chunk_counts(terms: DataFrame) -> DataFrame:
    """Add the chunk counts at which each term is compared: its base count and twice that.

    Linked terms differ in frequency by at most a factor of two, so they are both compared at the
    base chunk count of the more frequent term.
    """
    max_chunks = f"shiftleft(1L, greatest(length(bin(n_uses)) - {_CHUNK_BITS}, 0))"
    chunk_counts = f"array_distinct(array(greatest({max_chunks} DIV 2, 1), {max_chunks})) AS chunk_counts"
    return terms.selectExpr("term", "tier", "n_t", "n_uses", chunk_counts)


def _chunked_posting_lists(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each term's sorted posting list per chunk, for each of its ``chunk_counts``.

    Weighted rows are identified by a 32-bit hash. Colliding ids both stay in their lists, which can
    only overestimate similarity. A term's blocks are merged in parts of a few whole chunks each.
    """
    keys = ("term", "tier", "n_t")
    ids = "transform(places, place -> hash(block, place)) AS ids"
    n_parts = f"greatest(chunk_counts[0] DIV {_CHUNKS_PER_PART}, 1) AS n_chunks"
    blocks = postings.join(terms.hint("shuffle_hash"), ["term", "tier"])
    return _split_into_chunks(
        _split_into_chunks(blocks.selectExpr(*keys, "chunk_counts", n_parts, ids))
        .groupBy(*keys, "chunk_counts", "chunk")
        .agg(flatten(collect_list("ids")).alias("ids"))
        .selectExpr(*keys, "explode(chunk_counts) AS n_chunks", "ids")
    )


@runs_in_tasks
def _find_candidate_pairs(postings: pa.Table) -> pa.Table:
    """Return the term pairs that share a signature and pass the frequency and bitmap filters."""
    ids = postings["ids"].combine_chunks()
    signatures = postings["steps"].combine_chunks()
    sizes = ids.value_lengths().to_numpy()
    n_t = postings["n_t"].to_numpy()
    bits = np.zeros((postings.num_rows, _BITMAP_BITS), bool)
    bits[ids.value_parent_indices(), ids.flatten().to_numpy() % _BITMAP_BITS] = True
    bitmaps = np.packbits(bits, axis=1).view(np.uint64)

    flat_signatures = signatures.flatten().to_numpy()
    order = np.argsort(flat_signatures)
    row_indices = signatures.value_parent_indices().to_numpy()[order]
    same_as_next = np.append(np.diff(flat_signatures[order]) == 0, False)

    pairs = [np.empty((2, 0), int)]
    left = right = np.flatnonzero(same_as_next)
    while left.size:
        right = right + 1
        a, b = row_indices[left], row_indices[right]
        distance = np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum(axis=1)
        similar_freq = (n_t[a] <= 2 * n_t[b]) & (n_t[b] <= 2 * n_t[a])
        pairs.append(
            np.stack([a, b])[:, similar_freq & (3 * distance <= sizes[a] + sizes[b])]
        )
        left = left[same_as_next[right]]
        right = right[same_as_next[right]]
    a, b = np.unique(np.hstack(pairs), axis=1)
    return pa.table({"a": postings["term"].take(a), "b": postings["term"].take(b)})


def _candidate_links(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Return candidate term pairs (``a``, ``b``): a superset of the links, possibly duplicated.

    All posting lists of a chunk go to the same task. An oversized chunk, such as the single chunk
    shared by all rare terms, is sliced by signature. Signatures are computed after repartitioning
    to keep them out of the shuffle.
    """
    levels = (
        terms.withColumn("n_chunks", explode("chunk_counts"))
        .groupBy("tier", "n_chunks")
        .agg(expr("sum(n_uses + n_chunks) AS n_steps"))
        .withColumn("n_slices", expr(f"ceil(n_steps / n_chunks / {_STEPS_PER_TASK})"))
    )
    n_signatures = levels.selectExpr("coalesce(sum(n_steps), 0)").first()[0]
    n_tasks = compute_num_partitions(
        postings.sparkSession, n_signatures, _STEPS_PER_TASK
    )
    signature = "xxhash64(chunk, get(ids, i - 1), i = 0, get(ids, i))"
    signatures = f"transform(sequence(0, size(ids)), i -> {signature})"
    slices = f"array_distinct(transform({signatures}, s -> pmod(s, n_slices)))"
    slice_signatures = f"filter({signatures}, s -> pmod(s, n_slices) = slice)"
    return (
        postings.join(broadcast_if_small(levels), ["tier", "n_chunks"])
        .withColumn("chunk", F.hash("tier", "n_chunks", "chunk"))
        .selectExpr("*", f"explode(if(n_slices = 1, array(0L), {slices})) AS slice")
        .selectExpr("*", f"int(pmod(xxhash64(chunk, slice), {n_tasks})) AS task")
        .repartitionById(n_tasks, "task")
        .selectExpr(
            "task",
            "term",
            "n_t",
            "ids",
            f"if(n_slices = 1, {signatures}, {slice_signatures}) steps",
        )
        .groupBy("task")
        .applyInArrow(_find_candidate_pairs, "a STRING, b STRING")
        .filter("a != b")
    )


def _verify_links(
    candidates: DataFrame, terms: DataFrame, postings: DataFrame
) -> DataFrame:
    """Verify candidates by counting shared reviews, joining from the term with fewer postings."""
    sizes = terms.groupBy("term", "n_t").agg(F.sum("n_uses").alias("n_uses"))
    term_stats = sizes.select("term", struct("n_uses", "term", "n_t"))
    pairs = materialize(
        candidates.join(term_stats.toDF("a", "x"), "a")
        .join(term_stats.toDF("b", "y"), "b")
        .selectExpr(
            "least(x, y).term AS a",
            "greatest(x, y).term AS b",
            "x.n_t + y.n_t AS n_t_sum",
        )
        .distinct()
    )

    def get_postings(side: str) -> DataFrame:
        renamed = postings.toDF(side, "tier", "block", f"{side}_places")
        return prefilter_by_keys(renamed, pairs.select(side))

    n_shared = "bigint(size(array_intersect(b_places, a_places)))"
    return (
        get_postings("a")
        .join(pairs, "a")
        .join(get_postings("b").hint("merge"), ["b", "tier", "block"])
        .groupBy(*pairs.columns)
        .agg(expr(f"sum(shiftleft({n_shared}, tier * {_TIER_BITS})) AS n_both"))
        .filter("3 * n_both >= n_t_sum")
        .select("a", "b")
    )


def group_cooccurring_terms(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Group the terms in at least ``min_reviews`` distinct reviews into connected components.

    Returns each linked ``term`` with its group's smallest term and size.
    """
    with (
        materialized(_build_postings(_distinct_token_sets(reviews))) as postings,
        materialized(_frequent_terms(postings, min_reviews)) as terms,
    ):
        # Terms with identical postings link to each other and share all links, so compare only one.
        identical_links = terms.filter("term != twin").select("term", "twin")
        canonical = _with_chunk_counts(terms.filter("term = twin"))
        candidates = _candidate_links(
            _chunked_posting_lists(postings, canonical), canonical
        )
        links = _verify_links(candidates, terms, postings)
        members = connected_components(links.union(identical_links)).toDF(
            "term", "group_term"
        )

    sizes = members.groupBy("group_term").agg(count("*").alias("group_size"))
    return join_aggregate(members, sizes, ["group_term"]).select(
        "term", "group_term", "group_size"
    )
