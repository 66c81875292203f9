"""SimHash fingerprints and near-duplicate groups match a brute-force, all-pairs reference."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from termselect.llm import pigeonhole, queries
from termselect.llm.simhash import drop_near_copies, near_copy_groups, simhash
from tests.llm import plain, tables


def test_simhash_matches_reference_on_edge_case_texts(spark):
    texts = [
        *tables.EDGE_CASE_TEXTS,
        "a b c d",
        "a b c d e",
        tables.generate_prose(0, 40_000),
    ]
    rows = tables.collect_sorted(
        tables.documents(spark, texts).select("doc_id", simhash())
    )
    assert [row[1] % 2**64 for row in rows] == [
        plain.fingerprint(text) for text in texts
    ]


@given(st.integers(0, 10**11), st.sets(st.integers(0, 63), max_size=8))
def test_similar_fingerprints_share_a_blocking_key_at_any_corpus_size(
    n_fingerprints, flipped_bits
):
    masks = pigeonhole.block_masks(n_fingerprints, len(flipped_bits))
    assert any(mask & sum(2**bit for bit in flipped_bits) == 0 for mask in masks)


def test_mask_count_grows_with_corpus_size():
    assert [len(pigeonhole.block_masks(10**power, 4)) for power in (3, 8, 10)] == [
        15,
        35,
        70,
    ]


@pytest.mark.parametrize("rows_per_salt", [4096, 60])
def test_dense_clusters_are_connected_without_emitting_all_pairs(
    spark, monkeypatch, rows_per_salt
):
    monkeypatch.setattr(pigeonhole, "ROWS_PER_SALT", rows_per_salt)
    rng = random.Random(5)
    dense = {
        sum(2 ** (6 * bit) for bit in range(11) if rng.random() < 0.5)
        for _ in range(600)
    }
    shared_prefix = {0xABCDEF12345 << 20 | rng.getrandbits(20) for _ in range(150)}
    chain = {2**64 - 2**bit for bit in range(0, 40, 4)}
    unsigned = [
        *dense | shared_prefix | chain,
        *(rng.getrandbits(64) for _ in range(100)),
    ]
    fingerprints = np.array(unsigned, np.uint64).view(np.int64).tolist()
    df = tables.create_df(
        spark, [(value,) for value in fingerprints], "fingerprint BIGINT"
    )
    edges = pigeonhole.link_fingerprints(df, 4).collect()
    pairs = plain.find_hamming_pairs(dict(zip(fingerprints, fingerprints)), 4)
    assert plain.connected_components(
        fingerprints, edges
    ) == plain.connected_components(fingerprints, pairs)
    assert len(edges) < len(pairs) / 2


@pytest.mark.parametrize("max_distance", [1, 2, 3, 4])
def test_buckets_too_large_to_tile_preserve_connected_components(
    spark, monkeypatch, max_distance
):
    monkeypatch.setattr(pigeonhole, "_largest_tiled_bucket", lambda *_: 60)
    rng = random.Random(max_distance)
    n_free_bits = 7 + 3 * max_distance
    base_hashes = [
        base for size in (250, 50, 10) for base in [rng.getrandbits(64)] * size
    ]
    unsigned = {
        base ^ rng.getrandbits(n_free_bits) << 64 - n_free_bits for base in base_hashes
    }
    fingerprints = np.array([*unsigned], np.uint64).view(np.int64).tolist()
    df = tables.create_df(
        spark, [(value,) for value in fingerprints], "fingerprint BIGINT"
    )
    expected = plain.connected_components(
        fingerprints,
        plain.find_hamming_pairs(dict(zip(fingerprints, fingerprints)), max_distance),
    )
    edges = pigeonhole.link_fingerprints(df, max_distance).collect()
    assert plain.connected_components(fingerprints, edges) == expected
    assert 20 < len(set(expected.values())) < len(fingerprints) - 100


def test_null_and_duplicate_ids_do_not_merge_groups_and_dedup_keeps_one_row_per_group(
    spark,
):
    a, b, c, d = (tables.generate_prose(seed, 3000) for seed in range(4))
    rows = [
        (5, a),
        (3, a + " more"),
        (None, a),
        (5, b),
        (5, b),
        (None, c),
        (None, c),
        (3, d),
    ]
    docs_df = tables.with_conflicting_columns(
        tables.create_documents_df(spark, [*rows, (8, None), (9, " "), (8, None)])
    )
    groups = Counter(
        (row.doc_id, row.component_id) for row in near_copy_groups(docs_df).collect()
    )
    expected = {(5, 3): 1, (3, 3): 2, (None, 3): 1, (5, 5): 2, (None, None): 2}
    assert groups == expected | {(8, 8): 2, (9, 8): 1}
    deduplicated_df = drop_near_copies(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_rows = [(3, a + " more"), (5, b), (None, c), (3, d), (8, None)]
    assert Counter(tuple(row[:2]) for row in deduplicated_df.collect()) == Counter(
        expected_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert near_copy_groups(tables.documents(spark, [])).collect() == []
    assert drop_near_copies(tables.documents(spark, [])).collect() == []


def test_simhash_groups_query_matches_reference(spark, data_dir):
    docs = tables.read(data_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: plain.fingerprint(text) for doc_id, text in docs}
    component_ids = plain.connected_components(
        fingerprints, plain.find_hamming_pairs(fingerprints, 4)
    )
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert tables.collect_sorted(queries.simhash_groups(spark, data_dir)) == expected
    assert len(set(component_ids.values())) < len(set(fingerprints.values()))
