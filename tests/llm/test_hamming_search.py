"""Tests that multi-index hashing matches a brute-force nearest-neighbour search."""

from collections import Counter

import numpy as np
import pytest

from termselect.llm import queries
from termselect.llm.hamming_search import nearest_codes, sign_code
from termselect.llm.kernels import multi_index
from tests.llm import plain, tables

CODES_SCHEMA = "vec_id BIGINT, code BINARY"


@pytest.mark.parametrize("n_bytes", [1, 3, 8, 20])
@pytest.mark.parametrize("n_rows", [1, 4, 3000])
def test_index_matches_brute_force(n_bytes, n_rows, monkeypatch):
    monkeypatch.setattr(multi_index, "_CANDIDATES_AT_ONCE", 5000)
    rng = np.random.default_rng(n_bytes)
    codes = rng.integers(0, 256, (n_rows, n_bytes), np.uint8)
    codes[::3] = codes[0]
    query_codes = np.vstack(
        [codes[:10], ~codes[:1], rng.integers(0, 256, (10, n_bytes), np.uint8)]
    )
    all_distances = np.bitwise_count(query_codes[:, None] ^ codes).sum(axis=2)
    indices, distances = multi_index.MultiIndex(codes, 7).search(query_codes)
    assert (indices == np.argsort(all_distances, kind="stable")[:, :7]).all()
    assert (distances == np.sort(all_distances)[:, :7]).all()


def test_search_stops_early_on_close_neighbour(monkeypatch):
    candidate_counts = []
    original_admit = multi_index._admit
    monkeypatch.setattr(
        multi_index,
        "_admit",
        lambda *a: candidate_counts.append(len(a[1])) or original_admit(*a),
    )
    codes = np.random.default_rng(0).integers(0, 256, (50_000, 8), np.uint8)
    query_codes = codes[77:78] ^ np.uint8([7, *[0] * 7])
    indices, distances = multi_index.MultiIndex(codes, 1).search(query_codes)
    assert (indices.item(), distances.item()) == (77, 3)
    assert sum(candidate_counts) < 50


def test_sharded_search_matches_reference_on_edge_cases(spark):
    rng = np.random.default_rng(3)
    corpus = [(i, b"\0\0" if i % 3 == 0 else rng.bytes(2)) for i in range(300)]
    corpus += [
        (None, corpus[1][1]),
        corpus[1],
        (400, None),
        (401, b""),
        (402, b"x" * 300),
    ]
    query_rows = [*corpus[:20], *corpus[-5:], (500, b"abc")]
    input_dfs = (
        tables.with_conflicting_columns(tables.create_df(spark, rows, CODES_SCHEMA))
        for rows in (query_rows, corpus)
    )
    result_df = nearest_codes(*input_dfs, k=5, rows_per_shard=70, queries_per_block=9)
    assert Counter(map(tuple, result_df.collect())) == Counter(
        plain.nearest_neighbours(query_rows, corpus, 5)
    )


def test_empty_inputs(spark):
    df = tables.create_df(spark, [(1, b"a")], CODES_SCHEMA)
    assert nearest_codes(df, df.limit(0)).collect() == []
    assert nearest_codes(df.limit(0), df).collect() == []


def test_sign_code_handles_edge_case_vectors(spark):
    vectors = [None, [], [1.0, -1.0, 0.0, None, float("nan"), 2.0], [1.0] * 9]
    df = tables.create_df(
        spark, list(enumerate(vectors)), "no INT, vector ARRAY<FLOAT>"
    )
    codes = [
        row[1] for row in tables.collect_sorted(df.select("no", sign_code("vector")))
    ]
    assert codes == [b"", b"", b"\x84", b"\xff\x80"]


def test_query_has_full_recall_on_sample_data(spark, data_dir):
    vectors = tables.read(data_dir, "embeddings", "vec_id", "embedding")
    codes = [
        (vec_id, np.packbits(np.array(vector) > 0).tobytes())
        for vec_id, vector in vectors
    ]
    expected = plain.nearest_neighbours(
        [row for row in codes if row[0] % 50 == 0], codes, 10
    )
    assert sorted(queries.hamming_neighbours(spark, data_dir).collect()) == sorted(
        expected
    )
