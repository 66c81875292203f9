"""Tests that benchmark contamination detection matches a brute-force search."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from termselect.llm import queries
from termselect.llm.decontamination import mark_contamination
from termselect.llm.kernels.wu_manber import WuManber
from tests.llm import plain, tables

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


@given(st.integers(1, 7), st.integers(0, 700), st.integers(0, 2**32))
def test_wu_manber_finds_all_occurrences(length, n_symbols, seed):
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(0, 3, (12, length)), axis=0)
    symbols = rng.integers(-1, 3, n_symbols)
    pattern_ids = {tuple(pattern): i for i, pattern in enumerate(patterns.tolist())}
    windows = (
        tuple(symbols[start : start + length].tolist()) for start in range(n_symbols)
    )
    expected = [
        (start, pattern_ids[w]) for start, w in enumerate(windows) if w in pattern_ids
    ]
    assert sorted(zip(*WuManber(patterns).find(symbols))) == expected


def test_wu_manber_skips_most_positions(monkeypatch):
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(0, 1000, (100, 13)))
    batch_sizes, original_hash = [], matcher._hash
    monkeypatch.setattr(
        matcher,
        "_hash",
        lambda rows: batch_sizes.append(len(rows)) or original_hash(rows),
    )
    matcher.find(rng.integers(0, 1000, 100_000))
    assert sum(batch_sizes) < 12_000


@pytest.mark.parametrize("max_benchmark_bytes", [2**20, 150])
def test_edge_cases_match_reference(spark, max_benchmark_bytes):
    rng = random.Random(1)
    random_texts = [
        " ".join(rng.choices(["a", "B", "c,", "é"], k=rng.randint(0, 60)))
        for _ in range(60)
    ]
    items = [
        (2, "one"),
        (10, "ONE two"),
        (10, "one two"),
        (None, "345"),
        (4, None),
        (5, "?!"),
    ]
    items += [(20 + i, text[:40]) for i, text in enumerate(random_texts[:8])]
    texts = [*tables.EDGE_CASE_TEXTS, *random_texts, "a b c é " * 50_000]
    docs = tables.documents(spark, texts)
    benchmark = tables.create_df(spark, items, ITEMS_SCHEMA)
    marked_df = mark_contamination(
        tables.with_conflicting_columns(docs), benchmark, 5, 20, max_benchmark_bytes
    )
    windows = plain.benchmark_windows(items, 5)
    for row, text in zip(tables.collect_sorted(marked_df), texts, strict=True):
        assert (row.n_words, row.hit_words, row.item_ids) == plain.find_contamination(
            text, windows
        )
        assert (row.n_hit, row.n_items) == (len(row.hit_words), len(row.item_ids))
        assert tables.preserves_conflicting_columns(row, {"n_words"})


def test_threshold_is_five_percent_and_windows_do_not_span_documents(spark):
    rows = [
        (1, "red fox" + " w" * 38),
        (2, "red fox" + " w" * 39),
        (3, "red"),
        (4, "fox"),
    ]
    docs = tables.create_df(
        spark, [*rows, rows[0], (None, "red fox")], "doc_id INT, text STRING", 1
    )
    marked_df = mark_contamination(
        docs, tables.create_df(spark, [(1, "Red fox")], ITEMS_SCHEMA)
    )
    assert [row.doc_id for row in marked_df.filter("contaminated").collect()] == [
        1,
        1,
        None,
    ]


def test_empty_inputs(spark):
    docs = tables.documents(spark, ["a b"])
    benchmark = tables.create_df(spark, [(1, "a")], ITEMS_SCHEMA)
    assert mark_contamination(docs.limit(0), benchmark).collect() == []
    (row,) = mark_contamination(docs, benchmark.limit(0)).collect()
    assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (2, 0, 0, False)


def test_query_matches_reference_on_sample_data(spark, data_dir):
    windows = plain.benchmark_windows(
        tables.read(data_dir, "benchmark", "item_id", "text"), 13
    )
    expected = []
    for doc_id, text in tables.read(data_dir, "documents", "doc_id", "text"):
        n_words, hit_positions, item_ids = plain.find_contamination(text, windows)
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= n_words
        digest = tables.sha256(",".join(item_ids))
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                is_contaminated,
            )
        )
    assert (
        tables.collect_sorted(queries.benchmark_contamination(spark, data_dir))
        == expected
    )
    assert any(row[-1] for row in expected)
