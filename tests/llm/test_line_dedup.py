"""Tests that line deduplication matches exact counting despite Bloom filter false positives."""

import numpy as np
import pytest

from termselect.llm import queries
from termselect.llm.line_dedup import (
    drop_repeated_lines,
    find_duplicate_line_candidates,
)
from termselect.llm.repeat_filter import DuplicateBloomFilter
from tests.llm import plain, tables


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    rng = np.random.default_rng(4)
    unique, duplicates = np.split(rng.integers(-(2**63), 2**63, 202_000), [200_000])
    hashes = rng.permutation(
        np.concatenate([unique, duplicates, duplicates, [duplicates[0]] * 50_000])
    )
    rows = [(chunk.tolist(),) for chunk in np.array_split(hashes, 40)]
    df = tables.create_df(spark, rows, "hashes ARRAY<BIGINT>", 7)
    bloom_filter = DuplicateBloomFilter.build(df, max_bytes=2**20)
    assert bloom_filter.suspects(duplicates).all()
    assert bloom_filter.suspects(unique).mean() < 0.01
    small_filter = DuplicateBloomFilter.build(df, max_bytes=5000)
    assert small_filter.suspects(duplicates).all()
    assert small_filter.words.nbytes <= 5000


def test_most_unique_lines_are_filtered_before_shuffle(spark):
    texts = [
        "\n".join(["menu", *(f"line {doc_id} {i}" for i in range(50))])
        for doc_id in range(200)
    ]
    keys = [
        row.key
        for row in find_duplicate_line_candidates(
            tables.documents(spark, texts), 2**20
        ).collect()
    ]
    assert keys.count("menu") == 200
    assert len(keys) < 300


@pytest.mark.parametrize("max_filter_bytes", [2**20, 8])
def test_edge_cases_match_reference(spark, max_filter_bytes):
    texts = [
        *tables.EDGE_CASE_TEXTS,
        " MENU\r\nown 1\n\nÉ\ntwice",
        "own 2\nmenu\n\né\ntwice\ntwice\ntwice",
        "Menu\t",
        "é\n\u00a0menu\n",
        "menu\nlong\n" * 60_000,
    ]
    docs = tables.with_conflicting_columns(tables.documents(spark, texts))
    rows = tables.collect_sorted(
        drop_repeated_lines(docs, 3, max_filter_bytes=max_filter_bytes)
    )
    actual = [(row.n_lines, row.n_dropped, row.text or "") for row in rows]
    assert actual == plain.without_repeated_lines(texts, 3)
    assert (rows[0].text, rows[0].dropped_lines, rows[-4].dropped_lines) == (
        None,
        [],
        [1],
    )
    assert all(tables.preserves_conflicting_columns(row, {"n_lines"}) for row in rows)


def test_optionally_keeps_first_occurrence_and_short_lines(spark):
    rows = [(None, "menu\nok\nw"), (7, "menu\nok\nx"), (3, "y\nok\nMenu\nmenu")]
    docs = tables.create_documents_df(spark, rows)
    cleaned_df = drop_repeated_lines(
        docs, min_documents=2, min_length=3, keep_first=True
    )
    expected = {None: "ok\nw", 7: "ok\nx", 3: "y\nok\nMenu"}
    assert dict(cleaned_df.select("doc_id", "text").collect()) == expected


def test_duplicate_rows_and_ids_count_as_separate_documents(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (1, "c\na"), (None, "d"), (None, "d\nb")]
    cleaned_df = drop_repeated_lines(
        tables.create_documents_df(spark, rows), min_documents=3
    )
    assert sorted(row.text for row in cleaned_df.collect()) == ["", "", "c", "d", "d"]


def test_empty_input(spark):
    assert drop_repeated_lines(tables.documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, data_dir):
    ids, texts = zip(*tables.read(data_dir, "documents", "doc_id", "text"))
    cleaned = zip(ids, plain.without_repeated_lines(texts, 10))
    expected = [
        (doc_id, n, dropped, tables.sha256(text))
        for doc_id, (n, dropped, text) in cleaned
    ]
    assert tables.collect_sorted(queries.line_dedup(spark, data_dir)) == expected
    assert any(row[2] for row in expected)
