"""Tests for the corpus pipeline: end-to-end stage chaining and per-stage edge cases."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import plain, tables

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_matches_reference_end_to_end(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    filtered_df = corpus_pipeline.keep_good_quality(spark, docs, data_dir)
    filtered_texts = dict(filtered_df.select("doc_id", "text").collect())
    labels = tables.read(data_dir, "labels", "doc_id", "quality")
    assert (
        sum((doc_id in filtered_texts) != label for doc_id, label in labels)
        <= len(labels) / 100
    )

    cleaned_texts = dict(
        zip(
            filtered_texts,
            (
                row[-1]
                for row in plain.without_repeated_lines(filtered_texts.values(), 10)
            ),
        )
    )
    fingerprints = {
        doc_id: plain.fingerprint(text) for doc_id, text in cleaned_texts.items()
    }
    deduped_ids = sorted(
        set(
            plain.connected_components(
                fingerprints, plain.find_hamming_pairs(fingerprints, 4)
            ).values()
        )
    )
    windows = plain.benchmark_windows(
        tables.read(data_dir, "benchmark", "item_id", "text"), 13
    )
    expected = []
    for doc_id in deduped_ids:
        n_words, hit_positions, _ = plain.find_contamination(
            cleaned_texts[doc_id], windows
        )
        if not hit_positions or 20 * len(hit_positions) < n_words:
            expected.append(
                (
                    doc_id,
                    len(cleaned_texts[doc_id]),
                    tables.sha256(cleaned_texts[doc_id]),
                )
            )
    assert (
        len(expected) < len(deduped_ids) < len(filtered_texts) < docs.count()
        and cleaned_texts != filtered_texts
    )

    corpus_pipeline.main([data_dir, str(tmp_path / "tokens")])
    rows = tables.collect_sorted(spark.read.parquet(str(tmp_path / "tokens")))
    assert [(row.doc_id, row.n_chars, row.decoded_sha256) for row in rows] == expected
    assert all(row.n_tokens == len(row.token_ids) for row in rows)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, name):
    labels = dict(tables.read(data_dir, "labels", "doc_id", "quality"))
    sample_rows = tables.read(data_dir, "documents", *corpus_pipeline.DOCUMENT_COLUMNS)
    labelled_rows = [row for row in sample_rows if row[0] in labels][:60]
    clean_row = next(row for row in labelled_rows if labels[row[0]])
    edge_case_rows = [(5000, text, None, None, None) for text in tables.EDGE_CASE_TEXTS]
    rows = [
        *labelled_rows,
        *edge_case_rows,
        clean_row,
        (None, *clean_row[1:]),
        (5001, "long " * 99_999, "", "", 0),
    ]
    docs = tables.with_conflicting_columns(
        tables.create_df(spark, rows, DOCUMENTS_SCHEMA)
    )

    result_df = STAGES[name](spark, docs, data_dir)
    id_counts = Counter(row.doc_id for row in result_df.collect())
    assert (id_counts[clean_row[0]], id_counts[None]) == (
        (1, 0) if name == "simhash_near_dedup" else (2, 1)
    )
    if name != "byte_level_bpe":
        assert result_df.dtypes == docs.select(corpus_pipeline.DOCUMENT_COLUMNS).dtypes
    assert STAGES[name](spark, docs.limit(0), data_dir).collect() == []
