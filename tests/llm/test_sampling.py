"""Training samples respect size limits, balance labels and don't depend on order or partitioning."""

from collections import Counter

from termselect.llm.sampling import sample_minibatches, get_valid_labels
from tests.llm import tables

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, kind STRING"


def collect_sample(docs_df, max_rows, max_bytes):
    labels_df = get_valid_labels(docs_df, "doc_id", "kind")
    batches = sample_minibatches(
        docs_df, labels_df, max_rows, max_bytes, "doc_id", "text"
    )
    return [
        (row["text"], row["label"]) for batch in batches for row in batch.to_pylist()
    ]


def test_sample_keeps_minority_class_and_respects_row_and_byte_limits(spark):
    rows = [(i, f"text {i:05}", "common" if i % 100 else "rare") for i in range(2000)]
    docs_df = tables.create_df(spark, rows, LABELLED_SCHEMA)
    sample = collect_sample(docs_df, max_rows=100, max_bytes=10**6)
    assert Counter(label for _, label in sample) == {"rare": 20, "common": 80}
    assert (
        collect_sample(
            tables.create_df(spark, rows[::-1], LABELLED_SCHEMA, 7), 100, 10**6
        )
        == sample
    )
    assert len(collect_sample(docs_df, max_rows=100, max_bytes=305)) == 30


def test_sample_deduplicates_ids_and_skips_invalid_rows(spark):
    rows = [(1, None, "a"), (2, "y", "a"), (2, "x", "a"), (3, "z", "a"), (3, "z", "b")]
    rows += [(None, "no id", "a"), (4, "no label", None), (5, "too long" * 100, "a")]
    assert sorted(
        collect_sample(tables.create_df(spark, rows, LABELLED_SCHEMA), 100, 1000)
    ) == [("", "a"), ("x", "a")]
