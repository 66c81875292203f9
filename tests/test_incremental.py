"""Tests for incremental jobs: resuming from checkpoints, merging deliveries and applying changes."""

import pytest
from pyspark.sql.functions import col, raise_error

from termselect.operators.counting import Counts
from termselect.operators.documents import labelled_documents
from termselect.operators.evaluation import create_local_dataframe
from termselect.operators.tokens import tokenize
from termselect.plans.corpus_store import CorpusStore
from termselect.plans.deliveries import DeliveryCounts
from termselect.plans.resumable import ResumableSelection
from termselect.queries import jobs_sql
from termselect.queries.common_sql import REVIEWS_AFTER_CHANGES
from termselect.queries.inputs import DataSet
from termselect.streaming.terms import TopTerms
from tests.comparing import assert_same_rows, rows_of, run_sql, arrow_to_tuples
from tests.odd_rows import make_review, write_data_set


def test_restart_reuses_only_completed_stages(spark, odd_dir, tmp_path, monkeypatch):
    job = ResumableSelection(spark, odd_dir, str(tmp_path))
    failing_df = spark.range(8, numPartitions=4).filter(
        "assert_true(id < 7, 'halfway') IS NULL"
    )
    with monkeypatch.context() as patch:
        patch.setattr(ResumableSelection, "_count_terms", lambda self: failing_df)
        with pytest.raises(Exception, match="halfway"):
            job.run()
    assert [path.name for path in tmp_path.glob("*/[a-z]*")] == ["category_counts"]

    job.run(until="term_counts")
    monkeypatch.setattr(
        ResumableSelection, "_corpus", lambda self: pytest.fail("read again")
    )
    expected = run_sql(odd_dir, jobs_sql.RESUMABLE_TERM_SELECTION)
    assert_same_rows(rows_of(job.run()), arrow_to_tuples(expected))
    top_one_df = ResumableSelection(spark, odd_dir, str(tmp_path), top_n=1).run()
    assert {row.rank for row in top_one_df.collect()} == {1}


def test_checkpoints_are_not_reused_when_inputs_change(spark, tmp_path):
    def run_selection(**tables):
        job = ResumableSelection(
            spark, write_data_set(tmp_path, **tables), f"{tmp_path}/work"
        )
        return {row.term for row in job.run().collect()}

    reviews = [make_review(1, "a", "one two"), make_review(2, "b", "six")]
    assert run_selection(reviews=reviews, stop_words=[{"word": "one"}]) == {
        "two",
        "six",
    }
    assert run_selection(reviews=reviews, stop_words=[{"word": "two"}]) == {
        "one",
        "six",
    }


def test_delivery_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    dataset = DataSet(spark, odd_dir)
    lines_df = dataset.table("review_lines")
    file_names = sorted({row.file_name for row in lines_df.collect()}, reverse=True)

    def open_store():
        return DeliveryCounts(spark, str(tmp_path), dataset.stop_words)

    assert open_store().merge(lines_df.filter(col("file_name") == file_names[0])) == 1
    pairs_before_failure = rows_of(open_store().counts().pairs)
    with pytest.raises(Exception, match="unreadable"):
        open_store().merge(
            lines_df.withColumn("line", raise_error("unreadable").cast("string"))
        )
    assert_same_rows(rows_of(open_store().counts().pairs), pairs_before_failure)

    assert (
        open_store().merge(lines_df.filter(col("file_name").isin(file_names[:2]))) == 1
    )
    assert open_store().merge(lines_df) == 1
    assert open_store().merge(lines_df) == 0
    counts = open_store().counts()
    pairs_df = counts.pairs.select("term", "category", "n_tc", "n_files")
    assert_same_rows(
        rows_of(pairs_df),
        arrow_to_tuples(run_sql(odd_dir, jobs_sql.MERGE_DELIVERY_COUNTS)),
    )
    expected_sizes = arrow_to_tuples(run_sql(odd_dir, jobs_sql.CATEGORY_COUNT_JOB))
    assert_same_rows(rows_of(counts.categories), expected_sizes)
    assert_same_rows(rows_of(open_store().deliveries()), zip(file_names))


def test_apply_changes_is_batching_independent_and_idempotent(spark, odd_dir, tmp_path):
    dataset = DataSet(spark, odd_dir)
    changes_df = dataset.table("review_changes")
    store = CorpusStore(spark, str(tmp_path), dataset.stop_words)
    store.create(dataset.table("reviews"))
    with pytest.raises(FileExistsError):
        store.create(dataset.table("reviews"))

    assert store.apply(changes_df.filter("change_id >= 60")) > 0
    assert store.apply(changes_df.filter("change_id < 70")) > 0
    assert store.apply(changes_df) == 0

    corpus_df = labelled_documents(store.corpus())
    expected = arrow_to_tuples(run_sql(odd_dir, f"FROM {REVIEWS_AFTER_CHANGES}"))
    assert_same_rows(rows_of(corpus_df.select("category", "review_text")), expected)
    recomputed_counts = Counts.of(
        tokenize(corpus_df, dataset.stop_words, text="review_text")
    )
    assert_same_rows(rows_of(store.counts().pairs), rows_of(recomputed_counts.pairs))
    assert_same_rows(
        rows_of(store.counts().categories), rows_of(recomputed_counts.categories)
    )


@pytest.mark.parametrize("kind", [DeliveryCounts, CorpusStore, TopTerms])
def test_stored_counts_reject_different_stop_words(spark, tmp_path, kind):
    kind(spark, str(tmp_path), ["the", "and"])
    kind(
        spark,
        str(tmp_path),
        create_local_dataframe(spark, [("and",), ("the",), ("the",)], "word STRING"),
    )
    with pytest.raises(ValueError, match="another stop list"):
        kind(spark, str(tmp_path), ["the"])
