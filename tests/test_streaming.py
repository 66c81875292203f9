"""Tests that streaming results are independent of batch boundaries and survive restarts."""

import json
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from termselect.operators.evaluation import create_local_dataframe
from termselect.queries import streams_sql
from termselect.queries.inputs import DataSet
from termselect.sources.stored_tables import KEPT_VERSIONS
from termselect.sources.tables import SCHEMAS, table_path
from termselect.streaming.counts import CategoryCounts, ChangedCategoryCounts
from termselect.streaming.dictionary import DictionaryUsage, ReviewRouter
from termselect.streaming.feeds import (
    read_line_stream,
    replay_line_files,
    replay_table,
    read_table_stream,
)
from termselect.streaming.terms import NewTerms, TopTerms, TrendingTerms
from tests.brute_force import reviews_in
from tests.comparing import (
    assert_same_rows,
    rows_of,
    run_sql,
    settings,
    arrow_to_tuples,
)
from tests.odd_rows import START_TIME, make_review, write_data_set

REFERENCE_SQL_BY_JOB = {
    TopTerms: streams_sql.STREAM_TOP_TERMS,
    TrendingTerms: streams_sql.STREAM_TRENDING_TERMS,
    NewTerms: streams_sql.STREAM_NEW_TERMS,
    ReviewRouter: streams_sql.STREAM_ROUTE_REVIEWS,
    DictionaryUsage: streams_sql.STREAM_DICTIONARY_USAGE,
    ChangedCategoryCounts: streams_sql.STREAM_REVIEW_CHANGES,
}


def get_job_args(job_class, dataset):
    if job_class is ChangedCategoryCounts:
        return [dataset.table("reviews")]
    if job_class in (ReviewRouter, DictionaryUsage):
        return [dataset.selection, dataset.stop_words]
    return [dataset.stop_words]


def crash_after_writing(job, stream):
    """Simulate a crash after a batch writes its output but before Spark commits it."""
    original_process = job.process

    def process_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("power cut")

    job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up(stream)


@pytest.mark.parametrize("kind", REFERENCE_SQL_BY_JOB)
def test_matches_reference_sql_with_uneven_batches_late_duplicates_and_crash(
    spark, odd_dir, tmp_path, kind
):
    table_name = "review_changes" if kind is ChangedCategoryCounts else "reviews"
    table = pq.read_table(table_path(odd_dir, table_name))
    table = table.sort_by([("received_at", "ascending"), ("review_id", "ascending")])
    ids = table.column(0).to_pylist()
    first_indices = [
        index for index, value in enumerate(ids) if ids.index(value) == index
    ]
    duplicate_indices = sorted(set(range(len(ids))) - set(first_indices))

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    stream = read_table_stream(spark, str(landing_dir), SCHEMAS[table_name])
    job_args = get_job_args(kind, DataSet(spark, odd_dir))

    def create_job():
        return kind(spark, str(tmp_path / "job"), *job_args)

    batches = [
        first_indices[:23],
        first_indices[23:90] + duplicate_indices[:1],
        first_indices[90:] + duplicate_indices[1:],
    ]
    for batch_index, row_indices in enumerate(batches):
        pq.write_table(table.take(row_indices), landing_dir / f"{batch_index}.parquet")
        if batch_index == 1:
            crash_after_writing(create_job(), stream)
        create_job().catch_up(stream)
    create_job().finish()
    assert_same_rows(
        rows_of(create_job().result()),
        arrow_to_tuples(run_sql(odd_dir, REFERENCE_SQL_BY_JOB[kind])),
    )


def test_statistics_file_is_updated_after_every_batch(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    stream = read_line_stream(spark, str(landing_dir))

    def ingest_and_read_statistics(file_name, *lines):
        (landing_dir / file_name).write_text("\n".join(lines))
        crash_after_writing(CategoryCounts(spark, str(tmp_path / "job")), stream)
        job = CategoryCounts(spark, str(tmp_path / "job"))
        job.catch_up(stream)
        return json.loads(Path(job.statistics_path).read_text())

    # Synthetic lines, two of them intentionally invalid.
    assert ingest_and_read_statistics("1.json", "{bad") == {}
    assert ingest_and_read_statistics("2.json", '{"category": "a"}', "7") == {"a": 1}
    assert ingest_and_read_statistics(
        "3.json", '{"category": "a"}', '{"category": "b"}'
    ) == {"a": 2, "b": 1}


def test_running_job_publishes_after_every_batch_and_prunes_old_versions(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = TopTerms(spark, str(tmp_path / "job"), stop_words=["the"])
    stream = read_table_stream(spark, str(landing_dir), SCHEMAS["reviews"])
    query = job.start(stream, processingTime="1 second")
    try:
        for count, word in enumerate(["aa", "bb", "cc", "dd"], start=1):
            rows = [
                make_review(2 * count, "a", f"the {word}"),
                make_review(2 * count + 1, "b", "zz"),
            ]
            staged_path = table_path(write_data_set(tmp_path, reviews=rows), "reviews")
            Path(staged_path).rename(landing_dir / f"{word}.parquet")
            query.processAllAvailable()
            assert job.result().count() == count + 1
    finally:
        query.stop()
    assert len(list(tmp_path.glob("job/published/version=*"))) == KEPT_VERSIONS


def test_new_term_is_emitted_once_with_out_of_order_input(spark, tmp_path):
    job = NewTerms(spark, str(tmp_path))
    schema = "review_id BIGINT, received_at TIMESTAMP_NTZ, category STRING, review_text STRING"
    for batch_id, days in enumerate([[10, 20, 30, 40], [5, 50], [35, 1]]):
        rows = [(day, START_TIME + timedelta(days=day), "a", "word") for day in days]
        job.process(create_local_dataframe(spark, rows, schema), batch_id)
    first_date, fifth_date = (
        START_TIME.date() + timedelta(days=day) for day in (5, 40)
    )
    job.finish()
    assert rows_of(job.result()) == [("a", "word", first_date, fifth_date, 40)]


def test_new_terms_are_unaffected_by_timestamp_split_across_batches(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    stream = read_table_stream(spark, str(landing_dir), SCHEMAS["reviews"])

    def create_job():
        return NewTerms(spark, str(tmp_path / "job"))

    def ingest_batch(*review_ids):
        rows = [
            make_review(review_id, "a", "word", received_at=START_TIME)
            for review_id in review_ids
        ]
        staged_path = table_path(write_data_set(tmp_path, reviews=rows), "reviews")
        Path(staged_path).rename(landing_dir / f"{review_ids[0]}.parquet")
        crash_after_writing(create_job(), stream)
        create_job().catch_up(stream)

    ingest_batch(2, 3, 4, 5, 6)
    ingest_batch(1)
    assert create_job().result().isEmpty()
    create_job().finish()
    ingest_batch(7)
    create_job().finish()
    assert rows_of(create_job().result()) == [
        ("a", "word", START_TIME.date(), START_TIME.date(), 5)
    ]


def test_dictionary_usage_with_a_stop_list_too_long_to_inline(spark, odd_dir, tmp_path):
    dataset = DataSet(spark, odd_dir)
    stop_words = dataset.table("stop_words").union(
        spark.range(20_001).selectExpr("'unused' || id")
    )
    job = DictionaryUsage(spark, str(tmp_path), dataset.selection, stop_words)
    usage = rows_of(replay_table(job, dataset.table("reviews")))
    assert_same_rows(
        usage, arrow_to_tuples(run_sql(odd_dir, REFERENCE_SQL_BY_JOB[DictionaryUsage]))
    )


def test_small_state_uses_default_parallelism_and_preserves_session_config(
    spark, odd_dir, tmp_path
):
    lines = DataSet(spark, odd_dir).table("review_lines")
    with settings(spark, {"spark.sql.shuffle.partitions": 5000}):
        replay_line_files(CategoryCounts(spark, str(tmp_path)), lines)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    partitions = list(tmp_path.glob("checkpoint/state/0/[0-9]*"))
    assert len(partitions) == spark.sparkContext.defaultParallelism


def test_replay_runs_multiple_batches_and_quarantines_late_rows(
    spark, odd_dir, tmp_path
):
    job = TrendingTerms(spark, str(tmp_path))
    replay_table(job, DataSet(spark, odd_dir).table("reviews"), n_steps=3)
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]"))) == 3
    late_rows = [
        (row["review_id"],)
        for row in reviews_in(odd_dir)
        if not row["reviewed_at"]
        or row["received_at"] - row["reviewed_at"] > timedelta(hours=168)
    ]
    assert_same_rows(rows_of(job.set_aside.read().select("review_id")), late_rows)
