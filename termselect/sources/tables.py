"""Schemas and readers for the review dataset's tables, stored at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termselect.sources.filesystem import FileSystem

_LINES_SCHEMA = "line_id BIGINT, file_name STRING, line STRING"

# Use TIMESTAMP_NTZ so that results do not depend on the session time zone.
SCHEMAS = {
    "reviews": (
        "review_id BIGINT, product_id BIGINT, reviewer_id BIGINT, category STRING, "
        "review_text STRING, summary STRING, overall DOUBLE, helpful ARRAY<INT>, "
        "reviewed_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    ),
    "review_changes": (
        "change_id BIGINT, review_id BIGINT, change_type STRING, category STRING, "
        "review_text STRING, overall DOUBLE, changed_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    ),
    "review_lines": _LINES_SCHEMA,
    "text_lines": _LINES_SCHEMA,
    "archive_counts": "term STRING, category STRING, n_docs BIGINT",
    "stop_words": "word STRING",
    "category_stats": "stats_name STRING, stats_json STRING",
    "category_families": "category STRING, family STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING",
    "labels": "doc_id BIGINT, quality BIGINT, toxic BIGINT",
}

_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_TASK_BYTES = 256 * 2**10


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table for text parsing or tokenization.

    A single file with few row groups would leave most cores idle, so it is repartitioned first.
    Other tables keep their input partitioning.
    """
    df = read_table(spark, folder, name)
    path = table_path(folder, name)
    fs = FileSystem(spark, path)
    if not fs.is_file(path):
        return df
    size_bytes = fs.size(path)
    max_splits = min(fs.row_groups(path), size_bytes // _MIN_SPLIT_BYTES + 1)
    target_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    return (
        df.repartition(target_partitions) if target_partitions > 2 * max_splits else df
    )
