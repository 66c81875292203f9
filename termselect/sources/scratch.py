"""Working space for intermediate results, in the folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from termselect.sources.filesystem import FileSystem

_scratch_roots: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_materialized_tables: WeakKeyDictionary[DataFrame, tuple[FileSystem, str]] = (
    WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder accessible to all executors. Local mode falls back to the temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch folder, which is deleted on exit."""
    sc = spark.sparkContext
    if sc not in _scratch_roots:
        shared_folder = get_shared_folder(spark)
        _scratch_roots[sc] = FileSystem(spark, shared_folder).make_temporary_folder(
            shared_folder, "termselect"
        )
    return f"{_scratch_roots[sc]}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch Parquet files and return a DataFrame backed by them.

    This truncates the lineage and tolerates executor loss. It also gives Spark accurate size
    statistics, so a later join broadcasts the result only if it is actually small.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    fs = FileSystem(spark, path)
    fs.claim(path)
    try:
        df.write.parquet(path)
    except Exception:
        fs.discard(path)
        raise
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_tables[materialized_df] = fs, path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing results of ``materialize``. Other DataFrames are ignored."""
    for df in dfs:
        if df in _materialized_tables:
            fs, path = _materialized_tables.pop(df)
            fs.discard(path)


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized copy of a DataFrame and release it on exit, even after an error."""
    materialized_df = materialize(df)
    try:
        yield materialized_df
    finally:
        release(materialized_df)


def replace_materialized(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Materialize the next state of an iteration, then release the previous state."""
    materialized_df = materialize(new_df)
    release(old_df)
    return materialized_df
