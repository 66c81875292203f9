"""Parquet tables that persist state across job runs and micro-batches.

Each table type is stored as a folder of numbered subfolders, which are committed atomically and
are immutable. An interrupted write therefore leaves the tables unchanged, and retrying a batch or
version, as a restarted stream does, is idempotent. Concurrent writes to a folder are unsupported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from termselect.operators.evaluation import create_local_dataframe
from termselect.operators.shuffles import prefilter_by_keys
from termselect.operators.tokens import StopWords, WordSet, as_word_set
from termselect.sources.filesystem import FileSystem

KEPT_VERSIONS = 3
RUNS_PER_MERGE = 8

_MAX_PUSHED_KEYS = 200


def _list_versions(
    fs: FileSystem, folder: str, prefix: str, before: int | None
) -> list[int]:
    names = fs.names(folder)
    versions = [
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    ]
    return sorted(version for version in versions if before is None or version < before)


def _read(spark: SparkSession, schema: str, paths: list[str]) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_dataframe(spark, [], schema)
    )


def pin_stop_words(spark: SparkSession, folder: str, stop_words: StopWords) -> WordSet:
    """Pin a folder to its first stop list, since counts from different lists cannot be merged."""
    word_set = as_word_set(stop_words)
    fs = FileSystem(spark, folder)
    marker = f"_stop-list-{word_set.digest()}"
    if any(
        name.startswith("_stop-list-") and name != marker for name in fs.names(folder)
    ):
        raise ValueError(f"the counts in {folder} were taken with another stop list")
    fs.make_folder(f"{folder}/{marker}")
    return word_set


class AppendTable:
    """An append-only table in which each batch is committed exactly once."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._folder = folder
        self._files = FileSystem(spark, folder)
        self._schema = schema

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append a batch unless it already exists, and return its stored rows.

        ``df`` is always evaluated, because a micro-batch commits its state only when executed.
        """
        path = f"{self._folder}/batch={batch_id}"
        with self._files.finished_folder(path) as staging_path:
            df.write.parquet(staging_path)
        return _read(self._spark, self._schema, [path])

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before``."""
        batch_ids = _list_versions(self._files, self._folder, "batch=", before)
        return _read(
            self._spark, self._schema, [f"{self._folder}/batch={b}" for b in batch_ids]
        )


class KeyedTable:
    """A table with one row per key, designed for small per-batch lookups and upserts.

    Each batch is stored as a sorted run, range-partitioned by key. Runs spanning a similar number
    of batches are compacted, so the run count grows logarithmically with the batch count. After
    compaction, an instance deletes only the superseded runs it wrote and ignores the rest.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        self._spark = spark
        self._folder = folder
        self._files = FileSystem(spark, folder)
        self._schema = f"{schema}, _batch BIGINT"
        self._keys = list(keys)

    def is_new(self) -> bool:
        """Return True if no batch has been stored yet."""
        return not self._runs()

    def lookup(self, lookup_df: DataFrame, before: int) -> DataFrame:
        """Return the latest row for each key in ``lookup_df``, from batches prior to ``before``.

        ``lookup_df`` should be materialized. Predicate pushdown skips data outside the requested
        keys, and prefiltering keeps most non-matching rows out of the shuffle.
        """
        keys_df = lookup_df.select(self._keys)
        first_key = col(self._keys[0])
        key_values = [
            value
            for (value,) in keys_df.select(first_key)
            .distinct()
            .take(_MAX_PUSHED_KEYS + 1)
        ]
        if len(key_values) <= _MAX_PUSHED_KEYS:
            key_filter = first_key.isin(key_values)
        else:
            key_filter = first_key.between(
                *keys_df.select(F.min(first_key), F.max(first_key)).first()
            )
        stored_df = self._read(self._runs(before)).filter(key_filter)
        latest_df = self._latest(
            prefilter_by_keys(
                stored_df, keys_df.to(stored_df.select(self._keys).schema)
            )
        )
        return latest_df.join(keys_df, self._keys, "semi").drop("_batch")

    def replace(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Upsert a batch idempotently and return its stored rows.

        Only the latest batch can be retried, so compaction is limited to earlier batches.
        """
        while len(runs := self._runs(batch_id)[-RUNS_PER_MERGE:]) == RUNS_PER_MERGE:
            if len(runs[0]) >= RUNS_PER_MERGE * len(runs[-1]):
                break
            self._write(
                range(runs[0].start, runs[-1].stop), self._latest(self._read(runs))
            )
            for path in filter(self._files.has_made, map(self._path, runs)):
                self._files.discard(path)
        batch_run = range(batch_id, batch_id + 1)
        self._write(batch_run, df.withColumn("_batch", lit(batch_id).cast("long")))
        return self._read([batch_run]).drop("_batch")

    def _runs(self, before: int | None = None) -> list[range]:
        """Return the batch ID range of each run not superseded by compaction, in order."""
        names = [
            name for name in self._files.names(self._folder) if name.startswith("run-")
        ]
        stored_runs = [range(*map(int, name.split("-")[1:])) for name in names]
        active_runs: list[range] = []
        for run in sorted(stored_runs, key=lambda run: (run.start, -run.stop)):
            if not active_runs or run.start >= active_runs[-1].stop:
                active_runs.append(run)
        return [run for run in active_runs if before is None or run.stop <= before]

    def _path(self, run: range) -> str:
        return f"{self._folder}/run-{run.start}-{run.stop}"

    def _read(self, runs: list[range]) -> DataFrame:
        return _read(self._spark, self._schema, list(map(self._path, runs)))

    def _write(self, run: range, df: DataFrame) -> None:
        with self._files.finished_folder(self._path(run)) as staging_path:
            df.sort(self._keys).write.parquet(staging_path)

    def _latest(self, df: DataFrame) -> DataFrame:
        latest = max_by(struct(*df.drop(*self._keys).columns), "_batch").alias("latest")
        return df.groupBy(self._keys).agg(latest).select(*self._keys, "latest.*")


class SnapshotStore:
    """Versioned snapshots of a set of named tables that are committed together.

    An instance retains the last ``KEPT_VERSIONS`` versions it wrote. It never deletes versions
    written by previous job runs.
    """

    def __init__(self, spark: SparkSession, folder: str, **schemas: str):
        self._spark = spark
        self._folder = folder
        self._files = FileSystem(spark, folder)
        self._schemas = schemas
        self._written: list[str] = []

    def versions(self, before: int | None = None) -> list[int]:
        """List stored versions in ascending order, optionally only those prior to ``before``."""
        return _list_versions(self._files, self._folder, "version=", before)

    def write(self, version: int | None = None, **tables: DataFrame) -> None:
        """Commit all tables as one version (the next by default), unless it already exists."""
        if tables.keys() != self._schemas.keys():
            raise ValueError(
                f"a version holds exactly the tables {sorted(self._schemas)}"
            )
        existing_versions = self.versions()
        if version is None:
            version = max(existing_versions, default=-1) + 1
        path = f"{self._folder}/version={version}"
        with self._files.finished_folder(path) as staging_path:
            for name, df in tables.items():
                df.write.parquet(f"{staging_path}/{name}")
        if version not in existing_versions:
            self._written.append(path)
        if len(self._written) > KEPT_VERSIONS:
            self._files.discard(self._written.pop(0))

    def read(self, name: str, before: int | None = None) -> DataFrame:
        """Read a table's latest version, optionally prior to ``before``. Empty if none exists."""
        paths = [
            f"{self._folder}/version={v}/{name}" for v in self.versions(before)[-1:]
        ]
        return _read(self._spark, self._schemas[name], paths)
