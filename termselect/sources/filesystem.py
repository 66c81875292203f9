"""File operations on any local or shared file system that Spark can access.

Outputs are written to a hidden staging path and then renamed, so readers never see partial
output. This requires an atomic rename, as Spark's own streaming checkpoints do.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._context = spark.sparkContext
        self._hadoop = self._context._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._settings = self._context._jsc.hadoopConfiguration()
        self._files = self._path(location).getFileSystem(self._settings)
        self._made: set[str] = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a single file rather than a directory or glob pattern."""
        return self._files.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path(path)).getLen()

    def row_groups(self, path: str) -> int:
        """Return the number of row groups in a Parquet file."""
        parquet = self._context._jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(
            self._path(path), self._settings
        )
        reader = parquet.ParquetFileReader.open(input_file)
        try:
            return reader.getRowGroups().size()
        finally:
            reader.close()

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._files.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self._files.mkdirs(self._path(path))

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(path)
        self._files.deleteOnExit(self._path(path))
        return path

    def claim(self, path: str) -> None:
        """Mark a path that does not yet exist as owned, allowing ``discard`` to delete it."""
        if self.exists(path):
            raise FileExistsError(path)
        self._made.add(path)

    def has_made(self, path: str) -> bool:
        """Return whether this instance owns ``path``, having claimed or committed it."""
        return path in self._made

    def discard(self, path: str) -> None:
        """Delete a directory this instance owns, or a direct child of one. Reject other paths."""
        if path not in self._made and path.rpartition("/")[0] not in self._made:
            raise PermissionError(f"{path} was not made in this run")
        self._files.delete(self._path(path), True)
        self._made.discard(path)

    def rename(self, source: str, target: str, replace: bool = False) -> None:
        """Rename atomically, overwriting an existing target file if ``replace`` is set."""
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._context._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        file_context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._settings
        )
        file_context.rename(self._qualified(source), self._qualified(target), options)

    @contextmanager
    def staging(self, target: str) -> Iterator[str]:
        """Yield a unique hidden staging path next to ``target`` and clean it up on exit."""
        parent = self._qualified(target).getParent()
        path = self._path(parent, f".staging-{uuid.uuid4().hex}").toString()
        self.claim(path)
        try:
            yield path
        finally:
            self.discard(path)

    @contextmanager
    def finished_folder(self, path: str) -> Iterator[str]:
        """Yield a staging path and commit it to ``path`` only if the block succeeds.

        If ``path`` exists at commit time, it is kept and the staged output is discarded.
        """
        with self.staging(path) as staging_path:
            yield staging_path
            if not self.exists(path):
                self.rename(staging_path, path)
                self._made.add(path)

    def _qualified(self, path: str):
        return self._files.makeQualified(self._path(path))


def write_text_file(lines: DataFrame, path: str, order_by: str | None = None) -> None:
    """Write the ``line`` column to a single UTF-8 file, overwriting any existing file at ``path``.

    A single task writes the file, so use this for reports and auxiliary files, not for corpora.
    """
    fs = FileSystem(lines.sparkSession, path)
    if fs.exists(path) and not fs.is_file(path):
        raise IsADirectoryError(f"{path} is a folder, not a file")
    coalesced = lines.coalesce(1)
    if order_by:
        coalesced = coalesced.sortWithinPartitions(order_by)
    with fs.staging(path) as staging_path:
        writer = coalesced.select("line").write.option("maxRecordsPerFile", 0)
        writer.text(staging_path, compression="none")
        (part_file,) = [
            name for name in fs.names(staging_path) if name.startswith("part-")
        ]
        # A local checksum file would make the output unreadable after a manual edit.
        fs.discard(f"{staging_path}/.{part_file}.crc")
        fs.rename(f"{staging_path}/{part_file}", path, replace=True)
