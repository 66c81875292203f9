"""Read and write plain UTF-8 files: text lines, stop lists and the term report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    posexplode,
    regexp_replace,
    split,
    when,
)

from termselect.sources.filesystem import write_text_file

Paths = str | Sequence[str]


def _as_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files, glob patterns or folders recursively into the column ``line``."""
    return spark.read.text(_as_list(paths), recursiveFileLookup=True).toDF("line")


def read_lines_with_file_name(spark: SparkSession, paths: Paths) -> DataFrame:
    """Like ``read_lines``, but add the file URI as ``file_name``. Filtering on it prunes files."""
    lines_df = spark.read.text(_as_list(paths), recursiveFileLookup=True)
    return lines_df.selectExpr("_metadata.file_path AS file_name", "value AS line")


def list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """List ``file_name`` (the URI), ``length`` and ``modificationTime`` without reading files."""
    files_df = spark.read.load(_as_list(paths), "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "_metadata.file_path AS file_name", "length", "modificationTime"
    )


def write_line_files(lines_df: DataFrame, folder: str) -> None:
    """Write the ``line`` column as text files, partitioned by ``file_name``.

    Each task writes its own part file within a partition folder, so a very large file is not
    bottlenecked on a single task.

    Readers strip U+FEFF at the start of a file as a byte-order mark. A line starting with it is
    therefore preceded by an empty line, which preserves it at any position in the file.
    """
    line = col("line")
    bom_safe_line = when(line.startswith("\ufeff"), concat(lit("\n"), line)).otherwise(
        line
    )
    lines_df.select("file_name", bom_safe_line.alias("line")).write.partitionBy(
        "file_name"
    ).text(folder)


def read_stopword_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of a stop list verbatim into the column ``word``, including duplicates."""
    return read_lines(spark, path).toDF("word")


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct words of a file with one word per line."""
    return read_stopword_entries(spark, path).distinct()


def write_stopwords(words_df: DataFrame, path: str) -> None:
    """Write a single-column DataFrame as a file with one word per line."""
    write_text_file(words_df.toDF("line"), path, order_by="line")


def write_report(lines_df: DataFrame, path: str) -> None:
    """Write ``line`` in ``line_no`` order to one newline-terminated file, overwriting it."""
    write_text_file(lines_df, path, order_by="line_no")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report into the columns ``line_no`` and ``line``."""
    lines = split(regexp_replace("value", r"\n\z", ""), "\n")
    numbered_df = spark.read.text(path, wholetext=True).select(posexplode(lines))
    return numbered_df.selectExpr("pos + 1 AS line_no", "col AS line")
