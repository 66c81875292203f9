"""Read and write statistics files: a JSON object mapping each category to its document count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    from_json,
    map_from_entries,
    sort_array,
    struct,
    to_json,
)

from termselect.sources.filesystem import write_text_file


def parse_statistics(json_col: Column) -> Column:
    """Parse statistics JSON into a map column, failing on malformed input."""
    return from_json(json_col, "MAP<STRING, BIGINT>", {"mode": "FAILFAST"})


def explode_statistics(df: DataFrame, column: str) -> DataFrame:
    """Explode the statistics JSON in ``column`` into rows of ``category`` and ``n_c``."""
    return df.select(explode(parse_statistics(col(column))).alias("category", "n_c"))


def read_statistics(spark: SparkSession, path: str) -> DataFrame:
    """Read a statistics file into the columns ``category`` and ``n_c``."""
    return explode_statistics(spark.read.text(path, wholetext=True), "value")


def write_statistics(counts_df: DataFrame, path: str) -> None:
    """Write ``category`` and ``n_c`` as a statistics file, overwriting any existing file."""
    entries = sort_array(collect_list(struct("category", "n_c")))
    write_text_file(
        counts_df.select(to_json(map_from_entries(entries)).alias("line")), path
    )
