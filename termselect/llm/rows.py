"""Helpers for adding result columns to DataFrames with arbitrary schemas and ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, octet_length, xxhash64

MAX_LOOKUP_ROWS = 1_000_000
MAX_LOOKUP_BYTES = 64 * 2**20


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing any columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def row_key(id_col: str, text_col: str) -> Column:
    """Build a compact composite key that distinguishes documents with null or duplicate ids.

    Keys sort by their ``id`` field, nulls last. Rows with the same id and text share a key.
    """
    return F.struct(
        isnull(id_col).alias("unnamed"),
        col(id_col).alias("id"),
        xxhash64(col(text_col).cast("string")).alias("digest"),
    )


def lookup(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is within the row and byte limits.

    Larger tables are shuffled, and adaptive query execution handles skew on the other join side.
    """
    if lookup_df.count() > MAX_LOOKUP_ROWS:
        return lookup_df
    n_bytes = lookup_df.select(
        F.sum(octet_length(F.struct("*").cast("string")))
    ).first()[0]
    return broadcast(lookup_df) if (n_bytes or 0) <= MAX_LOOKUP_BYTES else lookup_df


def with_lookup_column(
    df: DataFrame, key: Column, lookup_df: DataFrame, name: str
) -> DataFrame:
    """Add column ``name`` by left-joining a materialized key-value table with unique keys."""
    key_col = unique_column_name(df, "lookup_key")
    value_col = unique_column_name(df, "lookup_value")
    joined_df = df.join(
        lookup(lookup_df.toDF(key_col, value_col)), key == col(key_col), "left"
    )
    return joined_df.withColumn(name, col(value_col)).drop(key_col, value_col)
