"""Helpers for order-insensitive result comparison and for reading tables without Spark."""

import math
from contextlib import contextmanager

import duckdb

from termselect.sources.tables import SCHEMAS, table_path


def run_sql(data_dir, sql):
    """Run a DuckDB query against a dataset's tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def arrow_to_tuples(table):
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows_of(df):
    """Collect a DataFrame as a list of plain tuples."""
    return arrow_to_tuples(df.toArrow())


def _is_close(actual, expected, tolerance):
    if isinstance(expected, float) and actual is not None:
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    if isinstance(expected, (list, tuple)) and actual is not None:
        same_length = len(actual) == len(expected)
        return same_length and all(
            _is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    return actual == expected


def _sort_key(row):
    return repr([value for value in row if not isinstance(value, float)])


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two collections hold the same rows, with floats equal within ``tolerance``."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


@contextmanager
def settings(spark, overrides):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
