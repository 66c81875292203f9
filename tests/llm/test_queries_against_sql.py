"""Tests that each corpus query with a SQL equivalent matches the result from DuckDB."""

import duckdb
import pytest

from termselect.llm import queries, queries_sql
from termselect.sources.tables import table_path
from tests.comparing import assert_same_rows, arrow_to_tuples


@pytest.mark.parametrize(
    "name",
    ["benchmark_contamination", "url_verdicts", "hamming_neighbours", "line_dedup"],
)
def test_query_matches_duckdb_on_sample_data(spark, data_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages", "embeddings"):
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    actual = getattr(queries, name)(spark, data_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(arrow_to_tuples(actual), arrow_to_tuples(expected))
