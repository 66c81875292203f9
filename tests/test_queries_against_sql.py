"""Tests that every query with reference SQL matches the result of running that SQL in DuckDB."""

from importlib import import_module

import pyarrow as pa
import pytest

from termselect.queries import get_query_catalogue
from tests.comparing import assert_same_rows, run_sql, arrow_to_tuples
from tests.odd_rows import write_data_set

QUERIES = get_query_catalogue()
REFERENCE_SQL = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


def normalize_schema(schema):
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in schema
    ]


def check_query_against_sql(spark, dataset_dir, name):
    actual = QUERIES[name](spark, dataset_dir).toArrow()
    expected = run_sql(dataset_dir, REFERENCE_SQL[name])
    assert normalize_schema(actual.schema) == normalize_schema(expected.schema)
    assert_same_rows(arrow_to_tuples(actual), arrow_to_tuples(expected))
    return actual.num_rows


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_sample_data(spark, data_dir, name):
    assert check_query_against_sql(spark, data_dir, name) > 0


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_edge_cases(spark, odd_dir, name):
    assert check_query_against_sql(spark, odd_dir, name) > 0


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "name",
    [
        "select_terms",
        "top_terms_many_labellings",
        "top_terms_by_product",
        "hierarchy_top_terms",
        "dictionary_coverage",
        "dictionary_features",
        "term_examples",
        "naive_bayes_categories",
        "stream_route_reviews",
        "stream_dictionary_usage",
    ],
)
def test_matches_sql_without_small_table_optimizations(spark, odd_dir, name):
    assert check_query_against_sql(spark, odd_dir, name) > 0


@pytest.mark.parametrize(
    "name",
    ["term_report_job", "corpus_totals", "merged_dictionary", "stream_top_terms"],
)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    check_query_against_sql(spark, write_data_set(tmp_path), name)
