"""Ingest raw review lines into a typed table and audit invalid records.

Both jobs take a DataFrame with columns ``line_id``, ``file_name`` and ``line``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from termselect.sources.json_lines import (
    integer_field,
    is_json_value,
    number_field,
    string_field,
    parse_json_records,
)
from termselect.sources.results import write_results

# Maps JSON string fields to output column names.
_STRING_COLUMNS = {
    "reviewerID": "reviewer",
    "productID": "product",
    "category": "category",
    "reviewText": "review_text",
}


class IngestResult(NamedTuple):
    """The two saved outputs of an ingestion run, which together cover every input line."""

    typed: DataFrame
    quarantine: DataFrame


def ingest_reviews(lines: DataFrame, output_dir: str) -> IngestResult:
    """Write JSON objects as typed rows and quarantine all other lines unchanged.

    A missing or wrongly typed field becomes null without affecting the rest of its row.
    Both outputs are written in one pass, as partitions ``outcome=typed`` and
    ``outcome=quarantine`` under ``output_dir``. A rerun overwrites them.
    """
    is_invalid = col("record").isNull()
    parsed_df = parse_json_records(
        lines, [*_STRING_COLUMNS, "overall", "unixReviewTime"]
    ).select(
        "line_id",
        "file_name",
        *[string_field(key).alias(column) for key, column in _STRING_COLUMNS.items()],
        number_field("overall").alias("overall"),
        integer_field("unixReviewTime").alias("unix_time"),
        when(is_invalid, col("line")).alias("line"),
        when(is_invalid, "quarantine").otherwise("typed").alias("outcome"),
    )
    stored_df = write_results(
        parsed_df, output_dir, replace=True, partition_by="outcome"
    )
    return IngestResult(
        typed=stored_df.filter("outcome = 'typed'").drop("line", "outcome"),
        quarantine=stored_df.filter("outcome = 'quarantine'").select(
            "line_id", "file_name", "line"
        ),
    )


def audit_lines(lines: DataFrame) -> DataFrame:
    """Return the line count and first line ID for each file and validation outcome.

    The jobs skip ``blank``, ``malformed``, ``not_object`` and ``no_category`` lines. ``no_text``
    lines contribute only to category counts, while ``usable`` lines also contribute terms.
    """

    def is_null_or_empty(key: str) -> Column:
        return coalesce(string_field(key), lit("")) == ""

    line = col("line")
    # Only the few lines that are not JSON objects are parsed a second time.
    non_object_outcome = when(is_json_value(line), "not_object").otherwise("malformed")
    outcome = (
        when(line.rlike(r"\A[ \t]*\z"), "blank")
        .when(col("record").isNull(), non_object_outcome)
        .when(is_null_or_empty("category"), "no_category")
        .when(is_null_or_empty("reviewText"), "no_text")
        .otherwise("usable")
    )
    return (
        parse_json_records(lines, ["category", "reviewText"])
        .groupBy("file_name", outcome.alias("outcome"))
        .agg(count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
    )
