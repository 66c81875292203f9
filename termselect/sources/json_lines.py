"""Strict reader for reviews in JSON Lines format.

``spark.read.json`` is too permissive: it accepts single quotes, trailing content, arrays of objects
and numbers in string fields. Here a line must be exactly one JSON value and fields keep their
JSON types. ``NaN`` is allowed, keys are case-sensitive, and duplicate keys take the last value.
Strings, numbers and keys may have any length.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    replace,
    size,
    substr,
    when,
)

from termselect.operators.documents import labelled_documents
from termselect.operators.evaluation import with_column_no_pushdown
from termselect.sources.text_files import Paths, read_lines

# Each line is parsed as the first element of an array, followed by this unguessable marker.
# The marker parses as the second element only if the line is exactly one complete JSON value.
_END_MARKER = f"end_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    # Spark continues after a malformed field, and only the corrupt record column reports it.
    "columnNameOfCorruptRecord": "damaged",
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}

# No option stops the parser from rejecting keys over 50,000 characters, or from accepting +INF,
# -INF and +Infinity as numbers. Replacing each match with its capture groups truncates long keys,
# leaves all other strings unchanged, and truncates those three literals so they fail to parse.
_JSON_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_PARSER_QUIRKS_PATTERN = (
    rf'("{_JSON_CHAR_PATTERN}{{200}}+){_JSON_CHAR_PATTERN}*+(")(?=\s*+:)'
    r'|("(?:[^"\\]++|\\.)*+"?)'
    r"|(?<=[+-]I)NF\w*|(?<=\+I)nf\w*"
)
_LONG_KEY_MIN_LINE_LENGTH = 50_000


def _normalize_parser_quirks(line: Column) -> Column:
    """Rewrite the rare lines that the parser could otherwise wrongly accept or reject."""
    is_long = octet_length(line) >= _LONG_KEY_MIN_LINE_LENGTH
    needs_rewrite = is_long | line.contains("+I") | line.contains("-INF")
    return when(
        needs_rewrite, regexp_replace(line, _PARSER_QUIRKS_PATTERN, "$1$2$3")
    ).otherwise(line)


def _parse_with_marker(line: Column, marker: str, element_type: str) -> Column:
    wrapped = concat(lit('{"items":['), line, lit(f",{marker}]}}"))
    return from_json(
        wrapped, f"items ARRAY<{element_type}>, damaged STRING", _STRICT_JSON_OPTIONS
    )


def _get_parsed_marker(parsed: Column) -> Column:
    """Return the second element if exactly two elements parsed without errors, otherwise null."""
    is_valid = parsed["damaged"].isNull() & (size(parsed["items"]) == 2)
    return when(is_valid, get(parsed["items"], 1))


def is_json_value(line: Column) -> Column:
    """Return whether a line is exactly one JSON value of any type."""
    parsed = array(
        _parse_with_marker(_normalize_parser_quirks(line), f'"{_END_MARKER}"', "STRING")
    )
    return exists(
        parsed, lambda result: _get_parsed_marker(result).eqNullSafe(_END_MARKER)
    )


def _pad_strings(line: Column) -> Column:
    """Prefix every JSON string, including keys, with a space.

    Spark coerces any value read into a string field, so the prefix distinguishes ``"0"`` from
    ``0``. The space also added after closing quotes is insignificant whitespace. VARIANT fields
    would preserve types too, but they decode strings with the JVM's default charset.
    """
    padded = replace(line, lit('"'), lit('" '))
    return replace(padded, lit('\\" '), lit('\\"'))


def parse_json_records(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parse ``line`` into ``record``, which is null unless the line is exactly one object.

    The record contains the top-level ``keys``. Read them with the ``*_field`` functions.
    """
    fields = ", ".join(
        [*(f"` {key}`: STRING" for key in keys), f"{_END_MARKER}: BOOLEAN"]
    )
    padded = _pad_strings(_normalize_parser_quirks(col("line")))
    parsed = _parse_with_marker(
        padded, f'{{"{_END_MARKER}":true}}', f"STRUCT<{fields}>"
    )
    record = when(
        _get_parsed_marker(col("_parsed"))[_END_MARKER], get("_parsed.items", 0)
    )
    return (
        with_column_no_pushdown(lines, "_parsed", parsed)
        .withColumn("record", record)
        .drop("_parsed")
    )


def _raw_field(key: str) -> Column:
    return col("record")[f" {key}"]


def string_field(key: str) -> Column:
    """Return the field's value if it is a JSON string, otherwise null."""
    return when(_raw_field(key).startswith(" "), substr(_raw_field(key), lit(2)))


def integer_field(key: str) -> Column:
    """Return the field's value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return when(~_raw_field(key).startswith(" "), _raw_field(key).try_cast("bigint"))


def number_field(key: str) -> Column:
    """Return the field's value if it is a finite JSON number, otherwise null."""
    return when(_raw_field(key).rlike(r"\A-?[0-9]"), _raw_field(key).try_cast("double"))


def parse_reviews(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse a batch or stream of ``line`` values into ``category`` and ``text``.

    The ``keep`` columns are passed through. Lines that are not a single object with a non-empty
    string ``category`` are skipped.
    """
    reviews = parse_json_records(lines, ["category", "reviewText"]).select(
        *keep,
        string_field("category").alias("category"),
        string_field("reviewText").alias("text"),
    )
    return labelled_documents(reviews)


def read_reviews(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read labelled reviews from JSON Lines files as ``category`` and ``text``."""
    return parse_reviews(read_lines(spark, paths))
