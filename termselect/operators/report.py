"""Rendering selected terms as the lines of a text report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_set,
    concat_ws,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
)

from termselect.functions.formatting import format_score


def _scored_field() -> Column:
    text = concat_ws(":", "term", format_score(col("chi2")))
    return struct("category", "rank", text.alias("text"))


def _dictionary_field(term: Column) -> Column:
    null_category = lit(None).cast("string")
    return struct(
        null_category.alias("category"), lit(0).alias("rank"), term.alias("text")
    )


def _join_fields(fields: DataFrame) -> DataFrame:
    """Build one line per category: its name, then its distinct fields sorted by rank and text."""
    sorted_fields = sort_array(collect_set(struct("rank", "text")))
    line = concat_ws(" ", "category", sorted_fields["text"])
    return fields.groupBy("category").agg(line.alias("line"))


def category_lines(selection: DataFrame) -> DataFrame:
    """Return one ``line`` per ``category``, formatted as ``category term:score term:score``."""
    return _join_fields(selection.select(inline(array(_scored_field()))))


def report_lines(selection: DataFrame) -> DataFrame:
    """Return the full report as ``line_no`` and ``line``.

    Category lines are sorted in code-point order. The last line lists all selected terms in the
    same order and is included even when empty. The report size depends on the number of
    categories and terms per category, not on the corpus size.
    """
    fields = selection.select(
        inline(array(_scored_field(), _dictionary_field(col("term"))))
    )
    blank = inline(array(_dictionary_field(lit(None).cast("string"))))
    lines = _join_fields(
        fields.unionByName(selection.sparkSession.range(0, 1, 1, 1).select(blank))
    )
    line_no = row_number().over(Window.orderBy(asc_nulls_last("category")))
    return lines.select(line_no.alias("line_no"), "line")
