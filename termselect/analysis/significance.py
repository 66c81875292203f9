"""Filter term-category associations by statistical significance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from termselect.functions.statistics import chi_square_p_value
from termselect.operators.counting import Counts
from termselect.operators.ranking import with_row_numbers
from termselect.operators.scoring import chi_square_scores
from termselect.operators.selection import ranking_order
from termselect.sources.scratch import materialize

MIN_EXPECTED = 5


def significant_pairs(counts: Counts, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return the pairs that pass the Benjamini-Hochberg procedure, with ``chi2`` and ``p_value``.

    Only pairs with an expected count of at least ``MIN_EXPECTED`` in every cell are tested.
    """
    is_testable = (
        f"double(least(n_t, n - n_t)) * least(n_c, n - n_c) >= {MIN_EXPECTED} * n"
    )
    p_value = chi_square_p_value(col("chi2")).alias("p_value")
    tested = materialize(
        chi_square_scores(counts)
        .filter(is_testable)
        .select("category", "term", "chi2", p_value)
    )
    # P-values above the false discovery rate cannot pass and sort last, so skip ranking them.
    candidates = tested.filter(col("p_value") <= false_discovery_rate)
    n_tested = tested.select(count("*")).scalar()
    chi2_threshold = (
        with_row_numbers(candidates, ranking_order())
        .filter(col("p_value") <= false_discovery_rate * col("position") / n_tested)
        .select(F.min("chi2"))
    )
    return tested.filter(col("chi2") >= chi2_threshold.scalar())
