"""Tests for chi-square scores computed directly from counts, p-values and score formatting."""

import math
import random

import pytest
from pyspark.sql.functions import col

from termselect.functions.formatting import format_score
from termselect.functions.statistics import chi_square_p_value
from termselect.operators.evaluation import create_local_dataframe
from termselect.operators.scoring import contingency_tables, with_chi_square
from tests.brute_force import pearson
from tests.comparing import rows_of

COUNTS_SCHEMA = "n BIGINT, n_c BIGINT, n_t BIGINT, n_tc BIGINT"


def random_contingency_tables(n_tables):
    """Yield contingency tables of up to ten trillion documents, about half near independence."""
    rng = random.Random(0)
    for _ in range(n_tables):
        n = rng.randint(2, 10 ** rng.randint(1, 13))
        n_c = rng.randint(1, n - 1)
        n_t = rng.randint(1, n - 1)
        random_n_tc = rng.randint(max(0, n_c + n_t - n), min(n_c, n_t))
        yield n, n_c, n_t, rng.choice([random_n_tc, n_c * n_t // n])


def test_chi_square_matches_known_values(spark):
    expected = {
        (4, 2, 2, 1): "0.0000",
        (10, 5, 4, 4): "6.6667",
        (10, 5, 6, 1): "6.6667",
        (78_829, 22_000, 10_000, 9_000): "21946.1351",
        (142_800_000, 22_500_000, 5_000_000, 4_000_000): "16110845.0355",
        (142_800_000, 71_400_000, 71_400_000, 71_400_000): "142800000.0000",
    }
    degenerate = [
        (4, 2, 4, 2),
        (4, 4, 2, 2),
        (4, 0, 2, 2),
        (4, 2, 0, 0),
        (4, None, 2, 1),
    ]
    scores_df = with_chi_square(
        create_local_dataframe(spark, [*expected, *degenerate], COUNTS_SCHEMA)
    )
    formatted_df = scores_df.select(
        "n", "n_c", "n_t", "n_tc", format_score(col("chi2"))
    )
    assert {row[:4]: row[4] for row in rows_of(formatted_df)} == expected


def test_scores_round_to_nearest_double_at_any_corpus_size(spark):
    scores = rows_of(
        with_chi_square(
            create_local_dataframe(
                spark, list(random_contingency_tables(20_000)), COUNTS_SCHEMA
            )
        )
    )
    assert len(scores) == 20_000
    for n, n_c, n_t, n_tc, chi2, association_sign in scores:
        assert chi2 == float(pearson(n, n_c, n_t, n_tc))
        assert association_sign == (n * n_tc > n_t * n_c) - (n * n_tc < n_t * n_c)


def test_chi_square_follows_formula_with_undercounted_statistics(spark):
    ((*_, chi2, _),) = rows_of(
        with_chi_square(create_local_dataframe(spark, [(10, 4, 25, 20)], COUNTS_SCHEMA))
    )
    assert chi2 == 10 * 100**2 / (25 * -15 * 4 * 6)


def test_contingency_cells_sum_to_marginal_totals(spark):
    tables_df = contingency_tables(
        create_local_dataframe(
            spark, list(random_contingency_tables(200)), COUNTS_SCHEMA
        )
    )
    for n, n_c, n_t, n_tc, a, b, c, d in rows_of(tables_df):
        assert (a, a + b, a + c, a + b + c + d) == (n_tc, n_t, n_c, n)


def test_p_values_are_accurate_in_extreme_tail(spark):
    scores = [0.0, *(1.07**power for power in range(-400, 125)), 1373.0, 1375.0, 1e12]
    df = create_local_dataframe(spark, [(score,) for score in scores], "chi2 DOUBLE")
    for chi2, p_value in rows_of(df.withColumn("p", chi_square_p_value(col("chi2")))):
        exact = math.erfc(math.sqrt(chi2 / 2))
        assert p_value == pytest.approx(
            exact if exact >= 1e-300 else 0, rel=1e-12, abs=0
        )


def test_format_score_rounds_from_exact_binary_value(spark):
    half_steps = [base + k / 20_000 for base in (0, 2, 1_234_567) for k in range(4_000)]
    dyadic = [k / 2**bits for bits in range(5, 20) for k in range(1, 99, 2)]
    values = [
        *half_steps,
        *dyadic,
        0.99995,
        2.5e11 + 0.00005,
        1e-9,
        -0.00005,
        -0.03125,
        -1e-9,
    ]
    values += [
        math.nextafter(value, toward)
        for value in half_steps[1:500]
        for toward in (0, 9)
    ]
    df = create_local_dataframe(spark, [(value,) for value in values], "chi2 DOUBLE")
    formatted = rows_of(df.withColumn("text", format_score(col("chi2"))))
    assert [(value, text) for value, text in formatted if text != f"{value:.4f}"] == []
