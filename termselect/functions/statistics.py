"""Statistical column expressions over the counts ``n``, ``n_c``, ``n_t`` and ``n_tc``."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import exp, expm1, log1p, sqrt, when

MIN_P_VALUE = 1e-300


def chi_square_p_value(chi2: Column) -> Column:
    """Return the upper tail probability of a chi-square score with one degree of freedom.

    This equals ``erfc(sqrt(chi2 / 2))``. Spark has no ``erfc``, so it is evaluated with the
    corrected trapezoidal rule of Matta and Reichel (1971), which reaches double precision with 13
    nodes and a step size of 0.5. Probabilities below ``MIN_P_VALUE`` are returned as 0.
    """
    step = 0.5
    x_squared = chi2 / 2
    x = sqrt(x_squared)
    nodes = [(k * step) ** 2 for k in range(1, 14)]
    series = sum(
        (math.exp(-node) / (x_squared + node) for node in nodes), 0.5 / x_squared
    )
    trapezoid = 2 * step / math.pi * x * series * exp(-x_squared)
    pole_correction = when(
        x < math.pi / step, 2 / expm1(2 * math.pi / step * x)
    ).otherwise(0.0)
    # Use the Taylor series near zero to avoid catastrophic cancellation between the two terms.
    taylor = 1 - 2 / math.sqrt(math.pi) * x * (
        1 - x_squared / 3 + x_squared * x_squared / 10
    )
    return (
        when(x < 0.01, taylor)
        .when(trapezoid < MIN_P_VALUE, 0.0)
        .otherwise(trapezoid - pole_correction)
    )


def information_gain(n: Column, n_c: Column, n_t: Column, n_tc: Column) -> Column:
    """Return the mutual information, in bits, between term presence and category membership.

    Cells are summed along the diagonals, so mirrored contingency tables produce identical
    floating-point results and tie.
    """
    excess = n.cast("double") * n_tc - n_t.cast("double") * n_c

    def score_cell(
        count: Column, row_total: Column, col_total: Column, deviation: Column
    ) -> Column:
        ratio = deviation / (row_total.cast("double") * col_total)
        return when(count > 0, count * log1p(ratio)).otherwise(0.0)

    both = score_cell(n_tc, n_t, n_c, excess)
    neither = score_cell(n - n_t - n_c + n_tc, n - n_t, n - n_c, excess)
    term_only = score_cell(n_t - n_tc, n_t, n - n_c, -excess)
    category_only = score_cell(n_c - n_tc, n - n_t, n_c, -excess)
    return ((both + neither) + (term_only + category_only)) / (n * math.log(2))
