"""One-vs-rest chi-square scoring of term-category pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from termselect.operators.counting import Counts, with_totals
from termselect.operators.precision import DoubleDouble, with_double_double_columns


def filter_scorable_pairs(pairs: DataFrame) -> DataFrame:
    """Drop pairs whose 2x2 contingency table has a zero row or column total."""
    return pairs.filter("n_t != 0 AND n_t != n AND n_c != 0 AND n_c != n")


def contingency_tables(pairs: DataFrame) -> DataFrame:
    """Add the four cells of each pair's contingency table.

    ``a`` and ``b`` count documents with the term, inside and outside the category respectively.
    ``c`` and ``d`` are the corresponding counts for documents without the term.
    """
    return pairs.selectExpr(
        "*",
        "n_tc AS a",
        "n_t - n_tc AS b",
        "n_c - n_tc AS c",
        "n - n_t - n_c + n_tc AS d",
    )


def with_score_factors(pairs: DataFrame) -> DataFrame:
    """Add the exact factors of the chi-square score as double-double columns.

    ``excess`` is ``n * n_tc - n_t * n_c``, ``term_spread`` is ``n_t * (n - n_t)`` and
    ``category_spread`` is ``n_c * (n - n_c)``. The four counts are added under their own names.
    """
    counts = {name: name for name in ("n", "n_c", "n_t", "n_tc")}
    counts |= {"outside": "n - n_c", "without": "n - n_t"}
    # Non-nullable operands keep the generated code small enough for the JIT compiler.
    operands = {
        name: DoubleDouble.of(f"coalesce({count}, 0D)")
        for name, count in counts.items()
    }
    n, n_c, n_t, n_tc, n_not_c, n_not_t = map(DoubleDouble.named, counts)
    products = with_double_double_columns(
        with_double_double_columns(pairs, **operands),
        observed=n * n_tc,
        expected=n_t * n_c,
        term_spread=n_t * n_not_t,
        category_spread=n_c * n_not_c,
    )
    return with_double_double_columns(
        products, excess=DoubleDouble.named("observed") - DoubleDouble.named("expected")
    )


def with_chi_square(pairs: DataFrame) -> DataFrame:
    """Compute chi-square for the scorable pairs from ``n``, ``n_c``, ``n_t`` and ``n_tc``.

    At any corpus size, ``chi2`` is the double nearest to
    ``n * (n * n_tc - n_t * n_c)^2 / (n_t * (n - n_t) * n_c * (n - n_c))``. It is unsigned, so
    ``leaning`` gives the direction of the association: 1 if the term is overrepresented in the
    category, -1 if it is underrepresented, and 0 otherwise.
    """
    excess = DoubleDouble.named("excess")
    df = with_double_double_columns(
        with_score_factors(filter_scorable_pairs(pairs)),
        square=excess * excess,
        divisor=DoubleDouble.named("term_spread")
        * DoubleDouble.named("category_spread"),
    )
    df = with_double_double_columns(
        df, dividend=DoubleDouble.named("square") * DoubleDouble.named("n")
    )
    chi2 = (
        DoubleDouble.named("dividend") / DoubleDouble.named("divisor")
    ).nearest_double()
    direction = f"int(signum({excess.head}))"
    # The generator stops Catalyst from duplicating this arithmetic into filters on the score.
    return df.selectExpr(
        *[f"`{column}`" for column in pairs.columns],
        f"inline(array(struct({chi2} AS chi2, {direction} AS leaning)))",
    )


def chi_square_scores(counts: Counts) -> DataFrame:
    """Return every observed, scorable pair with its four counts, ``chi2`` and ``leaning``."""
    return with_chi_square(with_totals(counts))
