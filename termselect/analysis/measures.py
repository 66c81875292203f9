"""Association measures other than the one-vs-rest chi-square score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from termselect.functions.statistics import information_gain
from termselect.operators.counting import (
    Counts,
    explode_terms_with_doc_marker,
    with_totals,
)
from termselect.operators.precision import DoubleDouble, with_double_double_columns
from termselect.operators.ranking import top_per_group, with_row_numbers
from termselect.operators.scoring import (
    chi_square_scores,
    filter_scorable_pairs,
    with_score_factors,
)
from termselect.operators.selection import DEFAULT_TOP_N, ranking_order
from termselect.operators.shuffles import broadcast_if_small

# The 5% critical value of chi-square with one degree of freedom.
CRITICAL_VALUE = 3.841


def global_chi_square(counts: Counts) -> DataFrame:
    """Compute Pearson's chi-square per term across all categories: ``term``, ``n_t``, ``chi2``.

    A category containing the term contributes ``(n * n_tc - n_t * n_c)^2 / n_c``. The others
    contribute ``n_t^2`` per document, so they need no rows. The sum uses extended precision so
    that it is independent of row order and equal scores tie exactly.
    """
    n, n_c, n_t, excess, term_spread = map(
        DoubleDouble.named, ["n", "n_c", "n_t", "excess", "term_spread"]
    )
    term_window = Window.partitionBy("term")
    absent_category_docs = coalesce(
        col(n.head) - F.sum(n_c.head).over(term_window), lit(0.0)
    )

    df = with_score_factors(filter_scorable_pairs(with_totals(counts)))
    df = df.withColumn("elsewhere", absent_category_docs)
    df = with_double_double_columns(df, square=excess * excess, gap=n_t * n_t)
    df = with_double_double_columns(
        df,
        present=DoubleDouble.named("square") / n_c,
        absent=DoubleDouble.named("gap") * DoubleDouble.of("elsewhere"),
    )
    present = DoubleDouble.named("present")
    absent = DoubleDouble.named("absent")
    df = df.withColumn(
        "rough", F.sum(present.head).over(term_window) + col(absent.head)
    )
    present = present.aligned("rough")
    absent = absent.aligned("rough")
    term_sums = df.groupBy("term", "n_t", *term_spread).agg(
        expr(f"sum({present.head}) + max({absent.head}) AS head"),
        expr(f"sum({present.tail}) + max({absent.tail}) AS tail"),
    )
    chi2 = (DoubleDouble.of("head", "tail") / term_spread).nearest_double()
    return term_sums.selectExpr("term", "n_t", f"{chi2} AS chi2")


def top_global_terms(counts: Counts, n_terms: int = 2000) -> DataFrame:
    """Return the ``n_terms`` terms with the highest chi-square score across all categories."""
    return global_chi_square(counts).orderBy(*ranking_order()).limit(n_terms)


def select_by_information_gain(counts: Counts, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Select each category's top terms by information ``gain``, with their chi-square ranks."""
    gain = information_gain(*map(col, ("n", "n_c", "n_t", "n_tc")))
    scores = chi_square_scores(counts).select(
        "category", "term", "chi2", gain.alias("gain")
    )
    ranked = with_row_numbers(scores, ranking_order(), ["category"], name="chi2_rank")
    return top_per_group(ranked, ["category"], ranking_order("gain"), top_n).select(
        "category", "term", "rank", "gain", "chi2_rank"
    )


def stratified_side_terms(
    documents: DataFrame, threshold: float = CRITICAL_VALUE
) -> DataFrame:
    """Find terms associated with the ``low`` or ``high`` ``side``, controlling for category.

    ``statistic`` is the Cochran-Mantel-Haenszel statistic without continuity correction.
    Categories that lack a term contribute nothing to it, so sparse counts are sufficient.
    """
    docs_with_side = documents.filter("side IS NOT NULL")
    n_low = count_if(col("side") == "low")
    strata = docs_with_side.groupBy("category").agg(
        count("*").alias("n"), n_low.alias("n_low")
    )
    term_counts = (
        explode_terms_with_doc_marker(docs_with_side, ["category", "side"])
        .filter("term IS NOT NULL")
        .groupBy("category", "term")
        .agg(count("*").cast("double").alias("n_t"), n_low.alias("n_t_low"))
    )
    term_sums = (
        term_counts.join(broadcast_if_small(strata.filter("n >= 2")), "category")
        .groupBy("term")
        .agg(
            expr("sum(n_t_low - n_t * n_low / n) AS surplus"),
            expr(
                "sum(n_t * (n - n_t) * n_low * (n - n_low) / n / n / (n - 1)) AS variance"
            ),
        )
    )
    return term_sums.selectExpr(
        "term",
        "if(surplus > 0, 'low', 'high') AS side",
        "try_divide(surplus * surplus, variance) AS statistic",
    ).filter(col("statistic") >= threshold)
