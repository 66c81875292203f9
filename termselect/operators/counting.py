"""Document counts: the corpus statistics needed to score terms.

Throughout the library, ``n`` is the number of documents, ``n_c`` the number in a category, ``n_t``
the number containing a term and ``n_tc`` the number in a category that contain a term.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    count,
    explode,
    explode_outer,
)

from termselect.operators.evaluation import create_local_dataframe
from termselect.operators.shuffles import (
    MAX_BROADCAST_ROWS,
    prepare_skewed_join,
    join_aggregate,
)


@dataclass(frozen=True)
class Counts:
    """Sparse term-by-category document counts for a corpus, along with its category sizes.

    Attributes:
        pairs: The ``scope`` columns, ``category``, ``term`` and ``n_tc``.
        categories: The ``scope`` columns, ``category`` and ``n_c``.
        scope: Grouping columns that split the rows into independently scored corpora.
    """

    pairs: DataFrame
    categories: DataFrame
    scope: Sequence[str] = ()

    @classmethod
    def of(cls, documents: DataFrame, scope: Sequence[str] = ()) -> Counts:
        """Count documents with ``category`` and ``tokens``. Category sizes need no text scan."""
        return cls(
            term_category_counts(documents, scope),
            category_counts(documents, scope),
            scope,
        )

    @classmethod
    def from_tally(cls, frequencies: DataFrame, scope: Sequence[str] = ()) -> Counts:
        """Split stored ``count_document_frequencies`` output into pair and category counts.

        The frequencies must be grouped by ``scope`` and ``category``.
        """
        pairs = frequencies.filter("term IS NOT NULL").withColumnRenamed(
            "n_docs", "n_tc"
        )
        sizes = frequencies.filter("term IS NULL").selectExpr(
            *scope, "category", "n_docs AS n_c"
        )
        return cls(pairs, sizes, scope)


def category_counts(documents: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count the documents in each category as ``n_c``, including those without text."""
    return documents.groupBy(*scope, "category").agg(count("*").alias("n_c"))


def corpus_totals(categories: DataFrame) -> DataFrame:
    """Aggregate category counts into a single row with ``n`` and ``n_categories``."""
    return categories.selectExpr(
        "coalesce(sum(n_c), 0) AS n", "count(*) AS n_categories"
    )


def term_category_counts(documents: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count the documents containing each term per category, as ``n_tc``.

    Tokens are deduplicated within each row and counts are aggregated map-side, so neither
    text nor individual occurrences are shuffled.
    """
    terms = explode(array_distinct("tokens")).alias("term")
    return (
        documents.select(*scope, "category", terms)
        .groupBy(*scope, "category", "term")
        .agg(count("*").alias("n_tc"))
    )


def explode_terms_with_doc_marker(
    documents: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Explode each document into one row per distinct ``term``, plus a null-term marker row."""
    explode_sql = "explode(concat(array_distinct(tokens), array(NULL))) AS term"
    return documents.selectExpr(*keep, explode_sql)


def count_document_frequencies(
    documents: DataFrame, by: Sequence[str] = ("category",)
) -> DataFrame:
    """Count terms and documents in a single scan, returning ``by``, ``term`` and ``n_docs``.

    The row with a null term holds the group's total document count. Use this when the input is
    expensive to scan twice, or to keep stored term counts and totals consistent with each other.
    """
    return (
        explode_terms_with_doc_marker(documents, by)
        .groupBy(*by, "term")
        .agg(count("*").alias("n_docs"))
    )


def merge_document_frequencies(
    frequencies: DataFrame, by: Sequence[str] = ("category",)
) -> DataFrame:
    """Sum partial document frequencies, dropping counts that net to zero."""
    return (
        frequencies.groupBy(*by, "term")
        .agg(F.sum("n_docs").alias("n_docs"))
        .filter("n_docs != 0")
    )


def word_counts(documents: DataFrame) -> DataFrame:
    """Count all occurrences of each token, returning ``word`` and ``n_occurrences``."""
    occurrences = documents.select(explode_outer("tokens").alias("word"))
    return (
        occurrences.filter("word IS NOT NULL")
        .groupBy("word")
        .agg(count("*").alias("n_occurrences"))
    )


def with_term_totals(
    pairs: DataFrame, scope: Sequence[str] = (), few_categories: bool = True
) -> DataFrame:
    """Add ``n_t`` to each pair.

    A term has one row per category regardless of its frequency, so with few categories a window
    needs just one shuffle. Otherwise totals are aggregated and joined back to split skewed terms.
    """
    keys = [*scope, "term"]
    if few_categories:
        return pairs.withColumn("n_t", F.sum("n_tc").over(Window.partitionBy(*keys)))
    return join_aggregate(
        pairs, pairs.groupBy(*keys).agg(F.sum("n_tc").alias("n_t")), keys
    )


def _category_stats(
    categories: DataFrame, scope: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Return a join-ready table of ``n_c`` and ``n`` per category, and whether it is small.

    A small table is broadcast. High-cardinality categories that grow with the corpus, such as
    products, use a shuffle join.
    """
    sizes = categories.select(*scope, "category", "n_c")
    rows = sizes.take(MAX_BROADCAST_ROWS + 1)
    if len(rows) <= MAX_BROADCAST_ROWS:
        totals: Counter[tuple] = Counter()
        for row in rows:
            totals[row[: len(scope)]] += row.n_c or 0
        stats_rows = [(*row, totals[row[: len(scope)]]) for row in rows]
        schema = f"{sizes.schema.toDDL()}, n BIGINT"
        return (
            broadcast(create_local_dataframe(sizes.sparkSession, stats_rows, schema)),
            True,
        )

    n = F.sum("n_c").alias("n")
    if scope:
        sizes = join_aggregate(sizes, sizes.groupBy(*scope).agg(n), scope)
    else:
        sizes = sizes.withColumn("n", sizes.select(n).scalar())
    return prepare_skewed_join(sizes), False


def with_category_stats(
    pairs: DataFrame, categories: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``n_c`` and ``n`` to each pair, dropping pairs with an unknown category."""
    stats, _ = _category_stats(categories, scope)
    return pairs.join(stats, [*scope, "category"])


def with_totals(counts: Counts) -> DataFrame:
    """Return pairs with all four counts. Pairs with an unknown category still add to ``n_t``.

    Categories are counted eagerly because their cardinality determines the query plan.
    """
    stats, few_categories = _category_stats(counts.categories, counts.scope)
    pairs = with_term_totals(counts.pairs, counts.scope, few_categories)
    return pairs.join(stats, [*counts.scope, "category"])
