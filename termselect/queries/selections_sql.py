"""DuckDB SQL for the term selection variants."""

from termselect.queries.common_sql import (
    TOKENIZED_DOCUMENTS,
    LABELLED_REVIEWS,
    IS_OVERREPRESENTED,
    PAIR_COUNTS,
    SCORES,
    RATING_POLARITY,
    top_k_sql,
    chi_square_sql,
    selected,
)

# Cross join of terms and categories, including pairs with a zero count.
_DENSE_PAIR_COUNTS = f"""(
    WITH pairs AS {PAIR_COUNTS},
    sizes AS (SELECT category, count(*) AS n_c FROM reviews WHERE category <> '' GROUP BY ALL),
    cells AS (FROM (SELECT DISTINCT corpus, term, n_t, n FROM pairs), sizes)
    SELECT cells.*, coalesce(n_tc, 0) AS n_tc FROM cells LEFT JOIN pairs USING (category, term))"""

TOP_TERMS_BY_LANGUAGE = f"""
    WITH by_language AS (SELECT lang AS category, tokens FROM {TOKENIZED_DOCUMENTS} WHERE lang <> '')
    SELECT category, term, rank, chi2 FROM {selected("by_language")}"""

TOP_TERMS_MANY_LABELLINGS = f"""
    WITH joined AS (FROM {TOKENIZED_DOCUMENTS} LEFT JOIN labels USING (doc_id)),
    labelled AS (
        SELECT 'source' AS labelling, source AS category, tokens FROM joined WHERE source <> ''
        UNION ALL SELECT 'quality', quality::VARCHAR, tokens FROM joined WHERE quality IS NOT NULL
        UNION ALL SELECT 'toxic', toxic::VARCHAR, tokens FROM joined WHERE toxic IS NOT NULL)
    SELECT corpus AS labelling, category, term, rank, chi2
    FROM {selected("labelled", corpus="labelling")}"""

TOP_TERMS_BY_PRODUCT = f"""
    WITH by_product AS (
        SELECT category AS shelf, product_id AS category, tokens
        FROM {LABELLED_REVIEWS} WHERE product_id IS NOT NULL)
    SELECT corpus AS category, category AS product_id, term, rank, chi2
    FROM {selected("by_product", corpus="shelf", k=10, where=IS_OVERREPRESENTED)}"""

HIERARCHY_TOP_TERMS = f"""
    WITH placed AS (
        SELECT category, coalesce(family, 'unplaced') AS family, tokens
        FROM {LABELLED_REVIEWS} LEFT JOIN category_families USING (category)),
    by_family AS (SELECT family AS category, tokens FROM placed)
    SELECT 'family' AS tier, category AS label, term, category AS family, rank, chi2
    FROM {selected("by_family")}
    UNION ALL
    SELECT 'category', category, term, corpus, rank, chi2
    FROM {selected("placed", corpus="family")}"""

RATING_TERMS_PER_CATEGORY = f"""
    WITH by_side AS (
        SELECT category AS shelf, {RATING_POLARITY} AS category, tokens
        FROM {LABELLED_REVIEWS} WHERE {RATING_POLARITY} IS NOT NULL)
    SELECT corpus AS category, category AS side, term, rank, chi2
    FROM {selected("by_side", corpus="shelf", where=IS_OVERREPRESENTED)}"""

ADJUSTED_RATING_TERMS = f"""
    WITH sided AS (
        SELECT category, {RATING_POLARITY} = 'low' AS low, tokens FROM {LABELLED_REVIEWS} WHERE low IS NOT NULL),
    strata AS (SELECT category, count(*) AS n, count_if(low) AS m FROM sided GROUP BY ALL),
    cells AS (
        SELECT category, term, count(*) AS t, count_if(low) AS a
        FROM (SELECT category, low, unnest(list_distinct(tokens)) AS term FROM sided) GROUP BY ALL),
    sums AS (
        SELECT term, sum(a - t * m / n) AS d, sum(t * (n - t) * m * (n - m) / (n * n * (n - 1))) v
        FROM cells JOIN strata USING (category) WHERE n >= 2 GROUP BY term)
    SELECT term, if(d > 0, 'low', 'high') AS side, d * d / v AS statistic
    FROM sums WHERE v > 0 AND statistic >= 3.841"""

YEARLY_TERM_DRIFT = f"""
    WITH dated AS (FROM {LABELLED_REVIEWS} WHERE reviewed_at IS NOT NULL),
    yearly AS {selected("dated", corpus="year(reviewed_at)::INT")}
    SELECT this.corpus AS review_year, this.category, this.term, this.rank, this.chi2,
        earlier.rank AS previous_rank
    FROM yearly this LEFT JOIN yearly earlier ON earlier.corpus = this.corpus - 1
        AND earlier.category = this.category AND earlier.term = this.term"""

TOP_TERMS_BY_REVIEWER_COUNT = f"""
    WITH units AS (
        SELECT category, flatten(list(tokens)) AS tokens
        FROM {LABELLED_REVIEWS} WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id, category)
    SELECT category, term, rank, n_tc, chi2 FROM {selected("units")}"""

TOP_PHRASES = f"""
    WITH phrased AS (
        SELECT category, list_transform(
            range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1]) AS tokens
        FROM {LABELLED_REVIEWS})
    SELECT category, term AS phrase, rank, chi2 FROM {selected("phrased")}"""

AVOIDED_TERMS = f"""
    SELECT category, term, rank, n_tc, n_t * n_c / n AS expected, chi2
    FROM {top_k_sql(chi_square_sql(_DENSE_PAIR_COUNTS), where="n * n_tc < n_t * n_c")}"""

GLOBAL_CHI_SQUARE_TERMS = f"""
    SELECT term, n_t,
        sum((n * n_tc - n_t * n_c) ** 2 / n_c ORDER BY n_c, n_tc) / (n_t * (n - n_t)) AS chi2
    FROM {_DENSE_PAIR_COUNTS} WHERE n_t < n AND n_c < n
    GROUP BY term, n_t, n
    ORDER BY printf('%.11e', chi2)::DOUBLE DESC, term DESC LIMIT 2000"""

INFORMATION_GAIN_TERMS = f"""
    WITH gains AS (
        SELECT *,
            list_sum(list_sort(list_transform(
                [[n_tc, n_t, n_c], [n_t - n_tc, n_t, n - n_c], [n_c - n_tc, n - n_t, n_c],
                    [n - n_t - n_c + n_tc, n - n_t, n - n_c]],
                lambda cell: CASE WHEN cell[1] = 0 THEN 0
                    ELSE cell[1] / n * log2(n * cell[1] / (cell[2] * cell[3])) END))) AS gain,
            row_number() OVER (PARTITION BY category ORDER BY chi2 DESC, term DESC) AS chi2_rank
        FROM {SCORES})
    SELECT category, term, rank, gain, chi2_rank
    FROM {top_k_sql("gains", order="gain DESC, term DESC")}"""
