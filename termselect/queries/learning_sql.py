"""DuckDB SQL for the TF-IDF feature and naive Bayes prediction queries."""

from termselect.queries.common_sql import (
    LABELLED_REVIEWS,
    TOKENIZED_REVIEWS,
    SELECTION,
    pair_counts_sql,
    top_k_sql,
    chi_square_sql,
)


def _naive_bayes_ctes(*top_ns: int) -> str:
    """Build the CTEs that train naive Bayes and compute ``predictions`` for held-out reviews."""
    return f"""
        training AS (FROM {LABELLED_REVIEWS} WHERE review_id % 5 <> 0),
        held_out AS (
            SELECT DISTINCT review_id, category AS own, tokens
            FROM {TOKENIZED_REVIEWS} WHERE review_id % 5 = 0),
        pairs AS {pair_counts_sql("training")},
        lengths AS (SELECT unnest({list(top_ns)}) AS top_n),
        dictionary AS (
            SELECT DISTINCT top_n, term
            FROM {top_k_sql(chi_square_sql("pairs"), max(top_ns))} JOIN lengths ON rank <= top_n),
        sizes AS (
            SELECT top_n, count(term)::INT AS n_terms
            FROM lengths LEFT JOIN dictionary USING (top_n) GROUP BY top_n),
        priors AS (
            SELECT category, ln(count(*) / sum(count(*)) OVER ()) AS log_prior
            FROM training GROUP BY category),
        likelihoods AS (
            SELECT top_n, category, term, coalesce(n_tc, 0) + 1 AS smoothed,
                ln(smoothed / sum(smoothed) OVER (PARTITION BY top_n, category)) AS log_likelihood
            FROM (FROM dictionary, priors) LEFT JOIN pairs USING (category, term)),
        evidence AS (
            SELECT top_n, review_id, category, sum(log_likelihood) AS total
            FROM (SELECT review_id, unnest(list_distinct(tokens)) AS term FROM held_out)
            JOIN likelihoods USING (term) GROUP BY ALL),
        predictions AS (
            SELECT top_n, review_id, own, category, log_prior + coalesce(total, 0) AS log_score
            FROM (FROM lengths, held_out, priors)
            LEFT JOIN evidence USING (top_n, review_id, category)
            QUALIFY 1 = row_number() OVER (
                PARTITION BY top_n, review_id ORDER BY log_score::DECIMAL(18, 9) DESC, category))"""


DICTIONARY_FEATURES = f"""
    WITH dictionary AS (
        SELECT term, 1 + ln((n + 1) / (n_t + 1)) AS idf,
            (row_number() OVER (ORDER BY term))::INT AS term_no
        FROM (SELECT DISTINCT term, n, n_t FROM {SELECTION})),
    cells AS (
        SELECT review_id, term, count(*)::INT AS tf
        FROM (
            SELECT review_id, unnest(tokens) AS term
            FROM (SELECT DISTINCT review_id, tokens FROM {TOKENIZED_REVIEWS}))
        GROUP BY ALL)
    SELECT review_id, term_no, tf,
        tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY review_id)) AS weight
    FROM cells JOIN dictionary USING (term)"""

NAIVE_BAYES_CATEGORIES = f"""
    WITH {_naive_bayes_ctes(75)}
    SELECT review_id, category AS predicted, log_score FROM predictions"""

TUNE_TOP_N = f"""
    WITH {_naive_bayes_ctes(5, 25, 75, 250)}
    SELECT top_n, n_terms, count(*) FILTER (own <> '') AS n_tested,
        count(*) FILTER (own = category) AS n_correct
    FROM sizes LEFT JOIN predictions USING (top_n) GROUP BY ALL"""
