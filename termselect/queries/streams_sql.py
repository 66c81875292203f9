"""DuckDB SQL for the final results of the streaming jobs."""

from termselect.queries.common_sql import (
    REVIEWS_AFTER_CHANGES,
    DELIVERED_TEXTS,
    LABELLED_REVIEWS,
    IS_OVERREPRESENTED,
    TOKENIZED_REVIEWS,
    SELECTION,
    top_k_sql,
    selected,
)

STREAM_CATEGORY_COUNTS = f"""
    SELECT category, count(*) AS n_c, count(*) FILTER (text <> '') AS n_with_text
    FROM {DELIVERED_TEXTS} GROUP BY category"""

STREAM_REVIEW_CHANGES = f"""
    SELECT category, count(*) FILTER (at_start) AS n_before, count(*) FILTER (NOT at_start) n_after
    FROM (
        SELECT category, true AS at_start FROM reviews WHERE category <> ''
        UNION ALL SELECT category, false FROM {REVIEWS_AFTER_CHANGES})
    GROUP BY category"""

STREAM_TOP_TERMS = f"""
    WITH once AS (SELECT DISTINCT review_id, category, tokens FROM {LABELLED_REVIEWS})
    SELECT category, term, rank, chi2 FROM {selected("once")}"""

STREAM_TRENDING_TERMS = f"""
    WITH timely AS (
        SELECT date_trunc('month', reviewed_at) AS written, tokens
        FROM {TOKENIZED_REVIEWS} WHERE received_at <= reviewed_at + INTERVAL 168 HOURS),
    paired AS (
        SELECT written AS compared, 'this' AS category, tokens FROM timely
        UNION ALL SELECT written + INTERVAL 1 MONTH, 'before', tokens FROM timely)
    SELECT corpus::DATE AS month_start, term, rank, n_tc, chi2
    FROM {selected("paired", corpus="compared", k=20, where=IS_OVERREPRESENTED)} WHERE category = 'this'"""

STREAM_NEW_TERMS = f"""
    WITH uses AS (
        SELECT DISTINCT category, unnest(tokens) AS term, received_at, review_id FROM {LABELLED_REVIEWS})
    SELECT category, term, min(received_at)::DATE AS first_day,
        max(received_at)::DATE AS established_day, arg_max(review_id, rank) AS fifth_review_id
    FROM {top_k_sql("uses", k=5, within="category, term", order="received_at, review_id")}
    GROUP BY category, term HAVING count(*) = 5"""

STREAM_ROUTE_REVIEWS = f"""
    WITH unlabelled AS (
        SELECT DISTINCT review_id, tokens FROM {TOKENIZED_REVIEWS} WHERE coalesce(category, '') = ''),
    hits AS (
        SELECT review_id, category, count(*)::INT AS n_hits
        FROM unlabelled JOIN {SELECTION} ON list_contains(tokens, term)
        WHERE {IS_OVERREPRESENTED} GROUP BY ALL),
    best AS {top_k_sql("hits", k=1, within="review_id", order="n_hits DESC, category")}
    SELECT review_id, category AS suggested, coalesce(n_hits, 0) AS n_hits
    FROM unlabelled LEFT JOIN best USING (review_id)"""

STREAM_DICTIONARY_USAGE = f"""
    WITH measured AS (
        SELECT time_bucket(INTERVAL 7 DAYS, received_at, TIMESTAMP '1970-01-01')::DATE AS thursday,
            len(tokens) AS n_tokens,
            len(list_filter(tokens, lambda token: list_contains(dictionary, token))) AS n_hits
        FROM (SELECT *, (SELECT list(DISTINCT term) FROM {SELECTION}) dictionary FROM {TOKENIZED_REVIEWS}))
    SELECT thursday - days AS window_start, count(*) AS n_reviews,
        sum(n_tokens)::BIGINT AS n_tokens, sum(n_hits)::BIGINT AS n_hits
    FROM (SELECT *, unnest([0, 7, 14, 21]) AS days FROM measured) GROUP BY ALL"""
