"""DuckDB reference SQL for the batch jobs."""

from termselect.queries.common_sql import (
    REVIEWS_AFTER_CHANGES,
    TOKENIZED_DELIVERIES,
    DELIVERED_TEXTS,
    JSON_LINES,
    LABELLED_REVIEWS,
    pair_counts_sql,
    json_field_sql,
    pieces,
    top_k_sql,
    report,
    chi_square_sql,
    selected,
    statistics,
    tokenized,
    with_totals_sql,
)

TERM_REPORT_JOB = report(selected(TOKENIZED_DELIVERIES))

CATEGORY_COUNT_JOB = (
    f"SELECT category, count(*) AS n_c FROM {DELIVERED_TEXTS} GROUP BY category"
)

SELECT_TERMS_JOB = f"""
    SELECT category, term, rank, chi2
    FROM {top_k_sql(chi_square_sql(pair_counts_sql(TOKENIZED_DELIVERIES, sizes=statistics("previous"))))}"""

WORD_COUNT_JOB = f"""
    SELECT word, count(*) AS n_occurrences
    FROM (SELECT unnest({pieces("line")}) AS word FROM text_lines) GROUP BY word"""

SCORE_ARCHIVE_COUNTS = f"""
    WITH pairs AS (
        SELECT 0 AS corpus, category, term, sum(n_docs)::BIGINT AS n_tc
        FROM archive_counts GROUP BY category, term)
    SELECT category, term, rank, n_tc, n_t, chi2
    FROM {top_k_sql(chi_square_sql(with_totals_sql("pairs", statistics("archive"))))}"""

INGEST_REVIEWS = f"""
    SELECT line_id, file_name,
        {json_field_sql("reviewerID", "VARCHAR")} AS reviewer,
        {json_field_sql("productID", "VARCHAR")} AS product,
        {json_field_sql("category", "VARCHAR")} AS category,
        {json_field_sql("reviewText", "VARCHAR")} AS review_text,
        nullif({json_field_sql("overall", "BIGINT", "UBIGINT", "DOUBLE")}::DOUBLE, 'NaN') AS overall,
        try_cast({json_field_sql("unixReviewTime", "BIGINT", "UBIGINT")} AS BIGINT) AS unix_time
    FROM {JSON_LINES} WHERE json_object_text IS NOT NULL"""

REVIEW_LINE_AUDIT = f"""
    SELECT file_name, outcome, count(*) AS n_lines, min(line_id) AS first_line_id
    FROM (
        SELECT file_name, line_id, CASE
            WHEN trim(line, ' ' || chr(9)) = '' THEN 'blank'
            WHEN NOT is_json THEN 'malformed'
            WHEN json_object_text IS NULL THEN 'not_object'
            WHEN coalesce({json_field_sql("category", "VARCHAR")}, '') = '' THEN 'no_category'
            WHEN coalesce({json_field_sql("reviewText", "VARCHAR")}, '') = '' THEN 'no_text'
            ELSE 'usable' END AS outcome
        FROM {JSON_LINES})
    GROUP BY ALL"""

RESUMABLE_TERM_SELECTION = f"""
    WITH together AS (
        SELECT category, tokens FROM {LABELLED_REVIEWS} UNION ALL SELECT category, tokens FROM {TOKENIZED_DELIVERIES})
    SELECT category, term, rank, chi2 FROM {selected("together")}"""

MERGE_DELIVERY_COUNTS = f"""
    SELECT term, category, count(*) AS n_tc, count(DISTINCT file_name) AS n_files
    FROM (SELECT file_name, category, unnest(list_distinct(tokens)) AS term FROM {TOKENIZED_DELIVERIES})
    GROUP BY ALL"""

REFRESH_SELECTION_AFTER_CHANGES = f"""
    SELECT category, term, rank, chi2 FROM {selected(tokenized(REVIEWS_AFTER_CHANGES, "review_text"))}"""
