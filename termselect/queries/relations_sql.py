"""DuckDB SQL for the non-iterative term and category relationship queries."""

from termselect.queries.common_sql import (
    LABELLED_REVIEWS,
    IS_OVERREPRESENTED,
    PAIR_COUNTS,
    SELECTION,
    top_k_sql,
    chi_square_sql,
)

DICTIONARY_COOCCURRENCE = f"""
    WITH uses AS (
        SELECT row_no, unnest(list_distinct(tokens)) AS term
        FROM (SELECT tokens, row_number() OVER () AS row_no FROM {LABELLED_REVIEWS})),
    hits AS (FROM uses JOIN (SELECT DISTINCT term, n_t, n FROM {SELECTION}) USING (term)),
    together AS (
        SELECT a.term, b.term AS partner, a.n, a.n_t, b.n_t AS n_c, count(*) AS n_tc
        FROM hits a JOIN hits b USING (row_no) WHERE a.term <> b.term GROUP BY ALL)
    SELECT term, partner, rank, n_tc AS n_both, chi2 AS association
    FROM {top_k_sql(chi_square_sql("together"), 10, IS_OVERREPRESENTED, "term", "chi2 DESC, partner DESC")}"""

CATEGORY_SIMILARITY = f"""
    WITH pairs AS {PAIR_COUNTS},
    marked AS (
        SELECT pairs.*, rank FROM pairs LEFT JOIN {top_k_sql(chi_square_sql("pairs"))} USING (category, term)),
    lengths AS (SELECT category, sqrt(sum(n_tc * n_tc)) AS length FROM pairs GROUP BY category),
    shared AS (
        SELECT a.category AS first_name, b.category AS second_name, sum(a.n_tc * b.n_tc) AS dot,
            count(*) AS n_terms, count(a.rank + b.rank) AS n_selected
        FROM marked a JOIN marked b USING (term) GROUP BY ALL)
    SELECT a.category AS category_a, b.category AS category_b,
        coalesce(dot, 0) / (a.length * b.length) AS cosine,
        coalesce(n_terms, 0) AS n_shared_terms, coalesce(n_selected, 0)::INT AS n_shared_selected
    FROM lengths a JOIN lengths b ON a.category < b.category
    LEFT JOIN shared ON first_name = a.category AND second_name = b.category"""
