"""DuckDB reference SQL for the diagnostic queries."""

from termselect.queries.common_sql import (
    TOKENIZED_DELIVERIES,
    LABELLED_REVIEWS,
    PAIR_COUNTS,
    TOKENIZED_REVIEWS,
    SCORES,
    SELECTION,
    pieces,
    top_k_sql,
    selected,
)

CORPUS_TOTALS = f"""
    SELECT count(*) AS n_rows,
        count(*) FILTER (category <> '') AS n,
        count(DISTINCT category) FILTER (category <> '') AS n_categories,
        count(*) FILTER (category <> '' AND review_text <> '') AS n_with_text,
        count(*) FILTER (category <> '' AND len(tokens) > 0) AS n_with_terms
    FROM {TOKENIZED_REVIEWS}"""

CHECK_SUPPLIED_STATS = """
    WITH given AS (
        SELECT stats_name, entry.key AS category, entry.value::BIGINT AS supplied
        FROM category_stats, json_each(stats_json) AS entry),
    found AS (
        SELECT stats_name, category, count(*) AS n_c
        FROM category_stats, reviews WHERE category <> '' GROUP BY ALL)
    SELECT stats_name, category, supplied, coalesce(n_c, 0) AS actual,
        CASE WHEN supplied IS NULL THEN 'missing' WHEN supplied = actual THEN 'equal'
            WHEN actual = 0 THEN 'unused' WHEN supplied < actual THEN 'too_low'
            ELSE 'too_high' END AS status
    FROM given FULL JOIN found USING (stats_name, category)"""

VOCABULARY_PROFILE = f"""
    WITH lengths AS (
        SELECT category, count(*) AS n_c, sum(len(tokens))::BIGINT AS n_tokens,
            median(len(tokens))::DOUBLE AS median_tokens
        FROM {LABELLED_REVIEWS} GROUP BY category)
    SELECT category, lengths.n_c, n_tokens, count(term) AS n_terms,
        count(*) FILTER (n_tc = 1) AS n_once, count(*) FILTER (n_tc = n_t) AS n_exclusive,
        median_tokens
    FROM lengths LEFT JOIN {PAIR_COUNTS} USING (category) GROUP BY ALL"""

VOCABULARY_GROWTH = f"""
    WITH months AS (
        SELECT category, date_trunc('month', reviewed_at)::DATE AS month_start,
            count(*) AS n_reviews, list_distinct(flatten(list(tokens))) AS terms
        FROM {LABELLED_REVIEWS} WHERE reviewed_at IS NOT NULL GROUP BY ALL),
    firsts AS (
        SELECT category, term, min(month_start) AS first_month
        FROM (SELECT category, month_start, unnest(terms) AS term FROM months) GROUP BY ALL)
    SELECT category, month_start, n_reviews, len(terms) AS n_terms,
        count(*) FILTER (first_month = month_start) AS n_new,
        count(*) FILTER (first_month <= month_start) AS n_so_far
    FROM months LEFT JOIN firsts USING (category) GROUP BY ALL"""

STOP_WORD_HITS = f"""
    WITH uses AS (
        SELECT row_no, unnest({pieces("review_text")}) AS word
        FROM (SELECT review_text, row_number() OVER () AS row_no FROM reviews)),
    listed AS (SELECT word, count(*) AS n_listed FROM stop_words GROUP BY word)
    SELECT word, n_listed, count(row_no) AS n_removed, count(DISTINCT row_no) AS n_reviews
    FROM listed LEFT JOIN uses USING (word) GROUP BY ALL"""

STOP_LIST_EFFECT = f"""
    WITH unfiltered AS (
        SELECT category, {pieces("review_text")} AS tokens FROM reviews WHERE category <> ''),
    without_list AS {selected("unfiltered")},
    with_list AS {SELECTION}
    SELECT category, term, 'suppressed' AS effect, rank, chi2
    FROM without_list ANTI JOIN with_list USING (category, term)
    UNION ALL
    SELECT category, term, 'promoted', rank, chi2
    FROM with_list ANTI JOIN without_list USING (category, term)"""

STOP_WORD_CANDIDATES = f"""
    WITH candidates AS (
        SELECT corpus, term, n_t, max(chi2) / n_t AS leaning
        FROM {SCORES} WHERE 100 * n_t >= n GROUP BY corpus, term, n_t)
    SELECT term, rank, n_t, leaning
    FROM {top_k_sql("candidates", within="corpus", order="leaning, term DESC")}"""

DICTIONARY_COVERAGE = f"""
    WITH chosen AS {SELECTION},
    uses AS (
        SELECT row_no, category AS own, unnest(tokens) AS term
        FROM (SELECT *, row_number() OVER () AS row_no FROM {LABELLED_REVIEWS})),
    reached AS (
        SELECT row_no, own, category, min(rank) AS best
        FROM uses JOIN chosen USING (term) GROUP BY ALL)
    SELECT category, rank AS top_n, count(*) FILTER (own = category) AS n_covered,
        n_covered / n_c AS share, count(*) FILTER (own <> category) AS n_foreign
    FROM chosen JOIN reached USING (category) WHERE best <= rank GROUP BY category, rank, n_c"""

TERM_EXAMPLES = f"""
    WITH uses AS (
        SELECT DISTINCT category, unnest(tokens) AS term, review_id,
            coalesce(helpful[1], 0) AS votes, summary
        FROM {LABELLED_REVIEWS}),
    backing AS (FROM uses SEMI JOIN {SELECTION} USING (category, term))
    SELECT category, term, rank AS example_no, review_id, votes, summary
    FROM {top_k_sql("backing", k=3, within="category, term", order="votes DESC, review_id")}"""

SELECTION_STABILITY = f"""
    WITH runs AS (
        FROM (SELECT *, unnest(range(5)) AS left_out FROM {LABELLED_REVIEWS})
        WHERE (review_id % 5 + 5) % 5 <> left_out)
    SELECT category, term, count(*)::INT AS n_runs, min(rank) AS best_rank, max(rank) AS worst_rank
    FROM {selected("runs", corpus="left_out")} GROUP BY ALL"""

DEV_SET_AGREEMENT = f"""
    WITH dev AS {selected(TOKENIZED_DELIVERIES)}, whole AS {SELECTION}
    SELECT category, count(dev.rank)::INT AS n_dev, count(whole.rank)::INT AS n_full,
        count(dev.rank + whole.rank)::INT AS n_shared, n_shared / count(*) AS jaccard
    FROM dev FULL JOIN whole USING (category, term) GROUP BY category"""

PERMUTATION_CUTOFFS = f"""
    WITH labelled AS {LABELLED_REVIEWS},
    queue AS (
        SELECT shuffle, tokens,
            row_number() OVER (PARTITION BY shuffle ORDER BY md5(shuffle || ':' || review_id)) place
        FROM (SELECT review_id, tokens, unnest(range(1, 20)) AS shuffle FROM labelled)),
    deck AS (SELECT category, row_number() OVER (ORDER BY category) AS place FROM labelled),
    dealt AS (FROM queue JOIN deck USING (place)),
    cutoffs AS (
        SELECT category, max(chi2) AS cutoff
        FROM {selected("dealt", corpus="shuffle", k=1)} GROUP BY category)
    SELECT category, cutoff, count(*) FILTER (chi2 > cutoff) AS n_above
    FROM cutoffs LEFT JOIN {SCORES} USING (category) GROUP BY ALL"""
