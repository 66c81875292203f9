"""DuckDB SQL for the individual pipeline steps."""

from termselect.queries.common_sql import (
    DELIVERED_TEXTS,
    TOKENIZED_DOCUMENTS,
    LABELLED_REVIEWS,
    PAIR_COUNTS,
    TOKENIZED_REVIEWS,
    SCORES,
    SELECTION,
    category_lines_sql,
    pair_counts_sql,
    folded,
    pieces,
    top_k_sql,
    report,
    chi_square_sql,
    statistics,
)

_CONTINGENCY_CELLS = "n_tc AS a, n_t - a AS b, n_c - a AS c, n - a - b - c AS d"
_PAIRS_WITH_PREVIOUS_STATS = pair_counts_sql(
    LABELLED_REVIEWS, sizes=statistics("previous")
)

READ_REVIEWS = f"SELECT category, text FROM {DELIVERED_TEXTS}"

LABELLED_DOCUMENTS = """
    SELECT review_id, category, review_text AS text FROM reviews WHERE category <> ''"""

NONEMPTY_DOCUMENTS = f"SELECT * FROM ({LABELLED_DOCUMENTS}) WHERE text <> ''"

FOLD_CASE = f"SELECT review_id, {folded('review_text')} AS folded FROM reviews"

SPLIT_TEXT = (
    f"SELECT review_id, {pieces('review_text', min_length=1)} AS pieces FROM reviews"
)

DROP_SHORT_TOKENS = f"SELECT review_id, {pieces('review_text')} AS tokens FROM reviews"

TOKENIZE = f"SELECT doc_id, tokens FROM {TOKENIZED_DOCUMENTS}"

TOKENIZE_REVIEWS = f"SELECT review_id, tokens FROM {TOKENIZED_REVIEWS}"

REMOVE_STOPWORDS = TOKENIZE_REVIEWS

WORD_COUNT = f"""
    SELECT word, count(*) AS n_occurrences
    FROM (SELECT unnest({pieces("review_text")}) AS word FROM reviews) GROUP BY word"""

DOCUMENT_TERMS = f"""
    SELECT review_id, category, term, count(*)::INT AS n_occurrences
    FROM (
        SELECT row_no, review_id, category, unnest(tokens) AS term
        FROM (SELECT *, row_number() OVER () AS row_no FROM {LABELLED_REVIEWS}))
    GROUP BY row_no, review_id, category, term"""

CATEGORY_COUNTS = (
    "SELECT category, count(*) AS n_c FROM reviews WHERE category <> '' GROUP BY ALL"
)

STATS_IO = CATEGORY_COUNTS

WITH_TERM_TOTALS = f"SELECT category, term, n_tc, n_t FROM {PAIR_COUNTS}"

WITH_CATEGORY_STATS = (
    f"SELECT category, term, n_tc, n_c, n FROM {_PAIRS_WITH_PREVIOUS_STATS}"
)

TERM_CATEGORY_COUNTS = f"SELECT term, category, n_tc, n_t, n_c, n FROM {PAIR_COUNTS}"

SCORABLE_PAIRS = f"SELECT term, category, n_tc, n_t, n_c, n FROM {chi_square_sql(_PAIRS_WITH_PREVIOUS_STATS)}"

CONTINGENCY_TABLES = f"SELECT category, term, {_CONTINGENCY_CELLS} FROM {PAIR_COUNTS}"

CHI_SQUARE_SCORES = f"SELECT category, term, {_CONTINGENCY_CELLS}, chi2 FROM {SCORES}"

TOP_TERMS = f"SELECT category, term, rank, chi2 FROM {SELECTION}"

RESULTS_IO = TOP_TERMS

SELECT_TERMS = f"SELECT category, term, rank, chi2 FROM {top_k_sql(chi_square_sql(_PAIRS_WITH_PREVIOUS_STATS))}"

RANKED_TERM_LISTS = f"""
    SELECT category, list(term ORDER BY rank) AS terms, list(chi2 ORDER BY rank) AS scores
    FROM {SELECTION} GROUP BY category"""

MERGED_DICTIONARY = f"""
    SELECT term, (row_number() OVER (ORDER BY term))::INT AS term_no,
        list(category ORDER BY category) AS categories, max(chi2) AS best_chi2
    FROM {SELECTION} GROUP BY term"""

CATEGORY_LINES = f"SELECT * FROM {category_lines_sql(SELECTION)}"

REPORT_LINES = report(SELECTION)

WRITE_REPORT = REPORT_LINES
