"""Shared SQL fragments for the DuckDB reference queries.

They favour readability over performance. Each function returns an expression or a parenthesized
subquery, and the constants are subqueries over the tables.
"""

from __future__ import annotations

from termselect.queries.inputs import DOCUMENT_STOP_WORDS

# Whitespace, digits, ASCII punctuation other than < > ^ |, and the section and euro signs.
_SEPARATOR_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}\p{Nd}!-/:;=?@\[-\]_`{}~§€]+"

# Lowercase letters that differ from their case-folded form.
_CASE_FOLD_MAP = {
    letter: letter.casefold()
    for letter in map(chr, range(0x10000))
    if letter.lower() == letter != letter.casefold()
}

IS_OVERREPRESENTED = "n * n_tc > n_t * n_c"
RATING_POLARITY = (
    "CASE WHEN overall IN (1, 2) THEN 'low' WHEN overall IN (4, 5) THEN 'high' END"
)


def folded(text: str) -> str:
    """Build an expression that applies full Unicode case folding to ``text``."""
    single_char_folds = {
        letter: fold for letter, fold in _CASE_FOLD_MAP.items() if len(fold) == 1
    }
    result = f"lower(replace({text}, 'İ', '{'İ'.casefold()}'))"
    result = f"translate({result}, '{''.join(single_char_folds)}', '{''.join(single_char_folds.values())}')"
    for letter, fold in _CASE_FOLD_MAP.items():
        if letter not in single_char_folds:
            result = f"replace({result}, '{letter}', '{fold}')"
    return result


def pieces(text: str, min_length: int = 2) -> str:
    """Build an expression for the case-folded tokens of at least ``min_length`` characters."""
    split_expr = (
        f"regexp_split_to_array(coalesce({folded(text)}, ''), '{_SEPARATOR_PATTERN}')"
    )
    return f"list_filter({split_expr}, lambda piece: length(piece) >= {min_length})"


def tokenized(
    relation: str, text: str, stop_words_sql: str = "SELECT list(word) FROM stop_words"
) -> str:
    """Build a subquery that adds a ``tokens`` column with stop words removed."""
    return f"""(
        SELECT * EXCLUDE (stop_list),
            list_filter({pieces(text)}, lambda word: NOT list_contains(stop_list, word)) AS tokens
        FROM (SELECT *, coalesce(({stop_words_sql}), []) AS stop_list FROM {relation}))"""


def with_totals_sql(pair_counts: str, sizes: str) -> str:
    """Build a subquery that adds the totals ``n_t``, ``n_c`` and ``n``.

    ``pair_counts`` must have columns ``corpus``, ``category``, ``term`` and ``n_tc``.
    """
    return f"""(
        SELECT *
        FROM (SELECT *, (sum(n_tc) OVER (PARTITION BY corpus, term))::BIGINT AS n_t FROM {pair_counts})
        JOIN (SELECT *, (sum(n_c) OVER (PARTITION BY corpus))::BIGINT AS n FROM {sizes})
        USING (corpus, category))"""


def pair_counts_sql(documents: str, corpus: str = "0", sizes: str = "own_sizes") -> str:
    """Build a subquery of contingency counts per ``corpus`` and observed term-category pair."""
    return f"""(
        WITH counted_rows AS (SELECT {corpus} AS corpus, category, tokens FROM {documents}),
        own_sizes AS (SELECT corpus, category, count(*) AS n_c FROM counted_rows GROUP BY ALL),
        observed AS (
            SELECT corpus, category, term, count(*) AS n_tc
            FROM (SELECT corpus, category, unnest(list_distinct(tokens)) AS term FROM counted_rows)
            GROUP BY ALL)
        FROM {with_totals_sql("observed", sizes)})"""


def chi_square_sql(pair_counts: str) -> str:
    """Build a subquery that adds ``chi2``, dropping pairs for which it is undefined.

    Large numerators use an integer part plus a reduced fraction, so equal scores tie exactly.
    """
    return f"""(
        SELECT * EXCLUDE (square, divisor, high, low, whole, rest, common),
            CASE WHEN square < 2 ** 53 / n THEN n * square / divisor
                ELSE whole + (rest // common) / (divisor // common) END AS chi2
        FROM (
            SELECT *,
                (n::HUGEINT * n_tc - n_t::HUGEINT * n_c) * (n * n_tc - n_t * n_c) AS square,
                n_t::HUGEINT * (n - n_t) * n_c * (n - n_c) AS divisor,
                -- n is taken in two parts, so that no product leaves 128 bits.
                (n // 16384) * (square % divisor) AS high,
                16384 * (high % divisor) + (n % 16384) * (square % divisor) AS low,
                n * (square // divisor) + 16384 * (high // divisor) + low // divisor AS whole,
                low % divisor AS rest,
                gcd(rest, divisor) AS common
            FROM {pair_counts}
            WHERE n_t NOT IN (0, n) AND n_c NOT IN (0, n)))"""


def top_k_sql(
    relation: str,
    k: int = 75,
    where: str = "true",
    within: str = "corpus, category",
    order: str = "chi2 DESC, term DESC",
) -> str:
    """Build a subquery for the top ``k`` rows per group, with a ``rank`` column."""
    return f"""(
        SELECT *, (row_number() OVER (PARTITION BY {within} ORDER BY {order}))::INT AS rank
        FROM {relation} WHERE {where} QUALIFY rank <= {k})"""


def selected(
    documents: str, corpus: str = "0", k: int = 75, where: str = "true"
) -> str:
    """Build a subquery for the top ``k`` terms per category of tokenized, labelled documents."""
    return top_k_sql(chi_square_sql(pair_counts_sql(documents, corpus)), k, where)


def statistics(name: str) -> str:
    """Build a subquery that reads category sizes from the named statistics object."""
    return f"""(
        SELECT 0 AS corpus, entry.key AS category, entry.value::BIGINT AS n_c
        FROM category_stats, json_each(stats_json) AS entry
        WHERE stats_name = '{name}')"""


def json_field_sql(key: str, *json_types: str) -> str:
    """Build a subquery that extracts a top-level field from ``JSON_LINES`` as text.

    Duplicate keys resolve to the last value. The result is null unless it has one of ``json_types``.
    """
    return f"""(
        SELECT last(CASE WHEN type IN {list(json_types)} THEN value ->> '$' END ORDER BY id)
        FROM json_each(json_object_text) WHERE key = '{key}')"""


# DuckDB's JSON parser accepts trailing commas, so reject any found outside string literals.
JSON_LINES = r"""(
    SELECT *,
        json_valid(line) AND NOT regexp_matches(
            regexp_replace(line, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[}\]]') AS is_json,
        CASE WHEN is_json AND regexp_matches(line, '^\s*\{') THEN line END AS json_object_text
    FROM review_lines)"""

DELIVERED_TEXTS = f"""(
    FROM (
        SELECT file_name,
            {json_field_sql("category", "VARCHAR")} AS category,
            {json_field_sql("reviewText", "VARCHAR")} AS text
        FROM {JSON_LINES})
    WHERE category <> '')"""

TOKENIZED_DELIVERIES = tokenized(DELIVERED_TEXTS, "text")
TOKENIZED_DOCUMENTS = tokenized("documents", "text", str(list(DOCUMENT_STOP_WORDS)))
TOKENIZED_REVIEWS = tokenized("reviews", "review_text")
LABELLED_REVIEWS = f"(FROM {TOKENIZED_REVIEWS} WHERE category <> '')"
PAIR_COUNTS = pair_counts_sql(LABELLED_REVIEWS)
SCORES = chi_square_sql(PAIR_COUNTS)
SELECTION = top_k_sql(SCORES)

REVIEWS_AFTER_CHANGES = """(
    WITH winners AS (
        FROM review_changes
        QUALIFY row_number() OVER (
            PARTITION BY review_id ORDER BY changed_at DESC, change_id DESC) = 1)
    SELECT category, review_text FROM reviews ANTI JOIN winners USING (review_id)
    WHERE category <> ''
    UNION ALL
    SELECT category, review_text FROM winners WHERE change_type = 'upsert' AND category <> '')"""


def category_lines_sql(selection: str) -> str:
    """Build a subquery that formats one report line per category."""
    return f"""(
        SELECT category,
            category || ' ' || string_agg(printf('%s:%.4f', term, chi2), ' ' ORDER BY rank) AS line
        FROM {selection} GROUP BY category)"""


def report(selection: str) -> str:
    """Build a complete SQL statement that returns the numbered report lines."""
    return f"""
        WITH chosen AS {selection}
        SELECT (row_number() OVER (ORDER BY category NULLS LAST))::INT AS line_no, line
        FROM (
            FROM {category_lines_sql("chosen")}
            UNION ALL
            SELECT NULL, coalesce(string_agg(DISTINCT term, ' ' ORDER BY term), '') FROM chosen)"""
