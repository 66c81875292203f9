"""DuckDB reference implementations of the corpus queries expressible in SQL, used in tests."""

from __future__ import annotations

import string


def _ascii_lower_sql(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORDS = f"coalesce(regexp_extract_all({_ascii_lower_sql('text')}, '{_WORD}'), [])"

BENCHMARK_CONTAMINATION = f"""
WITH items AS (SELECT item_id::VARCHAR AS item, {_WORDS} AS words FROM benchmark),
docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
windows AS (
    SELECT item, least(len(words), 13) AS n,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, len(words) - n + 2)])
               AS phrase
    FROM items WHERE len(words) > 0
),
runs AS (
    SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS start,
           unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)])
               AS phrase
    FROM docs, (SELECT DISTINCT n FROM windows)
),
hit_words AS (
    SELECT doc_id, item, unnest(range(start, start + n)) AS place
    FROM runs JOIN windows USING (n, phrase)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

URL_VERDICTS = f"""
WITH rules(verdict, domain, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
urls AS (
    SELECT page_id, {_ascii_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

HAMMING_NEIGHBOURS = """
WITH codes AS (
    SELECT vec_id, array_to_string([if(x > 0, '1', '0') FOR x IN embedding], '')::BIT AS code
    FROM embeddings WHERE len(embedding) > 0
),
distances AS (
    SELECT asked.vec_id AS query_id, codes.vec_id AS neighbour_id,
           bit_count(xor(asked.code, codes.code))::INTEGER AS distance
    FROM codes AS asked, codes WHERE asked.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id))::INTEGER AS rank,
       neighbour_id, distance
FROM distances QUALIFY rank <= 10
"""

LINE_DEDUP = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, regexp_replace({_ascii_lower_sql("line")}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS key FROM lines
),
judged AS (
    SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS goes FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""
