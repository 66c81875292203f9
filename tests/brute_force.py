"""Brute-force Python reference for tokenization, scoring and selection, using exact fractions."""

import string
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import pyarrow.parquet as pq

from termselect.sources.tables import table_path

PUNCTUATION = set(string.punctuation + "€§") - set("<>^|")


def is_separator(character):
    return character.isspace() or character.isdecimal() or character in PUNCTUATION


def tokenize_text(text, stop_words=()):
    normalized = "".join(" " if is_separator(c) else c for c in (text or "").casefold())
    return [
        word
        for word in normalized.split(" ")
        if len(word) > 1 and word not in stop_words
    ]


@cache
def pearson(n, n_c, n_t, n_tc):
    """Return Pearson's chi-squared statistic for the 2x2 contingency table, or None if undefined."""
    if n_c in (0, n) or n_t in (0, n):
        return None
    cells = [
        (n_tc, n_t * n_c),
        (n_t - n_tc, n_t * (n - n_c)),
        (n_c - n_tc, (n - n_t) * n_c),
        (n - n_t - n_c + n_tc, (n - n_t) * (n - n_c)),
    ]
    return sum(
        (observed - Fraction(margins, n)) ** 2 / Fraction(margins, n)
        for observed, margins in cells
    )


def count_pairs(documents):
    """Aggregate (category, tokens) pairs into ``{(category, term): (n, n_c, n_t, n_tc)}``."""
    category_counts = Counter(category for category, _ in documents)
    term_counts = Counter(term for _, tokens in documents for term in set(tokens))
    pair_counts = Counter(
        (category, term) for category, tokens in documents for term in set(tokens)
    )
    return {
        (c, t): (len(documents), category_counts[c], term_counts[t], n_tc)
        for (c, t), n_tc in pair_counts.items()
    }


def select(documents, top_n=75, overrepresented_only=False):
    """Return the top ``top_n`` (score, term) pairs for each category, in descending order."""
    scored = defaultdict(list)
    for (category, term), (n, n_c, n_t, n_tc) in count_pairs(documents).items():
        score = pearson(n, n_c, n_t, n_tc)
        if score is not None and (n * n_tc > n_t * n_c or not overrepresented_only):
            scored[category].append((float(score), term))
    return {
        category: sorted(entries, reverse=True)[:top_n]
        for category, entries in scored.items()
    }


def selection_rows(documents, top_n=75):
    return [
        (category, term, rank, score)
        for category, entries in select(documents, top_n).items()
        for rank, (score, term) in enumerate(entries, start=1)
    ]


@cache
def reviews_in(data_dir):
    """Load a dataset's reviews and add the tokens to each row."""
    stop_words = set(
        pq.read_table(table_path(data_dir, "stop_words"))["word"].to_pylist()
    )
    rows = pq.read_table(table_path(data_dir, "reviews")).to_pylist()
    return [
        {**row, "tokens": tokenize_text(row["review_text"], stop_words)} for row in rows
    ]


def load_labelled_documents(data_dir):
    return [
        (row["category"], row["tokens"])
        for row in reviews_in(data_dir)
        if row["category"]
    ]


def build_inverted_index(documents):
    """Map each (category, term) to the row indices of the documents that contain it."""
    index = defaultdict(set)
    for row_idx, (category, tokens) in enumerate(documents):
        for term in tokens:
            index[category, term].add(row_idx)
    return index


def connected_components(edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
