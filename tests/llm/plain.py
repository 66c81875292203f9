"""Naive Python reference implementations of the corpus operators."""

import re
import string
from collections import Counter
from itertools import combinations

import xxhash

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_WHITESPACE = " \t\n\v\f\r"


def lower(text):
    return (text or "").translate(_ASCII_LOWER_TABLE)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def alphanumeric_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def benchmark_windows(items, window_size):
    windows = {}
    for item_id, text in items:
        tokens = alphanumeric_words(text)
        for start in range(max(len(tokens) - window_size + 1, bool(tokens))):
            windows.setdefault(tokens[start : start + window_size], set()).add(item_id)
    return windows


def find_contamination(text, windows):
    """Return the word count, the matched word positions and the matched benchmark item IDs."""
    tokens, hit_positions, item_ids = alphanumeric_words(text), set(), set()
    for window_size in {len(window) for window in windows}:
        for start in range(len(tokens) - window_size + 1):
            if (window := tokens[start : start + window_size]) in windows:
                hit_positions.update(range(start, start + window_size))
                item_ids |= windows[window]
    return (
        len(tokens),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in item_ids - {None}),
    )


def _glob_to_regex(pattern, wildcard):
    return "".join(
        {"*": f"{wildcard}*", "?": wildcard}.get(c, re.escape(c)) for c in pattern
    )


def evaluate_url_rules(url, rules, default="allow"):
    """Return the host, the path, and the name and verdict of the highest-priority matching rule."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = lower(host), slash + path
    matches = [
        (-len(rule.name), rule.verdict != "block", rule.name, rule.verdict)
        for rule in rules
        if re.fullmatch(rf"(.*\.)?{_glob_to_regex(lower(rule.host), '.')}", host, re.S)
        and re.match(_glob_to_regex(rule.path, "."), path, re.S)
    ]
    return host, path, *(min(matches)[2:] if matches else (None, default))


def without_repeated_lines(texts, min_documents):
    """Drop repeated lines and return (line count, dropped count, cleaned text) for each text."""
    doc_lines = [(text or "").split("\n") for text in texts]
    doc_freq = Counter(
        key
        for lines in doc_lines
        for key in {lower(x).strip(_WHITESPACE) for x in lines} - {""}
    )
    cleaned = [
        [x for x in lines if doc_freq[lower(x).strip(_WHITESPACE)] < min_documents]
        for lines in doc_lines
    ]
    return [(len(a), len(a) - len(b), "\n".join(b)) for a, b in zip(doc_lines, cleaned)]


def fingerprint(text, shingle_size=4):
    tokens = words(text)
    starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(tokens[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns) or "0",
        2,
    )


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def find_hamming_pairs(fingerprints, max_distance):
    """Return the key pairs whose 64-bit fingerprints differ in at most ``max_distance`` bits."""
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def nearest_neighbours(queries, corpus, k):
    """Return top-k (query ID, rank, neighbour ID, Hamming distance) rows from (ID, code) pairs."""
    rows = []
    for query_id, query_code in set(queries):
        candidates = sorted(
            (
                (int.from_bytes(query_code) ^ int.from_bytes(code)).bit_count(),
                row_id is None,
                row_id,
            )
            for row_id, code in corpus
            if query_code and code and len(query_code) == len(code)
        )
        rows += [
            (query_id, rank, row_id, d)
            for rank, (d, _, row_id) in enumerate(candidates[:k], 1)
        ]
    return rows
