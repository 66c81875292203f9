"""Column expressions for tokenizing text and deriving features from tokens."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat_ws,
    crc32,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

MIN_WORD_LENGTH = 2

# Word separators: whitespace, decimal digits (the three ranges are scripts newer than
# Java 17), all ASCII punctuation except < > ^ |, the section sign and the euro sign.
_WHITESPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
_DIGITS = r"\p{Nd}\x{11f50}-\x{11f59}\x{16ac0}-\x{16ac9}\x{1e4f0}-\x{1e4f9}"
_PUNCTUATION = r"""!"#$%&'()*+,\-./:;=?@\[\\\]_`{}~§€"""
SEPARATORS = _WHITESPACE + _DIGITS + _PUNCTUATION

# Java matches individually listed ASCII characters with a bitmap lookup. Checking those first and
# testing Unicode properties only for non-ASCII characters makes the scan more than twice as fast.
_NON_ASCII = r"\x80-\x{10ffff}"
_ASCII_WORD_CHARS = "".join(
    rf"\x{code:02x}"
    for code in range(128)
    if not re.match(rf"[\s\d{_PUNCTUATION}]", chr(code))
)
_WORD_PATTERN = (
    f"[[{_ASCII_WORD_CHARS}][{_NON_ASCII}&&[^{SEPARATORS}]]]{{{MIN_WORD_LENGTH},}}"
)

# Letters that Spark's case mappings cannot fold: Cherokee, which folds to uppercase, and the
# uppercase letters added in Unicode 14, which Java 17 does not support.
_CHEROKEE = [*range(0x13F8, 0x13FE), *range(0xAB70, 0xABC0)]
_RECENT_CAPITALS = [0x2C2F, 0xA7C0, 0xA7D0, 0xA7D6, 0xA7D8, *range(0x10570, 0x10596)]
_UNMAPPED_CHARS = "".join(map(chr, _CHEROKEE + _RECENT_CAPITALS))

_COMMON_CASE_FOLDS = {"ß": "ss", "ς": "σ"}


def _character_ranges(code_points: Iterable[int]) -> str:
    """Format code points as ranges for a regex character class."""
    ranges = []
    for _, run in groupby(
        enumerate(sorted(set(code_points))), lambda item: item[1] - item[0]
    ):
        run_codes = [code for _, code in run]
        ranges.append(rf"\x{{{run_codes[0]:x}}}-\x{{{run_codes[-1]:x}}}")
    return "".join(ranges)


_RARE_CASE_FOLDS = _character_ranges(
    [
        ord(letter)
        for letter in map(chr, range(0x10000))
        if letter.casefold() != letter.lower() and letter not in _COMMON_CASE_FOLDS
    ]
    + _RECENT_CAPITALS
)


def _replace(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def fold_case(text: Column) -> Column:
    """Apply full Unicode case folding: ``ß`` becomes ``ss``, ``ﬁ`` ``fi`` and ``ς`` ``σ``.

    With a few exceptions, folding is equivalent to lowercasing, uppercasing and lowercasing again.
    This is ten times as expensive as ``lower``, so it is applied only to texts that need it.
    """
    lowercased = lower(text)
    # The dotless i folds to itself, so protect it from ``upper`` with a placeholder that cannot
    # occur in lowercased text.
    uppercased = _replace(upper(_replace(lowercased, {"ı": "İ"})), {"İ": "ı"})
    folded = translate(
        lower(uppercased), _UNMAPPED_CHARS + "ς", _UNMAPPED_CHARS.casefold() + "σ"
    )
    return (
        when(length(text) == octet_length(text), lowercased)
        .when(text.rlike(f"[{_NON_ASCII}&&[{_RARE_CASE_FOLDS}]]"), folded)
        .otherwise(_replace(lowercased, _COMMON_CASE_FOLDS))
    )


def split_text(text: Column) -> Column:
    """Split text on separators into non-empty tokens. Null text yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), f"[{SEPARATORS}]+"), "")


def drop_short_tokens(tokens: Column) -> Column:
    """Remove tokens shorter than two code points from an array."""
    return F.filter(tokens, lambda token: length(token) >= MIN_WORD_LENGTH)


def words(text: Column) -> Column:
    """Case-fold, tokenize and drop short tokens in one scan. Null text yields an empty array."""
    return regexp_extract_all(coalesce(fold_case(text), lit("")), lit(_WORD_PATTERN), 0)


def phrases(tokens: Column) -> Column:
    """Build bigrams by joining each pair of consecutive tokens with a space."""
    n_bigrams = greatest(size(tokens) - 1, lit(0))
    left_tokens = F.slice(tokens, 1, n_bigrams)
    right_tokens = F.slice(tokens, 2, n_bigrams)
    return zip_with(
        left_tokens, right_tokens, lambda left, right: concat_ws(" ", left, right)
    )


def hash_buckets(tokens: Column, n_buckets: int) -> Column:
    """Replace each token with the CRC-32 of its UTF-8 bytes, modulo ``n_buckets``."""
    return transform(tokens, lambda token: (crc32(token) % n_buckets).cast("int"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def term_frequencies(tokens: Column) -> Column:
    """Count the occurrences of each token, returning ``array<struct<term, n_occurrences>>``.

    Run-length encodes the sorted array, which avoids a shuffle and stays efficient for long texts.
    """

    def run_length_encode(sorted_tokens: Column) -> Column:
        def mark_run_end(token: Column, position: Column) -> Column:
            return when(~token.eqNullSafe(get(sorted_tokens, position + 1)), position)

        def build_term_counts(ends: Column) -> Column:
            return transform(
                ends,
                lambda end, i: struct(
                    get(sorted_tokens, end).alias("term"),
                    (end - coalesce(get(ends, i - 1), lit(-1))).alias("n_occurrences"),
                ),
            )

        return _evaluate_once(
            F.filter(transform(sorted_tokens, mark_run_end), isnotnull),
            build_term_counts,
        )

    return _evaluate_once(sort_array(tokens), run_length_encode)
