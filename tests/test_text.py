"""Tests for case folding, tokenization and token filtering."""

import unicodedata
import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from termselect.functions import text
from termselect.operators.evaluation import create_local_dataframe
from termselect.operators.tokens import WordSet, tokenize
from tests.brute_force import tokenize_text
from tests.comparing import assert_same_rows, rows_of, settings

ASSIGNED_CHARACTERS = [
    character
    for character in map(chr, range(0x20000))
    if unicodedata.category(character) not in ("Cn", "Co", "Cs")
]


def evaluate_expression(spark, expression, values, data_type="STRING"):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return df.select(expression(col("value"))).toArrow().column(0).to_pylist()


def test_tokenizer_cases(spark):
    cases = {
        "The Bass, and BASS!": ["bass", "bass"],
        "don't re-use mp3player": ["don", "re", "use", "mp", "player"],
        "<br/>a|b x^y": ["<br", ">a|b", "x^y"],
        "snake_case €uro§law": ["snake", "case", "uro", "law"],
        "Straße STRASSE": ["strasse", "strasse"],
        "ΟΔΟΣ οδος": ["οδοσ", "οδοσ"],
        "ﬁn ß İ ılık": ["fin", "ss", "i\N{COMBINING DOT ABOVE}", "ılık"],
        "ab\xa0cd\x1fef\N{ARABIC-INDIC DIGIT THREE}gh": ["ab", "cd", "ef", "gh"],
        "😀 😀😀": ["😀😀"],
        "it’s well—made": ["it’s", "well—made"],
        "ab\N{ZERO WIDTH SPACE}cd": ["ab\N{ZERO WIDTH SPACE}cd"],
        "123 ... a": [],
        "": [],
        None: [],
    }
    texts = create_local_dataframe(spark, [(case,) for case in cases], "text STRING")
    assert dict(rows_of(tokenize(texts, ["the", "and"]))) == cases


@pytest.mark.parametrize("icu", [False, True])
def test_case_folding_matches_python_for_every_character(spark, icu):
    texts = [
        f"a{c} {c}b {c}{suffix}" for c in ASSIGNED_CHARACTERS for suffix in ("", "ﬁ")
    ]
    with settings(spark, {"spark.sql.icu.caseMappings.enabled": icu}):
        folded = evaluate_expression(spark, text.fold_case, texts)
    assert [
        (raw, actual) for raw, actual in zip(texts, folded) if actual != raw.casefold()
    ] == []


@pytest.mark.parametrize(
    "expression",
    [
        text.words,
        lambda raw: text.drop_short_tokens(text.split_text(text.fold_case(raw))),
    ],
    ids=["in one scan", "step by step"],
)
def test_tokenization_matches_reference_for_every_character(spark, expression):
    texts = [f"ab{c}cd {c} {c}e {c}{c}" for c in ASSIGNED_CHARACTERS]
    token_lists = evaluate_expression(spark, expression, texts)
    assert [
        (raw, actual)
        for raw, actual in zip(texts, token_lists)
        if actual != tokenize_text(raw)
    ] == []


@example_settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(st.characters(exclude_categories=["Cn", "Cs"])), min_size=20))
def test_tokenization_matches_reference_for_arbitrary_text(spark, texts):
    assert evaluate_expression(spark, text.words, texts) == [
        tokenize_text(raw) for raw in texts
    ]


def test_long_texts_and_long_words_are_not_truncated(spark):
    texts = ["word " * 200_000 + "last", "a😀" * 100_000]
    assert evaluate_expression(spark, text.words, texts) == [
        tokenize_text(raw) for raw in texts
    ]


def test_features_derived_from_tokens(spark):
    token_lists = [[], ["aa"], ["bb", "aa", "bb", "bb", "ωω"]]
    data_type = "ARRAY<STRING>"
    assert evaluate_expression(spark, text.phrases, token_lists, data_type) == [
        [f"{a} {b}" for a, b in zip(tokens, tokens[1:])] for tokens in token_lists
    ]
    assert evaluate_expression(
        spark, lambda tokens: text.hash_buckets(tokens, 1000), token_lists, data_type
    ) == [
        [zlib.crc32(token.encode()) % 1000 for token in tokens]
        for tokens in token_lists
    ]
    assert evaluate_expression(
        spark, text.term_frequencies, token_lists, data_type
    ) == [
        [
            {"term": term, "n_occurrences": n}
            for term, n in sorted(Counter(tokens).items())
        ]
        for tokens in token_lists
    ]


@pytest.mark.parametrize("max_inline", [100, 2], ids=["inlined", "joined"])
def test_word_set_matches_exactly_and_preserves_order_and_duplicates(
    spark, monkeypatch, max_inline
):
    monkeypatch.setattr("termselect.operators.tokens.MAX_INLINE_WORDS", max_inline)
    entries = ["aa", "aa", "Bb", " cc", "o'o", "\\", "${x}", "", None]
    token_lists = [
        ["zz", "aa", "bb", "cc", "aa", "zz"],
        ["o'o", "\\", "${x}"],
        ["yy"],
        ["yy"],
        [],
    ]
    word_set = WordSet(
        create_local_dataframe(spark, [(e,) for e in entries], "entry STRING")
    )
    documents = create_local_dataframe(
        spark, list(enumerate(token_lists)), "id INT, tokens ARRAY<STRING>"
    )
    matched_tokens = [
        [token for token in tokens if token in entries] for tokens in token_lists
    ]
    unmatched_tokens = [
        [token for token in tokens if token not in entries] for tokens in token_lists
    ]
    assert_same_rows(rows_of(word_set.keep_in(documents)), enumerate(matched_tokens))
    assert_same_rows(
        rows_of(word_set.remove_from(documents)), enumerate(unmatched_tokens)
    )
    word_subset = WordSet(
        create_local_dataframe(spark, [(e,) for e in entries[2:]], "entry STRING")
    )
    assert word_set.digest() != word_subset.digest()


def test_empty_word_set_matches_no_tokens(spark):
    documents = create_local_dataframe(spark, [(["aa"],)], "tokens ARRAY<STRING>")
    assert rows_of(WordSet([]).keep_in(documents)) == [([],)]
    assert rows_of(WordSet([]).remove_from(documents)) == [(["aa"],)]


def test_word_set_rejects_string_argument():
    with pytest.raises(TypeError):
        WordSet("stopwords.txt")
