"""The serialised SentencePiece model matches tiktoken's ids, and decoding restores the bytes."""

import os
import random
import struct
import sys
import unicodedata

import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from termselect.llm import queries
from termselect.llm.kernels.byte_bpe import ByteBpe, read_ranks, serialise_model
from termselect.llm.tokenization import (
    SPLIT_PATTERN,
    decode_ids,
    encode_texts,
    round_trip,
)
from tests.llm import tables

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_tokenizer()


@pytest.fixture(scope="module")
def expected_ids():
    ranks = read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("expected", **options).encode_ordinary


@given(text=st.text() | st.text(" \n\t\x1c\x85\u2581'sltea1é<>"))
def test_arbitrary_text_matches_tiktoken_and_round_trips(tokenizer, expected_ids, text):
    ids = tokenizer.encode([regex.findall(SPLIT_PATTERN, text)])
    assert ids.to_pylist() == [expected_ids(text)]
    assert tokenizer.decode(ids).to_pylist() == [text.encode()]


def test_edge_case_texts_and_assigned_code_points_round_trip(
    spark, tokenizer, expected_ids
):
    characters = map(chr, range(sys.maxunicode + 1))
    assigned = [
        c for c in characters if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    texts = [
        *tables.EDGE_CASE_TEXTS,
        "<|endoftext|> <unk> <s>",
        "aaaaa",
        "aaaaa",
        "'s ".join(assigned),
    ]
    docs_df = tables.with_conflicting_columns(tables.documents(spark, texts))
    rows = tables.collect_sorted(
        decode_ids(encode_texts(docs_df, tokenizer), tokenizer)
    )
    for row, text in zip(rows, texts, strict=True):
        assert row.token_ids == expected_ids(text or "")
        assert row.decoded == (text or "").encode()
        assert tables.preserves_conflicting_columns(row, {"token_ids"})


def test_mixed_whitespace_matches_tiktoken(spark, tokenizer, expected_ids):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices("    \n\t\xa0\u2003\x1c's1é!", k=i % 12))
        for i in range(5000)
    ]
    rows = tables.collect_sorted(
        encode_texts(tables.documents(spark, texts), tokenizer)
    )
    assert [row.token_ids for row in rows] == list(map(expected_ids, texts))


def test_custom_split_pattern_allows_merges_across_spaces(spark):
    bpe = ByteBpe(serialise_model(BYTE_VOCABULARY | {b"a ": 256}))
    (row,) = encode_texts(
        tables.documents(spark, ["a a b"]), bpe, pattern=".+"
    ).collect()
    assert row.token_ids == [256, 256, 98]


def test_ties_merge_leftmost_and_in_vocabulary_pre_tokens_skip_merging():
    bpe = ByteBpe(serialise_model(BYTE_VOCABULARY | {b"aa": 256, b"xyz": 257}))
    ids = bpe.encode([["aaa"], ["xyz"], ["xyzx"]]).to_pylist()
    assert ids == [[256, 97], [257], list(b"xyzx")]


@pytest.mark.parametrize("ranks", [{b"a": 0}, BYTE_VOCABULARY | {b"ab": 300}])
def test_rejects_incomplete_vocabulary(ranks):
    with pytest.raises(ValueError):
        serialise_model(ranks)


def test_decode_handles_null_empty_and_invalid_id_lists(spark, tokenizer):
    id_lists = [None, [], [None], [-1], [0, 50_256]]
    df = tables.create_df(
        spark, list(enumerate(id_lists)), "no INT, token_ids ARRAY<BIGINT>"
    )
    decoded = [row.decoded for row in tables.collect_sorted(decode_ids(df, tokenizer))]
    assert decoded == [b"", b"", None, None, None]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert round_trip(tables.documents(spark, []), tokenizer).collect() == []


def test_bpe_round_trip_query_matches_reference(spark, data_dir, expected_ids):
    expected = []
    for doc_id, text in tables.read(data_dir, "documents", "doc_id", "text"):
        ids = expected_ids(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append((doc_id, len(ids), tables.sha256(packed), tables.sha256(text)))
    assert tables.collect_sorted(queries.bpe_round_trip(spark, data_dir)) == expected
