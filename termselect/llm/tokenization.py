"""Byte-level BPE encoding and decoding of documents."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from termselect.llm.kernels import ragged
from termselect.llm.kernels.byte_bpe import ByteBpe
from termselect.llm.kernels.words import SPACE, to_utf8_bytes
from termselect.llm.rows import with_struct_fields
from termselect.llm.tasks import apply_kernel, apply_text_kernel, record

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Encoding allocates Python objects for every distinct word, so use smaller batches than usual.
_BATCH_BYTES = 2**20
_ROUND_TRIP_SCHEMA = (
    "token_ids ARRAY<INT>, n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING"
)


def _safe_split_offsets(data: np.ndarray) -> np.ndarray:
    """Find spaces adjacent to visible ASCII, where ``SPLIT_PATTERN`` always starts a pre-token."""
    is_visible = (data > SPACE) & (data < 0x7F)
    return (
        np.flatnonzero((data[1:-1] == SPACE) & (is_visible[:-2] | is_visible[2:])) + 1
    )


def _encode(
    texts: pa.Array, tokenizer: ByteBpe, splitter: regex.Pattern
) -> pa.ListArray:
    """Split texts into segments at pre-token boundaries and encode each distinct segment once."""
    data, offsets = ragged.from_binary(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    if splitter.pattern == SPLIT_PATTERN:
        is_boundary[_safe_split_offsets(data)] = True
    split_offsets = np.flatnonzero(is_boundary)
    segments = ragged.binary_array(data, split_offsets).dictionary_encode()
    distinct = (
        segment.decode(errors="replace")
        for segment in to_utf8_bytes(segments.dictionary)
    )
    ids = tokenizer.encode(map(splitter.findall, distinct))
    return ragged.joined(
        ids.take(segments.indices), np.searchsorted(split_offsets, offsets)
    )


def _compile_splitter(pattern: str) -> regex.Pattern:
    splitter = regex.compile(pattern)
    if splitter.groups:
        raise ValueError("the pattern must not have capturing groups")
    return splitter


def _sha256_digests(values: pa.Array) -> pa.StringArray:
    return pa.array([sha256(value).hexdigest() for value in to_utf8_bytes(values)])


def encode_texts(
    docs: DataFrame,
    tokenizer: ByteBpe,
    pattern: str = SPLIT_PATTERN,
    text_col: str = "text",
) -> DataFrame:
    """Encode every text in a single pass without a shuffle. Only the vocabulary is broadcast.

    Args:
        docs: Input documents. Rows are encoded independently, so duplicates get the same ids.
        tokenizer: The BPE tokenizer. Merges of equal rank are applied left to right.
        pattern: A regular expression without capturing groups. Each match is encoded separately.
        text_col: The text column, with no length limit. Null and empty texts yield no tokens,
            special tokens are not recognized, and invalid UTF-8 is replaced with U+FFFD.

    Returns:
        ``docs`` with the ``token_ids`` column added or replaced.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    splitter = _compile_splitter(pattern)

    def encode(texts: pa.Array) -> pa.ListArray:
        return _encode(texts, tokenizer_bc.value, splitter)

    return docs.withColumn(
        "token_ids", apply_text_kernel(encode, text_col, "ARRAY<INT>", _BATCH_BYTES)
    )


def decode_ids(
    encoded: DataFrame, tokenizer: ByteBpe, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids to bytes, adding or replacing the ``decoded`` column.

    The output is binary because a token sequence may end mid-character. A null or empty list
    decodes to empty bytes, and a list containing a null or unknown id decodes to null.
    """
    tokenizer_bc = encoded.sparkSession.sparkContext.broadcast(tokenizer)
    ids = col(ids_col).cast("array<int>")
    decoded = apply_kernel(
        lambda id_lists: tokenizer_bc.value.decode(id_lists), ids, "BINARY"
    )
    return encoded.withColumn("decoded", decoded)


def round_trip(
    docs: DataFrame,
    tokenizer: ByteBpe,
    pattern: str = SPLIT_PATTERN,
    text_col: str = "text",
) -> DataFrame:
    """Encode like ``encode_texts`` and decode in the same pass, to allow checking for data loss.

    Adds or replaces ``token_ids``, ``n_tokens``, and two hex digests: ``ids_sha256`` of the
    ids as little-endian 32-bit integers, and ``decoded_sha256`` of the decoded bytes.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    splitter = _compile_splitter(pattern)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = _encode(texts, tokenizer_bc.value, splitter)
        offsets = ids.offsets.to_numpy().astype(np.int64)
        return record(
            token_ids=ids,
            n_tokens=np.diff(offsets),
            ids_sha256=_sha256_digests(
                ragged.binary_array(ids.values.to_numpy().astype("<u4"), offsets)
            ),
            decoded_sha256=_sha256_digests(tokenizer_bc.value.decode(ids)),
        )

    return with_struct_fields(
        docs,
        apply_text_kernel(
            encode_and_decode, text_col, _ROUND_TRIP_SCHEMA, _BATCH_BYTES
        ),
    )
