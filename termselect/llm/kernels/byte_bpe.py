"""Byte-level BPE backed by SentencePiece, built from a vocabulary of ranked byte strings."""

from __future__ import annotations

import base64
import codecs
import struct
from array import array
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from termselect.llm.kernels import ragged

# SentencePiece operates on characters and treats spaces specially, so each byte that is not visible
# ASCII is mapped to a character from U+0100 upwards.
_BYTE_TO_PIECE = "".join(
    chr(byte if 0x21 <= byte <= 0x7E else 0x100 + byte) for byte in range(256)
)
_PIECE_TO_BYTE = {ord(character): byte for byte, character in enumerate(_BYTE_TO_PIECE)}
_UNKNOWN_PIECE = "\N{REPLACEMENT CHARACTER}"

# Field numbers and enum values of SentencePiece's ModelProto message and its submessages.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_TYPE_UNKNOWN = 2
_TRAINER_MODEL_TYPE, _TYPE_BPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5

_MAX_CACHE_BYTES = 40 * 2**20
_BYTES_PER_CACHE_ENTRY = 150


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _token_to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_TO_PIECE)[0]


def _unpack_token_ids(packed: list[bytes]) -> pa.ListArray:
    return ragged.list_array(
        *ragged.from_binary(pa.array(packed, pa.large_binary()), np.int32)
    )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        entries = [line.split() for line in lines if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a SentencePiece BPE model that uses ranks as ids and merges lowest rank first."""
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("the ranks must be 0, 1, 2 and so on, each once")
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("every single byte must have a rank")
    pieces = [
        _encode_field(_PIECE_TEXT, _token_to_piece(token).encode())
        + _encode_field(_PIECE_SCORE, -float(ranks[token]))
        for token in sorted(ranks, key=ranks.get)
    ]
    # The format requires an unknown piece. It is never used, since every byte is a piece.
    pieces.append(
        _encode_field(_PIECE_TEXT, _UNKNOWN_PIECE.encode())
        + _encode_field(_PIECE_TYPE, _TYPE_UNKNOWN)
    )
    disabled_flags = (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES)
    normalizer = _encode_field(_NORMALIZER_NAME, b"identity") + b"".join(
        _encode_field(flag, 0) for flag in disabled_flags
    )
    return b"".join(
        [
            *(_encode_field(_MODEL_PIECE, piece) for piece in pieces),
            _encode_field(
                _MODEL_TRAINER, _encode_field(_TRAINER_MODEL_TYPE, _TYPE_BPE)
            ),
            _encode_field(_MODEL_NORMALIZER, normalizer),
        ]
    )


class ByteBpe:
    """Tokenizer for a model built by ``serialise_model``. Only the model bytes are pickled."""

    def __init__(self, model: bytes):
        self.model = model
        self._processor = SentencePieceProcessor(model_proto=model, num_threads=1)
        self.n_tokens = self._processor.unk_id()
        pieces = self._processor.id_to_piece(list(range(self.n_tokens)))
        self._tokens = pa.array(
            [p.translate(_PIECE_TO_BYTE).encode("latin-1") for p in pieces]
        )
        self._as_one_token = {
            piece: (token_id,) for token_id, piece in enumerate(pieces)
        }
        self._remembered: dict[str, bytes] = {}
        self._remembered_bytes = 0

    def __reduce__(self):
        return ByteBpe, (self.model,)

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Load ranks from a local ``.tiktoken`` file. Executors do not need access to the file."""
        return cls(serialise_model(read_ranks(path)))

    def encode(self, texts: Iterable[Sequence[str]]) -> pa.ListArray:
        """Encode each pre-tokenized text as token ids. Merges never cross pre-token boundaries."""
        pre_tokens, offsets = [], [0]
        for text in texts:
            pre_tokens += text
            offsets.append(len(pre_tokens))
        return ragged.joined(
            _unpack_token_ids(self._recall(pre_tokens)), np.array(offsets)
        )

    def encode_each(self, pre_tokens: Iterable[bytes]) -> pa.ListArray:
        """Return the token ids of each pre-token."""
        return pa.array(self._merge(pre_tokens), pa.list_(pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode id lists to bytes: empty for a null list, null if any id is null or unknown."""
        flat_ids = ids.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self.n_tokens)
        )
        tokens = self._tokens.take(pc.if_else(in_vocab, flat_ids, None))
        offsets = ragged.bounds_of(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(ragged.list_array(tokens, offsets), b"")

    def _recall(self, pre_tokens: Sequence[str]) -> list[bytes]:
        """Return packed ids, cached since most pre-tokens recur. The cache is cleared when full."""
        if self._remembered_bytes > _MAX_CACHE_BYTES:
            self._remembered, self._remembered_bytes = {}, 0
        cache_misses = set(pre_tokens).difference(self._remembered)
        packed = [
            array("i", ids).tobytes()
            for ids in self._merge(map(str.encode, cache_misses))
        ]
        self._remembered.update(zip(cache_misses, packed))
        self._remembered_bytes += sum(map(len, packed)) + _BYTES_PER_CACHE_ENTRY * len(
            cache_misses
        )
        return list(map(self._remembered.__getitem__, pre_tokens))

    def _merge(self, pre_tokens: Iterable[bytes]) -> list[Sequence[int]]:
        """Encode each pre-token. A vocabulary entry maps to one id even if no merge produces it."""
        pieces = [_token_to_piece(pre_token) for pre_token in pre_tokens]
        return list(map(self._as_one_token.get, pieces, self._processor.encode(pieces)))
