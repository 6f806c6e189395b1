"""Byte-level BPE encoding and decoding, backed by SentencePiece.

A vocabulary of ranked byte strings is serialised directly into a SentencePiece BPE model. Each
byte maps to a distinct character, each piece's score is its negated rank, and normalisation is
disabled. SentencePiece then merges the lowest rank first and breaks ties left to right, which
matches byte-level BPE. No tokenizer training or shuffle is required.
"""

from __future__ import annotations

import base64
import codecs
import os
import struct
import unicodedata
from array import array
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import Split

from holdfast.llm.tasks import Columns, to_list_array, apply_text_udf, prepare_workers

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for the default ranks. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte b maps to U+0100 + b. None of these characters has a special meaning in SentencePiece.
_BYTE_TO_CHAR = "".join(chr(0x100 + byte) for byte in range(256))
_CHAR_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_TO_CHAR)}
_NON_LATIN_PATTERN = regex.compile(r"[^\x00-\u036f]")
_PRE_TOKEN_CACHE_SIZE = 170_000
_MAX_CACHED_LENGTH = 64


@dataclass(frozen=True)
class Tokenizer:
    """A serialised SentencePiece ``model`` and the ``pattern`` that splits text into pre-tokens."""

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Build a tokenizer with ``ranks`` as token ids. All 256 single bytes must be present."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        ids = set(ranks.values())
        if len(ids) < len(ranks) or min(ids) < 0 or max(ids) >= 1 << 24:
            raise ValueError(
                "Ranks must be distinct, and below 2**24 to be exact as scores"
            )
        return cls(_serialise_model_proto(ranks), pattern)

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Load a ``.tiktoken`` rank file, defaulting to ``DEFAULT_RANKS`` in ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS), "rb"
        ) as file:
            entries = [line.split() for line in file if line.strip()]
        return cls.from_ranks(
            {base64.b64decode(t): int(rank) for t, rank in entries}, pattern
        )


def encode(
    docs: DataFrame, tokenizer: Tokenizer, round_trip: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for each row. Null text yields no tokens.

    Special token strings are encoded as ordinary text. ``round_trip`` also decodes the ids in the
    same pass and adds the resulting bytes as ``decoded``.
    """
    schema = "token_ids array<int>, n_tokens bigint" + ", decoded binary" * round_trip
    encoded = _encode_text(docs.sparkSession, tokenizer, schema, round_trip)
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*")


def count_tokens(spark: SparkSession, tokenizer: Tokenizer) -> Column:
    """Count the tokens in the ``text`` column. Token ids never leave the Python worker."""
    return _encode_text(spark, tokenizer, "n_tokens bigint", round_trip=False)[
        "n_tokens"
    ]


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` bytes of ``token_ids``, which may end mid-character.

    ``decoded`` is null if the list is null, or contains a null or an out-of-vocabulary id.
    """
    prepare_workers(encoded.sparkSession)
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(
        _Codec(tokenizer).tokens
    )
    decode_udf = arrow_udf(
        lambda ids: _join_tokens(ids, broadcast_vocab.value), "binary"
    )
    return encoded.select("doc_id", decode_udf("token_ids").alias("decoded"))


def _encode_text(
    spark: SparkSession, tokenizer: Tokenizer, schema: str, round_trip: bool
) -> Column:
    # Each worker unpickles a broadcast once, so its tasks share the codec and its cache.
    codec = spark.sparkContext.broadcast(_Codec(tokenizer))
    return apply_text_udf(
        spark, lambda: partial(codec.value.encode, round_trip=round_trip), schema
    )


class _Codec(dict):
    """A loaded tokenizer whose dict entries cache the packed ids of recent pre-tokens."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._pattern = regex.compile(tokenizer.pattern)
        self._model = model = sentencepiece.SentencePieceProcessor(
            model_proto=tokenizer.model
        )
        piece_ids = list(range(model.get_piece_size()))
        self._rank_of_id = [round(-score) for score in model.get_score(piece_ids)]
        self._rank_of_piece = dict(
            zip(model.id_to_piece(piece_ids[1:]), self._rank_of_id[1:])
        )
        tokens = [None] * (max(self._rank_of_id) + 1)
        for piece, rank in self._rank_of_piece.items():
            tokens[rank] = piece.translate(_CHAR_TO_BYTE).encode("latin-1")
        self.tokens = pa.array(tokens, pa.binary())

    def __reduce__(self):
        return _Codec, (self._tokenizer,)

    def __missing__(self, pre_token: str) -> bytes:
        piece = _bytes_to_unicode(pre_token.encode(errors="surrogateescape"))
        # An in-vocabulary pre-token encodes to one token, even if no merge sequence produces it.
        if piece in self._rank_of_piece:
            ranks = [self._rank_of_piece[piece]]
        else:
            ranks = [
                self._rank_of_id[piece_id] for piece_id in self._model.encode(piece)
            ]
        packed = array("i", ranks).tobytes()
        if len(self) >= _PRE_TOKEN_CACHE_SIZE:
            self.clear()
        if len(piece) <= _MAX_CACHED_LENGTH:
            self[pre_token] = packed
        return packed

    def _split(self, text: str) -> list[str]:
        """Split text into pre-tokens.

        ``regex`` is fast, but recognises letters that tokenizer libraries do not support yet. Text
        with characters newer than Python's Unicode database therefore falls back to ``tokenizers``,
        so its ids match those a served model would receive.
        """
        non_latin_chars = (
            set() if text.isascii() else set(_NON_LATIN_PATTERN.findall(text))
        )
        categories = set(map(unicodedata.category, non_latin_chars))
        if "Cn" not in categories or "Cs" in categories:
            return self._pattern.findall(text)
        splitter = Split(tokenizers.Regex(self._tokenizer.pattern), "isolated")
        return [pre_token for pre_token, _ in splitter.pre_tokenize_str(text)]

    def encode(self, texts: list[bytes], round_trip: bool) -> Columns:
        packed = [
            b"".join(
                map(
                    self.__getitem__, self._split(text.decode(errors="surrogateescape"))
                )
            )
            for text in texts
        ]
        token_counts = np.array([len(ids) // 4 for ids in packed])
        ids = to_list_array(np.frombuffer(b"".join(packed), np.int32), token_counts)
        decoded = _join_tokens(ids, self.tokens) if round_trip else None
        return {"token_ids": ids, "n_tokens": token_counts, "decoded": decoded}


def _join_tokens(ids: pa.ListArray, vocab: pa.Array) -> pa.Array:
    flat_ids = ids.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(vocab))),
        flat_ids,
        None,
    )
    sizes = ids.value_lengths().fill_null(0).to_numpy()
    return pc.if_else(
        ids.is_valid(),
        pc.binary_join(to_list_array(vocab.take(valid_ids), sizes), b""),
        None,
    )


def _bytes_to_unicode(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_TO_CHAR)[0]


def _serialise_model_proto(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise ``ranks`` as a SentencePiece ``ModelProto``, using its protobuf field numbers."""
    # Piece fields are 1: text, 2: score, 3: type. The required unknown piece (type 2) is never used.
    pieces = [_encode_message({1: b"<unk>", 2: 0.0, 3: 2})]
    pieces += [
        _encode_message({1: _bytes_to_unicode(t).encode(), 2: -float(rank)})
        for t, rank in ranks.items()
        if t
    ]
    # Field 3 is the model type (2 = BPE).
    trainer_spec = _encode_message({3: 2})
    # Field 1 is the name. Disable the dummy prefix (3), whitespace collapsing (4) and escaping (5).
    normaliser_spec = _encode_message({1: b"identity", 3: 0, 4: 0, 5: 0})
    vocab = b"".join(_encode_message({1: piece}) for piece in pieces)
    return vocab + _encode_message({2: trainer_spec, 3: normaliser_spec})


def _encode_message(fields: Mapping[int, int | float | bytes]) -> bytes:
    """Encode fields in the Protocol Buffers wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(value)),
                value,
            ]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
