"""Byte-level BPE encoding and decoding with a sentencepiece model.

The model is written straight from a rank vocabulary: every byte becomes one
letter, a token becomes the piece of its letters, and the score is the negative
rank, so the merge with the lowest rank goes first.  Normalisation is the
identity.  Texts are split into pre-tokens first and each is encoded by itself.
The driver reads the vocabulary and the tasks receive the finished model, so no
executor needs the file.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

# Contractions, words, numbers and other signs, each with a blank before it; white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
FIRST_LETTER = 0x100  # stands for byte 0
CACHED_PRE_TOKENS = 200_000
NORMAL, UNKNOWN, BPE = 1, 2, 2  # values in the sentencepiece model format


def read_ranks(path: str | None = None) -> list[bytes]:
    """Tokens in rank order from a file of base64 tokens and ranks."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"the ranks in {path} have gaps")
    return [ranks[i] for i in range(len(ranks))]


def _letters(token: bytes) -> str:
    return "".join(chr(FIRST_LETTER + b) for b in token)


def _varint(value: int) -> bytes:
    value &= 2**64 - 1
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _field(number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    return _varint(number << 3) + _varint(value)


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece model whose ids are the ranks of ``tokens``; one more id stands for unknown."""
    pieces = [(_letters(token), float(-rank), NORMAL) for rank, token in enumerate(tokens)]
    pieces.append(("<unk>", 0.0, UNKNOWN))
    trainer = _field(3, BPE) + _field(4, len(pieces)) + _field(40, len(tokens)) + b"".join(_field(n, -1) for n in (41, 42, 43))
    identity = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, _field(1, text.encode()) + _field(2, score) + _field(3, kind)) for text, score, kind in pieces) \
        + _field(2, trainer) + _field(3, identity)


class _PreTokenIds(dict):
    """Packed ids by pre-token, encoded when first asked for."""

    def __init__(self, model: bytes, tokens: dict[bytes, int]):
        super().__init__()
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.tokens = tokens

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode()
        rank = self.tokens.get(raw)
        ids = [rank] if rank is not None else self.processor.encode(_letters(raw), num_threads=1)
        packed = np.asarray(ids, dtype="<u4").tobytes()
        if len(self) < CACHED_PRE_TOKENS:
            self[piece] = packed
        return packed


def encode_texts(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit
    numbers) of every text.  A null text is an empty one; repeated rows stay;
    other columns are ignored."""
    model = serialise_model(tokens)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = _PreTokenIds(model, {token: rank for rank, token in enumerate(tokens)})
        split = regex.compile(SPLIT_PATTERN).findall
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                packed = [b"".join(map(ids.__getitem__, split(text))) if text else b"" for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(p) // 4 for p in packed], pa.int64()), pa.array(packed, pa.binary())],
                    ["doc_id", "n_tokens", "token_ids"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        encode, "doc_id long, n_tokens long, token_ids binary")


def decode_tokens(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Adds ``decoded``, the bytes that ``token_ids`` stand for, to the columns of ``encode_texts``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                texts = [b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", dtype="<u4").tolist()))
                         for ids in part.column("token_ids").to_pylist()]
                yield part.append_column("decoded", pa.array(texts, pa.binary()))

    return encoded.select("doc_id", "n_tokens", "token_ids").mapInArrow(
        decode, "doc_id long, n_tokens long, token_ids binary, decoded binary")
