"""Byte-level BPE run by a sentencepiece model that is written from a rank file.

The model holds every entry of the vocabulary as a piece, its bytes written as
characters, scored by its negative rank: sentencepiece merges the best-scored
pair first, which is the pair of lowest rank. Text is not normalised.
"""

from __future__ import annotations

import base64
import functools
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscreen.llm.batches import in_small_batches
from txscreen.llm.bytepairs import WordIds, byte_characters


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes, an integer or a 32-bit float."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def serialised_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks; the last id is the unknown piece."""
    chars = byte_characters()
    pieces = [
        _field(1, _field(1, "".join(chars[b] for b in token).encode()) + _field(2, -float(rank)) + _field(3, 1))
        for rank, token in enumerate(tokens)
    ]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(tokens) + 1) + _field(40, len(tokens))
    trainer += b"".join(_field(n, (1 << 64) - 1) for n in (41, 42, 43))  # no start, end or padding piece
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + unknown + _field(2, trainer) + _field(3, normaliser)


@functools.cache
def _encoder(path: str) -> WordIds:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=serialised_model(read_ranks(path)))
    return WordIds(model.encode_as_ids)


@functools.cache
def _token_bytes(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes end to end, and where each begins and how long it is."""
    tokens = read_ranks(path)
    sizes = np.array([len(t) for t in tokens])
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(sizes) - sizes, sizes


def decode_ids(ids: np.ndarray, path: str) -> bytes:
    """The bytes that a sequence of ids stands for."""
    data, starts, sizes = _token_bytes(path)
    ids = np.asarray(ids, np.int64)
    if not len(ids):
        return b""
    length = sizes[ids]
    ends = np.cumsum(length)
    return data[np.arange(ends[-1]) + np.repeat(starts[ids] - ends + length, length)].tobytes()


def encode_texts(docs: DataFrame, path: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Replace the column ``text`` by the ids of its whole content (array of int; null and empty text: none).

    Other columns pass through; one named like ``into`` is replaced.
    """
    kept = in_small_batches(docs if into == text else docs.drop(into))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != text)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _encoder(path)
        for batch in batches:
            ids = [np.frombuffer(words.of_text(t), "<i4") for t in batch.pop(text)]
            yield batch.assign(**{into: ids})

    return kept.mapInPandas(encode, f"{schema}{', ' if schema else ''}`{into}` array<int>")


def decode_texts(encoded: DataFrame, path: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that the ids stand for; null ids give null."""

    @F.pandas_udf("binary")
    def decode(column: pd.Series) -> pd.Series:
        return column.map(lambda x: None if x is None else decode_ids(x, path))

    return encoded.withColumn(into, decode(F.col(ids)))
