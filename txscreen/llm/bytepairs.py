"""Byte-level BPE over whole texts, with the ids of repeated words remembered.

Byte-level vocabularies write every byte as one printable character and merge
within the matches of a split pattern. Texts are cut at single spaces, where a
match always begins, so that a worker encodes each different word once.
"""

from __future__ import annotations

import functools
import os
import re
import string
import struct
from collections.abc import Callable, Sequence

import regex

# The split pattern of the vocabularies.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_WIDE_SPACE = re.compile(r" (?:\s|$)")
# Signs that form one match after a word.
_SIGNS = string.punctuation
_WORD_START = re.compile(r" (?=\S)")
# Words whose ids one worker remembers.
REMEMBERED_WORDS = 1_200_000
# Pieces of other kinds, such as punctuation, that it remembers.
REMEMBERED_PIECES = 1 << 16


@functools.cache
def byte_characters() -> str:
    """The character that stands for each byte: itself if printable, else the next from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return "".join(chr(b if b in plain else next(spare)) for b in range(256))


@functools.cache
def _from_latin() -> dict[int, str]:
    return dict(enumerate(byte_characters()))


def as_characters(piece: str) -> str:
    """A piece of text with each of its UTF-8 bytes written as its character."""
    if piece.isascii() and piece.isprintable():
        return piece.replace(" ", byte_characters()[32])
    return piece.encode("utf-8", "replace").decode("latin-1").translate(_from_latin())


class WordIds(dict):
    """Ids of a word that follows a space, as little-endian unsigned 32-bit integers; learnt when first asked for.

    When it is full, the words in use move to a second dictionary, from which
    those still met come back; the rest go with the next move.
    """

    def __init__(self, encode: Callable[[str], Sequence[int]], remembered: int = REMEMBERED_WORDS):
        super().__init__()
        self._most = max(1, remembered // 2)
        self._older: dict[str, bytes] = {}
        self._encode = encode
        self._other_piece = functools.lru_cache(REMEMBERED_PIECES)(self._encoded)

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            ids = self._encoded(" " + word) if word.isalpha() else self._joined(word)
        if len(self) >= self._most:
            self._older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def _encoded(self, piece: str) -> bytes:
        ids = self._encode(as_characters(piece))
        return struct.pack(f"<{len(ids)}I", *ids)

    def _joined(self, word: str) -> bytes:
        """The ids of a word with other characters: most are plain but for the signs at their end."""
        plain = word.rstrip(_SIGNS)
        if plain.isalpha():
            return self[plain] + self._other_piece(word[len(plain) :])
        return self._pieces(" " + word)

    def _pieces(self, text: str) -> bytes:
        """The ids of any text; its plain words are looked up like all others."""
        pieces = SPLIT.findall(text)
        return b"".join(self[p[1:]] if p[0] == " " and p[1:].isalpha() else self._other_piece(p) for p in pieces)

    def of_text(self, text: str | None) -> bytes:
        """The ids of a whole text; none for a null or empty one."""
        if not text:
            return b""
        first, *words = _WORD_START.split(text) if _WIDE_SPACE.search(text) else text.split(" ")
        return self._pieces(first) + b"".join(map(self.__getitem__, words))


@functools.cache
def json_vocabulary(path: str, remembered: int = REMEMBERED_WORDS) -> WordIds:
    """The word ids of a byte-level BPE saved by the tokenizers library; special tokens in a text are plain text."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path).model
    model._resize_cache(0)  # words are remembered here
    return WordIds(lambda piece: [token.id for token in model.tokenize(piece)], remembered)


def tokenizer_file(folder: str | None, name: str) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
