"""Word shingles of whole texts as 64-bit hashes, computed in vectorised passes."""

from __future__ import annotations

import numpy as np

_MASK = (1 << 64) - 1
# An odd multiplier, so that it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SEPARATORS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
# Texts are hashed together in runs of about this many bytes.
RUN_BYTES = 1 << 20

_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_CODES[65:91] = _CODES[97:123]  # A-Z count as a-z
_CODES[list(_SEPARATORS)] = 0
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(_SEPARATORS)] = False


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, by doubling."""
    out = np.ones(max(n, 1), np.uint64)
    done = 1
    while done < n:
        step = np.uint64(pow(base, done, 1 << 64))
        take = min(done, n - done)
        out[done : done + take] = out[:take] * step
        done += take
    return out


_UP, _DOWN = _powers(_BASE, RUN_BYTES), _powers(_BASE_INVERSE, RUN_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start position and hash of every word in the bytes ``data``."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _IS_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = (_UP, _DOWN) if len(data) <= len(_UP) else (_powers(_BASE, len(data)), _powers(_BASE_INVERSE, len(data)))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * down[starts])


def _run(texts: list[bytes], size: int) -> list[np.ndarray]:
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    starts, words = _word_hashes(data)
    first = np.searchsorted(starts, bounds)
    n = len(words)
    if n >= size:
        rolled = np.zeros(n - size + 1, np.uint64)
        for k in range(size):
            rolled = mix(rolled * np.uint64(_BASE) + words[k : n - size + 1 + k])
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            out.append(np.unique(rolled[a : b - size + 1]))
        elif b > a:
            whole = np.zeros(1, np.uint64)
            for k in range(a, b):
                whole = mix(whole * np.uint64(_BASE) + words[k : k + 1])
            out.append(mix(whole + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def shingle_sets(texts, size: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A word is a run of anything but space, tab and line breaks; A-Z equal a-z.
    A text with fewer than ``size`` words has one shingle, its whole word
    sequence; a null or blank text has none.
    """
    out: list[np.ndarray] = []
    run: list[bytes] = []
    held = 0
    for text in texts:
        raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if run and held + len(raw) > RUN_BYTES:
            out += _run(run, size)
            run, held = [], 0
        run.append(raw)
        held += len(raw) + 1
    return out + (_run(run, size) if run else [])
