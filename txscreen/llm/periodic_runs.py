"""Repeats within a text that follow directly on one another, found with string synchronising sets.

A run is a stretch of words with a smallest period q (words q apart are equal),
at least twice as long as q and not to be extended on either side. A
synchronising set of scale t holds positions that depend only on the 2t words
after them, chosen by the least hash among their neighbours; so a run has them
at the same places in each of its repeats. Two such positions with equal words
after them and at a distance of 3t to 6t propose a period, which is then checked
word by word. Scales double from 4 on; periods below 12 are found directly.

Where a text repeats so closely that a scale has no positions (a period up to
t/3), the shorter runs found before stand in: two of them that touch and repeat
the same words out of step propose every distance that brings them into step.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SHORTEST = 12
# Texts are searched together up to about this many words.
TOGETHER = 1 << 18
_NONE = np.uint64((1 << 64) - 1)
RESULT = "runs array<struct<start: bigint, length: bigint, period: bigint>>, kept string"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _equal_stretches(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all stretches in which words ``period`` apart are equal."""
    same = np.zeros(len(words) - period + 2, np.int8)
    same[1:-1] = words[:-period] == words[period:]
    edges = np.flatnonzero(same[1:] != same[:-1])
    return edges[::2], edges[1::2] + period


def _reach(words: np.ndarray, low: int, high: int, period: int) -> tuple[int, int]:
    """The whole range of positions around ``low``..``high`` whose words equal those ``period`` later."""
    end, width = len(words) - period, 16
    while high < end:
        stop = min(high + width, end)
        differs = words[high:stop] != words[high + period : stop + period]
        if differs.any():
            high += int(differs.argmax())
            break
        high, width = stop, 2 * width
    width = 16
    while low > 0:
        stop = max(low - width, 0)
        differs = (words[stop:low] != words[stop + period : low + period])[::-1]
        if differs.any():
            low -= int(differs.argmax())
            break
        low, width = stop, 2 * width
    return low, high


def _synchronising(codes: np.ndarray, scale: int, periodic: list[tuple[int, int, int]]) -> np.ndarray:
    """The positions of one scale; ``codes`` stand for the ``scale`` words from each position on."""
    hidden = np.zeros(len(codes) + 1, np.int32)
    for start, end, period in periodic:
        if 3 * period <= scale <= end - start:
            hidden[start] += 1
            hidden[end - scale + 1] -= 1
    values = np.where(np.cumsum(hidden[:-1]) > 0, _NONE, codes)
    least, width = values, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    first, last = values[:-scale], values[scale:]
    least = np.minimum(least[: len(last)], last)
    return np.flatnonzero((least != _NONE) & ((first == least) | (last == least)))


def _in_step(words: np.ndarray, scale: int, periodic: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Ranges and distances at which touching runs of one short period repeat each other."""
    before: dict[int, tuple[int, int]] = {}
    for start, end, period in sorted(periodic):
        if 3 * period > scale or end - start < SHORTEST:
            continue
        if period in before and start <= before[period][1]:
            first, stop = before[period]
            block, nearest = words[stop - period : stop], max(start, stop - period + 1)
            for place in range(nearest, min(nearest + period, end - period + 1)):
                if np.array_equal(words[place : place + period], block):
                    distance = place - stop + period
                    skipped = max(0, -(-(3 * scale - distance) // period))
                    for q in range(distance + skipped * period, 6 * scale, period):
                        low, high = max(first, start - q), min(stop, end - q)
                        if low < high:
                            yield q, low, high
                    break
        before[period] = start, end


def find_runs(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """All runs of a sequence of numbers as (start, end, period), ``end`` not included; ordered by start and period.

    ``longest`` limits the length of a run if it is known.
    """
    n = len(words)
    longest = min(n, longest or n)
    found: dict[tuple[int, int], int] = {}
    periodic = []

    def add(start: int, end: int, period: int) -> None:
        # Periods come in ascending order within a range, but for those that touching runs propose.
        if end - start >= max(SHORTEST, 2 * period) and found.get((start, end), n) > period:
            found[start, end] = period

    for period in range(1, min(SHORTEST, longest // 2 + 1)):
        starts, ends = _equal_stretches(words, period)
        # The first scales also need shorter repeats of one and two words.
        kept = ends - starts >= (4 * period if period < 3 else max(SHORTEST, 2 * period))
        for start, end in zip(starts[kept].tolist(), ends[kept].tolist()):
            add(start, end, period)
            if end - start < SHORTEST:
                periodic.append((start, end, period))
    codes, width = _mix(words.astype(np.uint64)), 1

    def doubled(codes: np.ndarray, width: int) -> np.ndarray:
        return _mix(codes[:-width] * np.uint64(0x9E3779B97F4A7C15) + codes[width:])

    while width < 4 and len(codes) > width:
        codes, width = doubled(codes, width), 2 * width
    while 6 * width <= longest:
        known = periodic + [(start, end, period) for (start, end), period in found.items()]
        after = doubled(codes, width)
        places = _synchronising(codes, width, known)
        same = after[places]
        order = np.argsort(same, kind="stable")
        places, same = places[order], same[order]
        proposed = list(_in_step(words, width, known))
        for step in count(1):
            apart = places[step:] - places[:-step]
            near = (same[step:] == same[:-step]) & (apart < 6 * width)
            if not near.any():
                break
            far = near & (apart >= 3 * width)
            proposed += [(q, i, i + 2 * width) for q, i in zip(apart[far].tolist(), places[:-step][far].tolist())]
        reached: dict[int, int] = {}
        for period, low, high in sorted(proposed):
            if high > reached.get(period, 0):
                low, high = _reach(words, low, high, period)
                reached[period] = high
                add(low, high + period, period)
        codes, width = after, 2 * width
    return sorted((start, end, period) for (start, end), period in found.items())


def _search(texts: list[list[bytes]]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes)
    words = np.empty(int(ends[-1]), np.int64)
    for text, end in zip(texts, ends.tolist()):
        words[end - len(text) - 1 : end - 1] = np.fromiter(map(numbers.__getitem__, text), np.int64, len(text))
    words[ends - 1] = -np.arange(1, len(texts) + 1)  # no run crosses these
    runs = find_runs(words, int(sizes.max()) - 1)
    owners = np.searchsorted(ends, [r[0] for r in runs], "right").tolist()
    of_text = defaultdict(list)
    for owner, run in zip(owners, runs):
        of_text[owner].append(run)
    for k, text in enumerate(texts):
        first = int(ends[k] - sizes[k])
        own = [(start - first, end - first, period) for start, end, period in of_text[k]]
        if own:
            kept = np.ones(len(text), bool)
            for start, end, period in own:
                kept[start + period : end] = False
            text = [text[i] for i in np.flatnonzero(kept).tolist()]
        yield own, b" ".join(text)


def _together(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    held, size = [], 0
    for text in texts:
        # Splitting bytes knows exactly the six ASCII spaces.
        words = text.encode().split() if text else []
        if held and size + len(words) > TOGETHER:
            yield held
            held, size = [], 0
        held.append(words)
        size += len(words)
    if held:
        yield held


def _runs_of(texts: pd.Series) -> pd.DataFrame:
    found = [result for some in _together(texts) for result in _search(some)]
    runs = [[{"start": s, "length": e - s, "period": p} for s, e, p in own] for own, _ in found]
    return pd.DataFrame({"runs": runs, "kept": [kept.decode() for _, kept in found]})


def periodic_runs(text: Column) -> Column:
    """All runs of a whole text and the text without their repeats, as a struct of ``runs`` and ``kept``.

    ``runs`` have start (a word number from 0), length and period in words and
    are ordered by start, then period. ``kept`` joins by single spaces the words
    that lie in no run or in the first period of every run that holds them. A
    null, empty or blank text has no runs and keeps an empty string; equal texts
    have equal results, and an empty table gives an empty one.
    """
    return F.pandas_udf(_runs_of, RESULT)(text)
