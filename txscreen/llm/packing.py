"""Packing of token sequences as a cutting-stock problem, solved by column generation.

Documents are cut into full sequences and a rest. How the rests share sequences
is decided on their length histogram, whose size does not grow with the corpus:
a linear program chooses how often each pattern of lengths is used, and a
knapsack dynamic program finds the pattern worth adding. Rounded patterns are
then filled with the pieces of each length in order of their ranks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txscreen.llm.batches import in_small_batches
from txscreen.llm.bytepairs import REMEMBERED_WORDS, json_vocabulary
from txscreen.llm.ranks import add_rank

# Column generation ends when the number of sequences is proven to be within this share of the least.
GAP = 0.002
# Lengths count in steps of this many ids in the plan, which costs under one percent of the room.
STEP = 8
# Texts whose pieces a worker holds at once.
TEXTS = 500
_TINY = 1e-9


def _best_pattern(lengths: np.ndarray, worth: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of lengths that fits into ``room`` (unbounded knapsack)."""
    price = np.full(room + 1, -np.inf)
    price[lengths] = worth
    best, taken = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for size in range(1, room + 1):
        values = price[1 : size + 1] + best[size - 1 :: -1][:size]
        k = int(values.argmax())
        if values[k] > best[size - 1] + _TINY:
            best[size], taken[size] = values[k], k + 1
        else:
            best[size] = best[size - 1]
    pattern, size = np.zeros(len(lengths)), room
    where = {int(n): i for i, n in enumerate(lengths)}
    while size:
        if taken[size]:
            pattern[where[int(taken[size])]] += 1
            size -= int(taken[size])
        else:
            size -= 1
    return float(best[room]), pattern


def _fractional(lengths: np.ndarray, demand: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one a column) and how often each is used, as a near-optimal linear program."""
    copies = room // lengths
    basis, inverse, used = np.diag(copies.astype(float)), np.diag(1.0 / copies), demand / copies
    while True:
        value, pattern = _best_pattern(lengths, inverse.sum(axis=0), room)
        if value <= 1 + GAP:
            return basis, used
        change = inverse @ pattern
        up = change > _TINY
        ratio = np.where(up, used / np.where(up, change, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        used = np.maximum(used - step * change, 0)
        used[out] = step
        basis[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row


def _first_fit(pieces: Counter, room: int) -> Counter:
    """Patterns for the few pieces that rounding leaves, longest first."""
    free, bins = np.zeros(0, np.int64), []
    for length in sorted(pieces.elements(), reverse=True):
        fits = np.flatnonzero(free >= length)
        if len(fits):
            k = int(fits[free[fits].argmin()])
        else:
            k = len(bins)
            free = np.append(free, room)
            bins.append([])
        free[k] -= length
        bins[k].append(length)
    return Counter(map(tuple, bins))


def choose_patterns(demand: dict[int, int], room: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths, longest first, and how many sequences follow each; they hold every piece exactly once."""
    patterns: Counter = Counter()
    if demand.get(room):
        patterns[(room,)] = demand[room]
    rest = {n: c for n, c in sorted(demand.items()) if n < room and c}
    if rest:
        lengths, counts = np.array(list(rest)), np.array(list(rest.values()))
        basis, used = _fractional(lengths, counts.astype(float), room)
        left = counts.copy()
        for k in np.argsort(-used):
            column = basis[:, k].round().astype(np.int64)
            fit = int(min(np.floor(used[k] + 1e-6), (left[column > 0] // column[column > 0]).min()))
            if fit > 0:
                left -= fit * column
                patterns[tuple(int(n) for n in np.repeat(lengths, column)[::-1])] += fit
        patterns += _first_fit(Counter({int(n): int(c) for n, c in zip(lengths, left) if c}), room)
    return sorted(patterns.items(), reverse=True)


def _places(patterns: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """For each length, ranges of ranks and where pieces of these ranks go."""
    ranked: Counter = Counter()
    rows, sequence = [], 0
    for pattern, times in patterns:
        slot = 0
        for length, copies in sorted(Counter(pattern).items(), reverse=True):
            rows.append((length, ranked[length], ranked[length] + copies * times, copies, sequence, slot))
            ranked[length] += copies * times
            slot += copies
        sequence += times
    return pd.DataFrame(rows, columns=["of", "low", "high", "copies", "first", "begin"])


def cut_texts(
    docs: DataFrame, vocabulary: str, room: int = 1024, key: str = "doc_id", text: str = "text", end_id: int = 0,
    remembered: int = REMEMBERED_WORDS,
) -> DataFrame:
    """Encode whole texts, each with ``end_id`` behind it, and cut them into pieces of at most ``room`` ids.

    Returns key, start (the document's ids before the piece), length,
    doc_tokens and ids (little-endian unsigned 32-bit integers). Null and empty
    texts give the end id alone; repeated rows are all kept. Each worker keeps the
    ids of up to ``remembered`` words: more save time, fewer save memory.
    """
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end = json_vocabulary(vocabulary, remembered), np.array([end_id], "<u4").tobytes()
        for part in (b.iloc[k : k + TEXTS] for b in batches for k in range(0, len(b), TEXTS)):
            found = []
            for k, t in zip(part["key"], part["text"]):
                ids = words.of_text(t) + end
                found += [(k, a // 4, len(ids) // 4, ids[a : a + 4 * room]) for a in range(0, len(ids), 4 * room)]
            yield pd.DataFrame(found, columns=["key", "start", "doc_tokens", "ids"])

    rows = in_small_batches(docs).select(F.col(key).alias("key"), F.col(text).alias("text"))
    pieces = rows.mapInPandas(cut, f"key {kind}, start long, doc_tokens long, ids binary")
    length = (F.octet_length("ids") / 4).cast("long")
    return pieces.select(F.col("key").alias(key), "start", length.alias("length"), "doc_tokens", "ids")


def pack(pieces: DataFrame, room: int = 1024, order: tuple[str, ...] = ("doc_id", "start")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``room`` ids in the column ``length``.

    No sequence is longer than ``room`` and its pieces follow without gaps.
    Pieces of about equal length are ranked by a hash of the columns ``order``.
    ``pieces`` is read several times, so pass a stored table. Input columns named
    ``sequence_id`` or ``offset`` are replaced.
    """
    spark = pieces.sparkSession
    rows = pieces.select(
        F.struct(*(F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset"))).alias("row"),
        F.col("length").cast("long").alias("length"),
        F.ceil(F.col("length") / STEP).alias("steps"),
        F.xxhash64(*order).alias("hash"),
    )
    ends = F.min("length").alias("least"), F.max("length").alias("most")
    steps = rows.groupBy("steps").agg(F.count("*").alias("pieces"), *ends).collect()  # at most room / STEP rows
    if wrong := [r for r in steps if r.least is None or r.least < 1 or r.most > room]:
        raise ValueError(f"lengths must be from 1 to {room}: {wrong[:3]}")
    places = _places(choose_patterns({r.steps: r.pieces for r in steps}, -(-room // STEP)))
    ranked = add_rank(rows, "steps", F.shiftrightunsigned("hash", 54), ["hash"], "rank")
    # A few places for each of at most room / STEP lengths, whatever the number of pieces.
    table = spark.createDataFrame(places, "of long, low long, high long, copies long, first long, begin long")
    here = (F.col("steps") == F.col("of")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    placed = ranked.join(F.broadcast(table), here).select(
        "row",
        "length",
        F.expr("first + (rank - low) div copies").alias("sequence_id"),
        F.expr("begin + (rank - low) % copies").alias("slot"),
    )
    before = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(before), F.lit(0))
    return placed.select("row.*", "sequence_id", offset.alias("offset"))
