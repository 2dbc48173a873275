"""Toxicity of whole texts from a learnt lexicon, misspelled terms included.

The lexicon is a trie. Its product with Levenshtein automata accepts every word
that is one edit or less from a term; states of this product are made when a
text first reaches them, and all words of a batch walk through them together.
A word that harmless texts use is no misspelling. The words around a term tell
whether it is quoted ("she said ...", or between quotation marks) or meant.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txscreen.llm.batches import in_small_batches

# Labelled texts to learn from; a hash of their keys chooses them if there are more.
EXAMPLES = 20_000
# A term stands after at least so many different words in toxic texts, and this many times more often than in others.
SETTINGS, TIMES = 5, 10
# Terms from this length on may be misspelled.
MISSPELLED_FROM = 5
# Words on each side of a term that tell how it is used.
WINDOW = 4
# Signs that replace letters in words, such as "1d1ot".
_SIGNS = "0123456789*@$!"
_QUOTES = set("\"“”„«»‹›‘’")
# Words that announce a quotation, and words that address somebody, in four languages.
REPORTING = frozenset("said says called calls wrote quoted word dit appelle écrit mot sagte sagt schrieb nannte wort dijo dice llamó escribió palabra".split())
ADDRESSING = frozenset("you your tu toi vous du dich ihr tú usted eres".split())
_CHARACTERS = 1 << 20

MENTIONS = "array<struct<start: int, word: string, term: string, edits: int, quoted: boolean>>"


@functools.cache
def _lower() -> np.ndarray:
    """The lower case of every character that has one of a single character."""
    return np.array([ord(low) if len(low := chr(c).lower()) == 1 else c for c in range(0x110000)], np.int32)


@functools.cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


class LexiconAutomaton:
    """Finds the term closest to a word, with at most one edit."""

    def __init__(self, terms: tuple[str, ...]):
        self.terms = terms
        letters = sorted({c for t in terms for c in t})
        self._children: list[dict[int, int]] = [{}]
        self._term_at: dict[int, int] = {}
        # Class 1 stands for all other letters and signs.
        self.classes = np.ones(0x110000, np.int16)
        self.classes[[ord(c) for c in letters]] = np.arange(2, len(letters) + 2)
        for number, term in enumerate(terms):
            node = 0
            for c in term:
                step = int(self.classes[ord(c)])
                if step not in self._children[node]:
                    self._children[node][step] = len(self._children)
                    self._children.append({})
                node = self._children[node][step]
            self._term_at[node] = number
        # State 0 is the dead one. Moves not known yet are -1.
        self._states: list[frozenset[tuple[int, int]]] = []
        self._numbers: dict[frozenset, int] = {}
        self._moves = np.zeros((0, len(letters) + 2), np.int32)
        self._accepts: list[tuple[int, int]] = []
        self._number(frozenset())
        self._first = self._number(self._closed({0: 0}))

    def _closed(self, edits: dict[int, int]) -> frozenset[tuple[int, int]]:
        """Add the places reached by leaving out a letter of the term."""
        for node in [n for n, e in edits.items() if e == 0]:
            for child in self._children[node].values():
                edits.setdefault(child, 1)
        return frozenset(edits.items())

    def _number(self, state: frozenset[tuple[int, int]]) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            if len(self._states) > len(self._moves):
                more = np.full((max(256, len(self._moves)), self._moves.shape[1]), -1, np.int32)
                self._moves = np.concatenate([self._moves, more])
            ends = [(e, self._term_at[n]) for n, e in state if n in self._term_at]
            ends = [(e, t) for e, t in ends if e == 0 or len(self.terms[t]) >= MISSPELLED_FROM]
            self._accepts.append(min(ends, default=(-1, -1)))
        return self._numbers[state]

    def _moved(self, state: int, letter: int) -> int:
        edits: dict[int, int] = {}

        def reach(node: int, e: int) -> None:
            edits[node] = min(e, edits.get(node, e))

        for node, e in self._states[state]:
            if letter in self._children[node]:
                reach(self._children[node][letter], e)
            if e == 0:
                reach(node, 1)
                for child in self._children[node].values():
                    reach(child, 1)
        return self._number(self._closed(edits))

    def accept(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
        """The words (by number) within one edit of a term, with the edits and the term; words are ranges of letter classes."""
        found = []
        words = np.arange(len(starts))
        states = np.full(len(starts), self._first, np.int32)
        depth = 0
        while len(words):
            step = letters[starts[words] + depth]
            moved = self._moves[states, step]
            if (moved < 0).any():
                missing = np.flatnonzero(moved < 0)
                for state, letter in set(zip(states[missing].tolist(), step[missing].tolist())):
                    target = self._moved(state, letter)
                    self._moves[state, letter] = target
                moved = self._moves[states, step]
            depth += 1
            alive = moved > 0
            words, states = words[alive], moved[alive]
            ended = ends[words] - starts[words] == depth
            for word, state in zip(words[ended].tolist(), states[ended].tolist()):
                edits, term = self._accepts[state]
                if term >= 0:
                    found.append((word, edits, term))
            words, states = words[~ended], states[~ended]
        return sorted(found)


@functools.lru_cache(4)
def _automaton(terms: tuple[str, ...]) -> LexiconAutomaton:
    return LexiconAutomaton(terms)


def _is_quoted(before: list[str], gap_before: str, gap_after: str) -> bool:
    """Whether a term between these neighbours is reported rather than meant."""
    marked = bool(_QUOTES & set(gap_before)) and bool(_QUOTES & set(gap_after))
    score = 2 * marked + any(w in REPORTING for w in before) - any(w in ADDRESSING for w in before)
    return score > 0


def find_mentions(texts: list[str], terms: tuple[str, ...]) -> list[list[tuple[int, str, str, int, bool]]]:
    """Every mention of a term in each text: start, word, term, edits and whether it is quoted."""
    out: list[list] = [[] for _ in texts]
    if not texts or not terms:
        return out
    automaton = _automaton(terms)
    codes = _lower()[np.frombuffer("\n".join(texts).encode("utf-32-le", "replace"), "<u4")]
    inside = np.zeros(len(codes) + 2, np.int8)
    letter = _letters()[codes]
    inside[1:-1] = letter
    if len(codes) > 2:
        signs = np.isin(codes[1:-1], [ord(c) for c in _SIGNS]) & letter[:-2] & letter[2:]
        inside[2:-2] |= signs
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])

    def written(a: int, b: int) -> str:
        return "".join(map(chr, codes[a:b].tolist()))

    for word, edits, term in automaton.accept(automaton.classes[codes], starts, ends):
        a, b = int(starts[word]), int(ends[word])
        owner = int(np.searchsorted(bounds, a, "right")) - 1
        left, right = int(bounds[owner]), int(bounds[owner + 1])
        near = [k for k in range(max(word - WINDOW, 0), word) if starts[k] >= left]
        far = [k for k in range(word + 1, min(word + WINDOW + 1, len(starts))) if starts[k] < right]
        first = int(starts[near[0]]) if len(near) == WINDOW else left
        last = int(ends[far[-1]]) if len(far) == WINDOW else right - 1
        quoted = _is_quoted([written(starts[k], ends[k]) for k in near], written(first, a), written(b, last))
        out[owner].append((a - left, written(a, b), terms[term], edits, quoted))
    return out


def mentions(text: Column, terms: tuple[str, ...]) -> Column:
    """All mentions of the lexicon's terms in a whole text; an empty array for a null or empty one."""

    def find(texts: pd.Series) -> pd.Series:
        def groups() -> Iterator[list[str]]:
            held, size = [], 0
            for t in texts:
                if held and size + len(t or "") > _CHARACTERS:
                    yield held
                    held, size = [], 0
                held.append(t or "")
                size += len(t or "")
            yield held

        names = ("start", "word", "term", "edits", "quoted")
        return pd.Series([[dict(zip(names, m)) for m in found] for some in groups() for found in find_mentions(some, terms)], dtype=object)

    return F.pandas_udf(find, MENTIONS)(text)


@dataclass(frozen=True)
class ToxicityModel:
    """Terms, words close to them that harmless texts use, and the weights of the evidence in a text."""

    terms: tuple[str, ...]
    harmless: tuple[str, ...]
    weights: tuple[float, ...]


def _learn_terms(texts: DataFrame) -> tuple[str, ...]:
    """Words that follow many different words in toxic texts but few in others.

    Copies of one text add nothing, as their words follow the same words.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    pairs = F.transform("w", lambda w, i: F.struct(w.alias("word"), F.when(i > 0, F.get("w", i - 1)).alias("before")))
    each = texts.select("toxic", words.alias("w")).select("toxic", F.inline(pairs))
    place = F.expr("shiftleft(1L, cast(pmod(hash(before), 63) AS int))")
    seen = each.filter(F.char_length("word").between(4, 40)).withColumn("place", place)

    def settings(toxic: bool) -> Column:
        return F.bit_count(F.coalesce(F.bit_or(F.when(F.col("toxic") == toxic, F.col("place"))), F.lit(0).cast("long")))

    counted = seen.groupBy("word").agg(settings(True).alias("bad"), settings(False).alias("good"))
    found = counted.filter((F.col("bad") >= SETTINGS) & (F.col("bad") > TIMES * F.col("good")))
    # Bounded by the number of examples.
    return tuple(sorted(r.word for r in found.collect()))


def _evidence(harmless: tuple[str, ...]) -> list[Column]:
    """What a text's mentions say: terms meant, misspelled terms meant, and quoted ones, each counted up to three."""
    known = F.array(*[F.lit(w) for w in harmless]).cast("array<string>")
    real = F.filter("found", lambda m: (m["edits"] == 0) | ~F.array_contains(known, m["word"]))
    kinds = (lambda m: ~m["quoted"] & (m["edits"] == 0), lambda m: ~m["quoted"] & (m["edits"] > 0), lambda m: m["quoted"])
    return [F.least(F.size(F.filter(real, kind)), F.lit(3)).alias(name) for kind, name in zip(kinds, ("meant", "misspelled", "quoted"))]


def _fit(cells: pd.DataFrame) -> tuple[float, ...]:
    """Logistic regression on counted combinations, by Newton's method with a small penalty."""
    x = np.column_stack([np.ones(len(cells)), cells[["meant", "misspelled", "quoted"]].to_numpy(float)])
    y, n = cells["toxic"].to_numpy(float), cells["n"].to_numpy(float)
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-3, 0.1, 0.1, 0.1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (n * (y - p)) - penalty @ w
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + penalty, slope)
        w += step / max(1.0, float(np.abs(step).max()))
        if np.abs(step).max() < 1e-9:
            break
    return tuple(w.tolist())


def learn_toxicity(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES, key: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Learn from the texts of about ``examples`` rows of ``labels`` (key and ``toxic``, 0 or 1).

    Rows with a null label or text are passed over. Without toxic examples the
    model has no terms and scores everything alike.
    """
    known = labels.filter(F.col(toxic).isNotNull()).select(F.col(key).alias("key"), (F.col(toxic) == 1).alias("toxic"))
    share = examples / max(examples, known.count())
    some = known.filter(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # Bounded by the number of examples, so the texts stay where they are.
    texts = in_small_batches(docs).filter(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    chosen = texts.join(F.broadcast(some), "key")
    terms = _learn_terms(chosen)
    found = chosen.select("key", "toxic", mentions(F.col("text"), terms).alias("found")).persist()
    close = found.filter(~F.col("toxic")).select("key", F.explode("found").alias("m")).filter("m.edits > 0")
    # A word of a single text may be a slip of its writer.
    usual = close.groupBy("m.word").agg(F.count_distinct("key").alias("texts")).filter("texts > 1").collect()
    harmless = tuple(sorted(r.word for r in usual))
    cells = found.select("toxic", *_evidence(harmless)).groupBy("toxic", "meant", "misspelled", "quoted").agg(F.count("*").alias("n")).toPandas()
    found.unpersist()
    return ToxicityModel(terms, harmless, _fit(cells) if len(cells) else (-30.0, 0.0, 0.0, 0.0))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``mentions`` and ``toxicity`` (0 to 1) to every row; null and empty texts have no mentions."""
    found = in_small_batches(docs).withColumn("found", mentions(F.col(text), model.terms))
    evidence = [F.lit(1), *_evidence(model.harmless)]
    total = sum((F.lit(w) * e for w, e in zip(model.weights, evidence)), F.lit(0.0))
    return found.withColumn("toxicity", 1 / (1 + F.exp(-total))).withColumnRenamed("found", "mentions")
