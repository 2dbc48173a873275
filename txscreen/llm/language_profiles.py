"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A letter trigram's vector is the
product of its letters' vectors, each shifted by its place; a text's profile is
the bundle (sum) of its trigrams' vectors, and a language's prototype the bundle
of its texts' profiles. A text gets the language of the closest prototype.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txscreen.llm.batches import in_small_batches

SIZE = 1024
# a-z have codes of their own; other letters share the rest.
CODES = 64
# Texts to learn from for each language.
EXAMPLES = 500
UNDETERMINED = "und"
_TEXTS, _CHARACTERS = 128, 1 << 20
# Trigrams whose vectors are held at once.
_TRIGRAMS = 2048


@functools.cache
def _letter_codes() -> np.ndarray:
    """The code of each Unicode character; 0 for all but letters."""
    codes = np.zeros(0x110000, np.int32)
    letters = np.array([c for c in range(0x110000) if chr(c).isalpha()])
    codes[letters] = 27 + letters * 40503 % 65521 % (CODES - 27)
    codes[97:123] = np.arange(1, 27)
    return codes


@functools.cache
def _letter_vectors() -> np.ndarray:
    """For the three places of a trigram, the letters' shifted vectors; the gap between words counts as a letter."""
    letters = np.random.default_rng(64).choice(np.array([-1, 1], np.float32), (CODES, SIZE))
    return np.stack([np.roll(letters, 2 - place, axis=1) for place in range(3)])


def _together(texts: list[str]) -> np.ndarray:
    codes = [_letter_codes()[np.frombuffer((t + " ").encode("utf-32-le", "replace"), "<u4")] for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(c) for c in codes])
    letters = np.concatenate(codes)
    kept = letters > 0
    kept[1:] |= letters[:-1] > 0  # one gap after each word
    letters, owner = np.append(0, letters[kept]), np.append(0, owner[kept])
    if len(letters) < 3:
        return np.zeros((len(texts), SIZE), np.float32)
    inside = letters[1:-1] > 0
    trigram = ((letters[:-2] * CODES + letters[1:-1]) * CODES + letters[2:])[inside]
    present = np.zeros(CODES**3, bool)
    present[trigram] = True
    used = np.flatnonzero(present)
    place = np.zeros(CODES**3, np.int64)
    place[used] = np.arange(len(used))
    counts = np.bincount(owner[1:-1][inside] * len(used) + place[trigram], minlength=len(texts) * len(used))
    first, second, third = _letter_vectors()
    weights = np.sqrt(counts.reshape(len(texts), -1), dtype=np.float32)
    found = np.zeros((len(texts), SIZE), np.float32)
    for k in range(0, len(used), _TRIGRAMS):
        some = used[k : k + _TRIGRAMS]
        bound = first[some // CODES**2]
        bound *= second[some // CODES % CODES]
        bound *= third[some % CODES]
        found += weights[:, k : k + _TRIGRAMS] @ bound
    return found


def profiles(texts: list[str | None]) -> np.ndarray:
    """A row of length one for each whole text; all zeros if it is null or has no letter."""
    out, run, held = [], [], 0
    for text in texts:
        text = (text or "").lower()
        if run and (len(run) == _TEXTS or held + len(text) > _CHARACTERS):
            out.append(_together(run))
            run, held = [], 0
        run.append(text)
        held += len(text)
    found = np.concatenate([*out, _together(run)]) if run else np.zeros((0, SIZE), np.float32)
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def learn_prototypes(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """A prototype for each language, from at most EXAMPLES texts of each, chosen by a hash of their keys.

    Rows with a null text or language are passed over.
    """
    named = in_small_batches(labelled).filter(F.col(text).isNotNull() & F.col(lang).isNotNull())
    keys = named.select(F.col(key).alias("key"), F.col(lang).alias("lang"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key"))
    chosen = keys.withColumn("order", order).filter(F.col("order") <= EXAMPLES).select("key").distinct()
    # At most EXAMPLES keys a language: small enough to leave the texts where they are.
    texts = named.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).join(F.broadcast(chosen), "key")

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame(profiles(batch["text"].tolist())).groupby(batch["lang"].to_numpy()).sum()
            yield pd.DataFrame({"lang": found.index, "profile": list(found.to_numpy(np.float64))})

    # At most EXAMPLES rows a language.
    parts = texts.mapInPandas(bundle, "lang string, profile array<double>").collect()
    sums: dict[str, np.ndarray] = {}
    for part in sorted(parts, key=lambda r: (r.lang, r.profile)):
        sums[part.lang] = sums.get(part.lang, 0) + np.array(part.profile)
    return {name: v / norm for name, v in sums.items() if (norm := np.linalg.norm(v)) > 0}


def language_of(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """The language of a whole text and a score, as a struct of ``lang`` and ``score``.

    The score is the cosine with the closest prototype after both are freed of
    what all prototypes have in common, moved to 0..1. A text that is null or
    has no letter is ``und`` with score 0; so is all text if nothing was learnt.
    """
    names = sorted(prototypes)
    known = np.array([prototypes[n] for n in names], np.float64).reshape(-1, SIZE)
    common = known.mean(axis=0) if len(names) > 1 else np.zeros(SIZE)
    known = known - common
    known /= np.maximum(np.linalg.norm(known, axis=1, keepdims=True), 1e-9)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = profiles(texts.tolist())
        lettered = found.any(axis=1) & bool(names)
        found = found - common
        found /= np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
        near = found @ known.T if names else np.zeros((len(texts), 1))
        best = np.array([*names, UNDETERMINED], object)[near.argmax(axis=1)]
        score = np.clip((1 + near.max(axis=1)) / 2, 0, 1)
        return pd.DataFrame({"lang": np.where(lettered, best, UNDETERMINED), "score": np.where(lettered, score, 0.0)})

    return predict(text)
