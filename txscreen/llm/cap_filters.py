"""Links between close vectors, found with spherical-cap filters.

A filter direction is a pair of code vectors, one for each half of a randomly
turned vector, so a few hundred codes make tens of thousands of directions. Each
vector is decoded to the list of its nearest directions, whose caps it lies in,
and only vectors that share a cap are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscreen.llm.components import components
from txscreen.llm.vectors import usable
from txscreen.session import stage

# Code vectors for each half; caps are the square of this, times TURNS.
CODES = 256
TURNS = 4
# Caps of each turn that a vector lies in: those with the nearest directions. A
# fixed number instead of a fixed height suits vectors of any length.
NEAREST = 16
# Shorter vectors are filled up with zeros, as halves of one number have only two directions.
LEAST_SIZE = 16
# Vectors of one group that are compared at once.
BLOCK = 2048
# Rows of many small caps that one task compares.
BATCH = 20_000


def _codes(size: int, turn: int, seed: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """A random rotation, and code vectors (columns) for the two halves of what it turns."""
    rng = np.random.default_rng([seed, turn, size])
    rotation = np.linalg.qr(rng.normal(size=(size, size)))[0]
    halves = [rng.normal(size=(n, CODES)) for n in (size - size // 2, size // 2)]
    return rotation, [h / np.maximum(np.linalg.norm(h, axis=0), 1e-12) for h in halves]


def _highest(scores: np.ndarray) -> np.ndarray:
    """The columns of the NEAREST highest scores of each row, highest first."""
    top = np.argpartition(-scores, NEAREST - 1, axis=1)[:, :NEAREST]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(scores, top, 1), axis=1), 1)


def caps_of(units: np.ndarray, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and caps of unit vectors: the NEAREST caps of each turn."""
    units = np.pad(units, ((0, 0), (0, max(LEAST_SIZE - units.shape[1], 0))))
    size = units.shape[1]
    # The sum of the i-th and j-th best codes (from 0) has (i + 1) * (j + 1) - 1 sums before it.
    i, j = np.array([(i, j) for i in range(NEAREST) for j in range(NEAREST // (i + 1))]).T
    caps = []
    for turn in range(TURNS):
        rotation, codes = _codes(size, turn, seed)
        turned = units @ rotation
        left, right = turned[:, : size - size // 2] @ codes[0], turned[:, size - size // 2 :] @ codes[1]
        first, second = _highest(left), _highest(right)
        sums = np.take_along_axis(left, first, 1)[:, i] + np.take_along_axis(right, second, 1)[:, j]
        best = _highest(sums)
        caps.append((turn * CODES + np.take_along_axis(first, i[best], 1)) * CODES + np.take_along_axis(second, j[best], 1))
    return np.repeat(np.arange(len(units)), TURNS * NEAREST), np.concatenate(caps, axis=1).ravel()


def _units(vectors: pd.Series) -> np.ndarray:
    values = np.array(vectors.tolist(), float)
    return values / np.sqrt((values * values).sum(axis=1))[:, None]


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for size, same in batch.groupby(batch["vector"].map(len)):
            for k in range(0, len(same), BLOCK):
                part = same.iloc[k : k + BLOCK]
                rows, caps = caps_of(_units(part["vector"]))
                yield pd.DataFrame({"id": part["id"].to_numpy()[rows], "label": part["label"].to_numpy()[rows], "size": size, "cap": caps})


def _blocks(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Deal each group into blocks of about BLOCK rows and give every pair of blocks a group of its own."""
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("members"))
    dealt = rows.join(sizes.filter("members > 1"), keys).withColumn("mine", F.pmod(F.xxhash64("id"), F.col("blocks")))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = F.struct(F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"))
    return pairs.withColumn("pair", pair).drop("blocks", "members", "other")


def _spanning(least: float) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def link(_: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Links that join what is linked within each cap of the rows."""
        rows = rows.sort_values("group")
        ids, units = rows["id"].to_numpy(), _units(rows["vector"])
        group = rows["group"].to_numpy()
        ends = np.append(np.flatnonzero(group[1:] != group[:-1]) + 1, len(group))
        starts = np.append(0, ends[:-1])
        found = []
        small = np.repeat(ends - starts <= 32, ends - starts)
        for step in range(1, 32):
            i = np.flatnonzero((group[step:] == group[:-step]) & small[step:])
            if not len(i):
                break
            i = i[np.einsum("ij,ij->i", units[i], units[i + step]) >= least]
            found.append(np.stack([ids[i], ids[i + step]], axis=1))
        for a, b in zip(starts, ends):
            if b - a > 32:
                near = units[a:b] @ units[a:b].T >= least
                left = np.ones(b - a, bool)
                while left.any():  # breadth first, one link for each vector reached
                    reached = np.array([left.argmax()])
                    left[reached] = False
                    while len(reached):
                        hit = near[reached] & left
                        new = np.flatnonzero(hit.any(axis=0))
                        left[new] = False
                        found.append(np.stack([ids[a:b][reached[hit[:, new].argmax(axis=0)]], ids[a:b][new]], axis=1))
                        reached = new
        links = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
        return pd.DataFrame(links, columns=["a", "b"])

    return link


def _degrees(least: float) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def count(_: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ids, units, weight = rows["id"].to_numpy(), _units(rows["vector"]), rows["copies"].to_numpy()
        near = units @ units.T >= least
        np.fill_diagonal(near, False)
        mine, pair = rows["mine"].to_numpy(), rows["pair"].iloc[0]
        if pair["low"] != pair["high"]:
            near &= mine[:, None] != mine[None]  # pairs within a block are counted in its own group
        return pd.DataFrame({"id": ids, "links": near @ weight})

    return count


def link_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``, in double precision.

    ``vectors`` has vec_id (unique), label and vector (array of float). Returns
    vec_id, n_links, component_id (the smallest vec_id reachable by links) and
    kept (whether that is the row itself) for every row. Vectors that are null
    or zero or hold a null or non-finite number, and those without a label, are
    linked with nothing; so are vectors of different lengths.
    Equal vectors are compared once and their links counted for each copy.
    Caps find who is connected; as links never leave a component, the links of
    each vector are then counted among its component. Two vectors whose cosine
    is just 0.93 share no cap less than once in 10,000 times, whatever their
    length; the lower ``least`` is, the more links are missed.
    """
    good = vectors.filter(usable("vector") & F.col("label").isNotNull()).select("vec_id", "label", "vector")
    classes = stage(good.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "classes")
    caps = classes.select("id", "label", "vector").mapInPandas(_decode, f"id long, label {good.schema['label'].dataType.simpleString()}, size int, cap long")
    shared = _blocks(caps, ["label", "size", "cap"])
    shared = shared.select("id", F.xxhash64("label", "size", "cap", "pair").alias("group"))
    batches = F.lit(1 + classes.count() * 20 // BATCH)
    rows = shared.join(classes.select("id", "vector"), "id").withColumn("batch", F.pmod("group", batches))
    links = components(rows.groupBy("batch").applyInPandas(_spanning(least), "a long, b long"))

    members = classes.join(links, F.col("id") == F.col("node")).select("id", "component_id", "vector", "copies")
    grouped = _blocks(members, ["component_id"]).groupBy("component_id", "pair")
    degrees = grouped.applyInPandas(_degrees(least), "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))
    known = classes.join(links, F.col("id") == F.col("node"), "left").join(degrees, "id", "left")
    known = known.select("label", "vector", "id", F.coalesce("component_id", "id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    found = good.join(known, ["label", "vector"]).select("vec_id", "links", "component")
    alone = vectors.filter(~usable("vector") | F.col("label").isNull()).select("vec_id", F.lit(0).cast("long").alias("links"), F.col("vec_id").alias("component"))
    return found.unionByName(alone).select("vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"), (F.col("vec_id") == F.col("component")).alias("kept"))
