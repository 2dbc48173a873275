"""Nearest neighbours by cosine along several Hilbert curves.

Vectors are projected onto a few random directions, shifted and ordered along a
Hilbert curve, a different one each time. Neighbours in space tend to be near
each other on some curve, so each query is compared with the vectors in a window
around its place on every curve, and the best of all windows are its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txscreen.llm.ranks import PARTS, add_rank
from txscreen.llm.vectors import usable

BITS = 15


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of integer cells (rows; columns are dimensions, 0 to 2**bits - 1) on the Hilbert curve.

    From the coarsest bit on, each cell is turned into the frame of the sub-cube
    it lies in; the Gray code of its corners is the order of the curve.
    """
    x = cells.astype(np.int64).copy()
    n = x.shape[1]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for k in range(n):
            inside = (x[:, k] >> level & 1).astype(bool)
            swap = np.where(inside, 0, (x[:, 0] ^ x[:, k]) & low)
            x[:, 0] ^= np.where(inside, low, swap)
            if k:
                x[:, k] ^= swap
    for k in range(1, n):
        x[:, k] ^= x[:, k - 1]
    flip = np.zeros(len(x), np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[:, -1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip[:, None]
    key = np.zeros(len(x), np.int64)
    for level in range(bits - 1, -1, -1):
        for k in range(n):
            key = key << 1 | x[:, k] >> level & 1
    return key


def curve_keys(units: np.ndarray, curve: int, dims: int, seed: int) -> np.ndarray:
    """Keys of unit vectors on one curve: projected, spread evenly over the cube and shifted around it."""
    rng = np.random.default_rng([seed, curve])
    size = units.shape[1]
    directions = np.linalg.qr(rng.normal(size=(size, min(dims, size))))[0]
    # The logistic curve is close to the distribution of a random unit vector's projection.
    even = 1 / (1 + np.exp(-1.702 * np.sqrt(size) * (units @ directions)))
    shifted = (even + rng.random(even.shape[1])) % 1
    return hilbert_keys(np.minimum((shifted * (1 << BITS)).astype(np.int64), (1 << BITS) - 1), BITS)


def _on_curves(rows: DataFrame, curves: int, dims: int, seed: int) -> DataFrame:
    """Each row once for every curve, with its key and the part of the curve it is in."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["vector"].map(len)):
                units = np.array(same["vector"].tolist(), float)
                units /= np.linalg.norm(units, axis=1)[:, None]
                for curve in range(curves):
                    key = curve_keys(units, curve, dims, seed)
                    spare = min(dims, units.shape[1]) * BITS - 10
                    yield same.assign(curve=curve, key=key, part=key >> spare)

    return rows.mapInPandas(place, "vec_id long, vector array<float>, asks boolean, curve int, key long, part int")


def _best(found: pd.DataFrame, count: int) -> pd.DataFrame:
    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found[found.groupby("query_id").cumcount() < count]


def nearest(
    vectors: DataFrame, queries: DataFrame, count: int = 5, curves: int = 8, dims: int = 2, window: float = 0.2,
    block: int = 4096, seed: int = 3,
) -> DataFrame:
    """The ``count`` nearest vectors found for each query, other than itself.

    Both tables have ``vec_id`` and ``vector`` (array of float, all of one
    length); queries are rows of ``vectors``. Returns query_id, rank (from 1),
    vec_id and score, the cosine in double precision; ties go to the smaller
    vec_id. ``window`` is the share of each curve that a query is compared with:
    vectors without any clusters need a wide one. Vectors that are null or zero
    or hold a null or non-finite number take no part. Equal vectors are searched
    once. At most ``block`` queries meet ``block`` vectors in a task.
    """
    good = vectors.filter(usable("vector")).select("vec_id", "vector")
    asked = queries.filter(usable("vector")).select(F.col("vec_id").alias("query_id"), "vector")
    # Of equal vectors only the smallest ids can be among the nearest.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    base = good.withColumn("copy", copy).filter(F.col("copy") <= count + 1).drop("copy")
    leaders = asked.groupBy("vector").agg(F.min("query_id").alias("vec_id")).select("vec_id", "vector")
    rows = base.withColumn("asks", F.lit(False)).unionByName(leaders.withColumn("asks", F.lit(True)))
    placed = add_rank(_on_curves(rows, curves, dims, seed), "curve", F.least("part", F.lit(PARTS - 1)), ["key", "vec_id", "asks"], "place")

    blocks = F.ceil(F.col("place_of") / block)
    half = F.ceil(blocks * window / 2)
    here = F.floor(F.col("place") * blocks / F.col("place_of"))
    near = F.array_distinct(F.transform(F.sequence(here - half, here + half), lambda b: F.pmod(b, blocks)))
    # Queries of a block are dealt into as many groups as keep each within ``block``; its vectors go to all of them.
    groups = F.ceil(F.lit(leaders.count()) * (window + 3 * F.least(F.lit(1.0), 1 / blocks)) / block)
    group = F.pmod(F.xxhash64("vec_id"), groups)
    columns = ("curve", "vec_id", "vector", "asks")
    asking = placed.filter("asks").select(*columns, F.explode(near).alias("block"), group.alias("group"))
    held = placed.filter("not asks").select(*columns, here.alias("block"), F.explode(F.sequence(F.lit(0), groups - 1)).alias("group"))

    def compare(_: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        mine = rows["asks"].to_numpy()
        if mine.any() and not mine.all():
            units = np.array(rows["vector"].tolist(), float)
            units /= np.sqrt((units * units).sum(axis=1))[:, None]
            ids = rows["vec_id"].to_numpy()
            score, others = units[mine] @ units[~mine].T, ids[~mine]
            few = min(count + 1, len(others))
            least = -np.partition(-score, few - 1, axis=1)[:, few - 1]
            q, v = np.nonzero(score >= least[:, None] - 1e-12)
            out.append(_best(pd.DataFrame({"query_id": ids[mine][q], "vec_id": others[v], "score": score[q, v]}), count + 1))
        return pd.concat(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    grouped = asking.unionByName(held).groupBy("curve", "block", "group")
    pairs = grouped.applyInPandas(compare, "query_id long, vec_id long, score double")
    once = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    copies = asked.join(leaders.withColumnRenamed("vec_id", "leader"), "vector").select("leader", F.col("query_id").alias("asked_id"))
    found = once.join(copies, once["query_id"] == copies["leader"]).filter("vec_id != asked_id")
    rank = F.row_number().over(Window.partitionBy("asked_id").orderBy(F.desc("score"), "vec_id"))
    ranked = found.select(F.col("asked_id").alias("query_id"), rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= count)
