"""Principal components and whitening of embeddings, with FEAST for the eigenvectors.

Spark sums the vectors and the products of their distances from the mean. The
eigenvectors of that one small matrix then come from contour integration: the
solutions of complex shifted systems at the nodes of a quadrature rule project
random vectors onto the eigenvalues inside an interval, and the Rayleigh-Ritz
method takes the components from what is left. The signs of the pivots of a
shifted matrix count the eigenvalues above a bound, which chooses the interval
and proves that none in it is missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Nodes of the quadrature rule on the upper half of the contour.
NODES = 12
ROUNDS = 40


def count_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``bound``: the positive pivots of the shifted matrix."""
    rest = matrix - bound * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(np.abs(matrix).max(), np.finfo(float).tiny)
    positive = 0
    while len(rest):
        # The largest pivot on the diagonal first keeps the elimination stable.
        k = int(np.abs(np.diag(rest)).argmax())
        largest = np.abs(rest).max()
        if abs(rest[k, k]) < 0.1 * largest:
            # A block of two rows with a dominant product has one eigenvalue of each sign.
            i, j = np.unravel_index(int(np.abs(rest - np.diag(np.diag(rest))).argmax()), rest.shape)
            block = rest[np.ix_([i, j], [i, j])]
            others = np.delete(np.arange(len(rest)), [i, j])
            side = rest[np.ix_(others, [i, j])]
            rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(block, side.T)
            positive += 1
            continue
        pivot = rest[k, k] if abs(rest[k, k]) > tiny else -tiny
        positive += pivot > 0
        others = np.delete(np.arange(len(rest)), k)
        side = rest[others, k]
        rest = rest[np.ix_(others, others)] - np.outer(side, side) / pivot
    return positive


def _interval(matrix: np.ndarray, wanted: int) -> tuple[float, float, int]:
    """An interval at the upper end of the spectrum with at least ``wanted`` eigenvalues, few more if they differ."""
    high = float(np.abs(matrix).sum(axis=1).max()) * 1.01
    low, above, top = -0.01 * high, len(matrix), high
    while above > wanted + 2 and top - low > 1e-6 * high:
        middle = (low + top) / 2
        found = count_above(matrix, middle)
        if found >= wanted:
            low, above = middle, found
        else:
            top = middle
    if above > wanted + 2:
        # Many eigenvalues lie close together here: take them all, and end the interval clear of them.
        low -= 1e-3 * high
        above = count_above(matrix, low)
    return low, high, above


def top_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix without negative ones, falling, and their unit vectors as columns."""
    size = len(matrix)
    wanted = min(wanted, size)
    if not matrix.any():
        return np.zeros(wanted), np.eye(size)[:, :wanted]
    low, high, inside = _interval(matrix, wanted)
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    centre, radius = (low + high) / 2, (high - low) / 2
    turns = np.exp(0.5j * np.pi * (1 - nodes))
    width = min(size, inside + max(8, inside // 2))
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((size, width)))[0]
    for _ in range(ROUNDS):
        projected = np.zeros_like(basis)
        for turn, weight in zip(turns, weights):
            shifted = (centre + radius * turn) * np.eye(size) - matrix
            projected += (0.5 * weight * radius * turn * np.linalg.solve(shifted, basis)).real
        basis = np.linalg.qr(projected)[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        basis, values = (basis @ turned)[:, ::-1], values[::-1]
        left = np.linalg.norm(matrix @ basis[:, :inside] - basis[:, :inside] * values[:inside], axis=0).max()
        if left <= 1e-13 * high and (values[:inside] > low).all():
            return values[:wanted], basis[:, :wanted]
    raise ArithmeticError(f"{inside} eigenvalues lie above {low}, but not all of them were found")


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column(0)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, centre: np.ndarray, turn: np.ndarray | None = None) -> np.ndarray:
    """The sum over all vectors of the products of their distances from ``centre``, after ``turn`` if given."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if len(batch):
                away = _rows(batch) - centre
                away = away if turn is None else away @ turn
                total = total + away.T @ away
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"products": [total.ravel()]})

    parts = vectors.mapInArrow(products, "products array<double>")
    sums = parts.select(F.posexplode("products").alias("place", "product")).groupBy("place").agg(F.sum("product").alias("product"))
    # One row for each pair of dimensions, however many vectors there are.
    found = sums.toPandas().sort_values("place")["product"].to_numpy()
    size = int(len(found) ** 0.5)
    return found.reshape(size, size)


@dataclass(frozen=True)
class Whitening:
    """What was learnt from ``n`` vectors: sums by dimension, components as columns, their variances and the variance of all."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def learn_whitening(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Learn from all rows of the one array column of ``vectors``; None if there are none.

    The column holds integers without nulls, all arrays of one length. Components without
    variance are left out, so there can be fewer than asked for.
    """
    sums = vectors.select(F.posexplode(vectors.columns[0]).alias("place", "x")).groupBy("place").agg(F.sum("x").alias("s"), F.count("x").alias("n"))
    found = sums.toPandas().sort_values("place")
    if found.empty:
        return None
    n, totals = int(found["n"].iloc[0]), found["s"].to_numpy(np.int64)
    # Distances from the nearest whole number stay exact; what is left of the mean is less than one.
    centre = np.round(totals / n)
    rest = (totals - centre.astype(np.int64) * n) / n
    covariance = _summed(vectors, centre) / n - np.outer(rest, rest)
    variances, axes = top_components(covariance, components)
    real = variances > 1e-12 * max(np.trace(covariance), np.finfo(float).tiny)
    variances, axes = variances[real], axes[:, real]
    error = 0.0
    if len(variances):
        whitened = _summed(vectors, centre + rest, axes / np.sqrt(variances)) / n
        error = float(np.abs(whitened - np.eye(len(variances))).max())
    return Whitening(n, totals, axes, variances, float(np.trace(covariance)), error)


def whiten(rows: DataFrame, learnt: Whitening) -> DataFrame:
    """One row for each row of ``rows`` (key and array) and component, numbered from 1 by falling variance.

    ``deviation`` is the squared distance from the mean times the square of
    ``n``, exact; it is null where a 64-bit integer cannot hold it.
    """
    key, vector = rows.columns
    scaled = learnt.components / np.sqrt(learnt.variances)
    explained = learnt.variances / learnt.total if learnt.total else learnt.variances
    size = len(learnt.variances)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch) or not size:
                continue
            away = np.stack(batch[vector].to_numpy()).astype(np.int64) * learnt.n - learnt.sums
            if np.square(away.astype(float)).sum(axis=1).max() < 2.0**62:
                deviation = np.square(away).sum(axis=1)
            else:
                exact = [sum(x * x for x in row) for row in away.tolist()]
                deviation = pd.array([x if x < 1 << 63 else None for x in exact], "Int64")
            yield pd.DataFrame({
                key: np.repeat(batch[key].to_numpy(), size),
                "component": np.tile(np.arange(1, size + 1, dtype=np.int32), len(batch)),
                "deviation": np.repeat(deviation, size),
                "whitened": ((away / learnt.n) @ scaled).ravel(),
                "explained": np.tile(explained, len(batch)),
            })

    return rows.mapInPandas(apply, f"{key} long, component int, deviation long, whitened double, explained double")
