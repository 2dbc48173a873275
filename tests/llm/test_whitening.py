"""Components against a full eigenvalue decomposition, and exact sums."""

import numpy as np
import pytest

from txscreen.llm.whitening import count_above, learn_whitening, top_components, whiten


def matrices():
    rng = np.random.default_rng(4)
    for size in (1, 2, 7, 64, 150):
        wide, thin = rng.standard_normal((size, 2 * size)), rng.standard_normal((size, 2))
        turned = np.linalg.qr(rng.standard_normal((size, size)))[0]
        yield from (wide @ wide.T, thin @ thin.T * 1e5, np.eye(size) * 3, np.zeros((size, size)))
        yield (turned * np.repeat([4.0, 1.0], [size - size // 2, size // 2])) @ turned.T


@pytest.mark.parametrize("matrix", [*matrices()])
def test_components_equal_a_full_decomposition(matrix):
    matrix = (matrix + matrix.T) / 2
    want = np.linalg.eigvalsh(matrix)[::-1]
    values, vectors = top_components(matrix, 8)
    scale = max(want[0], 1e-300)
    assert np.abs(values - want[: len(values)]).max() <= 1e-12 * scale
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-12 * scale
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    for bound in (0.5, 2.5):
        assert count_above(matrix, bound) == (want > bound).sum()


def frame(spark, vectors):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "id long, v array<long>").repartition(3)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    data = (rng.standard_normal((400, 12)) @ np.diag(np.arange(12, 0, -1) * 50.0)).round().astype(np.int64) + 100_000
    data[7] = data[8]
    rows = frame(spark, data.tolist())
    learnt = learn_whitening(rows.select("v"))
    found = whiten(rows, learnt).toPandas().sort_values(["id", "component"])
    assert len(found) == 400 * 8 and learnt.n == 400 and learnt.identity_error < 1e-9
    away = data * 400 - data.sum(axis=0)
    assert found.deviation.to_numpy().reshape(400, 8)[:, 0].tolist() == [int((row.astype(object) ** 2).sum()) for row in away]
    values, vectors = np.linalg.eigh(np.cov(data.T, bias=True))
    want = (data - data.mean(axis=0)) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = found.whitened.to_numpy().reshape(400, 8)
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-8)
    assert np.allclose(got[7], got[8])
    assert np.allclose(found.explained[:8], (values[::-1] / values.sum())[:8])


def test_few_and_equal_vectors(spark):
    assert learn_whitening(frame(spark, []).select("v")) is None
    same = frame(spark, [[5, 6, 7]] * 4)
    learnt = learn_whitening(same.select("v"))
    assert learnt.components.shape == (3, 0) and whiten(same, learnt).count() == 0
    two = frame(spark, [[0, 0, 0], [2, 0, 0]])
    found = whiten(two, learn_whitening(two.select("v"))).collect()
    assert sorted((r.component, r.deviation, round(abs(r.whitened), 12), round(r.explained, 12)) for r in found) == [(1, 4, 1.0, 1.0)] * 2
    far = frame(spark, [[0], [2**40]])
    assert [r.deviation for r in whiten(far, learn_whitening(far.select("v"))).collect()] == [None, None]
