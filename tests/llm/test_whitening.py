"""Whitened vectors and eigenvalues against numpy, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerflow.llm import whitening


def _random(size: int, values, seed: int = 1) -> np.ndarray:
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return turn * values @ turn.T


@pytest.mark.parametrize("seed", range(4))
def test_counts_above(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.normal(size=(30, 30))
    matrix[rng.random((30, 30)) < 0.7] = 0
    matrix = matrix + matrix.T
    np.fill_diagonal(matrix, 0)
    values = np.linalg.eigvalsh(matrix)
    for bound in [*rng.normal(size=20) * 4, 0.0]:
        if np.abs(values - bound).min() > 1e-9:
            assert whitening.count_above(matrix, bound) == (values > bound).sum()


@pytest.mark.parametrize("values", [
    np.arange(20.0) + 1, np.repeat([5.0, 3.0, 1.0], [3, 2, 15]), 1 + 1e-9 * np.arange(20), 10.0 ** -np.arange(20),
    np.append(np.zeros(17), [1, 2, 3]), np.zeros(20), np.append(np.ones(19), 1e6)])
def test_leading_axes(values):
    matrix = _random(20, values)
    matrix = (matrix + matrix.T) / 2
    found, axes = whitening.leading_axes(matrix, 8)
    want = np.sort(values)[::-1]
    want = want[want > 1e-11 * max(want[0], 1e-300)][:8]
    assert len(found) >= len(want) and np.allclose(found[:len(want)], want, rtol=0, atol=1e-13 * want.max(initial=0) * 20)
    assert np.allclose(axes.T @ axes, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ axes, axes * found, atol=1e-13 * np.abs(matrix).max() * 20)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(500, 12)) @ _random(12, np.arange(12) / 10 + 0.1)).astype(np.float32)
    odd = [None, [], [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0]]
    rows = [*enumerate(vectors.tolist()), (7, vectors[7].tolist()), *enumerate(odd, 1000)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, n string")
    x = np.floor(np.vstack([vectors, vectors[7:8]]).astype(float) * 1024).astype(int) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ axes[:, ::-1] / np.sqrt(values[::-1])
    deviation = ((len(x) * x.astype(object) - x.sum(axis=0)) ** 2).sum(axis=1)
    found = whitening.whiten(table).collect()
    assert len(found) == 8 * len(x) and {r.n for r in found} == {len(x)} and max(r.vec_id for r in found) < 500
    sign = {r.component: np.sign(r.whitened * want[0, r.component - 1]) for r in found if r.vec_id == 0}
    for r in found:
        assert r.deviation == deviation[r.vec_id]
        assert math.isclose(r.whitened, sign[r.component] * want[r.vec_id, r.component - 1], abs_tol=1e-9)
        assert math.isclose(r.explained, values[-r.component] / values.sum(), rel_tol=1e-9)
        assert r.identity_error < 1e-9


def test_alike_few_and_no_vectors(spark):
    def found(*vectors):
        rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
        return whitening.whiten(rows).collect()
    assert found() == [] and found([1.0, 2.0]) == [] and found([1.0, 2.0], [1.0, 2.0]) == []
    line = sorted(found([0.0, 0.0], [1.0, 1.0], [2.0, 2.0]))
    assert [r.component for r in line] == [1, 1, 1] and math.isclose(abs(line[0].whitened), 1.5**0.5)
    assert len(found([3e38, 1.0], [0.0, 2.0])) >= 2
