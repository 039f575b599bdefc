"""Spectrum slicing against numpy's eigenvalues, and whitening against the
covariance of plain Python integers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from dealbook.llm.whitening import leading_eigenpairs, negative_eigenvalues, whiten


def test_counts_of_negative_eigenvalues():
    rng = np.random.default_rng(1)
    for n in (1, 2, 5, 30):
        a = rng.standard_normal((n, n))
        a += a.T
        assert negative_eigenvalues(a) == (np.linalg.eigvalsh(a) < 0).sum()
    assert negative_eigenvalues(np.array([[0.0, 1], [1, 0]])) == 1
    assert negative_eigenvalues(np.zeros((3, 3))) == 0


@pytest.mark.parametrize("spectrum", [
    [9, 5, 3, 1, .5, .1], [4, 4, 4, 1, 1, 0], [2 + 1e-13, 2, 2 - 1e-13, 1, 0, 0], [1e12, 1, 1e-6, 0, 0, 0],
    [7] * 6, [0] * 6, list(np.geomspace(1, 1e-8, 40)), list(1 + np.arange(40) * 1e-9)])
def test_leading_eigenpairs(spectrum):
    n = len(spectrum)
    q, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((n, n)))
    a = q * np.array(spectrum, float) @ q.T
    a = (a + a.T) / 2
    k = min(n, 16)
    values, vectors = leading_eigenpairs(a, k)
    near = 1e-13 * max(spectrum) * n
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1][:k], rtol=0, atol=near)
    assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-12)
    assert np.abs(a @ vectors - vectors * values).max(initial=0) <= near


def test_whitened_components(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((300, 5)) * [3, 2, 1, .5, .2]
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(base)]
    rows += [(1000 + i, rows[0][1]) for i in range(50)]  # copies weigh nothing
    bad = [(2000, None), (2001, [1.0, None, 0.0, 0.0, 0.0]), (2002, [math.nan] + [0.0] * 4),
           (2003, [math.inf] + [0.0] * 4), (2004, []), (2005, [1.0, 2.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows + bad], "vec_id bigint, embedding array<double>, n int")
    got = whiten(table, components=16).collect()
    assert len(got) == 5 * len(rows) and {r.vec_id for r in got} == {i for i, _ in rows}
    x = {i: [math.floor(64 * c) + 1_000_000 for c in v] for i, v in rows}
    fit = sorted(set(map(tuple, x.values())))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    for r in got:
        assert r.n == n and r.deviation == sum((n * c - s) ** 2 for c, s in zip(x[r.vec_id], sums))
        assert r.identity_error <= 1e-9
    centred = np.array(fit) - np.array(sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    whitened = {(r.vec_id, r.component): r for r in got}
    for k in range(1, 6):
        mine = np.array([whitened[i, k].whitened for i, _ in rows])
        plain = (np.array([x[i] for i, _ in rows]) - np.array(sums) / n) @ vectors[:, -k] / math.sqrt(values[-k])
        assert min(np.abs(mine - plain).max(), np.abs(mine + plain).max()) < 1e-9
        assert whitened[0, k].explained == pytest.approx(values[-k] / values.sum(), rel=1e-9)


def test_tables_without_variance_and_large_entries(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).collect() == []
    assert whiten(spark.createDataFrame([(1, None)], schema)).collect() == []
    one = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect()
    assert sorted((r.vec_id, r.component, r.n, r.deviation, r.whitened, r.explained) for r in one) == [
        (1, 1, 1, 0, None, 0.0), (1, 2, 1, 0, None, 0.0), (2, 1, 1, 0, None, 0.0), (2, 2, 1, 0, None, 0.0)]
    far = whiten(spark.createDataFrame([(1, [1e30, 0.0]), (2, [-1e30, 0.0]), (None, [0.0, 0.0])], schema)).collect()
    assert {(r.vec_id, r.component, r.deviation) for r in far if r.component == 1} == {
        (1, 1, None), (2, 1, None), (None, 1, 0)}
