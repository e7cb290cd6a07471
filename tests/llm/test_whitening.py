"""Whitened embeddings and eigenpairs against dense linear algebra."""

from __future__ import annotations

import numpy as np
import pytest

from hestia.llm.eigenpairs import leading_eigenpairs, minres
from hestia.llm.whitening import whiten


@pytest.mark.parametrize("size, spread", [(1, 1.0), (3, 1.0), (64, 0.001), (64, 1.0), (150, 0.1)])
def test_eigenpairs_equal_dense_ones(size, spread):
    random = np.random.default_rng(size)
    turn = np.linalg.qr(random.standard_normal((size, size)))[0]
    values = 1 + spread * np.sort(random.random(size))[::-1]
    matrix = turn * values @ turn.T
    found, vectors = leading_eigenpairs(lambda x: matrix @ x, size, 4)
    assert np.allclose(found, values[:4], rtol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12) and np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)


def test_minres_solves_indefinite_systems():
    random = np.random.default_rng(2)
    matrix = random.standard_normal((12, 12))
    matrix, right = matrix + matrix.T, random.standard_normal((12, 3))
    assert np.allclose(matrix @ minres(lambda x: matrix @ x, right, 40, 1e-12), right, atol=1e-8)


def test_whitened_vectors_equal_dense_algebra(spark):
    # Made-up vectors: a hot repeated one, null and non-finite entries, a short vector, a missing id.
    random = np.random.default_rng(4)
    rows = [(i, (random.standard_normal(6) * [3, 2, 1.5, 1, 0.5, 0.1]).tolist()) for i in range(300)]
    rows += [(400 + i, [1.0] * 6) for i in range(100)] + [(600, [0.5, 0.25]), (None, [0.1] * 6)]
    odd = [(700, None), (701, [None] + [1.0] * 5), (702, [float("nan")] * 6), (703, [float("inf")] * 6)]
    vectors = spark.createDataFrame([(*r, 1, 2) for r in rows + odd], "vec_id long, embedding array<float>, x int, n int").repartition(3)
    x = np.array([np.floor(256 * np.pad(np.array(v, np.float32).astype(float), (0, 6 - len(v)))) for _, v in rows]).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    white = (x - sums / n) @ axes[:, :4] / np.sqrt(values[:4])
    got = {(r["vec_id"], r["component"]): r for r in whiten(vectors).collect()}
    assert len(got) == 4 * len(rows)
    sign = [np.sign(got[0, c]["whitened"] * white[0, c - 1]) for c in range(1, 5)]
    for row, (vec, _) in enumerate(rows):
        for c in range(1, 5):
            found = got[vec, c]
            assert found["n"] == n and found["deviation"] == sum(int(v) ** 2 for v in n * x[row] - sums)
            assert found["whitened"] * sign[c - 1] == pytest.approx(white[row, c - 1], abs=1e-9)
            assert found["explained"] == pytest.approx(values[c - 1] / values.sum(), rel=1e-9) and found["identity_error"] < 1e-9


def test_tables_without_variance(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id long, embedding array<float>")
    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    for table in (vectors, vectors.where("vec_id = 3"), vectors.where("vec_id < 0")):
        assert whiten(table).columns == columns and whiten(table).collect() == []


def test_a_single_direction_gives_one_component(spark):
    vectors = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(5)], "vec_id long, embedding array<float>")
    rows = whiten(vectors).collect()
    assert {r["component"] for r in rows} == {1} and np.var([r["whitened"] for r in rows]) == pytest.approx(1)
