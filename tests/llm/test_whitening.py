"""Eigenpairs and whitened vectors, against numpy's full decomposition."""

import numpy as np
import pytest

from hourglass.llm import whitening
from hourglass.llm.eigenpairs import leading_eigenpairs


@pytest.mark.parametrize("size", [1, 2, 5, 64, 300])
@pytest.mark.parametrize("spectrum", ["spread", "close", "repeated", "none"])
def test_leading_eigenpairs(size, spectrum):
    rng = np.random.default_rng(size)
    values = {
        "spread": rng.random(size) * 10,
        "close": 1 + 1e-6 * rng.random(size),
        "repeated": np.round(rng.random(size) * 3),
        "none": np.zeros(size),
    }[spectrum]
    turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
    matrix = (turn * values) @ turn.T
    found, vectors = leading_eigenpairs(lambda block: matrix @ block, size, min(4, size))
    scale = max(values.max(), 1e-300)
    assert np.allclose(found, np.sort(values)[::-1][:4], rtol=0, atol=1e-13 * scale)
    assert np.allclose(matrix @ vectors, vectors * found, rtol=0, atol=1e-12 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), rtol=0, atol=1e-13)


def test_whitening(spark):
    rng = np.random.default_rng(3)
    values = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12))).tolist()
    odd = [None, [], [1.0, 2.0], [None] * 12, [float("nan")] * 12, [float("inf")] * 12]
    rows = [*values, *values[:1] * 90, *odd]
    vectors = spark.createDataFrame([(i, v, "clash") for i, v in enumerate(rows)], "vec_id long, embedding array<double>, x string")
    fitted = whitening.fit_whitening(vectors)

    whole = np.floor(256 * np.array(values)).astype(np.int64)
    n, sums = len(whole), whole.sum(axis=0)
    centred = whole - sums / n
    variances, turn = np.linalg.eigh(centred.T @ centred / n)
    assert fitted.n == n and fitted.identity_error < 1e-12
    assert np.allclose(fitted.explained, variances[::-1][:4] / variances.sum(), rtol=1e-12)
    found = {r.vec_id: r for r in whitening.whiten(vectors, fitted).collect()}
    assert sorted(found) == list(range(390))
    white = centred @ turn[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    for i in range(390):
        at = i if i < 300 else 0
        assert np.allclose(np.abs(found[i].whitened), np.abs(white[at]), atol=1e-10)
        assert int(found[i].deviation) == sum((n * int(x) - int(s)) ** 2 for x, s in zip(whole[at], sums, strict=True))


def test_vectors_without_variance(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    fitted = whitening.fit_whitening(vectors)
    assert (fitted.n, len(fitted.components)) == (1, 0)
    assert [(int(r.deviation), r.whitened) for r in whitening.whiten(vectors, fitted).collect()] == [(0, [])] * 2
    nothing = vectors.where("vec_id > 2")
    assert whitening.whiten(nothing, whitening.fit_whitening(nothing)).count() == 0
