"""Whitening against a plain eigenvalue decomposition."""

import math

import numpy as np

from cartwheel.llm.whitening import fit_whitening, identity_error, whiten


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<float>, label int")


def test_components_equal_an_eigenvalue_decomposition(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(400, 6)) @ np.diag([5, 3, 2, 1, 0.5, 0.3]) + 40
    data = np.column_stack([data, np.full(400, 7.0), data[:, 0]]).astype("f4")  # a constant and a repeated dimension
    odd = [None, [], [1.0] * 5, [math.nan] * 8, [math.inf] + [0.0] * 7, [None] + [0.0] * 7]
    vectors = frame(spark, [(k, row.tolist(), 0) for k, row in enumerate(data)] + [(-k, v, None) for k, v in enumerate(odd, 1)])
    fitted = fit_whitening(vectors.repartition(3))
    x = np.floor(64 * data.astype(float))
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(fitted.eigenvalues) == 6 and np.allclose(fitted.eigenvalues, values[::-1][:6], rtol=1e-10)
    assert np.allclose(np.abs((axes[:, ::-1][:, :6] * fitted.components).sum(0)), 1)
    assert identity_error(vectors, fitted) < 1e-10
    rows = {row.vec_id: row for row in whiten(vectors, fitted).collect()}
    assert sorted(rows) == list(range(400))
    whole = x.astype(int)
    assert all(rows[k].deviation == int(((400 * whole[k] - whole.sum(0)) ** 2).sum()) for k in rows)
    want = (x - x.mean(0)) @ fitted.components / np.sqrt(fitted.eigenvalues)
    assert np.allclose([rows[k].whitened for k in range(400)], want, atol=1e-9)


def test_small_variances_keep_their_digits(spark):
    rng = np.random.default_rng(3)
    data = rng.integers(-3, 4, (300, 3)) * np.array([2.0**20, 1, 2.0**-6])
    fitted = fit_whitening(frame(spark, [(k, row.tolist(), 0) for k, row in enumerate(data)]))
    steps = np.floor(64 * data)
    assert len(fitted.eigenvalues) == 3 and np.isclose(fitted.total_variance, steps.var(0).sum(), rtol=1e-12)
    assert identity_error(frame(spark, [(0, row.tolist(), 0) for row in data]), fitted) < 1e-8


def test_without_variance_or_rows(spark):
    same = frame(spark, [(k, [1.0, 2.0], 0) for k in range(3)])
    fitted = fit_whitening(same)
    assert (fitted.n, len(fitted.eigenvalues)) == (3, 0)
    assert [row.whitened for row in whiten(same, fitted).collect()] == [[]] * 3
    empty = frame(spark, [])
    assert whiten(empty, fit_whitening(empty)).count() == 0


def test_deviations_beyond_a_long_are_null(spark):
    huge = frame(spark, [(0, [1e30], 0), (1, [0.0], 0)])
    assert {row.deviation for row in whiten(huge, fit_whitening(huge)).collect()} == {None}
