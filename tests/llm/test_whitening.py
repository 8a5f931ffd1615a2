"""Whitened vectors, against numpy's eigenvectors and exact integer sums."""

import numpy as np
import pytest

from skymood.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n int"


def _table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 0)
                                  for i, v in rows], SCHEMA)


def test_equals_an_eigendecomposition(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) + rng.normal(size=12) * 3
    odd = [(900, None), (901, []), (902, [None] * 12), (903, [float("nan")] * 12), (904, [float("inf")] + [0] * 11),
           (905, [1e300] * 12)]
    found = whitening.whitened(_table(spark, [*enumerate(vectors), *odd]), 8).collect()
    x = np.floor(vectors * 1024).astype(int) + 100_000
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(0)) @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = np.zeros((300, 8))
    for r in found:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
    assert len(found) == 300 * 8
    assert np.abs(got * np.sign((got * expected).sum(0)) - expected).max() < 1e-9
    assert np.abs(np.cov(got.T, bias=True) - np.eye(8)).max() < 1e-9
    assert max(r["identity_error"] for r in found) < 1e-9
    share = {r["component"]: r["explained"] for r in found}
    assert [share[i] for i in range(1, 9)] == pytest.approx(values[::-1][:8] / values.sum(), rel=1e-9)
    exact = {i: sum((300 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(0))) for i, row in enumerate(x)}
    assert {r["vec_id"]: r["deviation"] for r in found} == exact


def test_equal_vectors_other_lengths_and_missing_ids(spark):
    rows = [(1, [1, 0]), (None, [0, 1]), (1, [1, 0]), (2, [3, 3, 3]), (3, [3, 3, 3]), (4, [5])]
    found = whitening.whitened(_table(spark, rows)).collect()
    # The first two differ in one direction; vectors that equal all others of their length have no component.
    assert sorted((r["vec_id"] or 0, r["component"], r["n"]) for r in found) == [(0, 1, 3), (1, 1, 3), (1, 1, 3)]
    assert whitening.whitened(_table(spark, [])).count() == 0


def test_deviation_beyond_a_long_is_null(spark):
    found = whitening.whitened(_table(spark, [(1, [2e9, 0]), (2, [-2e9, 0]), (3, [0, 1])])).collect()
    assert {r["vec_id"]: r["deviation"] for r in found} == {1: None, 2: None, 3: 2048**2}


def test_factor_keeps_the_matrix():
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(9, 5))
    factor = whitening.pivoted_cholesky(rows @ rows.T)
    assert factor.shape == (9, 5) and np.allclose(factor @ factor.T, rows @ rows.T)
    turned = whitening.orthogonal_columns(factor)
    assert np.allclose(turned @ turned.T, rows @ rows.T)
    products = turned.T @ turned
    assert np.abs(products - np.diag(products.diagonal())).max() < 1e-12 * products.max()
