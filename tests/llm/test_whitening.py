import numpy as np
import pytest
from pyspark.sql import functions as F

from idweave.llm.spectrum import count_below, leading_eigenpairs
from idweave.llm.whitening import is_finite, whiten


def symmetric(values, seed=1):
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize("values", [
    [9, 7, 5, 3, 1, 0.5], [4, 4, 4, 2, 1, 1], [3, 3 - 1e-9, 2, 1, 0, 0], [5, 1, 0, 0, -1, -8], [0, 0, 0], [1e-9, 2e-9], [7]])
def test_leading_eigenpairs(values):
    matrix = symmetric(np.array(values, dtype=float))
    for count in (1, len(values)):
        found = leading_eigenpairs(matrix, count)
        np.testing.assert_allclose(found.values, sorted(values, reverse=True)[:count], atol=1e-12 * max(1, np.abs(values).max()))
        np.testing.assert_allclose(found.vectors @ found.vectors.T, np.eye(count), atol=1e-12)
        np.testing.assert_allclose(matrix @ found.vectors.T, found.vectors.T * found.values, atol=1e-12 * max(1, np.abs(values).max()))


def test_counts_of_indefinite_matrices():
    for seed in range(40):
        matrix = np.random.default_rng(seed).integers(-2, 3, (9, 9)).astype(float)
        matrix = matrix + matrix.T - np.diag(matrix.diagonal() * 2)  # a zero diagonal needs blocks of two
        assert count_below(matrix, 0.25) == (np.linalg.eigvalsh(matrix) < 0.25).sum()


def test_whitened_components_equal_those_of_a_dense_solver(spark):
    x = np.random.default_rng(3).integers(0, 900, (300, 12)) * np.arange(1, 13) + 100_000
    x[:100] = x[0]  # a third of the rows are copies
    rows = spark.createDataFrame([(i, r.tolist(), "kept") for i, r in enumerate(x)] + [(None, x[5].tolist(), "kept")], "vec_id long, x array<long>, n string")
    x = np.vstack([x, x[5]])
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    n, sums = len(x), x.sum(axis=0)
    found = whiten(rows, 5).collect()
    assert len(found) == 5 * n
    for r in found:
        row = x[-1 if r.vec_id is None else r.vec_id]
        k = -r.component
        assert r.n == n and r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) and r.identity_error < 1e-9
        assert abs(r.whitened) == pytest.approx(abs((row - sums / n) @ vectors[:, k]) / values[k] ** 0.5, rel=1e-8, abs=1e-8)
        assert r.explained == pytest.approx(values[k] / values.sum())


def test_rows_without_a_usable_vector(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [1.0, float("-inf")])], "vec_id long, v array<float>")
    assert [r.vec_id for r in rows.where(is_finite(F.col("v"))).collect()] == [1]


def test_empty_and_equal_vectors(spark):
    rows = spark.createDataFrame([(i, [5, 5]) for i in range(4)], "vec_id int, x array<long>")
    assert whiten(rows).count() == 0 and whiten(rows.limit(0)).count() == 0
