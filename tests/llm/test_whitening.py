"""Whitening against NumPy's eigenvectors, and vectors without usable entries."""

from __future__ import annotations

import numpy as np
import pytest

from patronage.llm.whitening import fit_whitening, orthogonal_columns, pivoted_cholesky, whiten, whitening_job

VECTORS = "vec_id bigint, embedding array<float>, deviation string"


def made_vectors(n: int, width: int) -> np.ndarray:
    draw = np.random.default_rng(7)
    return (draw.normal(size=(n, width)) * np.arange(1, width + 1) / width + 0.3).astype(np.float32)


@pytest.mark.parametrize("width,rank", [(1, 1), (2, 1), (7, 7), (40, 13)])
def test_factor_and_rotations_give_the_eigenvalues(width, rank):
    base = np.random.default_rng(width).normal(size=(width, rank))
    matrix = base @ base.T
    columns = orthogonal_columns(pivoted_cholesky(matrix))
    assert columns.shape == (width, rank)
    assert np.allclose(columns @ columns.T, matrix)
    assert np.allclose((columns**2).sum(0), np.linalg.eigvalsh(matrix)[::-1][:rank])


def test_coordinates_match_the_covariance_of_distinct_vectors(spark):
    vectors = made_vectors(300, 6)
    rows = [(i, vector.tolist(), "x") for i, vector in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [None] * 6, "x"), (902, [float("nan")] + [0.0] * 5, "x"), (903, [float("inf")] * 6, "x")]
    table = spark.createDataFrame(rows + rows[:100] * 3 + odd, VECTORS).repartition(5)
    fit = fit_whitening(table)
    got = whiten(table, fit).collect()

    x = np.floor(256 * vectors.astype(float)).astype(int)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert fit.n == 300 and len(got) == 600 and fit.identity_error < 1e-9
    assert np.allclose(fit.eigenvalues, values[::-1][:4])
    expected = np.abs((x - x.mean(0)) @ axes[:, ::-1][:, :4]) / np.sqrt(values[::-1][:4])
    for row in got:
        assert np.allclose(np.abs(row.whitened), expected[row.vec_id], atol=1e-8)
        assert row.deviation == int(((300 * x[row.vec_id] - x.sum(0)) ** 2).sum())


def test_tables_without_spread_or_rows(spark, stored):
    same = spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")], VECTORS)
    fit = fit_whitening(same)
    assert (fit.n, len(fit.eigenvalues)) == (1, 0)
    assert [row.whitened for row in whiten(same, fit).collect()] == [[], []]
    nothing = spark.createDataFrame([(1, None, "x")], VECTORS)
    assert fit_whitening(nothing) is None
    assert whitening_job(spark, stored(embeddings=nothing)).count() == 0


def test_short_vectors_end_in_zeros(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], "x"), (2, [1.0], "x"), (3, [], "x"), (4, [0.0, 1.0], "x")], VECTORS)
    fit = fit_whitening(table, count=1)
    rows = {row.vec_id: row.whitened for row in whiten(table, fit).collect()}
    assert len(rows) == 4 and rows[1] == pytest.approx(rows[2])
