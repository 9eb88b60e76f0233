"""Whitening against a dense eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from martforge.llm import whitening


def table(spark, vectors, kind="double"):
    return spark.createDataFrame(list(enumerate(vectors)), f"vec_id long, vector array<{kind}>")


@pytest.mark.parametrize("kind", ["double", "bigint"])
def test_components_equal_a_dense_eigendecomposition(spark, kind):
    draw = np.random.default_rng(5)
    data = draw.standard_normal((700, 30)) @ draw.standard_normal((30, 30)) + 1_000_000
    if kind == "bigint":
        data = np.floor(100 * data)
    rows = [v.astype(int).tolist() if kind == "bigint" else v.tolist() for v in data]
    found = whitening.fit_whitening(table(spark, rows, kind), components=6)
    centred = data - data.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(data))
    values, vectors = values[::-1][:6], vectors[:, ::-1][:, :6]
    np.testing.assert_allclose(found.eigenvalues, values, rtol=1e-9)
    np.testing.assert_allclose(np.abs((found.components * vectors).sum(axis=0)), 1, atol=1e-12)
    np.testing.assert_allclose(found.total_variance, centred.var(axis=0).sum(), rtol=1e-9)
    assert found.identity_error < 1e-9
    shown = whitening.whiten(table(spark, rows, kind), found).orderBy("vec_id").collect()
    signs = np.sign((found.components * vectors).sum(axis=0))
    np.testing.assert_allclose(np.array([r.whitened for r in shown]) * signs,
                               centred @ vectors / np.sqrt(values), atol=1e-6)


def test_unusable_vectors_are_left_out(spark):
    rows = [[1.0, 2.0], None, [], [1.0, None], [float("nan"), 1.0], [float("-inf"), 0.0],
            [1.0, 2.0, 3.0], [3.0, 4.0]]
    kept = whitening.usable_vectors(table(spark, rows), "vector").collect()
    assert sorted(r.vec_id for r in kept) == [0, 7]


def test_equal_vectors_have_no_component_and_an_empty_table_no_model(spark):
    same = table(spark, [[1.0, 2.0]] * 5)
    assert whitening.fit_whitening(same).components.shape == (2, 0)
    assert [r.whitened for r in whitening.whiten(same, whitening.fit_whitening(same)).collect()] == [[]] * 5
    assert whitening.fit_whitening(same.limit(0)) is None


def test_fewer_directions_than_components(spark):
    line = [[float(i), 2.0 * i, 0.0] for i in range(9)]
    found = whitening.fit_whitening(table(spark, line), components=3)
    assert found.components.shape == (3, 1)
    assert found.explained == pytest.approx([1.0])
