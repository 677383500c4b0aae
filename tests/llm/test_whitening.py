"""Whitening and its eigenvalue solver against plain numpy; all vectors are made up for the tests."""

import numpy as np
import pytest
from roadlake.llm.contour_eigen import eigenvalues_below, largest_eigenpairs
from roadlake.llm.whitening import Whitening, whitened_components

RNG = np.random.default_rng(3)


def symmetric(values):
    turn = np.linalg.qr(RNG.standard_normal((len(values), len(values))))[0]
    return (turn * values) @ turn.T


@pytest.mark.parametrize("values", [
    RNG.uniform(0, 9, 64), np.full(40, 2.0), np.repeat([5.0, 1.0, 1e-3], [20, 15, 5]), np.geomspace(1e-6, 1e6, 50), np.array([3.0]),
    np.append(np.zeros(30), [1.0, 2.0]), 1 + np.arange(24) * 1e-7])
def test_eigenpairs_equal_a_dense_solver(values):
    matrix = symmetric(values)
    found, vectors = largest_eigenpairs(matrix, 32)
    expected = np.sort(values[values > 1e-9])[::-1][:32]
    assert np.allclose(found, expected, rtol=1e-9, atol=1e-12 * values.max())
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * values.max()


def test_no_variance_gives_no_pairs():
    assert len(largest_eigenpairs(np.zeros((5, 5)), 3)[0]) == 0


def test_inertia_counts_eigenvalues_of_indefinite_matrices():
    for _ in range(20):
        values = RNG.standard_normal(12)
        assert eigenvalues_below(symmetric(values), 0.3) == (values < 0.3).sum()
    assert eigenvalues_below(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, whitened string").repartition(4)


def test_whitening_equals_numpy(spark):
    plain = (RNG.standard_normal((300, 6)) @ RNG.standard_normal((6, 6))).astype("float32").round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(plain)] + [(900, [0.0] * 6), (900, [0.0] * 6)]
    odd = [(901, None), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, []), (906, [1.0])]
    found = whitened_components(vectors(spark, rows + odd), k=4).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(np.array([v for _, v in rows], "float32").astype(float) * 64).astype(int) + 1_000_000
    centred = x - x.mean(axis=0)
    values, components = np.linalg.eigh(centred.T @ centred / len(x))
    white = (centred @ components / np.sqrt(values))[:, ::-1][:, :4]
    assert found["vec_id"].tolist() == [i for i, _ in rows for _ in range(4)]
    assert found["component"].tolist()[:1200] == [1, 2, 3, 4] * 300
    assert np.allclose(np.abs(found["whitened"].to_numpy().reshape(-1, 4)[:300]), np.abs(white[:300]), atol=1e-8)
    assert np.allclose(found["explained"][:4], values[::-1][:4] / values.sum())
    assert found["deviation"].tolist()[::4] == [int(sum((302 * a - b) ** 2 for a, b in zip(row, x.sum(axis=0).tolist()))) for row in x.tolist()]
    assert set(found["n"]) == {302} and found["identity_error"].max() < 1e-10


def test_directions_without_variance_are_null(spark):
    same = whitened_components(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect()
    assert [(r.component, r.whitened, r.explained, r.deviation) for r in same] == [(1, None, 0.0, 0), (2, None, 0.0, 0)] * 2
    line = whitened_components(vectors(spark, [(1, [1.0, 2.0]), (2, [3.0, 2.0])])).collect()
    assert sorted((r.component, r.whitened and abs(round(r.whitened, 9))) for r in line if r.component == 1) == [(1, 1.0)] * 2
    assert all(r.whitened is None for r in line if r.component == 2)


def test_no_vectors_give_no_rows(spark):
    assert whitened_components(vectors(spark, [(1, None)])).count() == 0


def test_deviations_beyond_a_long_stay_exact():
    x = np.array([[1_000_000, 1_000_900]])
    many = Whitening(10 ** 11, np.array([10 ** 17 + 5, 10 ** 17]), None, None, None)
    assert many.deviations(x) == [25 + (900 * 10 ** 11) ** 2]
