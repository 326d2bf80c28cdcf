"""Whitening against a dense eigendecomposition in one piece."""

import numpy as np
import pytest

from salesmart.llm import whitening


@pytest.mark.parametrize("spectrum", [
    np.linspace(1, 2, 64), [9.0, 9, 9, 9, 9, 1] + [0.5] * 30, [1.0] + [0.0] * 20, [3.0, 2, 1], [2.0], [0.0] * 8,
    1 / np.arange(1.0, 200)], ids=["even", "ties", "one", "small", "single", "zero", "falling"])
def test_components_of_known_matrices(spectrum):
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.standard_normal((len(spectrum), len(spectrum))))[0]
    matrix = turn * spectrum @ turn.T
    values, vectors = whitening.leading_components(lambda block: matrix @ block, len(matrix), 4)
    assert np.allclose(values, sorted(spectrum, reverse=True)[:4], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11)


def test_minres_solves_indefinite_systems():
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.standard_normal((20, 20)))[0]
    matrix, right = turn * np.linspace(-3, 10, 20) @ turn.T, rng.standard_normal((20, 3))
    assert np.allclose(matrix @ whitening.minres(lambda x: matrix @ x, right, 30), right, atol=1e-9)


def rows_for(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")


def test_matches_a_dense_decomposition(spark):
    rng = np.random.default_rng(2)
    data = (rng.standard_normal((300, 12)) * np.arange(12, 0, -1) / 12 + 0.3).astype(np.float32)
    vectors = [*data.tolist(), *[data[0].tolist()] * 50, None, [None] * 12, [float("nan")] * 12, [float("inf")] * 12]
    got = whitening.whitened_components(rows_for(spark, vectors).repartition(5)).toPandas()
    x = np.floor(256 * data.astype(float)).astype(int)
    n, sums = len(x), x.sum(axis=0)
    values, turn = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 350 * 4 and set(got["n"]) == {n} and got["identity_error"].max() < 1e-12
    for component in range(1, 5):
        mine = got[got["component"] == component].sort_values("vec_id")
        plain = (x - sums / n) @ turn[:, -component] / np.sqrt(values[-component])
        sign = np.sign(plain[0] * mine["whitened"].iloc[0])
        assert np.allclose(mine["whitened"], sign * plain[[*range(300), *[0] * 50]], atol=1e-9)
        assert list(mine["deviation"])[:300] == ((n * x - sums) ** 2).sum(axis=1).tolist()
        assert np.allclose(mine["explained"], values[-component] / values.sum())


def test_huge_components_stay_exact(spark):
    data = [[float(2 ** 40), 0.0], [0.0, 1.0], [5.0, -float(2 ** 40)]]
    model = whitening.fit_whitening(spark.createDataFrame([([int(256 * c) for c in v],) for v in data],
                                                          "vector array<long>"))
    assert model.sums == [2 ** 48 + 1280, 256 - 2 ** 48]


def test_vectors_that_do_not_vary(spark):
    for vectors in ([], [None], [[]], [[1.0, 2.0]] * 3):
        assert whitening.whitened_components(rows_for(spark, vectors)).collect() == []


def test_fewer_dimensions_and_shorter_vectors(spark):
    got = whitening.whitened_components(rows_for(spark, [[1.0, 2.0], [1.0], [], [3.0, -1.0]])).toPandas()
    assert sorted(got["component"]) == [1] * 4 + [2] * 4
