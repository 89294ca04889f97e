"""Whitening against an eigen decomposition of the covariance, on made-up vectors."""

import numpy as np
import pytest

from caselens.llm.whitening import whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, x int, n string"


def whole(vector):
    return np.floor(64 * np.array(vector, np.float32).astype(float)).astype(int) + 1_000_000


@pytest.mark.parametrize("width, most", [(6, 16), (40, 3)])
def test_whitened_vectors_equal_an_eigen_decomposition(spark, width, most):
    rng = np.random.default_rng(6)
    made = (rng.normal(size=(300, width)) @ np.diag(0.8 ** np.arange(width)) * 3).tolist()
    odd = [None, [], [0.0] * (width - 1), [float("nan")] * width, [float("-inf")] + [1.0] * (width - 1), [None] + [1.0] * (width - 1)]
    rows = [(i, v, 1, "x") for i, v in enumerate(made + made[:20] + odd)]
    got = whitened_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), most=most).orderBy("id", "component").toPandas()
    x = np.array([whole(v) for v in made])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    k = min(width, most)
    assert got["id"].tolist() == [i for i in range(320) for _ in range(k)] and set(got["n"]) == {n}
    found, want = got["whitened"].to_numpy().reshape(-1, k), ((np.concatenate([x, x[:20]]) - sums / n) @ axes / np.sqrt(values))[:, :k]
    assert np.abs(found * np.sign((found * want).sum(axis=0)) - want).max() < 1e-9
    assert [int(d) for d in got["deviation"][::k]] == [int(((n * v - sums) ** 2).sum()) for v in np.concatenate([x, x[:20]])]
    assert np.allclose(got["explained"][:k], values[:k] / values.sum(), rtol=1e-9) and got["identity_error"].max() < 1e-9


def test_equal_variances_and_missing_ones(spark):
    corners = [[float(i == j) for j in range(5)] + [2.0] for i in range(5)]  # variance in 4 equal directions, none in the others
    got = whitened_vectors(spark.createDataFrame([(i, v, 1, "x") for i, v in enumerate(corners)], SCHEMA)).toPandas()
    assert sorted(set(got["component"])) == [1, 2, 3, 4] and np.allclose(got["explained"], 0.25) and got["identity_error"].max() < 1e-9


def test_tables_without_variance_give_nothing(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], 1, "x"), (2, [1.0, 2.0], 1, "x")], SCHEMA)
    assert whitened_vectors(same).count() == whitened_vectors(same.limit(0)).count() == 0
