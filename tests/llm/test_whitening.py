"""Whitened vectors against a dense eigendecomposition, on vectors made up for the tests."""

import math

import numpy as np

from tutorlake.llm.whitening import leading_eigenvectors, whiten_vectors


def test_whitened_vectors_match_dense_eigenvectors(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 12)) * np.linspace(2, 0.5, 12)
    x[50:200] = x[50]  # many rows of one vector
    odd = [None, [], [math.nan] + [0.0] * 11, [None] + [0.0] * 11, [math.inf] * 12, [1.0] * 5]
    rows = [(i, [float(c) for c in v], "extra", 1) for i, v in enumerate(x)] + [(1000 + i, v, None, 2) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string, n int")
    got = whiten_vectors(df, 4).toPandas()

    whole = np.floor(64 * x) + 1_000_000
    centred = whole - whole.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    want = centred @ vectors / np.sqrt(values)
    places = got.pivot(index="vec_id", columns="component", values="whitened").sort_index()
    assert list(places.index) == list(range(400)) and list(places.columns) == [1, 2, 3, 4]
    places = places.to_numpy()
    assert np.abs(places * np.sign((places * want).sum(axis=0)) - want).max() < 1e-9
    one = got[got.component == 1].sort_values("vec_id")
    assert list(one.deviation) == [int(d) for d in ((len(x) * whole - whole.sum(axis=0)) ** 2).sum(axis=1)]
    assert got.identity_error.max() < 1e-9 and set(got.n) == {400}
    shares = got[got.vec_id == 0].sort_values("component").explained.to_numpy()
    assert np.abs(shares - values / (centred**2).sum() * len(x)).max() < 1e-9


def test_without_variance_there_is_nothing(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whiten_vectors(same).count() == 0
    assert whiten_vectors(same.limit(0)).count() == 0
    flat = spark.createDataFrame([(i, [float(i), 3.0]) for i in range(9)], "vec_id int, embedding array<double>")
    assert {r.component for r in whiten_vectors(flat).collect()} == {1}


def test_equal_eigenvalues_are_certified():
    values = np.array([5.0, 4.0] + [3.0] * 20 + [1.0] * 18)
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(40, 40)))[0]
    matrix = (turn * values) @ turn.T
    found, vectors = leading_eigenvectors(lambda q: matrix @ q, 40, 8)
    assert np.abs(found - values[:8]).max() < 1e-9
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-9
