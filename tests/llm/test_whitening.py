"""Whitening against numpy's own eigenvectors."""

import numpy as np
import pytest

from ledgerspan.llm import whitening

SCHEMA = "id long, whitened string, embedding array<double>"


@pytest.mark.parametrize("kind", ["full", "few", "repeated", "constant", "zero", "one"])
def test_spectrum(kind):
    draw = np.random.default_rng(5)
    root = {"full": draw.normal(size=(40, 90)), "few": draw.normal(size=(40, 3)), "one": np.ones((1, 1))}.get(kind)
    matrix = root @ root.T if root is not None else {"repeated": np.diag([2.0, 5, 2, 5, 1]), "constant": np.ones((7, 7)), "zero": np.zeros((4, 4))}[kind]
    values, vectors = whitening.spectrum(matrix)
    size = max(1.0, np.abs(matrix).max())
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-12 * size)
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * size)


@pytest.mark.parametrize("offset", [0, 1_000_000])
def test_whitened_components(spark, offset):
    draw = np.random.default_rng(6)
    made = np.rint(draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) * 9) + offset
    rows = spark.createDataFrame([(i, "x", made[i // 2 % 300].tolist()) for i in range(700)], SCHEMA)
    model = whitening.fit_whitening(rows, most=4)
    unique = np.unique(made, axis=0)
    values, vectors = np.linalg.eigh(np.cov(unique.T, bias=True))
    assert model.count == len(unique)
    assert np.allclose(model.variances, values[::-1][:4])
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    found = {r["id"]: r["scores"] for r in whitening.whiten(rows, model, name="scores").collect()}
    want = (made - unique.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([found[2 * i] for i in range(300)])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-7)
    assert whitening.identity_error(rows, model) < 1e-9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, "", [1.0, 2.0]), (2, "", [1.0, 2.0]), (3, "", [2.0, 4.0]), (4, "", None), (5, "", [nan, 1.0]), (6, "", [None, 1.0]), (7, "", [inf, 0.0]), (8, "", [1.0])]
    usable = whitening.usable(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r["id"] for r in usable.collect()) == [1, 2, 3]
    model = whitening.fit_whitening(usable)
    # Two distinct vectors span one component.
    assert model.count == 2 and len(model.variances) == 1
    empty = whitening.usable(spark.createDataFrame([], SCHEMA))
    model = whitening.fit_whitening(empty)
    assert whitening.whiten(empty, model, name="scores").collect() == [] and whitening.identity_error(empty, model) == 0
