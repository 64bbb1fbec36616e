"""Whitened vectors against a dense eigenvalue solver."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cograph.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, component string"


@pytest.mark.parametrize("size", [1, 2, 3, 7, 60])
def test_leading_components(size):
    draw = np.random.default_rng(size)
    basis = np.linalg.qr(draw.standard_normal((size, size)))[0]
    for values in (np.arange(size, 0, -1.0) ** 2, np.ones(size), np.append(1e9, np.full(size - 1, 2.0)), np.append(1.0, np.zeros(size - 1))):
        matrix = basis @ np.diag(values) @ basis.T
        found, parts = whitening.leading_components((matrix + matrix.T) / 2, 4)
        wanted = np.sort(values)[::-1][:len(found)]
        assert len(found) == min(4, np.count_nonzero(values > values.max() * 1e-10))
        assert np.allclose(found, wanted, atol=1e-12 * values.sum())
        assert np.allclose(parts.T @ parts, np.eye(len(found)), atol=1e-12)
        assert np.abs(matrix @ parts - parts * found).max() < 1e-11 * values.sum()


def test_whitened_rows(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.standard_normal((80, 6)) * [5, 3, 2, 1, 1, 0.1]).astype(np.float32).tolist()
    odd = [None, [], [None] * 6, [math.nan] * 6, [math.inf] * 6, [1.0] * 5]
    rows = [(i, v, "x", "y") for i, v in enumerate([*vectors, *vectors[:9], *odd])] + [(3, vectors[3], "x", "y")]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).orderBy("vec_id", "component").toPandas()
    assert (found["vec_id"] == 3).sum() == 8 and len(found) == 4 * 90
    found = found.drop_duplicates()

    x = np.floor(256 * np.array([*vectors, *vectors[:9]])).astype(np.int64)
    fit = np.unique(x, axis=0)
    values, parts = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, parts = values[::-1][:4], parts[:, ::-1][:, :4]
    plain = (x - fit.mean(axis=0)) @ parts / np.sqrt(values)
    own = found["whitened"].to_numpy().reshape(-1, 4)
    assert np.allclose(own * np.sign((own * plain).sum(axis=0)), plain, atol=1e-9)
    assert found["component"].tolist() == [1, 2, 3, 4] * len(x) and set(found["n"]) == {80}
    assert found["deviation"].tolist() == np.repeat(((80 * x - fit.sum(axis=0)) ** 2).sum(axis=1), 4).tolist()
    assert np.allclose(found["explained"][:4], values / np.cov(fit.T, bias=True).trace()) and found["identity_error"].max() < 1e-9


def test_without_variance_there_are_no_components(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0], "x", "y"), (2, [1.0, 2.0], "x", "y")], SCHEMA)
    assert whitening.whiten(one).count() == 0 == whitening.whiten(one.limit(0)).count()
    line = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], "x", "y"), (2, [2.0, 4.0], "x", "y")], SCHEMA)).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in line) == [(1, 1, 1.0), (2, 1, 1.0)]


def test_deviations_beyond_a_long_are_null(spark):
    rows = spark.createDataFrame([(1, [1e30, 0.0], "x", "y"), (2, [-1e30, 1.0], "x", "y"), (3, [0.0, 0.0], "x", "y")], SCHEMA)
    assert {r.vec_id: r.deviation is None for r in whitening.whiten(rows, 1).collect()} == {1: True, 2: True, 3: False}
