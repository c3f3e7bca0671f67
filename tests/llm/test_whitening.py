"""Whitening against plain linear algebra. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradeflow.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>"
TURN = np.linalg.qr(np.random.default_rng(3).standard_normal((24, 24)))[0]


@pytest.mark.parametrize("values", [
    np.arange(24.0), np.ones(24), np.repeat([1.0, 2.0, 3.0], 8), 10.0 ** -np.arange(24), np.eye(24)[0],
    1 + 1e-10 * np.arange(24), np.append(1e16, np.linspace(0, 1, 23)), np.zeros(24)])
def test_spectrum_of_known_matrices(values):
    a = (TURN * values) @ TURN.T
    found, vectors = whitening.spectrum((a + a.T) / 2)
    size = np.linalg.norm(a) or 1.0
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-14 * size, rtol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(24), atol=1e-13)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-14 * size)


def test_whitened_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    data = (rng.standard_normal((600, 6)) * [5, 4, 3, 2, 1, 0.5]).astype(np.float32)
    data[500:] = data[:100]
    odd = [(1000, None), (1001, []), (1002, [1.0] * 5 + [None]), (1003, [float("nan")] * 6), (1004, [1.0] * 5),
           (1005, [float("inf")] * 6), (None, data[0].tolist())]
    rows = spark.createDataFrame([(at, row.tolist()) for at, row in enumerate(data)] + odd, SCHEMA)
    found = whitening.whiten(rows.withColumn("n", F.lit("clash")), components=4).collect()
    x = np.floor(256 * data.astype(float)).astype(int)
    fitted = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    want = (x - fitted.mean(axis=0)) @ vectors[:, :4] / np.sqrt(values[:4])
    assert len(found) == 601 * 4
    white = np.zeros((600, 4))
    for row in found:
        at = row.vec_id or 0
        white[at, row.component - 1] = row.whitened
        assert row.n == len(fitted) == 500
        assert row.deviation == sum((500 * int(a) - int(b)) ** 2 for a, b in zip(x[at], fitted.sum(axis=0)))
        assert row.explained == pytest.approx(values[row.component - 1] / values.sum(), rel=1e-9)
        assert row.identity_error < 1e-9
    assert np.allclose(white, want * np.sign((white * want).sum(axis=0)), atol=1e-9)


def test_long_vectors_stay_exact(spark):
    rows = [(0, [1e15, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 3.0])]
    found = {row.vec_id: row.deviation for row in whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {0: None, 1: None, 2: None}
    rows = [(0, [2e6, 0.0]), (1, [0.0, 1.0])]
    found = {row.vec_id: row.deviation for row in whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {at: 512_000_000 ** 2 + 256 ** 2 for at in (0, 1)}


def test_nothing_to_whiten(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None)], SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, SCHEMA)).count() == 0
