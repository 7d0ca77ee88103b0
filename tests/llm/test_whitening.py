"""Whitening against a library's eigenvectors, and vectors that can't take part; all vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import whitening


def restated(x, count=8):
    """The same figures from all vectors at once."""
    centred = x - x.mean(0)
    covariance = centred.T @ centred / len(x)
    values, vectors = np.linalg.eigh(covariance)
    return values[::-1][:count], vectors[:, ::-1][:, :count].T, np.trace(covariance)


@pytest.mark.parametrize("spectrum", [np.arange(12, 0, -1.0), [5, 5, 5, 1, 1, 0.5, 0.1, 0, 0], [1.0], [2, 1], [1, 1 + 1e-9, 1 + 1e-5, 0.3]])
def test_components_are_eigenvectors(spectrum):
    rng = np.random.default_rng(1)
    turned, _ = np.linalg.qr(rng.normal(size=(len(spectrum), len(spectrum))))
    matrix = turned @ np.diag(spectrum) @ turned.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.leading_components(matrix, 8)
    want = [v for v in np.linalg.eigvalsh(matrix)[::-1][:8] if v > 1e-11]
    assert np.allclose(values, want, rtol=1e-12, atol=1e-13)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12)


def test_whitened_vectors_match_a_restatement(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) / 5).astype("float32")
    odd = [None, [], [1.0] * 11, [None] + [0.5] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)] + [(5, vectors[5].tolist()), (None, vectors[6].tolist())]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumns({"n": F.lit("extra"), "component": F.lit(1)}).repartition(5)
    found = whitening.whiten(table).toPandas()
    usable = np.vstack([vectors, vectors[5:7]]).astype(float)
    x = np.floor(usable * 1024).astype(np.int64) + 100_000
    values, components, trace = restated(x)
    assert len(found) == 8 * len(x) and set(found["n"]) == {len(x)} and found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9
    one = found[found["vec_id"] == 17].sort_values("component")
    assert np.allclose(np.abs(one["whitened"]), np.abs(components @ (x[17] - x.mean(0)) / np.sqrt(values)), atol=1e-8)
    assert np.allclose(one["explained"], values / trace)
    assert set(one["deviation"]) == {sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(x[17], x.sum(0)))}


def test_tables_without_variance_or_rows(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], schema)).count() == 2
