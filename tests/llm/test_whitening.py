"""Whitened embeddings against numpy's eigenvectors and exact integer sums."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.llm.whitening import leading_eigenpairs, whiten, whitened_embeddings
from tests.conftest import data_dir

SCHEMA = "vec_id long, embedding array<float>"


def grid(vector):
    return [math.floor(1024 * float(np.float32(v))) + 100_000 for v in vector]


def check(rows, vectors, components):
    """Compares rows with the definition, worked out from (id, vector) pairs."""
    x = np.array([grid(v) for _, v in vectors], dtype=object)
    n, sums = len(x), x.sum(axis=0)
    centred = x.astype(float) - sums.astype(float) / n
    covariance = centred.T @ centred / n
    values = np.linalg.eigvalsh(covariance)[::-1]
    assert len(rows) == n * components
    deviations = {i: int(sum((n * a - s) ** 2 for a, s in zip(row, sums))) for (i, _), row in zip(vectors, x)}
    white = {(r.vec_id, r.component): r.whitened for r in rows}
    for r in rows:
        assert r.n == n and r.deviation == deviations[r.vec_id]
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(covariance), rel=1e-9)
    projected = np.array([[white[i, c + 1] for c in range(components)] for i, _ in vectors])
    assert np.abs(projected.T @ projected / n - np.eye(components)).max() < 1e-9
    # Each component is an eigenvector: its covariance with the coordinates is the axis times the deviation.
    axes = centred.T @ projected / n / np.sqrt(values[:components])
    assert np.abs(covariance @ axes - axes * values[:components]).max() < 1e-8 * values[0]
    assert rows[0].identity_error < 1e-9


def test_small_vectors_with_unusable_rows(spark):
    rng = np.random.default_rng(5)
    good = [(i, (rng.standard_normal(5) * [9, 3, 1, 1, 0.1]).tolist()) for i in range(40)]
    good.append((40, good[0][1]))
    bad = [(50, None), (51, [1.0, None, 1.0, 1.0, 1.0]), (52, [float("nan")] * 5), (53, [float("inf")] * 5), (54, [])]
    vectors = spark.createDataFrame(good + bad, SCHEMA).withColumns({c: F.lit("mine") for c in ("component", "vector", "n", "row")})
    check(whiten(vectors.repartition(3), components=4).collect(), good, 4)


def test_whole_table(spark):
    table = spark.read.parquet(data_dir("sf0.001") + "/embeddings.parquet").collect()
    vectors = [(r.vec_id, r.embedding) for r in table if r.embedding is not None and all(v is not None and math.isfinite(v) for v in r.embedding)]
    check(whitened_embeddings(spark, data_dir("sf0.001")).collect(), vectors, 8)


def test_equal_vectors_have_no_scale(spark):
    rows = whiten(spark.createDataFrame([(1, [0.5, 0.25]), (None, [0.5, 0.25])], SCHEMA)).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained) for r in rows] == [(1, 2, 0, None, 0.0), (2, 2, 0, None, 0.0)] * 2


def test_no_vectors_and_mixed_lengths(spark):
    empty = whiten(spark.createDataFrame([(1, None)], SCHEMA))
    assert empty.count() == 0 and empty.columns[0] == "vec_id"
    with pytest.raises(Exception, match="different lengths"):
        whiten(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], SCHEMA)).collect()


@pytest.mark.parametrize("values", [[5, 5, 5, 1, 1], [4, 3, 2, 1, 0], [1], [2, 1], [7, 0, 0, 0], [1e6, 1e6 - 1e-4, 3, 3, 3, 1e-3]])
def test_eigenpairs_of_clustered_values(values):
    rng = np.random.default_rng(1)
    basis, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
    matrix = basis * np.array(values, float) @ basis.T
    found, vectors = leading_eigenpairs((matrix + matrix.T) / 2, len(values))
    assert np.allclose(found, values, atol=1e-13 * max(values) * 10)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-10
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * max(values) * 10


def test_eigenpairs_of_a_diagonal_matrix():
    found, vectors = leading_eigenpairs(np.diag([1.0, 3.0, 3.0, 2.0]), 3)
    assert found == pytest.approx([3, 3, 2]) and np.abs(vectors.T @ vectors - np.eye(3)).max() < 1e-10
