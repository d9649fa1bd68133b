"""Whitening of embeddings: leading principal components, scaled to unit variance.

Embeddings of one model mostly share a few strong directions, which drown the rest
in every distance. Whitening projects the centred vectors on the leading
eigenvectors of their covariance and divides by the standard deviations, so that all kept
components weigh the same and are uncorrelated.

Entries are first put on an integer grid, so sums and means are exact and do not
depend on how the rows are spread. Then each task adds up the products of its centred rows, and the tasks'
matrices are summed. The covariance has the size of one vector squared, whatever the number of
rows. Its leading eigenvalues come from Householder tridiagonalisation and
bisection on Sturm counts, its eigenvectors from inverse iteration, in which
vectors of neighbouring eigenvalues are kept orthogonal. The projection travels to the tasks.

Cases:

* Rows whose vector is NULL, empty, or holds a NULL, NaN or infinite entry are left out. Rows with a NULL id stay.
* Repeated rows count each time. Vectors of different lengths raise an error.
* Components without variance (all vectors equal, or fewer rows than components) have no scale: their
  ``whitened`` is NULL and they do not count in ``identity_error``.
* ``deviation`` is NULL if it exceeds the range of a long.
* An empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.sums import PIECES, pieces, summed
from claimlens.session import join_path

COMPONENTS = 8
GRID, SHIFT = 1024, 100_000

_OUT = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
_LONG = 2**63 - 1


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the unit vectors of the reflections."""
    a = matrix.astype(float).copy()
    size = len(a)
    mirrors = []
    for k in range(size - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length > 0 else v
        mirrors.append(v)
        block = a[k + 1 :, k + 1 :]
        w = block @ v
        w -= (v @ w) * v
        block -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def sturm_counts(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each value of ``x``."""
    tiny = np.finfo(float).tiny ** 0.5
    q = diagonal[0] - x
    below = (q < 0).astype(int)
    for d, e in zip(diagonal[1:], off, strict=True):
        q = d - x - e * e / np.where(np.abs(q) < tiny, -tiny, q)
        below += q < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of the tridiagonal matrix, falling, each bisected to the precision of the largest."""
    reach = np.abs(np.concatenate([[0], off])) + np.abs(np.concatenate([off, [0]]))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    high += np.spacing(np.abs(high))
    rank = len(diagonal) - np.arange(count)
    finest = np.finfo(float).eps / 4 * max(abs(low[0]), abs(high[0]))
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= finest)):
            return middle
        above = sturm_counts(diagonal, off, middle) >= rank
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def _solved(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solution of a tridiagonal system by elimination with row exchanges; pivots of zero become ``tiny``."""
    size = len(diagonal)
    d, u, b = diagonal.copy(), np.append(off, 0.0), right.copy()
    second = np.zeros(size)
    for i in range(size - 1):
        low, mid, up = off[i], d[i + 1], u[i + 1]
        if abs(low) > abs(d[i]):
            d[i], low = low, d[i]
            u[i], mid = mid, u[i]
            second[i], up = up, 0.0
            b[i], b[i + 1] = b[i + 1], b[i]
        if abs(d[i]) < tiny:
            d[i] = tiny
        factor = low / d[i]
        d[i + 1], u[i + 1] = mid - factor * u[i], up - factor * second[i]
        b[i + 1] -= factor * b[i]
    if abs(d[-1]) < tiny:
        d[-1] = tiny
    for i in range(size - 1, -1, -1):
        b[i] -= (u[i] * b[i + 1] if i + 1 < size else 0) + (second[i] * b[i + 2] if i + 2 < size else 0)
        b[i] /= d[i]
    return b


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    diagonal, off, mirrors = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, count)
    norm = max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0)) or 1.0
    tiny = np.finfo(float).eps * norm
    start = np.random.default_rng(0)
    vectors = np.zeros((len(diagonal), count))
    for k, value in enumerate(values):
        cluster = vectors[:, :k][:, np.abs(values[:k] - value) < 1e-3 * norm]
        v = start.standard_normal(len(diagonal))
        for _ in range(5):
            v = _solved(diagonal - value, off, v / np.linalg.norm(v), tiny)
            for _ in range(2):
                v /= np.linalg.norm(v)
                v -= cluster @ (cluster.T @ v)
        vectors[:, k] = v / np.linalg.norm(v)
    for k in range(len(mirrors) - 1, -1, -1):
        vectors[k + 1 :] -= 2 * np.outer(mirrors[k], mirrors[k] @ vectors[k + 1 :])
    return values, vectors


def _grid(column: pa.Array) -> np.ndarray:
    """The vectors of a batch as integers, one row each."""
    lengths = np.unique(column.value_lengths().to_numpy())
    if len(lengths) > 1:
        raise ValueError(f"vectors have different lengths: {lengths.tolist()}")
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(GRID * values).astype(np.int64).reshape(len(column), -1) + SHIFT


def _added(measure: Callable[[np.ndarray], np.ndarray]) -> Callable:
    """One array for each task: the sum of ``measure`` over its batches."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                values = measure(_grid(batch.column(batch.schema.get_field_index("vector"))))
                if total is not None and len(total) != len(values):
                    raise ValueError("vectors have different lengths")
                total = values if total is None else total + values
        if total is not None:
            yield pieces(total)

    return add


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Exact squared distances from the mean, times n squared."""
    away = n * x - sums
    if np.abs(away).max(initial=0).astype(float) ** 2 * away.shape[1] < _LONG / 2:
        return pa.array((away * away).sum(axis=1))
    exact = [sum(v * v for v in row) for row in away.tolist()]
    return pa.array([v if v <= _LONG else None for v in exact], pa.int64())


def whiten(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Each vector's leading components, whitened: its id and, in one row for each component, the columns below.

    ``component`` counts from 1 by falling variance, ``n`` is the number of vectors, ``deviation`` the
    exact sum over all dimensions of (n * x - sum of x)^2 on the integer grid, ``explained`` the component's share of the variance,
    and ``identity_error`` the largest difference between the covariance of the whitened vectors and the identity.
    """
    infinity = F.lit(float("inf"))
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < infinity)
    usable = vectors.where((F.size(vector) > 0) & F.forall(vector, finite))
    alone = usable.select(F.col(vector).alias("vector"))
    sums = summed(alone.mapInArrow(_added(lambda x: np.append(x.sum(axis=0), len(x))), PIECES), np.int64)
    kept = usable.select(F.col(id), F.col(vector).alias("vector"))
    schema = f"{id} {vectors.schema[id].dataType.simpleString()}, {_OUT}"
    if sums is None:
        return vectors.sparkSession.createDataFrame([], schema)
    n, sums = int(sums[-1]), sums[:-1]
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred.T @ centred).ravel()

    covariance = summed(alone.mapInArrow(_added(products), PIECES), np.float64).reshape(len(sums), -1) / n
    trace = float(np.trace(covariance))
    count = min(components, len(sums))
    values, axes = leading_eigenpairs(covariance, count)
    varied = values > len(sums) * np.finfo(float).eps * trace
    scaled = np.where(varied, axes / np.sqrt(np.where(varied, values, 1.0)), 0.0)
    explained = np.where(varied, values / (trace or 1.0), 0.0)

    def moments(x: np.ndarray) -> np.ndarray:
        white = np.column_stack([(x - mean) @ scaled, np.ones(len(x))])
        return (white.T @ white).ravel()

    second = summed(alone.mapInArrow(_added(moments), PIECES), np.float64).reshape(count + 1, count + 1) / n
    off = second[:-1, :-1] - np.outer(second[-1, :-1], second[-1, :-1]) - np.eye(count)
    error = float(np.abs(off[np.ix_(varied, varied)]).max(initial=0.0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _grid(batch.column(1))
            rows = len(x)
            each = pa.array(np.repeat(np.arange(rows), count))
            white = (x - mean) @ scaled
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(each),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * count, n)),
                    _deviations(x, n, sums).take(each),
                    pa.array(white.ravel(), mask=np.tile(~varied, rows)),
                    pa.array(np.tile(explained, rows)),
                    pa.array(np.full(rows * count, error)),
                ],
                [id, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return kept.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight leading components of every embedding, centred and scaled to unit variance."""
    return whiten(spark.read.parquet(join_path(data_dir, "embeddings.parquet")))
