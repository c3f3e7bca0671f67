"""Whiten embeddings with a spectral divide and conquer.

The covariance matrix is small, since its size is that of one vector, but it
comes from all vectors: each task adds up the share of its own. The eigenvectors
are found by splitting space in two again and again: the polar factor of the
matrix less a shift tells the directions above the shift from those below it. It
comes from the QR-based dynamically weighted Halley iteration. The components
are then sent to all tasks, which project their vectors on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.session import materialize

#: Each entry c counts as floor(SCALE * c).
SCALE = 256
BLOCK_ROWS = 4096
#: Tasks that add up the matrices of all others.
ADDERS = 16
#: Components with a smaller part of the largest variance are rounding errors.
LEAST_PART = 1e-12

#: An upper bound of the condition of any matrix that is not singular in doubles.
CONDITION = 1e16
#: Where a matrix is split, in standard deviations of its eigenvalues from their
#: mean; the later places are tried where an eigenvalue is too near.
SHIFTS = (0.0, 0.3, -0.3, 0.7, -0.7)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: +1 along its eigenvectors with
    positive eigenvalues, -1 along the others."""
    size, x, low = len(a), a / np.linalg.norm(a), 1 / CONDITION
    for _ in range(30):
        before, square = x, low * low
        # The weights that raise the smallest singular value, at least ``low``, most.
        d = np.cbrt(4 * (1 - square) / square ** 2)
        grow = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (grow - 1) ** 2 / 4
        c = grow + b - 1
        q = np.linalg.qr(np.vstack((np.sqrt(c) * x, np.eye(size))))[0]
        x = b / c * x + (grow - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        x = (x + x.T) / 2
        low = min(low * (grow + b * square) / (1 + c * square), 1.0)
        if np.linalg.norm(x - before) < 1e-14 * size:
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of two subspaces that ``a`` maps to themselves; None if
    its eigenvalues can't be told apart."""
    size, identity, best = len(a), np.eye(len(a)), None
    centre = np.trace(a) / size
    spread = np.linalg.norm(a - centre * identity) / np.sqrt(size)
    if spread <= 1e-15 * size * abs(centre):
        return None
    for offset in SHIFTS:
        factor = polar_factor(a - (centre + offset * spread) * identity)
        above = int(round((np.trace(factor) + size) / 2))
        if not 0 < above < size:
            continue
        projector = (factor + identity) / 2
        start = np.linalg.qr(projector @ np.random.default_rng(0).standard_normal((size, above)))[0]
        basis = np.linalg.qr(projector @ start, mode="complete")[0]
        upper, lower = basis[:, :above], basis[:, above:]
        mixed = np.linalg.norm(lower.T @ a @ upper)
        if best is None or mixed < best[0]:
            best = mixed, (upper, lower)
        if mixed <= 1e-14 * size * np.linalg.norm(a):
            break
    return best and best[1]


def spectrum(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and unit eigenvectors as columns."""
    parts = _split(a)
    if parts is None:
        return np.diag(a).copy(), np.eye(len(a))
    values, vectors = [], []
    for part in parts:
        inner = part.T @ a @ part
        found, directions = spectrum((inner + inner.T) / 2)
        values.append(found)
        vectors.append(part @ directions)
    order = np.argsort(-np.concatenate(values), kind="stable")
    return np.concatenate(values)[order], np.hstack(vectors)[:, order]


@dataclass(frozen=True)
class Whitening:
    """What is needed to whiten vectors of one length.

    ``n`` vectors with the exact ``sums`` were fitted. Column i of ``directions``
    is a component divided by the root of its variance, ``explained[i]`` its part
    of the whole variance. ``identity_error`` is the largest difference between
    the covariance of the whitened vectors and the identity.
    """

    n: int
    sums: list[int]
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centre(self) -> np.ndarray:
        return np.array([total / self.n for total in self.sums])


def _matrices(column: pa.Array) -> Iterator[np.ndarray]:
    """A column of equally long integer lists as matrices of ``BLOCK_ROWS`` rows."""
    for at in range(0, len(column), BLOCK_ROWS):
        part = column.slice(at, BLOCK_ROWS)
        yield part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def _whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the integer vector ``x`` of each usable row."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where((F.size("embedding") > 0) & finite).select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.transform("embedding", lambda c: F.floor(SCALE * c.cast("double"))).alias("x"))


def _sums(fitted: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of each entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in _matrices(batch.column(0)):
                # Sums of both halves of the integers fit in 64 bits.
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(x.shape[1])), pa.array(np.full(x.shape[1], len(x))),
                     pa.array((x >> 32).sum(axis=0)), pa.array((x & 0xFFFFFFFF).sum(axis=0))],
                    ["entry", "n", "high", "low"])

    exact = "decimal(38, 0)"
    parts = fitted.select("x").mapInArrow(run, "entry bigint, n bigint, high bigint, low bigint")
    rows = (parts.groupBy("entry").agg(F.sum("n").alias("n"), F.sum(F.col("high").cast(exact)).alias("high"),
                                       F.sum(F.col("low").cast(exact)).alias("low"))
            .orderBy("entry").collect())
    return (rows[0].n if rows else 0), [(int(row.high) << 32) + int(row.low) for row in rows]


def _mean_products(fitted: DataFrame, n: int, project: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The mean of v v^T over all vectors, where ``project`` turns a matrix of
    vectors x into one of vectors v."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for x in _matrices(batch.column(0)):
                v = project(x)
                total = total + v.T @ v
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for data in batch.column(0):
                total = total + np.frombuffer(data.as_py())
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    parts = fitted.select("x").mapInArrow(multiply, "total binary").repartition(ADDERS).mapInArrow(add, "total binary")
    total = sum(np.frombuffer(row.total) for row in parts.collect())
    return total.reshape(int(len(total) ** 0.5), -1) / n


def fit(whole: DataFrame, components: int) -> Whitening | None:
    """Fit the first ``components`` components to the different vectors ``x`` of a
    table, all of one length; None for an empty table. There are fewer if the
    vectors don't vary in as many directions."""
    fitted = materialize(whole.select("x").distinct())
    n, sums = _sums(fitted)
    if not n:
        return None
    centre = np.array([total / n for total in sums])
    covariance = _mean_products(fitted, n, lambda x: x - centre)
    values, vectors = spectrum(covariance)
    used = int((values[:components] > LEAST_PART * max(values[0], 0.0)).sum())
    directions = vectors[:, :used] / np.sqrt(values[:used])
    error = 0.0
    if used:
        white = _mean_products(fitted, n, lambda x: (x - centre) @ directions)
        error = float(np.abs(white - np.eye(used)).max())
    return Whitening(n, sums, directions, values[:used] / np.trace(covariance), error)


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """The exact sum of (n x - S)^2 of each row; None where it exceeds 64 bits."""
    furthest = n * max(abs(int(x.min())), abs(int(x.max()))) + max(map(abs, sums))
    kind = np.int64 if furthest ** 2 * x.shape[1] < 1 << 63 else object
    found = ((n * x.astype(kind) - np.array(sums, kind)) ** 2).sum(axis=1).tolist()
    return [value if value < 1 << 63 else None for value in found]


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Whiten a table with ``vec_id`` and ``embedding``.

    Entries count as whole multiples of 1 / ``SCALE``, rounded down; equal vectors
    count once in the fit, but each row is returned. Gives one row for each vector
    and component, numbered from 1 by falling variance: ``vec_id, component, n,
    deviation, whitened, explained, identity_error``. ``n`` is the number of
    different vectors and ``deviation`` n^2 times the squared distance from their
    mean, null beyond 64 bits. Rows with a null or empty vector or with a null,
    infinite or NaN entry take no part, nor do vectors of another length than most.
    Directions in which nothing varies have no component, so equal vectors alone
    give no rows. Rows with a null ``vec_id`` are treated as all others.
    """
    schema = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    whole = materialize(_whole_vectors(vectors))
    length = whole.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    whole = whole.where(F.size("x") == (length.length if length else 0))
    fitted = fit(whole, components)
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, centre = len(fitted.explained), fitted.centre()
        for batch in batches:
            at = 0
            for x in _matrices(batch.column(1)):
                rows = np.repeat(np.arange(len(x)), used)
                ids = batch.column(0).slice(at, len(x))
                at += len(x)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(rows)), pa.array(np.tile(np.arange(1, used + 1), len(x)), pa.int32()),
                     pa.array(np.full(len(rows), fitted.n)),
                     pa.array(_deviations(x, fitted.n, fitted.sums), pa.int64()).take(pa.array(rows)),
                     pa.array(((x - centre) @ fitted.directions).ravel()), pa.array(np.tile(fitted.explained, len(x))),
                     pa.array(np.full(len(rows), fitted.identity_error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.mapInArrow(run, schema)
