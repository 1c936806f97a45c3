"""Whitening of embeddings: components that are uncorrelated and have unit variance.

Entries are first rounded down to fixed-point integers, so counts, sums and
deviations are exact whatever the order in which rows arrive.  Tasks centre
their rows before multiplying them, and the centred products are merged
row by row.  Only a matrix as wide as the vectors reaches the Spark driver, which
finds the leading eigenvectors there: Householder reflections make the matrix
tridiagonal, Sturm counts bisect for its largest eigenvalues, and inverse
iteration gives their vectors, orthogonalised anew within clusters of close
eigenvalues.  The components are broadcast, and tasks project every row on them.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.shipping import ship_by_value

ship_by_value(__name__)

#: Fixed-point integers per unit, and the integer that stands for zero.
STEPS, ORIGIN = 64, 1_000_000
#: Entries from here on can't be summed exactly as 64-bit integers and count as not finite.
TOO_LARGE = float(1 << 32)
ROWS = 8192


class Moments(NamedTuple):
    """Number of rows, sums of their entries, and the products of the centred entries."""

    n: int
    sums: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> Moments:
        n, sums = len(rows), rows.sum(0)
        centred = (n * rows - sums) / n
        return cls(n, sums, centred.T @ centred)

    def merge(self, other: Moments, rows: slice = slice(None)) -> Moments:
        """Moments of both; ``rows`` says which rows of the products the two hold."""
        n = self.n + other.n
        shift = self.sums / self.n - other.sums / other.n
        return Moments(n, self.sums + other.sums, self.products + other.products
                       + np.outer(shift[rows], shift) * (self.n * (other.n / n)))

    def covariance(self) -> np.ndarray:
        return self.products / self.n


def householder(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and reflections (unit rows) that make a symmetric matrix tridiagonal."""
    a, size = matrix.copy(), len(matrix)
    reflections = np.zeros((max(size - 2, 0), size))
    for k in range(size - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if not np.any(v[1:]):
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        reflections[k, k + 1:] = v
        rest = a[k + 1:, k + 1:]
        w = rest @ v
        w -= (v @ w) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1, k] = a[k, k + 1] = -np.copysign(length, a[k + 1, k])
    return np.diag(a).copy(), np.diag(a, 1).copy(), reflections


def eigenvalues_below(diagonal: np.ndarray, squares: np.ndarray, points: np.ndarray, tiny: float) -> np.ndarray:
    """Sturm count: how many eigenvalues lie below each point (``squares``: off-diagonal squared)."""
    q = diagonal[0] - points
    count = (q < 0).astype(np.int64)
    for d, s in zip(diagonal[1:], squares):
        q = np.where(np.abs(q) < tiny, -tiny, q)
        q = d - points - s / q
        count += q < 0
    return count


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, falling, by bisection."""
    beside = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    size, bound = len(diagonal), float((np.abs(diagonal) + beside).max())
    low, high = np.full(k, -bound), np.full(k, bound)
    tiny = max(np.finfo(float).tiny, np.finfo(float).eps ** 2 * bound)
    above = np.arange(1, k + 1)  # eigenvalue i has i - 1 others above it
    for _ in range(70):
        middle = (low + high) / 2
        right = size - eigenvalues_below(diagonal, off * off, middle, tiny) >= above
        low, high = np.where(right, middle, low), np.where(right, high, middle)
    return (low + high) / 2


def _solve(diagonal: np.ndarray, off: np.ndarray, value: float, rhs: np.ndarray) -> np.ndarray:
    """Solve (T - value) x = rhs by elimination with row exchanges."""
    size = len(diagonal)
    tiny = np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(off).max(initial=0)) or 1.0
    d, x, e = (diagonal - value).tolist(), rhs.tolist(), off.tolist()
    upper, second = e + [0.0], [0.0] * size
    for i in range(size - 1):
        below, diag, right = e[i], d[i + 1], upper[i + 1]
        if abs(d[i]) >= abs(below):
            factor = below / (d[i] or tiny)
            d[i + 1] = diag - factor * upper[i]
        else:
            factor = d[i] / below
            d[i], d[i + 1] = below, upper[i] - factor * diag
            upper[i], second[i], upper[i + 1] = diag, right, -factor * right
            x[i], x[i + 1] = x[i + 1], x[i]
        x[i + 1] -= factor * x[i]
    for i in reversed(range(size)):
        rest = x[i] - (upper[i] * x[i + 1] if i + 1 < size else 0) - (second[i] * x[i + 2] if i + 2 < size else 0)
        x[i] = rest / (d[i] if abs(d[i]) > tiny else tiny)
        if abs(x[i]) > 1e200:  # only the direction matters
            x = [value * 1e-200 for value in x]
    return np.array(x)


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    diagonal, off, reflections = householder(matrix)
    values = largest_eigenvalues(diagonal, off, k)
    draw, scale = np.random.default_rng(1), np.abs(diagonal).max(initial=0) + np.abs(off).max(initial=0)
    vectors = np.zeros((len(matrix), k))
    cluster = 0  # where the current cluster of close eigenvalues begins
    for i, value in enumerate(values):
        if i and values[i - 1] - value > 1e-3 * scale:
            cluster = i
        x, near = draw.normal(size=len(matrix)), vectors[:, cluster:i]
        for _ in range(4):
            x = _solve(diagonal, off, value, x / np.linalg.norm(x))
            for _ in range(2):
                x /= np.linalg.norm(x)
                x -= near @ (near.T @ x)
        vectors[:, i] = x / np.linalg.norm(x)
    for v in reflections[::-1]:
        vectors -= 2 * np.outer(v, v @ vectors)
    return np.einsum("ik,ij,jk->k", vectors, matrix, vectors), vectors


def fixed_point(column: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are whole, and those as rows of integers.

    A whole vector has ``width`` entries (by default as many as the longest
    whole one), none of them NULL or not finite.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    entries = pc.fill_null(pc.list_flatten(column).cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    whole = lengths > 0
    whole[row[~(np.abs(entries) < TOO_LARGE)]] = False
    width = width or int(lengths[whole].max(initial=1))
    whole &= lengths == width
    return whole, np.floor(entries[whole[row]] * STEPS).astype(np.int64).reshape(-1, width) + ORIGIN


def merged_moments(vectors: DataFrame, rows_of: Callable[[pa.Array], np.ndarray], kind: type) -> Moments:
    """The moments of the rows that ``rows_of`` makes of each batch of vectors.

    Every task sends its moments row by row of the matrix, so merging spreads
    over tasks and none holds more than a few rows of each partial result.
    Where batches differ in width, the wider ones count.
    """
    names = ["row", "n", "sums", "products"]

    def gather(parts):
        """Merge (row, moments) pairs; the moments hold that row of the products only."""
        held: dict[int, Moments] = {}
        for row, one in parts:
            known = held.get(row)
            if known is None or len(known.sums) < len(one.sums):
                held[row] = one
            elif len(known.sums) == len(one.sums):
                held[row] = known.merge(one, slice(row, row + 1))
        if held:
            yield pa.RecordBatch.from_arrays([
                pa.array(list(held), pa.int32()), pa.array([m.n for m in held.values()]),
                pa.array([m.sums.tobytes() for m in held.values()], pa.binary()),
                pa.array([m.products.tobytes() for m in held.values()], pa.binary())], names)

    def measure(batches):
        total = None
        for batch in batches:
            for part in (batch.slice(i, ROWS) for i in range(0, len(batch), ROWS)):
                rows = rows_of(part.column(0))
                if len(rows):
                    one = Moments.of(rows)
                    wider = total is None or len(one.sums) > len(total.sums)
                    total = one if wider else total.merge(one) if len(one.sums) == len(total.sums) else total
        if total is not None:
            yield from gather((i, Moments(total.n, total.sums, total.products[i: i + 1]))
                              for i in range(len(total.sums)))

    def unpack(batch):
        for row, n, sums, products in zip(*(batch.column(c).to_pylist() for c in names)):
            yield row, Moments(n, np.frombuffer(sums, kind), np.frombuffer(products).reshape(1, -1))

    schema = "row int, n long, sums binary, products binary"
    found = vectors.mapInArrow(measure, schema).repartition("row").mapInArrow(
        lambda batches: gather(pair for batch in batches for pair in unpack(batch)), schema).toArrow()
    rows = [pair for batch in found.to_batches() for pair in unpack(batch)]
    width = max((len(m.sums) for _, m in rows), default=0)
    rows = [m for _, m in sorted((p for p in rows if len(p[1].sums) == width), key=lambda p: p[0])]
    if not rows:
        return Moments(0, np.zeros(0, kind), np.zeros((0, 0)))
    products = np.concatenate([m.products for m in rows])
    return Moments(rows[0].n, rows[0].sums, (products + products.T) / 2)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", components: int = 32) -> DataFrame:
    """Every vector on the leading ``components`` of all vectors, each with unit variance.

    Vectors that are NULL, empty or shorter than the longest, or hold a NULL or
    non-finite entry, are left out.  Returns one row per vector and component
    (numbered from 1 by falling variance): the id, ``component``, the number of
    vectors ``n``, ``deviation`` (the exact sum over dimensions of
    ``(n * x - sum)^2`` in fixed-point integers; NULL beyond 64 bits),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error``, the largest difference between the covariance of all
    whitened values and the identity.  Along components without variance
    ``whitened`` is NULL.  Repeated rows and ids count each time.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vector).alias("vector"))
    fit = merged_moments(rows, lambda column: fixed_point(column)[1], np.int64)
    kept, width, n = min(components, len(fit.sums)), len(fit.sums) or 1, fit.n
    sums = fit.sums if n else np.zeros(1, np.int64)
    values, axes = leading_components(fit.covariance(), kept) if n else (np.zeros(0), np.zeros((1, 0)))
    total = float(np.trace(fit.products)) / n if n else 0.0
    varied = values > 1e-13 * width * total
    scaled = spark.sparkContext.broadcast(axes[:, varied] / np.sqrt(values[varied]))

    def project(x):
        return (n * x - sums) / n @ scaled.value

    found = merged_moments(rows, lambda column: project(fixed_point(column, width)[1]), float) if varied.any() else None
    error = float(np.abs(found.covariance() - np.eye(len(found.sums))).max()) if found else 0.0
    explained = values / total if total else np.zeros(kept)

    def spread(batches):
        for batch in batches:
            for part in (batch.slice(i, ROWS) for i in range(0, len(batch), ROWS)):
                whole, x = fixed_point(part.column("vector"), width)
                away, m = n * x - sums, len(x)
                # Wraps modulo 2^64, so it is exact wherever the true sum fits.
                deviation, size = (away * away).sum(1), (away.astype(float) ** 2).sum(1)
                white = np.zeros((m, kept))
                white[:, varied] = project(x)
                ids = part.column("id").filter(pa.array(whole)).take(pa.array(np.repeat(np.arange(m), kept)))
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), m)), pa.array(np.full(m * kept, n)),
                    pa.array(np.repeat(deviation, kept), mask=np.repeat(size >= 2.0 ** 63, kept)),
                    pa.array(white.ravel(), mask=np.tile(~varied, m)),
                    pa.array(np.tile(explained, m)), pa.array(np.full(m * kept, error))],
                    ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = vectors.schema[id_col].dataType.simpleString()
    out = vectors.select(F.col(id_col).alias("id"), F.col(vector).alias("vector")).mapInArrow(
        spread, f"id {kind}, component int, n long, deviation long, whitened double, explained double, "
                "identity_error double")
    return out.withColumnRenamed("id", id_col)


def whitened_embeddings_from(spark: SparkSession, root: str) -> DataFrame:
    """Every exported embedding on the 32 leading components of all of them."""
    return whiten(spark.read.parquet(posixpath.join(root, "embeddings.parquet")))
