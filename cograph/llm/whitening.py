"""Whitening of embeddings along their leading principal components.

Spark adds up the moments of all distinct vectors; only one matrix, with a row and
a column for each dimension, reaches the driver.  There Householder reflections
make it tridiagonal, Sturm counts bisect its leading eigenvalues, and inverse
iteration gives their vectors.  Every task gets the few components and projects
its share of the rows.

Vectors are taken in fixed point, in steps of 1 / ``SCALE``.  So equal vectors are
found by plain equality, and counts, sums and deviations are exact whatever the
order in which Spark adds them up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cograph.llm.frames import stored

SCALE = 256
LONG = 2.0**63
SURE = 1e-12  # of the trace; eigenvalues below are rounding errors


def _fixed(vector: str) -> Column:
    """The vector in steps of 1 / SCALE; null if it is null, empty or has an entry that is no number."""
    entries = F.col(vector).cast("array<double>")
    bad = F.exists(entries, lambda c: F.coalesce(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(True)))
    return F.when(~bad & (F.size(entries) > 0), F.transform(entries, lambda c: F.floor(c * SCALE)))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width)


def _totals(fit: DataFrame, width: int, terms: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
    """Sum over all rows of an array that ``terms`` makes from the vectors of a batch.
    Each task adds up its own rows; a second step adds the tasks' results by line."""
    number = pa.float64() if kind is float else pa.int64()

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = np.atleast_2d(terms(_matrix(batch.column("x"), width)))
                total = own if total is None else total + own
        if total is not None:
            yield _lines(dict(enumerate(total)))

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, values in zip(batch.column("line").to_pylist(), batch.column("total")):
                total[line] = total.get(line, 0) + np.asarray(values.values)
        if total:
            yield _lines(total)

    def _lines(total: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array([v.tolist() for v in total.values()], pa.list_(number))], ["line", "total"])

    schema = f"line long, total array<{'double' if kind is float else 'long'}>"
    rows = fit.mapInArrow(partial, schema).repartition("line").mapInArrow(combine, schema).collect()
    return np.array([row.total for row in sorted(rows)], dtype=kind)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar matrix, and the Householder vectors that lead there."""
    a, mirrors = matrix.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        v = v / size if size else v
        mirrors.append(v)
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        w = p - (v @ p) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def _above(diagonal: np.ndarray, off: np.ndarray, at: float) -> int:
    """How many eigenvalues are greater than ``at``: the positive terms of a Sturm sequence."""
    tiny = np.finfo(float).tiny
    count, q = 0, 1.0
    for i, d in enumerate(diagonal):
        q = d - at - (off[i - 1] ** 2 / q if i else 0.0)
        q = q if abs(q) > tiny else -tiny
        count += q > 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, most: int) -> list[float]:
    """The greatest eigenvalues in falling order, each bisected down to neighbouring numbers."""
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low, high = float((diagonal - reach).min()), float((diagonal + reach).max())
    found = []
    for k in range(min(most, len(diagonal))):
        a, b = low, found[-1] if found else high
        b += 1e-15 * max(abs(low), abs(high))
        while a < (middle := (a + b) / 2) < b and b - a > 1e-17 * max(abs(low), abs(high)):
            a, b = (middle, b) if _above(diagonal, off, middle) > k else (a, middle)
        found.append((a + b) / 2)
    return found


def _solve(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solution of a tridiagonal system by elimination with row exchanges."""
    n = len(diagonal)
    rows = [[diagonal[i], off[i] if i < n - 1 else 0.0, 0.0, right[i]] for i in range(n)]
    for i in range(n - 1):
        below = [off[i], diagonal[i + 1], off[i + 1] if i < n - 2 else 0.0, right[i + 1]]
        own = rows[i]
        if abs(below[0]) > abs(own[0]):
            own, below = below, own
        own[0] = own[0] or tiny
        share = below[0] / own[0]
        rows[i], rows[i + 1] = own, [below[1] - share * own[1], below[2] - share * own[2], 0.0, below[3] - share * own[3]]
    x = np.zeros(n + 2)
    for i in range(n - 1, -1, -1):
        x[i] = (rows[i][3] - rows[i][1] * x[i + 1] - rows[i][2] * x[i + 2]) / (rows[i][0] or tiny)
    return x[:n]


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Greatest eigenvalues of a covariance matrix and their unit vectors, as columns.
    Directions without variance are left out."""
    trace = float(np.trace(matrix))
    if not trace > 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, off, mirrors = tridiagonal(matrix / trace)
    values = [e for e in leading_eigenvalues(diagonal, off, most) if e > SURE]
    vectors: list[np.ndarray] = []
    draw = np.random.default_rng(1)
    for k, value in enumerate(values):
        # Iteration can't tell close eigenvalues apart, so their vectors are kept at right angles.
        cluster = [vectors[j] for j in range(k) if values[j] - value < 1e-3]
        x = draw.standard_normal(len(diagonal))
        for _ in range(5):
            for other in cluster * 2:
                x = x - (other @ x) * other
            x /= np.linalg.norm(x)
            x = _solve(diagonal - value, off, x, np.finfo(float).eps)
            x /= np.linalg.norm(x)
        for other in cluster * 2:
            x = x - (other @ x) * other
        vectors.append(x / np.linalg.norm(x))
    out = np.array(vectors).reshape(len(values), len(diagonal)).T
    for k in range(len(mirrors) - 1, -1, -1):
        out[k + 1:] -= 2 * np.outer(mirrors[k], mirrors[k] @ out[k + 1:])
    return np.array(values) * trace, out


def whiten(vectors: DataFrame, components: int = 4, vector: str = "embedding", id_column: str = "vec_id") -> DataFrame:
    """Each vector along the leading principal components, scaled to unit variance.

    Copies of a vector count once in the fit, and every row gets its values.
    Returns for each row and component: the id, ``component`` (from 1, by falling
    variance), ``n`` (distinct vectors), ``deviation`` (sum over dimensions of
    (n * x - sum)**2, with x in steps of 1 / 256; null beyond the range of a long),
    ``whitened``, ``explained`` (share of the variance) and ``identity_error``, the
    greatest difference between the covariance of what was whitened and the
    identity.

    Rows whose vector is null, empty or has an entry that is null or not finite
    are left out, and so are vectors of another length than most have.  Only
    components with variance are returned: none for less than two distinct vectors.
    """
    rows = vectors.select(F.col(id_column).alias("id"), _fixed(vector).alias("x")).where("x is not null")
    distinct = stored(rows.select("x").distinct(), "distinct_vectors")
    lengths = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width, n = lengths or (1, 0)
    fit = distinct.where(F.size("x") == width)

    # Halves of the numbers, so that no partial sum overflows.
    halves = _totals(fit, width, lambda x: np.stack(((x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0))), int)
    sums = [(int(high) << 32) + int(low) for high, low in halves.reshape(-1, 2, width)[0].T] if n else [0] * width
    mean = np.array([s / max(n, 1) for s in sums])
    covariance = _totals(fit, width, lambda x: (x - mean).T @ (x - mean), float) / n if n else np.zeros((width, width))
    values, parts = leading_components((covariance + covariance.T) / 2, components)
    scaled, explained = parts / np.sqrt(values), values / max(np.trace(covariance), 1e-300)

    def product(x: np.ndarray) -> np.ndarray:
        z = (x - mean) @ scaled
        return z.T @ z

    error = float(np.abs(_totals(fit, width, product, float) / n - np.eye(len(values))).max()) if len(values) else 0.0
    wrapped = np.array([(s + 2**63) % 2**64 - 2**63 for s in sums], dtype=np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            if not k or not len(batch):
                continue
            x = _matrix(batch.column("x"), width)
            centred = x - mean
            fits = n * n * (centred**2).sum(axis=1) < LONG
            exact = ((n * x - wrapped) ** 2).sum(axis=1)  # right modulo 2**64 throughout
            again = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(again)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(exact[again], mask=~fits[again]), pa.array((centred @ scaled).ravel()), pa.array(np.tile(explained, len(x))),
            ], ["id", "component", "deviation", "whitened", "explained"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.where(F.size("x") == width)
            .mapInArrow(project, f"id {kind}, component int, deviation long, whitened double, explained double")
            .select(F.col("id").alias(id_column), "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
                    F.lit(error).alias("identity_error")))
