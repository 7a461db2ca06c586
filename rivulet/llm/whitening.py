"""Embeddings whitened onto their strongest components.

The covariance is summed up by Spark in whole numbers, so it does not depend on how rows are dealt out. Its strongest
eigenvectors come from contour integration: a sum over a few points of a circle around a range of eigenvalues, each with
one solve of the shifted covariance, filters a block of vectors down to the components in that range, and a small
eigenvalue problem in their span separates them. Counting the signs of pivots on both sides of the range tells how many
there must be, so none is missed. Spark's driver holds the covariance alone, whose size is that of the vectors squared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.text import bound_batches, written
from rivulet.session import read_table

#: Components found together in one contour, and points on its half circle.
PER_CONTOUR, POINTS = 8, 16
#: Filtering and separating is repeated until the components stand still, or this often; then with a larger block.
ROUNDS = 12


class Whitening(NamedTuple):
    """What was learnt from the distinct vectors: their number and sums, eigenvalues and vectors, and two checks."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float


def quantised(vector: Column, steps: int = 256) -> Column:
    """The entries as whole numbers of 1/``steps``, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + F.lit(0).cast("long"))


def is_finite(vector: Column) -> Column:
    """Whether a vector is not null and all its entries are finite numbers."""
    good = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return F.coalesce(F.forall(vector, good), F.lit(False))


def _exact(largest: int) -> type:
    """The fastest number type that holds every whole number up to ``largest``."""
    return np.float64 if largest < 1 << 53 else np.int64 if largest < 1 << 63 else object


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _largest(x: np.ndarray) -> int:
    return max(abs(int(x.max())), abs(int(x.min()))) if x.size else 0


def _summed(vectors: DataFrame, cells: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Whole-number sums over all vectors of what ``cells`` makes of a block of them: the same few cells for each."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = np.array([int(v) for v in cells(_matrix(batch.column(0))).ravel()], object)
                total = part if total is None else total + part
        if total is not None:
            digits = pa.array([str(v) for v in total], pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), digits], names=["cell", "part"])

    parts = vectors.mapInArrow(partial, "cell int, part string")
    sums = parts.groupBy("cell").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).orderBy("cell")
    return [int(row.total) for row in sums.collect()]


def fit(vectors: DataFrame, column: str, components: int) -> Whitening:
    """Learn the strongest components of the distinct vectors in an array column of whole numbers.

    Vectors must be equally long. Components that explain nothing beyond rounding are left out, so few distinct
    vectors give fewer than asked for, and an empty table none.
    """
    bound_batches(vectors.sparkSession)
    distinct = written(vectors.select(F.col(column).alias("x")).distinct(), "distinct-vectors")
    n = distinct.count()
    if n == 0:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    sums = _summed(distinct, lambda x: x.astype(_exact(_largest(x) * len(x))).sum(axis=0))
    width = len(sums)
    centre = [round(Fraction(s, n)) for s in sums]

    def products(x: np.ndarray) -> np.ndarray:
        x = x.astype(object if max(_largest(x), *map(abs, centre)) >= 1 << 62 else np.int64) - np.array(centre)
        x = x.astype(_exact(_largest(x) ** 2 * len(x)))
        return x.T @ x

    rest = [s - n * c for s, c in zip(sums, centre)]
    total = np.array(_summed(distinct, products), object).reshape(width, width)
    covariance = ((n * total - np.outer(np.array(rest, object), np.array(rest, object))) / n ** 2).astype(float)
    trace = float(np.trace(covariance))
    if trace == 0:
        return Whitening(n, sums, np.zeros(0), np.zeros((width, 0)), np.zeros(0), 0.0)
    values, basis = strongest_components(covariance, min(components, width))
    scaled = basis / np.sqrt(values)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max()
    return Whitening(n, sums, values, basis, values / trace, float(error))


def strongest_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    Each vector's largest entry is positive. Eigenvalues of no more than rounding size are left out.
    """
    scale = float(np.trace(matrix))
    matrix = matrix / scale
    diagonal, beside = _tridiagonal(matrix)
    above = lambda shift: _count_above(diagonal, beside, shift)
    wanted = min(wanted, above(len(matrix) * np.finfo(float).eps * 8))
    top, values, vectors = 1.0 + 1e-9, [], []
    while len(values) < wanted:
        bottom = _gap_below(above, min(wanted, len(values) + PER_CONTOUR))
        found = _within(matrix, bottom, top, above(bottom) - above(top))
        values += list(found[0])
        vectors.append(found[1])
        top = bottom
    basis = np.hstack(vectors)[:, :wanted] if vectors else np.zeros((len(matrix), 0))
    signs = np.sign(basis[np.abs(basis).argmax(axis=0), range(basis.shape[1])])
    return np.array(values[:wanted]) * scale, basis * signs


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared side diagonal of a similar tridiagonal matrix, by reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size > 0:
            a[k + 1:] -= np.outer(2 / size * v, v @ a[k + 1:])
            a[:, k + 1:] -= np.outer(a[:, k + 1:] @ v, 2 / size * v)
    return np.diag(a).copy(), np.diag(a, 1) ** 2


def _count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix."""
    count, pivot = 0, 1.0
    for entry, side in zip(diagonal, [0.0, *beside]):
        pivot = entry - shift - side / pivot
        pivot = pivot or -1e-300
        count += pivot > 0
    return count


def _gap_below(above: Callable[[float], int], count: int) -> float:
    """A point between the ``count``-th largest eigenvalue and the next smaller one; equal ones stay together."""
    low, high = -1e-9, 1.0 + 1e-9
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if above(middle) >= count else (low, middle)
    inside = low - 1e-12
    held, bottom = above(inside), -1.0
    top = inside
    for _ in range(40):
        middle = (bottom + top) / 2
        bottom, top = (middle, top) if above(middle) > held else (bottom, middle)
    return (inside + top) / 2


def _within(matrix: np.ndarray, bottom: float, top: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All ``count`` eigenvalues between two bounds, falling, with their eigenvectors."""
    size = len(matrix)
    centre, radius = (bottom + top) / 2, (top - bottom) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = radius * np.exp(1j * np.pi / 2 * (1 - nodes))
    inverses = [np.linalg.inv((centre + turn) * np.eye(size) - matrix) for turn in turns]
    filtered = lambda block: sum(w / 2 * (turn * (inverse @ block)).real for w, turn, inverse in zip(weights, turns, inverses))
    noise, columns = np.random.default_rng(0).standard_normal((size, size)), min(size, 2 * count + 4)
    while True:
        block, best, least = noise[:, :columns], None, np.inf
        for _ in range(ROUNDS):
            span = np.linalg.qr(filtered(block))[0]
            values, small = np.linalg.eigh(span.T @ matrix @ span)
            block = span @ small
            inside = np.flatnonzero((values > bottom) & (values <= top))[::-1]
            if len(inside) != count:
                continue
            left = np.abs(matrix @ block[:, inside] - block[:, inside] * values[inside]).max()
            if left >= least / 2:
                break
            best, least = (values[inside], block[:, inside]), left
        if least < 1e-13:
            return best
        if columns == size:
            raise ArithmeticError(f"{count} components expected between {bottom} and {top}, not all were found")
        columns = min(size, 2 * columns)


def whiten(df: DataFrame, keys: list[str], column: str, model: Whitening) -> DataFrame:
    """Per row and component: ``keys``, component (from 1), deviation and whitened.

    ``deviation`` is the squared distance from the mean, times the squared number of distinct vectors; exact, and null
    where a long integer can't hold it.
    """
    mean = np.array([s / model.n for s in model.sums]) if model.n else np.zeros(0)
    scaled = model.vectors / np.sqrt(model.values)
    count = len(model.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not count:
                continue
            x = _matrix(batch.column(len(keys)))
            largest = model.n * _largest(x) + max(map(abs, model.sums))
            kind = _exact(largest ** 2 * len(model.sums))
            off = model.n * x.astype(kind) - np.array(model.sums, object).astype(kind)
            deviation = [v if v < 1 << 63 else None for v in map(int, (off * off).sum(axis=1))]
            rows = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(i).take(pa.array(rows)) for i in range(len(keys))],
                 pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                 pa.array(deviation, pa.int64()).take(pa.array(rows)), pa.array(((x - mean) @ scaled).ravel())],
                names=[*keys, "component", "deviation", "whitened"])

    bound_batches(df.sparkSession)
    rows = df.select(*[F.col(f"`{name}`") for name in [*keys, column]])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:len(keys)])
    return rows.mapInArrow(project, f"{fields}, component int, deviation bigint, whitened double")


def whitened_embeddings(spark: SparkSession, root: str, components: int = 4) -> DataFrame:
    """Every embedding on the strongest components of all distinct ones, each with unit variance.

    Vectors that are null or hold null or infinite entries are left out, as are those of another length than most
    (of equally frequent lengths, the greatest counts).
    """
    found = read_table(spark, root, "embeddings").where(is_finite(F.col("embedding")))
    found = found.select("vec_id", quantised(F.col("embedding")).alias("x"))
    length = found.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).head()
    found = found.where(F.size("x") == (length[0] if length else 0))
    model = fit(found, "x", components)
    explained = F.array(*[F.lit(float(v)) for v in model.explained]) if len(model.explained) else F.array().cast("array<double>")
    return whiten(found, ["vec_id"], "x", model).select(
        "vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("component") - 1).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
