"""Whitening of embeddings: uncorrelated components of equal spread.

Spark reduces the vectors to their sums and to their scatter around the mean, a
matrix whose size depends on the number of dimensions alone.  The matrix is
factored by Cholesky's method with pivoting, and Jacobi rotations make the
columns of the factor orthogonal.  Their squared norms are the eigenvalues,
and the columns of norm one are the components.

Entries are taken in steps of 1/256, so that sums are exact, and equal vectors
count once, so that copies don't draw the components towards themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.session import work_dir

N_COMPONENTS = 4
STEPS = 256
#: Larger entries have no exact number of steps as a double.
LARGEST = 2.0**53 / STEPS


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the vectors it was fitted on, in steps of 1/256."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    total: float
    identity_error: float


def steps(vector: Column) -> Column:
    """Entries as whole steps, rounded down; null for a vector that holds an entry without a finite value."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def _rows(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows


def _numbered(matrix: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"row": pa.array(np.arange(len(matrix)), pa.int32()), "numbers": list(matrix)})


def _add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: the sum of all vectors of numbers that share a row number."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for row, numbers in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            sums[row] = sums.get(row, 0) + numbers.values.to_numpy()
    yield pa.RecordBatch.from_pydict({"row": pa.array(sums, pa.int32()), "numbers": list(sums.values())}) if sums else (
        _numbered(np.zeros((0, 0)))
    )


def scatter(vectors: DataFrame, mean: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Sum over all vectors of the products of their coordinates along ``axes``, seen from the mean."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((axes.shape[1],) * 2)
        for batch in batches:
            centred = (_rows(batch.column(0), len(mean)) - mean) @ axes
            total += centred.T @ centred
        yield _numbered(total)

    shape = "row int, numbers array<double>"
    summed = vectors.select("steps").mapInArrow(partial, shape).repartition("row").mapInArrow(_add_rows, shape)
    matrix = np.zeros((axes.shape[1],) * 2)
    for row in summed.collect():
        matrix[row.row] = row.numbers
    return matrix


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor F with F F' = matrix, triangular in the order of its pivots, with as many columns as the rank."""
    rest, columns = matrix.copy(), []
    least = len(matrix) * np.finfo(float).eps * matrix.diagonal().max(initial=0)
    while len(columns) < len(matrix):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        columns.append(column)
        rest -= np.outer(column, column)
        rest[pivot] = rest[:, pivot] = 0
    return np.array(columns).reshape(-1, len(matrix)).T


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The factor's columns, rotated in pairs until all are orthogonal; longest first.

    Every round turns disjoint pairs at once, and a sweep brings all pairs together.
    """
    rank = factor.shape[1]
    columns = np.vstack([factor.T, np.zeros((rank % 2, len(factor)))])
    order = np.arange(len(columns))
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(columns) - 1):
            left, right = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            a, b = columns[left], columns[right]
            aa, bb, ab = (a * a).sum(1), (b * b).sum(1), (a * b).sum(1)
            angle = np.abs(ab) / np.maximum(np.sqrt(aa * bb), np.finfo(float).tiny)
            worst = max(worst, float(angle.max()))
            ratio = (bb - aa) / np.where(ab == 0, 1, 2 * ab)
            tangent = np.where(ab == 0, 0, np.copysign(1, ratio) / (np.abs(ratio) + np.hypot(1, ratio)))
            cosine = 1 / np.hypot(1, tangent)
            sine = cosine * tangent
            columns[left] = cosine[:, None] * a - sine[:, None] * b
            columns[right] = sine[:, None] * a + cosine[:, None] * b
            order[1:] = np.roll(order[1:], 1)
        if worst < 1e-15 * len(factor):
            break
    longest = np.argsort(-(columns * columns).sum(1), kind="stable")[:rank]
    return columns[longest].T


def fit_whitening(vectors: DataFrame, column: str = "embedding", count: int = N_COMPONENTS) -> Whitening | None:
    """Mean, components and eigenvalues of the distinct vectors; None without any usable vector.

    There are fewer than ``count`` components if the vectors span fewer dimensions.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "whitening")
    vectors.select(steps(F.col(column)).alias("steps")).filter("steps IS NOT NULL").distinct().write.parquet(folder)
    distinct = spark.read.parquet(folder)
    n, width = distinct.agg(F.count("*"), F.max(F.size("steps"))).first()
    if not n:
        return None

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = _rows(batch.column(0), width).sum(0)
            yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(width), pa.int32()), "part": total})

    sums = np.zeros(width, np.int64)
    for row in distinct.mapInArrow(partial, "place int, part bigint").groupBy("place").agg(F.sum("part").alias("total")).collect():
        sums[row.place] = row.total

    covariance = scatter(distinct, sums / n, np.eye(width)) / n
    columns = orthogonal_columns(pivoted_cholesky(covariance))[:, :count]
    norms = np.sqrt((columns * columns).sum(0))
    components = columns / norms
    spread = scatter(distinct, sums / n, components / norms) / n
    error = float(np.abs(spread - np.eye(len(spread))).max(initial=0))
    return Whitening(n, sums, components, norms**2, float(covariance.trace()), error)


def whiten(vectors: DataFrame, fit: Whitening, column: str = "embedding") -> DataFrame:
    """Rows with their coordinates ``whitened`` and their squared distance from the mean, ``deviation``.

    The distance is the exact sum of (n x - S)^2 over all dimensions, for x in steps, n vectors
    fitted and their sum S; it is null where it exceeds a long.  Rows whose vector is null or
    holds an entry that is null, not finite or beyond 2^45 are left out.  Shorter vectors end in
    zeros; entries past those of the fit are ignored.  Repeated rows stay, and other columns pass
    through; those named whitened or deviation are replaced.
    """
    mean, scaled = fit.sums / fit.n, fit.components / np.sqrt(fit.eigenvalues)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch.column(1), len(mean))
            apart = fit.n * x - fit.sums
            fits_long = (apart.astype(float) ** 2).sum(1) < 2.0**63
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(list((x - mean) @ scaled), pa.list_(pa.float64())),
                    pa.array((apart * apart).sum(1), pa.int64(), mask=~fits_long),
                ],
                ["vector", "whitened", "deviation"],
            )

    others = [name for name in vectors.columns if name not in ("whitened", "deviation")]
    cut = F.slice(steps(F.col(column)), 1, len(mean))
    rows = vectors.select(F.struct(*others).alias("vector"), cut.alias("steps")).filter("steps IS NOT NULL")
    schema = rows.select("vector").schema.add("whitened", T.ArrayType(T.DoubleType())).add("deviation", T.LongType())
    return rows.mapInArrow(project, schema).select("vector.*", "whitened", "deviation")


def whitening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four whitened coordinates of every embedding, a row for each, with the quality of the fit."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    fit = fit_whitening(vectors)
    if fit is None:
        fit = Whitening(1, np.zeros(1, np.int64), np.zeros((1, 0)), np.zeros(0), 1.0, 0.0)
    explained = F.array(*[F.lit(float(value / fit.total)) for value in fit.eigenvalues]).cast("array<double>")
    coordinates = whiten(vectors, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return coordinates.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, "place").alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )
