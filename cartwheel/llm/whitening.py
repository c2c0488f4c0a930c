"""Whitening of embeddings: uncorrelated components of unit variance.

Entries are first put on a grid of 1/64. Two passes over the vectors gather the sums of every
dimension and then the scatter matrix of the centred vectors, added up by shuffles of its entries.
Only that matrix, whose size depends on the dimensions alone, is solved outside Spark:

1. Pivoted Cholesky splits the scatter into a factor with one column for each independent direction.
2. One-sided Jacobi rotates pairs of the factor's columns until all are orthogonal. Their squared
   lengths are the eigenvalues, and the columns at unit length are the components. The matrix is not
   squared again, so small eigenvalues keep their digits beside large ones.

- Vectors that are null or hold a null, infinite or NaN entry are left out.
- Vectors of another length than the most frequent one (of equally frequent ones, the longest) are left out.
- Directions without variance, as of constant or repeated dimensions, give no component. One vector, or
  only equal ones, give none at all, and so no rows; an empty table gives an empty result.
- Repeated vectors and ids count as often as they occur. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwheel.llm.corpus import map_batches
from cartwheel.sources.tables import read_table

GRID = 64
COMPONENTS = 32
#: Vectors that one matrix product takes.
ROWS = 4096
#: Doubles hold all whole numbers up to here, so deviations below are exact.
EXACT = 2.0**53


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation of vectors with len(centre) dimensions.

    `centre` is each mean rounded to a whole grid step, and `rest` the mean's difference from it;
    `components` holds unit vectors as columns, by falling eigenvalue.
    """

    n: int
    centre: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float

    def whiten(self, steps: np.ndarray) -> np.ndarray:
        """Whitened values of vectors given as grid steps from `centre`."""
        return (steps - self.rest) @ (self.components / np.sqrt(self.eigenvalues))

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """Exact sums of (n * x - S)^2 over the dimensions; None for one that no long holds."""
        offset = np.rint(self.rest * self.n)
        scaled = steps * self.n - offset
        rough = (scaled**2).sum(1)
        if np.abs(scaled).max(initial=0) < EXACT and rough.max(initial=0) < 2.0**62:
            whole = scaled.astype(np.int64)
            return (whole * whole).sum(1).tolist()
        whole = [sum((int(x) * self.n - int(s)) ** 2 for x, s in zip(row, offset)) for row in steps]
        return [value if value < 2**63 else None for value in whole]


def usable(column: pa.Array) -> np.ndarray:
    """Flags for vectors without null, infinite or NaN entries."""
    bad = pc.invert(pc.fill_null(pc.is_finite(column.flatten().cast(pa.float64())), False))
    owner = np.asarray(pc.list_parent_indices(column))
    out = np.asarray(column.is_valid()).copy()
    out[owner[np.asarray(bad)]] = False
    return out


def _steps(column: pa.Array, centre: np.ndarray) -> np.ndarray:
    """The vectors, all of len(centre) entries, as whole grid steps from `centre`."""
    entries = np.asarray(column.flatten().cast(pa.float64())).reshape(len(column), len(centre))
    return np.floor(entries * GRID) - centre


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The usable vectors of `size` entries, in blocks of at most ROWS."""
    for batch in batches:
        vectors = batch.column("vector")
        lengths = np.asarray(pc.fill_null(pc.list_value_length(vectors), -1))
        kept = batch.filter(pa.array(usable(vectors) & (lengths == size)))
        for at in range(0, len(kept), ROWS):
            yield kept.slice(at, ROWS)


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """(number of vectors, sum of grid steps of each dimension) for the most frequent length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            column = column.filter(pa.array(usable(column)))
            lengths = np.asarray(pc.list_value_length(column))
            for size in np.unique(lengths).tolist():
                same = column.filter(pa.array(lengths == size))
                sums = _steps(same, np.zeros(size)).sum(0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(size + 1, size)), pa.array(np.arange(-1, size)), pa.array(np.append(len(same), sums))],
                    ["size", "at", "total"])

    totals = vectors.transform(map_batches, run, "size long, at long, total double").groupBy("size", "at").agg(
        F.sum("total").alias("total"))
    most = totals.where("at = -1 and size > 0").orderBy(F.desc("total"), F.desc("size")).limit(1).select("size")
    rows = {row.at: row.total for row in totals.join(F.broadcast(most), "size").collect()}
    return int(rows.pop(-1, 0)), np.array([rows[k] for k in range(len(rows))])


def _scatter(vectors: DataFrame, size: int, values) -> np.ndarray:
    """The sum of the outer products of `values` (a function of a column of vectors) with themselves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for block in _blocks(batches, size):
            rows = values(block.column("vector"))
            total = total + rows.T @ rows
        if not np.isscalar(total):
            i, j = np.tril_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "total"])

    entries = vectors.transform(map_batches, run, "i long, j long, total double").groupBy("i", "j").agg(
        F.sum("total").alias("total")).toPandas()
    out = np.zeros((int(entries.i.max() + 1),) * 2)
    out[entries.i, entries.j] = out[entries.j, entries.i] = entries.total
    return out


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor with factor @ factor.T = matrix, with one column for each independent direction.

    Each column starts at the largest variance left. What is left of a dimension counts as rounding
    once it is tiny beside the dimension's own variance, whatever the others' scale.
    """
    left = np.diag(matrix).astype(float)
    least = 16 * len(matrix) * np.finfo(float).eps * left
    factor = np.zeros((len(matrix), 0))
    while (left > least).any():
        pivot = int(np.where(left > least, left, -1).argmax())
        column = (matrix[:, pivot] - factor @ factor[pivot]) / np.sqrt(left[pivot])
        column[least == np.inf] = 0
        factor = np.column_stack([factor, column])
        left = left - column**2
        least[pivot] = np.inf  # done
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The factor after one-sided Jacobi rotations that make its columns orthogonal.

    A sweep meets every pair of columns once, in rounds of separate pairs that rotate together.
    """
    columns = factor.T.copy()  # as rows, which lie together in memory
    count = len(columns) + len(columns) % 2
    if count > len(columns):
        columns = np.vstack([columns, np.zeros(columns.shape[1])])
    seats, half = np.arange(count), count // 2
    worst = 1.0
    for _ in range(60):
        if worst <= 4 * np.finfo(float).eps * np.sqrt(max(1, factor.shape[0])):
            break
        worst = 0.0
        for _ in range(count - 1):
            p, q = seats[:half], seats[half:][::-1]
            a, b = columns[p], columns[q]
            aa, bb, ab = (a * a).sum(1), (b * b).sum(1), (a * b).sum(1)
            size = np.sqrt(aa * bb)
            cosine = np.abs(ab) / np.where(size > 0, size, 1)
            worst = max(worst, cosine.max(initial=0))
            turn = cosine > np.finfo(float).eps
            ratio = (bb - aa) / np.where(turn, 2 * ab, 1)
            tangent = np.where(turn, np.where(ratio >= 0, 1, -1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            cos = (1 / np.hypot(1, tangent))[:, None]
            sin = cos * tangent[:, None]
            columns[p], columns[q] = cos * a - sin * b, sin * a + cos * b
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
    return columns[: factor.shape[1]].T


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit to all usable vectors in the column `vector`."""
    n, sums = _sums(vectors)
    centre = np.rint(sums / max(n, 1))
    rest = (sums - n * centre) / max(n, 1)
    none = Whitening(n, centre, rest, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    if not len(sums):
        return none
    scatter = _scatter(vectors, len(sums), lambda column: _steps(column, centre) - rest)
    columns = orthogonal_columns(pivoted_cholesky(scatter))
    lengths = np.sqrt((columns**2).sum(0))
    order = np.argsort(-lengths, kind="stable")[:components]
    if not len(order):
        return none
    return Whitening(
        n, centre, rest, columns[:, order] / lengths[order], lengths[order] ** 2 / n, float(np.trace(scatter)) / n)


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """The largest difference of the whitened vectors' covariance from the identity, measured on all of them."""
    size = len(fitted.centre)
    scatter = _scatter(vectors, size, lambda column: np.column_stack(
        [np.ones(len(column)), fitted.whiten(_steps(column, fitted.centre))]))
    means = scatter[0, 1:] / fitted.n
    return float(np.abs(scatter[1:, 1:] / fitted.n - np.outer(means, means) - np.eye(len(means))).max())


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened) for every usable vector: its distance from the mean and its components."""
    shared = vectors.sparkSession.sparkContext.broadcast(fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        width = len(fitted.eigenvalues)
        for block in _blocks(batches, len(fitted.centre)):
            steps = _steps(block.column("vector"), fitted.centre)
            values = pa.array(fitted.whiten(steps).ravel())
            ends = pa.array(np.arange(0, len(values) + 1, width) if width else np.zeros(len(block) + 1), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [block.column("vec_id"), pa.array(fitted.deviations(steps), pa.int64()), pa.ListArray.from_arrays(ends, values)],
                ["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "vector").transform(
        map_batches, run, "vec_id long, deviation long, whitened array<double>")


def whitened_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's first components, with the fit's explained variance and measured error."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    fitted = fit_whitening(vectors)
    shares = fitted.eigenvalues / fitted.total_variance if len(fitted.eigenvalues) else []
    error = identity_error(vectors, fitted) if len(shares) else 0.0
    explained = F.array(*(F.lit(float(share)) for share in shares)).cast("array<double>")
    return whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
