"""Whitening of embeddings by shifted CholeskyQR.

The centred vectors are the rows of a tall matrix A. Each pass forms the Gram matrix of its rows on
Spark, factors it on the driver, and lets the next pass solve its rows by the triangular factors so far. After two or
three passes the solved columns are orthonormal, and the product R of all factors has A's singular values
and directions, without squaring A's condition number as a plain covariance would. Only matrices of
dimension by dimension travel, never vectors.

Entries are stored as whole numbers on a fixed grid, so that sums and means are exact, however rows are ordered.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import scratch_path

GRID, OFFSET = 1024, 100_000
COMPONENTS = 8
MOST_PASSES = 6
# Vectors that a task turns into one matrix at a time.
ROWS = 4096


@dataclass
class Whitening:
    """Exact sums of the fitted vectors, and the components by falling variance."""

    n: int
    sums: list[int]
    components: np.ndarray  # one unit vector per row
    variances: np.ndarray
    total: float


def on_grid(vectors: DataFrame, id_col: str, vector_col: str, grid: int = GRID, offset: int = OFFSET) -> DataFrame:
    """(id, x) of all complete vectors, each entry c as the whole number floor(grid * c) + offset.

    A null vector, and one with a null, NaN or infinite entry, is left out.
    """
    rows = vectors.select(vectors[id_col].alias("id"), vectors[vector_col].cast("array<double>").alias("c"))
    finite = F.forall("c", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    return rows.where(F.col("c").isNotNull() & finite).select(
        "id", F.transform("c", lambda c: F.floor(grid * c) + offset).alias("x"))


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for whole in batches:
        for k in range(0, whole.num_rows, ROWS):
            batch = whole.slice(k, ROWS)
            yield batch, batch.column("x").flatten().to_numpy().reshape(-1, size)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x - sums / n with a single rounding: the whole part of the mean is taken off first."""
    whole = sums // n
    return (x - whole) - (sums - whole * n) / n


def solve_triangular(rows: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Each row times the inverse of the upper triangular ``r``, column by column."""
    out = np.empty_like(rows)
    for j in range(len(r)):
        out[:, j] = (rows[:, j] - out[:, :j] @ r[:j, j]) / r[j, j]
    return out


def shifted_cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper triangular R with R'R = gram + shift; the shift grows until the factor exists."""
    least = np.finfo(float).eps * max(np.trace(gram), np.finfo(float).tiny)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, least)


def orthogonal_factor(gram_of: Callable[[list[np.ndarray]], np.ndarray], n: int, size: int) -> np.ndarray:
    """The R of A = QR, given the Gram matrix of A's rows after solving them by a list of factors.

    The first factor is shifted, which bounds its condition. Passes end when the solved columns are orthonormal; dependent
    columns never are, and are left with next to no weight in R.
    """
    factors: list[np.ndarray] = []
    eps = np.finfo(float).eps
    for turn in range(MOST_PASSES):
        gram = gram_of(factors)
        if turn and np.abs(gram - np.eye(size)).max() < 16 * size * eps:
            break
        shift = 11 * (n * size + size * (size + 1)) * eps * np.linalg.norm(gram, 2) if not turn else 0.0
        factors.append(shifted_cholesky(gram, shift))
    r = np.eye(size)
    for factor in factors:
        r = factor @ r
    return r


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Fit all rows of (id, x), each x a list of whole numbers of one length; None without rows."""
    sums = vectors.select(F.posexplode("x").alias("k", "v")).groupBy("k").agg(
        F.sum(F.col("v").cast("decimal(20,0)")).alias("s"), F.count("*").alias("n")).orderBy("k").collect()
    if not sums:
        return None
    n, size, total = sums[0].n, len(sums), [int(r.s) for r in sums]
    if any(r.n != n for r in sums):
        raise ValueError("the vectors differ in length")
    exact = np.array(total)

    def gram_of(factors: list[np.ndarray]) -> np.ndarray:
        upper = np.triu_indices(size)

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            gram = np.zeros((size, size))
            for _, x in _matrices(batches, size):
                rows = _centred(x, n, exact)
                for r in factors:
                    rows = solve_triangular(rows, r)
                gram += rows.T @ rows
            if gram.any():
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(gram[upper])], ["cell", "v"])

        # One row per cell of the matrix returns.
        cells = vectors.select("x").mapInArrow(multiply, "cell long, v double").groupBy("cell").agg(F.sum("v")).collect()
        flat = np.zeros(len(upper[0]))
        for cell, v in cells:
            flat[cell] = v
        gram = np.zeros((size, size))
        gram[upper] = flat
        return gram + np.triu(gram, 1).T

    _, singular, directions = np.linalg.svd(orthogonal_factor(gram_of, n, size))
    variances = singular ** 2 / n
    # What rounding leaves of dependent columns is no variance.
    variances[singular <= singular[0] * np.finfo(float).eps * 16 * max(size, isqrt(n))] = 0
    return Whitening(n, total, directions, variances, float(variances.sum()))


def whiten(vectors: DataFrame, model: Whitening, components: int = COMPONENTS) -> DataFrame:
    """(id, deviation, whitened) of each row of (id, x).

    ``whitened`` has the first components' values, scaled to variance 1; a component without variance gives null.
    ``deviation`` is the exact sum of (n * x - sums)^2, null if it doesn't fit a long.
    """
    kind = vectors.schema["id"].dataType.simpleString()
    size, n, exact = len(model.sums), model.n, np.array(model.sums)
    count = min(components, size)
    variances = model.variances[:count]
    known = variances > 0
    axes = model.components[:count].T / np.sqrt(np.where(known, variances, 1))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _matrices(batches, size):
            values = (_centred(x, n, exact) @ axes).ravel()
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, count, np.int32)),
                                             pa.array(values, mask=~np.tile(known, len(x))))
            off = [[n * v - s for v, s in zip(row, model.sums)] for row in x.tolist()] if n * np.abs(x).max() >= 1 << 62 else n * x - exact
            if isinstance(off, list) or size * float(np.abs(off).max()) ** 2 >= 1 << 62:
                long = [sum(int(v) ** 2 for v in row) for row in off]
                square = pa.array([v if v < 1 << 63 else None for v in long], pa.int64())
            else:
                square = pa.array((off ** 2).sum(1))
            yield pa.RecordBatch.from_arrays([batch.column("id"), square, lists], ["id", "deviation", "whitened"])

    return vectors.mapInArrow(project, f"id {kind}, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, model: Whitening, components: int = COMPONENTS) -> float | None:
    """The largest difference between the whitened components' covariance and the identity."""
    used = [k for k in range(min(components, len(model.sums))) if model.variances[k] > 0]
    w = F.col("whitened")
    cells = [F.abs(F.covar_pop(w[i], w[j]) - float(i == j)) for i in used for j in used if i <= j]
    return whitened.agg(F.array_max(F.array(*cells))).first()[0] if cells else None


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = COMPONENTS) -> DataFrame:
    """Every complete embedding on its leading components, with the fit's quality.

    A vector shorter than the longest one lacks entries, so it isn't complete. Without any complete embedding there are no rows.
    """
    stored = spark.read.parquet(os.path.join(data_dir, "embeddings.parquet"))
    folder = scratch_path(spark, "whitening")
    on_grid(stored, "vec_id", "embedding").write.parquet(folder)
    vectors = spark.read.parquet(folder)
    vectors = vectors.where(F.size("x") == vectors.agg(F.max(F.size("x"))).scalar())
    model = fit_whitening(vectors)
    if model is None:
        return vectors.select(
            F.col("id").alias("vec_id"), F.lit(0).alias("component"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("deviation"),
            *(F.lit(0.0).alias(c) for c in ("whitened", "explained", "identity_error"))).limit(0)
    found = whiten(vectors, model, components)
    error = identity_error(found, model, components)
    shares = F.array(*(F.lit(float(v / model.total) if model.total else None).cast("double") for v in model.variances[:components]))
    return found.select("id", "deviation", F.posexplode("whitened").alias("k", "whitened")).select(
        F.col("id").alias("vec_id"), (F.col("k") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        "whitened", shares[F.col("k")].alias("explained"), F.lit(error).cast("double").alias("identity_error"))
