"""Whitening of embeddings: vectors moved to their mean and scaled to unit variance along their main directions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.sources.warehouse import stored

#: Vectors are rounded down to multiples of ``1 / GRID``; ``OFFSET`` keeps the resulting integers positive.
GRID, OFFSET = 1024, 100_000
COMPONENTS = 8
#: A vector that makes up more than one in so many rows is joined without moving its rows.
FREQUENT = 1000


def on_grid(vector: Column, grid: int = GRID, offset: int = OFFSET) -> Column:
    """The vector as integers: ``floor(grid * entry) + offset``.

    Null where the vector is null or has an entry that is null, not finite or too
    large for exact integers.
    """
    scaled = F.transform(vector, lambda c: F.lit(float(grid)) * c.cast("double"))
    exact = F.forall(scaled, lambda c: F.coalesce(F.abs(c) < float(1 << 52), F.lit(False)) & ~F.isnan(c))
    return F.when(exact, F.transform(scaled, lambda c: F.floor(c).cast("long") + offset))


@dataclass(frozen=True)
class Whitening:
    """Count, exact sums and mean of the vectors, and their main directions (columns) with the variance along each."""

    n: int
    sums: np.ndarray
    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def spread(self) -> np.ndarray:
        """Which directions have any variance beyond rounding."""
        return self.variances > len(self.mean) * np.finfo(float).eps * max(self.total_variance, 0.0)

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Each row of ``x`` along the directions, in standard deviations; NaN where there is no variance."""
        scale = np.where(self.spread, np.sqrt(np.where(self.spread, self.variances, 1.0)), np.nan)
        return (x - self.mean) @ self.directions / scale

    def deviation(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact sum over the dimensions of (n * x - sums) squared, and where that fits into 64 bits.

        Integers wrap around on the way, which leaves a result that fits exact.
        """
        about = (((x - self.mean) * self.n) ** 2).sum(axis=1)
        away = self.n * x - self.sums
        return (away * away).sum(axis=1), about < 9.2e18


def _vectors(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The batch's vectors as rows of a matrix, and how often each occurs."""
    x = batch.column("x").flatten().to_numpy(zero_copy_only=False)
    return x.reshape(-1, size), batch.column("weight").to_numpy(zero_copy_only=False)


def _summed(distinct: DataFrame, size: int, part: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of the matrices that ``part`` makes of a batch; tasks add up their own batches first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                new = part(*_vectors(batch, size))
                total = new if total is None else total + new
        if total is not None:
            yield pa.record_batch({"i": np.arange(len(total)), "sums": pa.array(list(total), pa.list_(pa.from_numpy_dtype(total.dtype)))})

    parts = distinct.mapInArrow(add, f"i long, sums array<{kind}>").select("i", F.posexplode("sums").alias("j", "sum"))
    # One row per place in the matrix, whatever the number of vectors.
    rows = parts.groupBy("i", "j").agg(F.sum("sum").alias("sum")).toPandas()
    total = np.zeros((rows["i"].max() + 1, rows["j"].max() + 1), rows["sum"].dtype)
    total[rows["i"], rows["j"]] = rows["sum"]
    return total


def fit_whitening(distinct: DataFrame, size: int, components: int = COMPONENTS) -> Whitening:
    """The whitening of distinct integer vectors ``x`` of ``size`` entries that each occur ``weight`` times.

    The covariance is a product of centred matrices in which a vector counts as
    often as it occurs, divided by the number of vectors.
    """
    totals = _summed(distinct, size, lambda x, w: np.concatenate((w @ x, [w.sum()]))[None], "long")[0]
    sums, n = totals[:-1], int(totals[-1])
    mean = np.array([float(Fraction(int(s), n)) for s in sums])

    def squares(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        away = x - mean
        return (away * w[:, None]).T @ away

    covariance = _summed(distinct, size, squares, "double") / n
    variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    largest = np.argsort(-variances, kind="stable")[:components]
    return Whitening(n, sums, mean, directions[:, largest], variances[largest], float(np.trace(covariance)))


def identity_error(distinct: DataFrame, size: int, fitted: Whitening) -> float:
    """How far the whitened vectors' covariance is from the identity: the largest absolute difference of an entry."""
    used = int(fitted.spread.sum())
    if not used:
        return 0.0

    def squares(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        white = fitted.whiten(x)[:, :used]
        return (white * w[:, None]).T @ white

    return float(np.abs(_summed(distinct, size, squares, "double") / fitted.n - np.eye(used)).max())


def whitened_vectors(
    table: DataFrame, vector_col: str, id_col: str, components: int = COMPONENTS, grid: int = GRID, offset: int = OFFSET
) -> DataFrame:
    """One row per vector of a stored table with its whitened coordinates.

    Vectors are put on an integer grid, which makes sums and distances exact.
    Identical ones are grouped, fitted with their count as weight, whitened once
    and joined back to their rows.

    Returns the id column and ``n`` (fitted vectors), ``deviation`` (see
    ``Whitening.deviation``; null beyond 64 bits), ``whitened`` (array of
    ``components`` doubles, or as many as the vectors have entries; null along a
    direction without variance), ``explained`` (array: the share of all
    variance that lies along each direction) and ``identity_error``. Vectors that ``on_grid`` makes null are left out,
    and so are those of another length than most (of equally frequent lengths,
    the longest counts). Ids may repeat or be null. An empty table gives no rows.
    """
    rows = table.select(table[id_col], on_grid(table[vector_col], grid, offset).alias("x")).where("x is not null and size(x) > 0")
    every = stored(rows.groupBy("x").agg(F.count(F.lit(1)).alias("weight")), "vectors")
    lengths = every.groupBy(F.size("x").alias("size")).agg(F.sum("weight").alias("rows"))
    common = lengths.orderBy(F.desc("rows"), F.desc("size")).first()
    result = "x array<long>, weight long, deviation long, whitened array<double>"
    if common is None:
        fitted, size, error = None, 0, 0.0
    else:
        size = common["size"]
        every = every.where(F.size("x") == size)
        fitted = fit_whitening(every, size, components)
        error = identity_error(every, size, fitted)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, weight = _vectors(batch, size)
            deviation, fits = fitted.deviation(x)
            white = fitted.whiten(x)
            flat = pa.array(white.ravel(), from_pandas=True)  # NaN becomes null
            yield pa.record_batch(
                {
                    "x": batch.column("x"),
                    "weight": weight,
                    "deviation": pa.array(deviation, mask=~fits),
                    "whitened": pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1], flat),
                }
            )

    if fitted is None:
        explained, n = [], 0
        white = every.selectExpr("x", "weight", "0L as deviation", "array(0d) as whitened")
    else:
        explained, n = (np.maximum(fitted.variances, 0) / max(fitted.total_variance, 1e-300)).tolist(), fitted.n
        white = stored(every.mapInArrow(apply, result), "whitened")
    # At most FREQUENT vectors can each make up more than one row in so many.
    frequent = F.broadcast(white.where(F.col("weight") * FREQUENT > n))
    others = rows.join(frequent.select("x"), "x", "left_anti").join(white, "x")
    return rows.join(frequent, "x").unionByName(others).select(
        id_col,
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*[F.lit(e) for e in explained]).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
