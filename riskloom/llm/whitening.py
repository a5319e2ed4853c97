"""Whitening of embeddings: uncorrelated components of equal variance.

Spark sums the products of centred vectors into one scatter matrix, whose size
depends on the vectors' length alone. Its pivoted Cholesky factor is made
orthogonal by one-sided Jacobi rotations: the squared norms of the rotated columns
are the eigenvalues of the covariance, their directions the components. Rotating the
factor rather than the covariance keeps small eigenvalues accurate beside large ones.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .vectors import column_of, matrix, whole_vectors

EPSILON = np.finfo(float).eps
# Rotations double the number of right digits per sweep once columns are nearly
# orthogonal; a matrix that takes more sweeps than this holds no usable numbers.
SWEEPS = 100


@dataclass(frozen=True)
class Whitening:
    n: int                     # distinct vectors that were fitted
    sums: tuple[int, ...]      # their sum per dimension
    variances: np.ndarray      # of each component, falling
    components: np.ndarray     # one unit vector per row
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x less the mean; the difference is taken in whole numbers while these fit."""
        whole = np.array([total // self.n for total in self.sums], dtype=np.int64)
        rest = np.array([total % self.n for total in self.sums], dtype=np.int64)
        near = x - whole
        if np.abs(near).max(initial=0) < 2 ** 62 // self.n:
            return (near * self.n - rest) / self.n
        return near - rest / self.n

    def deviations(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum of (n * x - sum)^2 over the dimensions of each row, and whether a long holds it.

        Whole numbers wrap around at 2^64, so a sum that fits is exact even if its
        parts do not fit.
        """
        sums = np.array([total % 2 ** 64 for total in self.sums], dtype=np.uint64)
        apart = x.astype(np.uint64) * np.uint64(self.n) - sums
        fits = (self.centred(x) ** 2).sum(axis=1) * float(self.n) ** 2 < 2.0 ** 63
        return (apart * apart).sum(axis=1, dtype=np.uint64).astype(np.int64), fits

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components.T / np.sqrt(self.variances)


def _sum_vectors(vectors: DataFrame, length: int) -> tuple[int, ...]:
    """Exact sum per dimension."""
    def partial(batches):
        total = np.zeros(length, dtype=object)
        for batch in batches:
            x = matrix(batch.column(0), length)
            total += (x >> 32).sum(axis=0).astype(object) * 2 ** 32 + (x & 0xFFFFFFFF).sum(axis=0).astype(object)
        yield pa.RecordBatch.from_pydict({"sums": [[str(value) for value in total]]})

    sums = (vectors.mapInArrow(partial, "sums array<string>").select(F.posexplode("sums").alias("at", "part"))
            .groupBy("at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")))
    return tuple(int(row.total) for row in sums.orderBy("at").collect())


def _sum_products(vectors: DataFrame, length: int, width: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of y y^T over the vectors, where y = change(x) has ``width`` entries."""
    upper = np.triu_indices(width)

    def partial(batches):
        total = np.zeros((width, width))
        for batch in batches:
            y = change(matrix(batch.column(0), length))
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([column_of(total[upper][None])], ["products"])

    sums = (vectors.mapInArrow(partial, "products array<double>").select(F.posexplode("products").alias("at", "part"))
            .groupBy("at").agg(F.sum("part").alias("total")))
    found = sums.toPandas()
    products = np.zeros((width, width))
    products[upper[0][found["at"]], upper[1][found["at"]]] = found["total"]
    return products + np.triu(products, 1).T


def triangular_factor(square: np.ndarray) -> np.ndarray:
    """L with L L^T = ``square``, by Cholesky steps on the largest diagonal entry left.

    A dimension that the earlier ones determine, but for rounding, gives no column.
    """
    own = np.diag(square)
    left = own.copy()
    factor = np.zeros((len(square), 0))
    while True:
        left[left <= 16 * len(square) * EPSILON * own] = 0
        if not left.any():
            return factor
        pivot = int(left.argmax())
        column = (square[:, pivot] - factor @ factor[pivot]) / np.sqrt(left[pivot])
        column[left == 0] = 0
        factor = np.column_stack([factor, column])
        left -= column ** 2
        left[pivot] = 0


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` with its columns rotated in pairs until all are orthogonal.

    Each step turns disjoint pairs at once; the seats then move on by one, as in a
    tournament, so that a sweep meets every pair.
    """
    turned = np.column_stack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    seats = np.arange(turned.shape[1])
    for _ in range(SWEEPS):
        settled = True
        for _ in range(len(seats) - 1):
            first, second = seats[:len(seats) // 2], seats[:len(seats) // 2 - 1:-1]
            a, b = turned[:, first], turned[:, second]
            norm_a, norm_b, product = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            skewed = np.abs(product) > len(factor) * EPSILON * np.sqrt(norm_a) * np.sqrt(norm_b)
            if skewed.any():
                settled = False
                ratio = (norm_b - norm_a)[skewed] / (2 * product[skewed])
                tangent = np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio))
                cosine = 1 / np.hypot(1, tangent)
                a, b = a[:, skewed], b[:, skewed]
                turned[:, first[skewed]] = cosine * (a - tangent * b)
                turned[:, second[skewed]] = cosine * (tangent * a + b)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if settled:
            return turned[:, :factor.shape[1]]
    raise ArithmeticError("the columns did not become orthogonal")


def whiten_vectors(table: DataFrame, n_components: int = 4, vector: str = "embedding", key: str = "vec_id",
                   scale: int = 256) -> DataFrame:
    """key, component, n, deviation, whitened, explained, identity_error: every vector
    on the ``n_components`` directions of largest variance, scaled to variance 1.

    Vectors count in steps of 1 / ``scale``. The directions are fitted to the distinct
    ones, so that copies don't pull them. n is their number; deviation is n^2 times the
    squared distance from their mean (null if beyond a long), explained the component's
    share of all variance, identity_error how far the covariance of the whitened fit is
    from the identity.

    Rows with a null vector or null or non-finite entries go; shorter vectors end in
    zeros. Repeated rows give repeated results, rows without key keep a null key. There
    are fewer components if the vectors span fewer directions, and no rows if all are equal.
    """
    vectors, length = whole_vectors(table.select(F.col(key).alias("key"), F.col(vector).alias("x")), "x", scale,
                                    lambda length: 2.0 ** 62)
    result = f"`{key}` {table.schema[key].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double"
    fit = materialize(vectors.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    if n == 0 or length == 0:
        return table.sparkSession.createDataFrame([], f"{result}, identity_error double")

    mean = Whitening(n, _sum_vectors(fit, length), np.array([]), np.array([]), 0.0)
    covariance = _sum_products(fit, length, length, mean.centred) / n
    turned = orthogonal_columns(triangular_factor(covariance))
    variances = (turned ** 2).sum(axis=0)
    best = np.argsort(-variances, kind="stable")[:n_components]
    model = Whitening(n, mean.sums, variances[best], (turned[:, best] / np.sqrt(variances[best])).T, float(np.trace(covariance)))
    width = len(best)
    error = float(np.abs(_sum_products(fit, length, width, model.whiten) / n - np.eye(width)).max(initial=0))

    def apply(batches):
        for batch in batches:
            x = matrix(batch.column(1), length)
            deviations, fits = model.deviations(x)
            rows = np.repeat(np.arange(len(x)), width)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), n)),
                pa.array(deviations[rows], mask=~fits[rows]),
                pa.array(model.whiten(x).ravel()),
                pa.array(np.tile(model.variances / model.total_variance, len(x)))],
                [key, "component", "n", "deviation", "whitened", "explained"])

    return vectors.mapInArrow(apply, result).withColumn("identity_error", F.lit(error))
