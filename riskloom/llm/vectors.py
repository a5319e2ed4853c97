"""Embedding vectors as matrices of whole numbers, so that sums and distances are exact."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_vectors(table: DataFrame, vector: str, scale: int, limit: Callable[[int], float]) -> tuple[DataFrame, int]:
    """``table`` with floor(scale * entry) for every entry of ``vector``, as longs,
    and the common length of the vectors.

    Rows go whose vector is null or holds null, non-finite or, once scaled, numbers
    of ``limit(length)`` or more, which exact sums could not hold. Vectors shorter than
    the longest get zeros behind them, so that none is lost.
    """
    def scaled(entry: Column) -> Column:
        return entry.cast("double") * scale

    # NaN counts as greater than any number, so one comparison finds it too.
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    table = table.where(F.col(vector).isNotNull()).where(finite)
    length = table.agg(F.max(F.size(vector))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0).cast("long"), F.greatest(F.lit(length) - F.size(vector), F.lit(0)))
    small = F.forall(vector, lambda c: F.abs(scaled(c)) < limit(length))
    whole = F.concat(F.transform(vector, lambda c: F.floor(scaled(c))), zeros)
    return table.where(small).withColumn(vector, whole), length


def matrix(column: pa.ListArray, length: int) -> np.ndarray:
    """The vectors of one Arrow column as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), length)


def column_of(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as one Arrow column of lists."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(ends, rows.ravel())
