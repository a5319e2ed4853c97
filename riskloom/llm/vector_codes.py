"""Vectors as short codes: each part of a vector is replaced by its nearest codebook entry.

The codebooks are fitted by Lloyd rounds over all vectors. Spark holds the assigned
entry and its exact distance with every vector; the codebooks, whose size depends on
the parameters alone, travel with the tasks. Between two rounds most entries stop
moving. A part whose entry stayed fixed already knows that no other fixed entry is nearer, so
it is compared with the moved entries only; the others are compared with all.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import broadcast_if_small
from ..session import materialize
from .vectors import column_of, matrix, whole_vectors


def squared_distances(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector (rows) to every entry (columns)."""
    peak = max(np.abs(vectors).max(initial=0), np.abs(entries).max(initial=0))
    # Doubles hold whole numbers up to 2^53 exactly and multiply much faster.
    number = float if 4 * vectors.shape[1] * float(peak) ** 2 < 2 ** 53 else np.int64
    a, b = vectors.astype(number), entries.astype(number)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def nearest(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each vector's nearest entry, the lower index of equals."""
    distances = squared_distances(vectors, entries)
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(vectors)), best]


def reassign(vectors: np.ndarray, entries: np.ndarray, moved: np.ndarray, assigned: np.ndarray,
             distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``nearest`` for vectors whose nearest entry was known before some entries moved."""
    assigned, distance = assigned.copy(), distance.copy()
    lost = moved[assigned]
    if lost.any():
        assigned[lost], distance[lost] = nearest(vectors[lost], entries)
    active = np.flatnonzero(moved)
    if len(active) and not lost.all():
        held = np.flatnonzero(~lost)
        best, near = nearest(vectors[held], entries[active])
        best = active[best]
        wins = (near < distance[held]) | ((near == distance[held]) & (best < assigned[held]))
        assigned[held[wins]], distance[held[wins]] = best[wins], near[wins]
    return assigned, distance


def _assign(state: DataFrame, books: np.ndarray, moved: np.ndarray, length: int) -> DataFrame:
    """``state`` with every part assigned to the books; parts without an entry yet are compared with all."""
    parts, _, width = books.shape

    def assign(batches):
        for batch in batches:
            x = matrix(batch.column("x"), length)
            entries, distances = np.zeros((2, len(x), parts), dtype=np.int64)
            known = batch.schema.get_field_index("entries") >= 0
            for part in range(parts):
                own = x[:, part * width:(part + 1) * width]
                if known:
                    found = reassign(own, books[part], moved[part], matrix(batch.column("entries"), parts)[:, part],
                                     matrix(batch.column("distances"), parts)[:, part])
                else:
                    found = nearest(own, books[part])
                entries[:, part], distances[:, part] = found
            yield pa.RecordBatch.from_arrays([batch.column("kept"), batch.column("x"), column_of(entries.astype(np.int32)),
                                              column_of(distances)], ["kept", "x", "entries", "distances"])

    kept = state.schema["kept"].dataType.simpleString()
    return state.mapInArrow(assign, f"kept {kept}, x array<int>, entries array<int>, distances array<long>")


def _means(state: DataFrame, books: np.ndarray, length: int) -> np.ndarray:
    """The books with each entry replaced by the mean of its parts, rounded down; unused entries stay."""
    parts, size, width = books.shape

    def partial(batches):
        # The last column counts the parts.
        sums = np.zeros((parts * size, width + 1), dtype=np.int64)
        for batch in batches:
            x = matrix(batch.column("x"), length).astype(np.int64).reshape(-1, parts, width)
            slots = matrix(batch.column("entries"), parts) + np.arange(parts) * size
            np.add.at(sums, slots.ravel(), np.concatenate([x, np.ones((len(x), parts, 1), dtype=np.int64)], axis=2)
                      .reshape(-1, width + 1))
        used = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used), column_of(sums[used])], ["slot", "sums"])

    totals = (state.select("x", "entries").mapInArrow(partial, "slot long, sums array<long>")
              .select("slot", F.posexplode("sums").alias("at", "part"))
              .groupBy("slot", "at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")))
    sums: dict[int, dict[int, int]] = {}
    for row in totals.collect():
        sums.setdefault(row.slot, {})[row["at"]] = int(row.total)
    means = books.copy()
    for slot, total in sums.items():
        means[slot // size, slot % size] = [total[at] // total[width] for at in range(width)]
    return means


def compress_vectors(table: DataFrame, vector: str = "embedding", key: str = "vec_id", label: str = "label",
                     parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> DataFrame:
    """key, label, code, error, label_error, codebooks_sha256 of every vector.

    Vectors count in steps of 1 / ``scale`` and are cut into ``parts`` equal parts. The
    codebook of a position starts as that part of the first ``entries`` (256 at most)
    vectors by key; each round assigns every part to its nearest entry and moves the
    entries to the mean of their parts. code lists the entries' indexes, two hex digits
    each; error is the squared distance between vector and code, label_error its sum over
    all rows with the same label.

    Rows with a null vector or null or non-finite entries go, and so do entries too large
    for squared distances in a long. Shorter vectors, and lengths that the parts don't
    divide, end in zeros. Null labels count as equal, rows without key come last, repeated
    rows count as often as they occur.
    """
    kept = F.struct(F.col(key).alias("key"), F.col(label).alias("label"))
    vectors, length = whole_vectors(table.select(kept.alias("kept"), F.col(vector).alias("x")), "x", scale,
                                    lambda length: 2.0 ** 30 / math.sqrt(max(length, 1)))
    padding = [0] * (-length % parts) or ([0] * parts if length == 0 else [])
    length += len(padding)
    if padding:
        vectors = vectors.withColumn("x", F.concat("x", F.array(*[F.lit(0).cast("long")] * len(padding))))
    vectors = vectors.withColumn("x", F.col("x").cast("array<int>"))
    first = vectors.orderBy(F.col("kept.key").asc_nulls_last(), "x").limit(entries).select("x").collect()
    books = np.array([row.x for row in first], dtype=np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)

    state = vectors
    moved = np.ones(books.shape[:2], dtype=bool)
    for number in range(rounds if first else 0):
        state = materialize(_assign(state, books, moved, length), f"vector-codes-{number}")
        means = _means(state, books, length)
        moved = (means != books).any(axis=2)
        books = means
        if not moved.any():
            break
    listed = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    digits = F.array_join(F.transform("entries", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "")
    coded = materialize(_assign(state, books, moved, length).select(
        F.col("kept.key").alias(key), F.col("kept.label").alias("label"), digits.alias("code"),
        F.aggregate("distances", F.lit(0).cast("long"), lambda total, distance: total + distance).alias("error")),
        "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return (coded.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("same"))).drop("same")
            .withColumn("codebooks_sha256", F.lit(listed)))
