"""Compress vectors to short codes: one codebook entry for each part of a vector.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in the codebook of its place.  Codebooks are trained by ball
k-means.  The parts assigned to an entry form its ball.  After an entry has moved,
its ball's radius tells which other entries can have come nearer to any of its
parts (its neighbours).  A part that lies within half the distance to the nearest
neighbour is in the stable core and needs no work.  Any other part lies in a ring
around its entry, and only the neighbours up to that ring's distance are tried.

All arithmetic is on integers, so results do not depend on how rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import materialize

#: Components become integers in steps of 1 / STEPS.
STEPS = 256
#: Largest component: within it, distances and sums of whole vectors fit in 64 bits.
LARGEST = 2.0**16


class Codebooks:
    """The entries of every part's codebook, and what is known about their balls."""

    def __init__(self, entries: np.ndarray, radii: np.ndarray):
        """``entries``: integers by part, entry and place within the part.
        ``radii``: for each entry, a bound on the distance of the parts that are
        assigned to it."""
        self.entries, self.radii = entries, radii
        apart = ((entries[:, :, None, :] - entries[:, None, :, :]) ** 2).sum(axis=3)
        itself = np.arange(entries.shape[1])
        apart[:, itself, itself] = -1  # first in its own order
        #: Each entry's fellows from near to far, and their squared distances.
        self.order = np.argsort(apart, axis=2, kind="stable")[:, :, 1:]
        self.apart = np.take_along_axis(apart, self.order, axis=2)
        #: How many of them are neighbours: nearer than twice the radius.
        self.neighbours = (self.apart <= 4 * radii[:, :, None] ** 2).sum(axis=2)

    def assign(self, part: int, values: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every row of ``values`` (ties to the lower one) and
        its squared distance, given the entry ``own`` that it is assigned to."""
        entries, order, apart = self.entries[part], self.order[part], self.apart[part]
        far = ((values - entries[own]) ** 2).sum(axis=1)
        best, least = own.copy(), far.copy()
        rows, rank = np.arange(len(own)), 0
        while True:
            # By the triangle inequality, an entry as near as its own lies within twice that distance.
            rows = rows[self.neighbours[part][own[rows]] > rank]
            rows = rows[apart[own[rows], rank] <= 4 * far[rows]] if len(rows) else rows
            if len(rows) == 0:
                return best, least
            other = order[own[rows], rank]
            distance = ((values[rows] - entries[other]) ** 2).sum(axis=1)
            nearer = (distance < least[rows]) | ((distance == least[rows]) & (other < best[rows]))
            best[rows[nearer]], least[rows[nearer]] = other[nearer], distance[nearer]
            rank += 1

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _assigned(books: Codebooks):
    """Rows with the code that ``books`` gives them and the squared distance from it."""
    parts, _, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(2).flatten().to_numpy().astype(np.int64).reshape(-1, parts, width)
            before = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).astype(np.int64)
            # Before the first assignment, all parts are in the ball of the first entry.
            before = before.reshape(-1, parts) if len(before) else np.zeros((len(values), parts), np.int64)
            code, error = np.empty((len(values), parts), np.uint8), np.zeros(len(values), np.int64)
            for part in range(parts):
                best, least = books.assign(part, values[:, part], before[:, part])
                code[:, part] = best
                error += least
            codes = pa.array([row.tobytes() for row in code], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], codes, pa.array(error)], ["id", "label", "steps", "code", "error"])

    return run


def _ball_sums(books: Codebooks):
    """Size, sums and greatest squared distance of the balls within one task."""
    parts, entries, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(parts * entries, np.int64)
        far = np.zeros(parts * entries, np.int64)
        total = np.zeros((parts * entries, width), np.int64)
        for batch in batches:
            values = batch.column(0).flatten().to_numpy().astype(np.int64).reshape(-1, parts, width)
            ball = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, parts) + np.arange(parts) * entries
            distance = ((values - books.entries.reshape(-1, width)[ball]) ** 2).sum(axis=2)
            count += np.bincount(ball.ravel(), minlength=len(count))
            np.maximum.at(far, ball.ravel(), distance.ravel())
            np.add.at(total, ball.ravel(), values.reshape(-1, width))
        used = np.flatnonzero(count)
        columns = [used, count[used], far[used], *total[used].T]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["ball", "count", "far", *(f"sum{i}" for i in range(width))])

    return run


def _moved(books: Codebooks, coded: DataFrame) -> Codebooks:
    """Codebooks with each used entry at the mean of its ball, rounded down."""
    parts, entries, width = books.entries.shape
    sums = [f"sum{i}" for i in range(width)]
    schema = ", ".join(f"{x} long" for x in ["ball", "count", "far", *sums])
    balls = coded.select("steps", "code").mapInArrow(_ball_sums(books), schema).groupBy("ball")
    # One row for each entry, whatever the number of vectors.
    found = balls.agg(F.sum("count"), F.max("far"), *(F.sum(x) for x in sums)).collect()
    new, radii = books.entries.reshape(-1, width).copy(), np.zeros(parts * entries)
    for ball, count, far, *total in found:
        new[ball] = np.array(total) // count
        # No part is farther from the new place than from the old one plus the way between them.
        way = np.sqrt(((new[ball] - books.entries.reshape(-1, width)[ball]) ** 2).sum())
        radii[ball] = (np.sqrt(far) + way) * (1 + 1e-9) + 1e-6
    return Codebooks(new.reshape(books.entries.shape), radii.reshape(parts, entries))


def compress_vectors(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> tuple[DataFrame, Codebooks]:
    """Codes of all rows of ``vectors``, and the codebooks that they refer to.

    The codes: the id and label columns; ``code``, one byte for each part; and
    ``error``, the squared distance between the vector's integers and its code.
    Codebooks start from the vectors with the ``entries`` (256 at most) smallest
    ids and are trained on all vectors in ``rounds`` rounds.

    Vectors that are null, empty or hold null or non-finite components are left
    out, and so are those of another length than the one with the smallest id.
    That length must be a multiple of ``parts``.  A component beyond 65,536 in size
    is an error.  Labels may be null, rows may repeat and further columns are
    ignored.  With fewer vectors than ``entries``, codebooks are as short; a table
    without vectors gives no codes.
    """
    spark = vectors.sparkSession
    own = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    own = own.where((F.size("vector") > 0) & finite)
    order = [F.asc_nulls_last("id"), "vector"]
    first = own.orderBy(*order).first()
    size = len(first.vector) if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")

    too_large = F.raise_error(F.lit(f"vector components beyond {LARGEST:g} are not supported")).cast("int")
    whole = lambda x: F.when(F.abs(x) <= LARGEST, F.floor(x * STEPS).cast("int")).otherwise(too_large)
    own = own.where(F.size("vector") == size)
    coded = own.select("id", "label", F.transform("vector", whole).alias("steps"), F.lit(b"").alias("code"))
    seeds = [r.vector for r in own.orderBy(*order).limit(entries).collect()]
    start = np.floor(np.array(seeds).reshape(-1, parts, size // parts) * STEPS).astype(np.int64).transpose(1, 0, 2)
    books = Codebooks(start, np.full(start.shape[:2], 2.0**28))
    schema = T.StructType([*coded.schema.fields, T.StructField("error", T.LongType())])
    for _ in range(rounds):
        coded = materialize(coded.mapInArrow(_assigned(books), schema), "vector-codes").drop("error")
        books = _moved(books, coded)
    coded = coded.mapInArrow(_assigned(books), schema)
    return materialize(coded.select(F.col("id").alias(id_col), F.col("label").alias(label_col), "code", "error"), "vector-codes"), books
