"""Short codes for vectors: each part of a vector becomes the number of its nearest entry.

Vectors are cut into equal parts, and every part position has a codebook of its own,
trained by ball k-means. An entry's ball holds the parts assigned to it. Only entries
within twice the ball's radius are its neighbours; a part in the ball's stable core,
nearer to its entry than half the way to any other, needs no comparison, and a part
further out is compared with the neighbours that its ring can reach. All components are
whole numbers, so distances, ties and averages are exact and do not depend on how the
rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import written

LARGEST = 1 << 20  # scaled components stay below this, so that distances are exact


def whole_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id, label`` and ``point``, the components times ``scale`` rounded down.

    Leaves out vectors that are null or hold a null, NaN or infinite component.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    point = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return vectors.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), "label", point.alias("point"))


def rows_of(column: pa.Array, parts: int, width: int) -> np.ndarray:
    """Equally long lists of whole numbers as an array of row, part and position."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy()
    if (sizes != parts * width).any():
        raise ValueError(f"all vectors must have {parts * width} components")
    if len(flat) and np.abs(flat).max() >= LARGEST:
        raise ValueError(f"scaled components must be below {LARGEST}")
    return flat.astype(float).reshape(-1, parts, width)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``a`` from every row of ``b``."""
    return (a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)


class Balls:
    """One codebook with the distances between its entries, nearest first."""

    def __init__(self, entries: np.ndarray, moved: np.ndarray):
        self.entries, self.moved = entries, moved
        gaps = squared(entries, entries)
        self.order = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.order, 1)

    def assign(self, points: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each point (ties: the lower number) and its squared distance.

        ``own`` has the entries that were nearest before those in ``moved`` changed.
        """
        best, nearest = ((points - self.entries[own]) ** 2).sum(1), own.copy()
        by_ball = np.argsort(own, kind="stable")
        starts = np.flatnonzero(np.diff(own[by_ball], prepend=-1))
        for members in np.split(by_ball, starts[1:]) if len(own) else ():
            ball = own[members[0]]
            # An entry more than twice as far from the ball's entry as a member can't be nearer.
            reach = np.searchsorted(self.gaps[ball], 4 * best[members], side="right")
            radius, width = reach.max(), 1
            while width < radius:  # rings, each with twice the neighbours of the one inside
                ring = members[(reach > width) & (reach <= 2 * width)]
                width *= 2
                near = self.order[ball, :width]
                if not self.moved[ball]:  # the others were further away before and still are
                    near = near[self.moved[near]]
                if len(ring) and len(near):
                    away = squared(points[ring], self.entries[near])
                    least = away.min(1)
                    number = np.where(away == least[:, None], near, len(self.entries)).min(1)
                    wins = (least < best[ring]) | ((least == best[ring]) & (number < own[ring]))
                    nearest[ring[wins]], best[ring[wins]] = number[wins], least[wins]
        return nearest, best


def assigned(points: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``points`` with a new ``code``, one byte a part, and ``error``, the squared distance."""
    parts, _, width = books.shape

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        balls = [Balls(*x) for x in zip(books, moved, strict=True)]
        for batch in batches:
            rows = rows_of(batch.column("point"), parts, width)
            old = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8)
            found = [b.assign(rows[:, i], old.reshape(-1, parts)[:, i].astype(int))
                     for i, b in enumerate(balls)]
            codes = np.stack([f[0] for f in found], 1).astype(np.uint8)
            error = sum(f[1] for f in found).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("vec_id", "label", "point")),
                 pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                ["vec_id", "label", "point", "code", "error"])

    kind = points.schema["label"].dataType.simpleString()
    return points.select("vec_id", "label", "point", "code").mapInArrow(
        apply, f"vec_id long, label {kind}, point array<int>, code binary, error long")


def averaged(points: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry moved to the average of its parts, rounded down."""
    parts, size, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * size, width + 1), np.int64)  # the last column counts
        for batch in batches:
            rows = rows_of(batch.column("point"), parts, width).astype(np.int64)
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8)
            at = codes.reshape(-1, parts) + np.arange(parts) * size
            np.add.at(total[:, :width], at, rows)
            np.add.at(total[:, width], at, 1)
        entry, place = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(entry), pa.array(place), pa.array(total[entry, place])],
            ["entry", "place", "total"])

    sums = points.select("point", "code").mapInArrow(
        add_up, "entry long, place long, total long").groupBy("entry", "place").agg(
        F.sum("total").alias("total")).toPandas()
    total = np.zeros((parts * size, width + 1), np.int64)
    total[sums["entry"], sums["place"]] = sums["total"]
    used = total[:, width] > 0
    out = books.reshape(parts * size, width).copy()
    out[used] = total[used, :width] // total[used, width:]
    return out.reshape(books.shape)


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4,
             scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors`` and the codebooks to read them with.

    The first result has ``vec_id, label, code`` (a byte for each part) and ``error``, the
    squared distance between the vector and what its code stands for, in steps of
    1 / ``scale``. The second has the entries by part, number and position. Codebooks
    start as the vectors with the smallest ids; each of the ``rounds`` assigns every part
    and then moves the entries. At most 256 entries fit into a byte.

    Vectors that are null or hold null, NaN or infinite components are left out. Rows
    without an id or label take part; repeated rows count each time; other columns are
    ignored. An empty table gives no codes and no entries. Vectors of different lengths,
    or of a length that ``parts`` does not divide, raise an error, as do components of
    ``LARGEST / scale`` or more.
    """
    whole = whole_vectors(vectors, scale)
    points = written(whole.withColumn("code", F.lit(bytes(parts))), "vector-codes")
    first = points.orderBy(F.asc_nulls_last("vec_id"), "point").limit(entries).select("point")
    start = [row.point for row in first.collect()]
    if not start:
        return assigned(points, np.zeros((parts, 0, 0)), np.zeros((parts, 0), bool)).drop(
            "point"), np.zeros((parts, 0, 0))
    if len(start[0]) % parts or len({len(x) for x in start}) > 1:
        raise ValueError(f"vectors must be equally long and divide into {parts} parts")
    books = np.array(start, float).reshape(len(start), parts, -1).swapaxes(0, 1)
    moved = np.ones(books.shape[:2], bool)
    for _ in range(rounds):
        points = written(assigned(points, books, moved).drop("error"), "vector-codes")
        old, books = books, averaged(points, books)
        moved = (old != books).any(2)
    return written(assigned(points, books, moved).drop("point"), "vector-codes"), books
