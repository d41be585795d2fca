"""Compression of vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found with a geometric near-neighbour access tree (GNAT) over the entries of a part. A node
picks split points and gives every other entry to its nearest one. For each split point and child it keeps the range
of distances between them. A vector's distances to the split points then rule out whole children. Ranges and bounds
are rounded outwards, and the entries left at the end are compared in whole numbers, so the result is that of a full search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.text import stored
from barwise.llm.vectors import matrix, usable, width

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Whole components stay below this size, so that a squared distance fits 64 bits.
LIMIT = 1 << 26
_SPLITS = 12
_SLACK = 1e-7


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all of ``b``; their roots are off by less than ``_SLACK`` of the norms."""
    return np.maximum((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1), 0)


@dataclass
class Gnat:
    """A search tree over ``points``, rows of whole numbers."""

    points: np.ndarray
    own: np.ndarray = field(default=None)
    splits: np.ndarray = field(init=False)
    children: list = field(init=False, default_factory=list)

    def __post_init__(self):
        if self.own is None:
            self.own = np.arange(len(self.points))
        floats = self.points[self.own].astype(np.float64)
        if len(self.own) <= 2 * _SPLITS:
            self.splits = self.own
            return
        chosen, gap = [0], squared(floats, floats[:1])[:, 0]
        while len(chosen) < _SPLITS and gap.max() > 0:  # each split point is the entry farthest from those before it
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, squared(floats, floats[chosen[-1:]])[:, 0])
        if len(chosen) == 1:  # equal entries
            self.splits = self.own
            return
        self.splits = self.own[chosen]
        apart = np.sqrt(squared(floats, floats[chosen]))
        home = apart.argmin(1)
        home[chosen] = -1
        margin = _SLACK * (1 + np.sqrt((floats * floats).sum(1).max()))
        for k in range(len(chosen)):
            inside = np.flatnonzero(home == k)
            if len(inside):
                low, high = apart[inside].min(0) - margin, apart[inside].max(0) + margin
                self.children.append((low, high, Gnat(self.points, self.own[inside])))

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row of whole numbers the position of the nearest point, the lower one on a tie, and its squared distance."""
        floats = queries.astype(np.float64)
        best = np.full(len(queries), np.inf)
        scale = np.sqrt((floats * floats).sum(1)) + np.sqrt((self.points.astype(np.float64) ** 2).sum(1).max())
        margin = _SLACK * (1 + scale)
        found = []
        self._search(floats, np.arange(len(queries)), best, margin, found)
        rows, points, apart = (np.concatenate(x) for x in zip(*found))
        near = apart <= best[rows] + margin[rows]
        rows, points = rows[near], points[near]
        exact = ((queries[rows] - self.points[points]) ** 2).sum(1)
        order = np.lexsort((points, exact, rows))
        first = order[np.unique(rows[order], return_index=True)[1]]
        return points[first], exact[first]

    def _search(self, floats, rows, best, margin, found) -> None:
        apart = np.sqrt(squared(floats[rows], self.points[self.splits].astype(np.float64)))
        best[rows] = np.minimum(best[rows], apart.min(1))
        row, split = np.nonzero(apart <= (best[rows] + margin[rows])[:, None])
        found.append((rows[row], self.splits[split], apart[row, split]))
        for low, high, child in self.children:
            reach = (best[rows] + margin[rows])[:, None]
            alive = ((apart + reach >= low) & (apart - reach <= high)).all(1)
            if alive.any():
                child._search(floats, rows[alive], best, margin, found)


@dataclass
class Codebooks:
    """Entries of each part, a list of whole-number matrices."""

    parts: list[np.ndarray]

    def encode(self, vectors: np.ndarray, trees: list[Gnat]) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers by row and part, and squared distances summed over the parts."""
        found = [tree.nearest(x) for tree, x in zip(trees, np.split(vectors, len(self.parts), axis=1))]
        return np.stack([i for i, _ in found], axis=1), sum(d for _, d in found)

    def text(self) -> str:
        """All components by part, entry and position, joined by commas."""
        return ",".join(str(x) for part in self.parts for x in part.ravel().tolist())


def _whole(column: pa.Array, columns: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<i4").astype(np.int64).reshape(-1, columns)


def _refined(whole: DataFrame, books: Codebooks, columns: int) -> Codebooks:
    """One round: assign all vectors, then move each entry to the rounded-down mean of its parts."""
    size, entries = columns // PARTS, len(books.parts[0])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = list(map(Gnat, books.parts))
        total, count = np.zeros((PARTS, entries, size), np.int64), np.zeros((PARTS, entries), np.int64)
        for batch in batches:
            vectors = _whole(batch.column(0), columns)
            if len(vectors):
                codes, _ = books.encode(vectors, trees)
                for part, x in enumerate(np.split(vectors, PARTS, axis=1)):
                    np.add.at(total[part], codes[:, part], x)
                    count[part] += np.bincount(codes[:, part], minlength=entries)
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_pydict(
            {"part": part.astype(np.int32), "entry": entry.astype(np.int32), "n": count[part, entry],
             "total": pa.array(list(total[part, entry]), pa.list_(pa.int64()))}
        )

    partial = whole.select("whole").mapInArrow(sums, "part int, entry int, n long, total array<long>")
    added = partial.groupBy("part", "entry").agg(F.sum("n"), *[F.sum(F.col("total")[k]) for k in range(size)])
    parts = [part.copy() for part in books.parts]
    for part, entry, n, *total in added.collect():  # at most one row per codebook entry
        parts[part][entry] = [x // n for x in total]
    return Codebooks(parts)


def compress_vectors(
    vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS, column: str = "embedding"
) -> tuple[DataFrame, Codebooks]:
    """Encode every usable vector of ``column``; returns the rows and the codebooks.

    Components are multiplied by 1024 and rounded down. The codebooks start as the parts of the vectors with the
    ``entries`` smallest ``vec_id`` and are refined ``rounds`` times over all vectors; an entry that no part chose stays. The rows
    have ``vec_id``, ``label`` (if given), ``code`` (two hex digits per part) and ``error``, the squared distance between
    the vector and what its code stands for.

    Vectors that are NULL or hold a NULL or non-finite component are left out. A vector whose length isn't that of
    the longest, or that doesn't fall into four equal parts, is padded with zeros. Rows without ``vec_id`` come last in the start
    order, and repeated rows count each time. A component of 65,536 or more in size is an error.
    """
    kept = vectors.where(usable(F.col(column)))
    longest = width(kept, column)
    columns = max(-(-longest // PARTS), 1) * PARTS

    def rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.floor(matrix(batch.column(batch.num_columns - 1), columns) * SCALE)
            if len(whole) and np.abs(whole).max() >= LIMIT:
                raise ValueError(f"a vector component is {LIMIT // SCALE} or more in size")
            rows = pa.array([x.tobytes() for x in whole.astype("<i4")], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], rows], names=[*names, "whole"])

    names = [c for c in ("vec_id", "label") if c in vectors.columns]
    types = dict(vectors.dtypes)
    schema = ", ".join(f"{c} {types[c]}" for c in names) + ", whole binary"
    whole = stored(kept.select(*names, column).mapInArrow(rounded, schema))
    start = whole.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(entries).select("whole").collect()
    first = _whole(pa.array([bytes(r.whole) for r in start], pa.binary()), columns)
    books = Codebooks(np.split(first, PARTS, axis=1))
    for _ in range(rounds if start else 0):
        books = _refined(whole, books, columns)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = list(map(Gnat, books.parts))
        for batch in batches:
            if batch.num_rows:
                codes, error = books.encode(_whole(batch.column(batch.num_columns - 1), columns), trees)
                codes = pa.array(["".join(f"{x:02x}" for x in row) for row in codes.tolist()], pa.string())
                arrays = [*batch.columns[:-1], codes, pa.array(error, pa.int64())]
                yield pa.RecordBatch.from_arrays(arrays, names=[*names, "code", "error"])

    return whole.mapInArrow(encoded, schema.replace("whole binary", "code string, error long")), books


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the ``error`` summed over all rows of the same ``label``; rows without one form a group."""
    sums = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, codes["label"].eqNullSafe(sums["_label"])).drop("_label")
