"""Packing of tokenised documents into training sequences by best-fit decreasing.

Best-fit decreasing takes documents by falling length and puts each into the open sequence with the least room
that still holds it. Documents of one length are interchangeable, so the plan is made for counts of lengths, at
most one per token of capacity, however large the corpus is. A segment tree over remaining capacities finds the
tightest open sequence. The tasks then look up each document's place by its length and its rank within it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.text import stored
from barwise.llm.tokens import ByteTokenizer

CAPACITY = 2048
END_OF_DOCUMENT = 0


_PIECE = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
)


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned 32 bit).

    A document is its token ids and a closing 0. Only one longer than ``capacity`` is cut; its pieces are full
    but for the first. An empty or NULL text is the closing 0 alone. Repeated rows give repeated pieces, and a row
    without ``doc_id`` gives pieces without one.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(tokenizer_dir)
        for batch in batches:
            for top in range(0, batch.num_rows, 512):
                rows = []
                part = batch.slice(top, 512)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = np.array(tokenizer.encode(text or "", special=True) + [END_OF_DOCUMENT], dtype="<u4")
                    first = len(ids) % capacity or capacity
                    for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                        start = max(0, end - capacity)
                        rows.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECE)], schema=_PIECE)

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


class CapacityTree:
    """A segment tree over 0..capacity that marks which remaining capacities some open sequence has."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.marked = [False] * (2 * self.size)

    def mark(self, room: int, on: bool) -> None:
        node = room + self.size
        self.marked[node] = on
        while node > 1:
            node //= 2
            self.marked[node] = self.marked[2 * node] or self.marked[2 * node + 1]

    def tightest(self, need: int) -> int | None:
        """The smallest marked capacity that is at least ``need``."""
        node = need + self.size
        while not self.marked[node]:
            while node & 1:
                node //= 2
                if node <= 1:
                    return None
            node += 1
        while node < self.size:
            node = 2 * node + (not self.marked[2 * node])
        return node - self.size


@dataclass(frozen=True)
class PackingPlan:
    """Where documents go: run k places the ones ranked from ``rank[k]`` of length ``length[k]``.

    The first ``each`` of them go to sequence ``sequence``, one behind the other from ``offset``; the next ``each``
    to the sequence after it, and so on.
    """

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    each: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset for documents given by length and rank."""
        shift = 1 << 48
        run = np.searchsorted(self.length * shift + self.rank, length * shift + rank, side="right") - 1
        nth = rank - self.rank[run]
        return self.sequence[run] + nth // self.each[run], self.offset[run] + nth % self.each[run] * length


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> PackingPlan:
    """Best-fit decreasing over ``counts`` of documents per length; all equal documents are placed together."""
    tree, open_runs = CapacityTree(capacity), {}
    runs, sequences = [], 0

    def reopen(room: int, first: int, count: int) -> None:
        if room and count:
            open_runs.setdefault(room, []).append((first, count))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, count = capacity, sequences, -(-left // (capacity // length))
                sequences += count
            else:
                first, count = open_runs[room].pop()
                if not open_runs[room]:
                    tree.mark(room, False)
            each = room // length
            full, rest = min(count, left // each), 0
            if full < count:
                rest = left - full * each
            runs.append((length, rank, first, capacity - room, each))
            reopen(room - each * length, first, full)
            if rest:
                reopen(room - rest * length, first + full, 1)
            reopen(room, first + full + bool(rest), count - full - bool(rest))
            rank, left = rank + full * each + rest, left - full * each - rest
    runs.sort()
    table = np.array(runs, dtype=np.int64).reshape(-1, 5)
    return PackingPlan(*(table[:, k].copy() for k in range(5)), sequences)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``; other columns stay.

    Ranks within a length are counted per stored file split and then shifted by the earlier splits' counts, so no
    task ever gets all documents of one length.
    """
    pieces = stored(pieces.withColumn("_part", F.spark_partition_id()))
    counts = stored(pieces.groupBy("length", "_part").count())
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = plan_packing(totals, capacity)
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    local = Window.partitionBy("length", "_part").orderBy(*[c for c in ("doc_id", "piece") if c in pieces.columns] or ["length"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.place(length.to_numpy(np.int64), rank.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    ranked = pieces.withColumn("_rank", F.row_number().over(local) - 1).join(before, ["length", "_part"])
    placed = ranked.withColumn("_place", place("length", F.col("_rank") + F.col("_before")))
    return placed.select(*[c for c in pieces.columns if c != "_part"], "_place.sequence_id", "_place.offset")
