"""Search for benchmark passages in documents, a few character edits included.

Every stretch of 80 characters of a benchmark item is a passage. By the q-gram lemma, a copy with at most k edits still
shares ``len - q + 1 - k * q`` of the passage's q-grams, all near one diagonal of the alignment. So shared q-grams are
counted in overlapping diagonal bands, regions that reach the bound are kept, and a banded alignment confirms them, for
many neighbouring passages at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 8
PASSAGE = 80
#: Neighbouring passages that are aligned together.
GROUP = PASSAGE // 2
SHORTEST = 24
#: One edit is allowed for this many characters. A true copy then shares over a third of a passage's q-grams.
CHARS_PER_EDIT = 16
#: Characters of the benchmark searched for in one pass over the documents, which bounds what a task holds.
BLOCK_CHARS = 2_000_000
_BUFFER = 1 << 22
#: Matches of q-grams that are held at once.
MOST_MATCHES = 1 << 22
_TABLE_BITS = 22


#: A run of one character longer than this, such as a drawn line, is shortened to it. No passage is as long, so any that
#: lies in the long run also lies in the short one.
LONGEST_RUN = 4 * PASSAGE
_RUN = re.compile(rb"([^ ])\1{%d,}" % LONGEST_RUN)


def folded(text: str | None) -> bytes:
    """Lower-case, with single blanks between words and no very long runs of one character."""
    words = b" ".join((text or "").lower().encode().split())
    return _RUN.sub(lambda run: run[1] * LONGEST_RUN, words)


def banded_edits(stretch: np.ndarray, size: int, region: np.ndarray) -> np.ndarray:
    """For each passage of ``size`` characters of ``stretch``: the fewest edits that turn it into a part of ``region``.

    Each is aligned on the diagonals that the region leaves, which is as much longer than the stretch as they are many.
    """
    count, width = len(stretch) - size + 1, len(region) - len(stretch) + 1
    beside = np.lib.stride_tricks.sliding_window_view(region, width)
    steps, row = np.arange(width, dtype=np.int16), np.zeros((count, width), dtype=np.int16)
    for i in range(size):
        best = row + (beside[i : i + count] != stretch[i : i + count, None])
        best[:, :-1] = np.minimum(best[:, :-1], row[:, 1:] + 1)
        row = np.minimum.accumulate(best - steps, axis=1) + steps
    return row.min(axis=1)


class PassageIndex:
    """The q-grams of benchmark items of similar length, so that one bound on shared q-grams is tight for all."""

    def __init__(self, items: Sequence[tuple[int, bytes]]):
        self.ids, self.passages, self.shared = [], [], PASSAGE
        texts, at = [], 0
        for item_id, text in items:
            size = min(PASSAGE, len(text))
            edits = size // CHARS_PER_EDIT
            self.shared = min(self.shared, size - Q + 1 - edits * Q)
            for start in range(0, len(text) - size + 1, GROUP):
                # Groups overlap, so that the best of the first few passages that fit is always in one group.
                end = min(len(text), start + GROUP + edits + size - 1)
                self.ids.append(item_id)
                self.passages.append((at + start, at + end, size, edits))
            texts.append(text)
            at += len(text) + 1
        self.text = np.frombuffer(b"\n".join(texts) + b"\n" * Q, dtype=np.uint8)
        self.begins = np.array([p[0] for p in self.passages], dtype=np.int64)
        self.edits = max((p[3] for p in self.passages), default=0)
        grams = self._grams(self.text)
        self.order = np.argsort(grams, kind="stable")
        self.sorted = grams[self.order]
        self.table = np.zeros(1 << _TABLE_BITS, dtype=bool)
        self.table[self._slot(grams)] = True

    @staticmethod
    def _grams(text: np.ndarray) -> np.ndarray:
        """Eight neighbouring bytes read as one number, for each position."""
        return np.ndarray((max(0, len(text) - Q + 1),), "<u8", text.tobytes(), strides=(1,)).copy()

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)

    def regions(self, text: np.ndarray) -> np.ndarray:
        """Rows ``position in text``, ``position in the benchmark`` where a band holds enough shared q-grams."""
        span = PASSAGE + self.edits
        grams = self._grams(text)
        at = np.flatnonzero(self.table[self._slot(grams)])
        at = at[self._runs(at, span)]
        low, high = (np.searchsorted(self.sorted, grams[at], side=s) for s in ("left", "right"))
        at, low, high = (x[high > low] for x in (at, low, high))
        dense = self._runs(at, span)
        at, low, count = at[dense], low[dense], (high - low)[dense]
        found, total, begin = [np.empty((0, 2), dtype=np.int64)], np.cumsum(count), 0
        while begin < len(at):
            # Texts full of the same few q-grams are taken in slices, which overlap by more than a region is long.
            held = total[begin] - count[begin]
            end = max(int(np.searchsorted(total, held + MOST_MATCHES)), int(np.searchsorted(at, at[begin] + 3 * span)))
            found.append(self._banded(at[begin:end], low[begin:end], count[begin:end], span))
            begin = end if end >= len(at) else int(np.searchsorted(at, at[end] - span))
        return np.unique(np.concatenate(found), axis=0)

    def _banded(self, at: np.ndarray, low: np.ndarray, count: np.ndarray, span: int) -> np.ndarray:
        """All matches of the q-grams at ``at`` that lie in a band with enough others."""
        where = np.repeat(at, count)
        nth = np.arange(len(where)) - np.repeat(np.cumsum(count) - count, count)
        own = self.order[np.repeat(low, count) + nth]
        width, found = max(1, self.edits), []
        for shift in (0, width):
            band = (where - own + len(self.text) + shift) // (2 * width)
            keys, order = np.unique((band << 32) + where, return_index=True)
            kept = order[self._runs(keys, span)]
            found.append(np.column_stack([where[kept], own[kept]]))
        return np.concatenate(found)

    def _runs(self, sorted_keys: np.ndarray, span: int) -> np.ndarray:
        """Marks keys that lie among as many keys within ``span`` as a copy must share."""
        edge = np.zeros(len(sorted_keys) + 1, dtype=np.int64)
        if len(sorted_keys) >= self.shared:
            first = np.flatnonzero(sorted_keys[self.shared - 1 :] - sorted_keys[: len(sorted_keys) - self.shared + 1] <= span)
            edge[first] += 1
            edge[first + self.shared] -= 1
        return np.cumsum(edge)[:-1] > 0

    def search(self, texts: Sequence[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """Yields (number of the text, item id, word where the first passage begins, edits), once per text and item."""
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1
        starts = np.cumsum(sizes) - sizes
        joined = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
        found, tried = set(), set()
        where, own = self.regions(joined).T
        docs, groups = np.searchsorted(starts, where, side="right") - 1, np.searchsorted(self.begins, own, side="right")
        # Matches on one diagonal under the same passages lead to one alignment; the first of them stands for all.
        distinct = np.lexsort((own, groups, where - own, docs))
        keys = np.column_stack([docs, where - own, groups])[distinct]
        distinct = np.sort(distinct[np.append(True, (keys[1:] != keys[:-1]).any(1))[: len(keys)]])
        for where, own, doc, last in zip(*(x[distinct].tolist() for x in (where, own, docs, groups))):
            begin, end = int(starts[doc]), int(starts[doc] + sizes[doc] - 1)
            for number in range(max(0, last - 3), last):
                first, stop, size, edits = self.passages[number]
                if own >= stop or (doc, self.ids[number]) in found:
                    continue
                diagonal = int(where - own) // max(1, edits)
                if (doc, number, diagonal) in tried:
                    continue
                tried.add((doc, number, diagonal))
                left = diagonal * max(1, edits) + first - 2 * edits
                right = left + stop - first + 5 * edits + 1
                region = np.zeros(right - left, dtype=np.uint8)
                a, b = max(left, begin), min(right, end)
                if a < b:
                    region[a - left : b - left] = joined[a:b]
                stretch = self.text[first:stop]
                exact = region.tobytes().find(stretch[:size].tobytes())
                if exact >= 0:
                    at, count = left + exact, 0
                else:
                    counts = banded_edits(stretch, size, region)
                    fits = np.flatnonzero(counts <= edits)
                    if not len(fits):
                        continue
                    # A passage that begins shortly before the copy fits as well, with more edits.
                    best = int(fits[0] + counts[fits[0] : fits[0] + edits + 1].argmin())
                    at, count = int(where - own) + first + best, int(counts[best])
                found.add((doc, self.ids[number]))
                yield doc, self.ids[number], texts[doc].count(b" ", 0, max(a, at) - begin), count


def passage_indexes(items: Sequence[tuple[int, str]]) -> list[PassageIndex]:
    """Indexes of short, middling and long items; those under 24 characters are left out."""
    sized = [(item_id, folded(text)) for item_id, text in items]
    bounds = ((SHORTEST, PASSAGE // 2), (PASSAGE // 2, PASSAGE), (PASSAGE, 1 << 62))
    classes = [[item for item in sized if low <= len(item[1]) < high] for low, high in bounds]
    return [PassageIndex(items) for items in classes if items]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, held = [], 0
    for row in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        if block and held + len(row["text"]) > BLOCK_CHARS:
            yield block
            block, held = [], 0
        block.append((row["item_id"], row["text"]))
        held += len(row["text"])
    yield block


_LEAK = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int64()), ("edits", pa.int32())])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item it contains: ``doc_id``, ``item_id``, ``first_word`` and ``edits``.

    An item counts as contained when any 80 characters of it in a row, or a shorter item whole, occur with at most
    one edit per 16 characters, ignoring case and spacing. Items under 24 characters identify nothing and are
    not searched for. Rows that repeat give repeated results; rows without ``doc_id`` are reported without it. The
    benchmark is read in blocks of bounded size, each searched for in all documents.
    """
    found = None
    for block in _blocks(benchmark):

        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            indexes = passage_indexes(block)

            def results(ids: list, texts: list[bytes]) -> pa.RecordBatch:
                rows = [(ids[doc], *found) for index in indexes for doc, *found in index.search(texts)]
                columns = zip(*rows) if rows else [[]] * len(_LEAK)
                return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _LEAK)], schema=_LEAK)

            for batch in batches:
                ids, texts, held = [], [], 0
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids.append(doc_id)
                    texts.append(folded(text.as_py()))
                    held += len(texts[-1])
                    if held > _BUFFER:
                        yield results(ids, texts)
                        ids, texts, held = [], [], 0
                if texts:
                    yield results(ids, texts)

        part = docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, first_word long, edits int")
        found = part if found is None else found.union(part)
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents without any benchmark passage, with all their columns; rows without ``doc_id`` stay."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
