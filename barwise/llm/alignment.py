"""Alignment of two tokenizers' tokens over the same texts.

Two tokens are linked where their byte ranges overlap, and a text falls into groups at the offsets where tokens of
both tokenizers end. One step moves every text of a batch forward at once: a state vector holds a pointer into the
tokens of A and one into those of B per text, each step emits the pair under the pointers and moves on whichever
token ends first. Long texts enter as several segments, so a batch takes no more steps than a segment has links.

How often two tokens are linked in the whole corpus is needed for every link of every text. Texts are handled in
chunks of a few megabytes. A chunk asks for the counts of its distinct token pairs only, once each.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.text import stored
from barwise.llm.tokens import ByteTokenizer, PieceTokenizer, token_lengths

#: Tokens of A in a segment, and bytes of text handled together.
SEGMENT = 64
CHUNK_BYTES = 4 << 20
#: A token pair is one number: the id of A times this, plus the id of B.
PAIR = 1 << 32


@dataclass
class Alignment:
    """Links as positions into the tokens of A and B, and which of those tokens end a group."""

    a: np.ndarray
    b: np.ndarray
    cut_a: np.ndarray
    cut_b: np.ndarray


def align(a_end: np.ndarray, b_end: np.ndarray, segment: int = SEGMENT) -> Alignment:
    """Align tokens given by their end offsets; both sequences rise strictly and end at the same offset.

    Texts are laid one behind the other, so that the end of a text is a common end. Links come in the order of
    the steps that found them.
    """
    cut_a, cut_b = np.zeros(len(a_end), bool), np.zeros(len(b_end), bool)
    at_a = np.arange(0, len(a_end), segment)
    stop = np.minimum(at_a + segment, len(a_end))
    begin = np.where(at_a > 0, a_end[at_a - 1], 0) if len(at_a) else at_a
    at_b = np.searchsorted(b_end, begin, side="right")
    links_a, links_b = [], []
    while len(at_a):
        links_a.append(at_a)
        links_b.append(at_b)
        ends_a, ends_b = a_end[at_a], b_end[at_b]
        both = ends_a == ends_b
        cut_a[at_a[both]] = True
        cut_b[at_b[both]] = True
        at_a, at_b = at_a + (ends_a <= ends_b), at_b + (ends_b <= ends_a)
        going = at_a < stop
        if not going.all():
            at_a, at_b, stop = at_a[going], at_b[going], stop[going]
    joined = [np.concatenate(x) if x else np.empty(0, np.int64) for x in (links_a, links_b)]
    return Alignment(*joined, cut_a, cut_b)


_AFTER_A, _AFTER_B = np.array([",", "|"], dtype=object), np.array([",", ";"], dtype=object)


def group_text(a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> str:
    """Groups in order, such as ``a1,a2|b1;a3|b2,b3``, from the tokens' ids as texts."""
    group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
    ends_a, ends_b = np.flatnonzero(cut_a) + 1, np.concatenate(([0], np.flatnonzero(cut_b) + 1))
    out = np.empty(2 * (len(a) + len(b)), dtype=object)
    place_a = np.arange(len(a)) + ends_b[group_a]
    place_b = np.arange(len(b)) + ends_a[group_b]
    out[2 * place_a], out[2 * place_a + 1] = a, _AFTER_A[cut_a.astype(np.int8)]
    out[2 * place_b], out[2 * place_b + 1] = b, _AFTER_B[cut_b.astype(np.int8)]
    return "".join(out[:-1].tolist())


_ALIGNED = pa.schema(
    [("chunk", pa.string()), ("doc_id", pa.int64())]
    + [(name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")]
    + [("groups", pa.string()), ("links", pa.binary()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))]
)
_ALIGNED_DDL = (
    "chunk string, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary,"
    " pairs array<long>, times array<long>"
)


class _Aligner:
    def __init__(self, tokenizer_dir: str | None):
        self.a, self.b = ByteTokenizer(tokenizer_dir), PieceTokenizer(tokenizer_dir)
        self.bytes_a, self.bytes_b = self.a.token_bytes(), self.b.token_bytes()
        self.len_a, self.len_b = token_lengths(self.bytes_a), token_lengths(self.bytes_b)
        self.names = np.array([str(i) for i in range(max(len(self.bytes_a), len(self.bytes_b)))], dtype=object)

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Ids of A and B per text, both empty unless the bytes of each add up to a space and the text."""
        for text, b in zip(texts, self.b.encode(texts)):
            whole = " " + text
            a, data = self.a.encode(whole) if text else [], whole.encode()
            same = text and all(
                b"".join(map(table.__getitem__, ids)) == data for table, ids in ((self.bytes_a, a), (self.bytes_b, b))
            )
            yield (a, b) if same else ([], [])

    def chunk(self, doc_ids: list[int | None], texts: list[str], digest: bool) -> pa.RecordBatch:
        encoded = list(self.encode(texts))
        sizes = np.array([(len(a), len(b)) for a, b in encoded], dtype=np.int64).reshape(-1, 2)
        a = np.concatenate([np.array(x, dtype=np.int64) for x, _ in encoded])
        b = np.concatenate([np.array(x, dtype=np.int64) for _, x in encoded])
        found = align(np.cumsum(self.len_a[a]), np.cumsum(self.len_b[b]))
        pairs, index, times = np.unique(a[found.a] * PAIR + b[found.b], return_inverse=True, return_counts=True)
        stop_a, stop_b = np.cumsum(sizes, axis=0).T
        doc = np.searchsorted(stop_a, found.a, side="right")
        n_links = np.bincount(doc, minlength=len(texts))
        narrow = "<u2" if len(pairs) <= 1 << 16 else "<u4"  # links are what moves; a chunk rarely has more pairs
        links = np.split(index[np.argsort(doc, kind="stable")].astype(narrow), np.cumsum(n_links)[:-1])
        groups, n_groups, name_a, name_b = [], [], self.names[a], self.names[b]
        for (n_a, n_b), to_a, to_b in zip(sizes.tolist(), stop_a.tolist(), stop_b.tolist()):
            of_a, of_b = slice(to_a - n_a, to_a), slice(to_b - n_b, to_b)
            n_groups.append(int(found.cut_a[of_a].sum()))
            text = group_text(name_a[of_a], name_b[of_b], found.cut_a[of_a], found.cut_b[of_b]) if n_a else ""
            groups.append(hashlib.sha256(text.encode()).hexdigest() if digest and text else text)
        rest = [None] * (len(texts) - 1)
        columns = [
            [uuid.uuid4().hex] * len(texts), doc_ids, sizes[:, 0], sizes[:, 1], n_groups, n_links, groups,
            [x.tobytes() for x in links], [pairs, *rest], [times, *rest],
        ]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ALIGNED)], schema=_ALIGNED)


def align_tokenizers(docs: DataFrame, tokenizer_dir: str | None = None, digest: bool = False) -> DataFrame:
    """Per row of ``docs``: how its byte-level tokens (A) and its pieces (B) fit together.

    Returns ``doc_id``, the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, ``n_best`` (links to the token of
    A that the token of B is linked with most often in the corpus, ties included), ``count_sum`` (over the links, how often the
    corpus links the two tokens) and ``groups``, the token ids by group, or the SHA-256 of that text with ``digest``.

    A NULL or empty text has no tokens: zeros and an empty ``groups``. The same holds for a text that one of the
    tokenizers doesn't keep byte for byte. Repeated rows and rows without ``doc_id`` each have their result, and
    count each time.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(tokenizer_dir)
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                texts.append(text.as_py() or "")
                held += len(texts[-1])
                if held >= CHUNK_BYTES:
                    yield aligner.chunk(ids, texts, digest)
                    ids, texts, held = [], [], 0
        if ids:
            yield aligner.chunk(ids, texts, digest)

    chunks = stored(docs.select("doc_id", "text").mapInArrow(aligned, _ALIGNED_DDL))
    asked = chunks.where("pairs is not null").select(
        "chunk", F.posexplode(F.arrays_zip("pairs", "times")).alias("at", "link")
    ).select("chunk", "at", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counts = asked.groupBy("pair").agg(F.sum("times").alias("total"))
    of_b = Window.partitionBy(F.col("pair") % PAIR)
    counts = counts.withColumn("best", F.col("total") == F.max("total").over(of_b))
    answers = stored(asked.drop("times").join(counts, "pair").select("chunk", "at", "total", "best"))

    def summed(found: pa.Table, answer: pa.Table) -> pa.Table:
        order = answer["at"].to_numpy()
        total, best = np.zeros(len(order), np.int64), np.zeros(len(order), bool)
        total[order], best[order] = answer["total"].to_numpy(), answer["best"].to_numpy()
        packed = zip(found["links"].to_pylist(), found["n_links"].to_pylist())
        links = [np.frombuffer(x, "<u2" if len(x) == 2 * n else "<u4") for x, n in packed]
        out = found.drop_columns(["chunk", "links"])
        out = out.append_column("n_best", pa.array([int(best[x].sum()) for x in links], pa.int64()))
        return out.append_column("count_sum", pa.array([int(total[x].sum()) for x in links], pa.int64()))

    texts = chunks.drop("pairs", "times").groupBy("chunk")
    done = texts.cogroup(answers.groupBy("chunk")).applyInArrow(
        summed,
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long",
    )
    return done.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
