"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Fingerprints that differ in at most ``radius`` of 64 bits agree on some ``blocks - radius`` of ``blocks`` bit
blocks, so rows are grouped by every such choice of blocks. Inside a group the bits are stored as planes, one word
holding the same bit of 64 fingerprints, and carry-save counters add up 64 distances at a time. A tile of rows is
abandoned once every distance in it has passed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.graph import connected_components
from barwise.session import materialize

BITS = 64
HASH_SEED = 42
#: Fingerprints compared at once: 64 planes of this many bits stay in a core's cache.
TILE = 2048
_PART = 1 << 16
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of one text as a signed 64-bit number; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    first, last = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    ones = np.zeros(BITS, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(first), _PART):
        spans = zip(first[at : at + _PART], last[at : at + _PART])
        hashes = np.array([digest(joined[i:j], HASH_SEED) for i, j in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(first), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """SimHash over word shingles, A-Z lower-cased; a bit is set if more than half of the shingle hashes set it."""

    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return prints(text)


def close_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions i < j of all fingerprints at most ``radius`` bits apart, by bit-sliced counting."""
    n = len(prints)
    words = -(-n // BITS)
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little").astype(bool)
    padded = np.zeros((BITS, words * BITS), dtype=bool)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    width = (radius + 1).bit_length()
    start = (1 << width) - 1 - radius  # so that the counter overflows at radius + 1
    rows, cols = [], []
    for top in range(0, n, 256):
        own = np.arange(top, min(top + 256, n))
        over = np.packbits(np.arange(words * BITS)[None, :] <= own[:, None], axis=1, bitorder="little").view("<u8")
        over[:, -1] |= _ALL << np.uint64(n - (words - 1) * BITS) if n % BITS else np.uint64(0)
        count = [np.full(over.shape, _ALL if start >> k & 1 else 0, dtype=np.uint64) for k in range(width)]
        for k in range(0, BITS, 2):
            x, y = (planes[p][None, :] ^ np.where(bits[own, p], _ALL, np.uint64(0))[:, None] for p in (k, k + 1))
            half = count[0] ^ x
            carry = (count[0] & x) | (half & y)
            count[0] = half ^ y
            for level in range(1, width):
                count[level], carry = count[level] ^ carry, count[level] & carry
            over |= carry
            if k % 8 == 6 and (over == _ALL).all():
                break
        else:
            near = np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little")
            i, j = np.nonzero(near)
            rows.append(own[i])
            cols.append(j)
    if not rows:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    return np.concatenate(rows), np.concatenate(cols)


def spanning_links(nodes: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that keep the pairs' components with no more rows than nodes: each node with its smallest one."""
    low = nodes.copy()
    while True:
        least = np.minimum(low[i], low[j])
        new = low.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        if (new == low).all():
            break
        low = new
    linked = low != nodes
    return nodes[linked], low[linked]


def near_links(prints: DataFrame, radius: int = 4, blocks: int = 6) -> DataFrame:
    """From distinct ``print`` values with their ``node``, links ``a``-``b`` that connect all within ``radius`` bits.

    Links are thinned to a spanning forest per group, so components are complete while a group of n fingerprints
    gives fewer than n rows. A group larger than a tile is dealt into parts, and each pair of parts is compared
    in a task of its own.
    """
    cuts = [BITS * k // blocks for k in range(blocks + 1)]
    masks = [sum((1 << cuts[k + 1]) - (1 << cuts[k]) for k in kept) for kept in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keyed = prints.select(
        "node", "print",
        F.explode(F.array(*[F.xxhash64(F.lit(k), F.col("print").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)])).alias("key"),
    )
    groups = keyed.groupBy("key").count().where("count > 1")
    parts = F.ceil(F.col("count") / (TILE // 2)).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    dealt = (
        keyed.join(groups, "key")
        .select("key", "node", "print", parts.alias("parts"))
        .select("*", own.alias("own"))
        .select("key", "node", "print", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    )
    tiles = dealt.groupBy("key", F.least("own", "other"), F.greatest("own", "other")).agg(
        F.collect_list("node").alias("nodes"), F.collect_list("print").alias("prints")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(nodes: list, values: list) -> pd.DataFrame:
            ids, prints = np.concatenate(nodes), np.concatenate(values)
            a, b = spanning_links(ids, *close_pairs(prints.view(np.uint64), radius))
            return pd.DataFrame({"a": a, "b": b})

        nodes, values, held = [], [], 0
        for batch in batches:
            for ids, prints in zip(batch["nodes"], batch["prints"]):
                if held and held + len(ids) > TILE:  # small groups share a tile; links depend on distance alone
                    yield links(nodes, values)
                    nodes, values, held = [], [], 0
                nodes.append(np.asarray(ids, dtype=np.int64))
                values.append(np.asarray(prints, dtype=np.int64))
                held += len(ids)
        if held:
            yield links(nodes, values)

    return tiles.select("nodes", "prints").mapInPandas(compare, "a long, b long")


def simhash_groups(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    The component is the smallest ``doc_id`` reachable over links of at most ``radius`` differing bits. Texts
    without words have fingerprint zero and link like any other. A row without ``doc_id`` keeps its fingerprint
    and takes the component of that fingerprint, NULL if no row with an id shares it. Repeated rows all stay.
    """
    prints = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")))
    distinct = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("node")))
    known = distinct.where("node is not null")
    components = connected_components(near_links(known, radius))
    of_print = distinct.join(components, "node", "left").select(
        "print", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(of_print, "print", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Keep one document per group of near copies, the one with the smallest ``doc_id``, with all its columns.

    Rows without ``doc_id`` can't be told apart and stay. Of rows that repeat a kept ``doc_id`` all stay.
    """
    groups = simhash_groups(docs, shingle, radius)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")
