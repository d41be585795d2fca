"""Near-duplicate embeddings: all pairs of vectors with a cosine above a threshold, found by binary codes.

Iterative quantisation turns a vector into 64 balanced bits: a rotation is learned that brings the vectors closest to the
corners of a cube, and a bit is the side on which the rotated vector lies. Similar vectors differ in few bits, so
each of several tables groups the rows by another choice of bits. Rows that meet in a table and differ in few of
all 64 bits are compared by their original vectors.

Groups of many near copies would give a quadratic number of pairs. Their centres are found in the sample that the
rotation is learned from. Vectors within half the permitted angle of one centre are all linked with each other by the
triangle inequality, and are counted without being paired.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.graph import connected_components
from barwise.llm.text import stored
from barwise.llm.vectors import matrix, usable, width

BITS = 64
#: Vectors that the rotation and the centres are learned from, and how many of them make a centre worth keeping.
SAMPLE, DENSE = 8192, 8
#: Rows of a bucket compared by one task at a time, and pairs held at once.
PART, PAIRS = 4096, 1 << 21
#: How many of the pairs right at the threshold the tables may miss.
MISSED = 0.05


@dataclass
class Quantizer:
    """A learned binary code: a bit is the side of a plane through ``mean``."""

    mean: np.ndarray
    planes: np.ndarray

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors - self.mean) @ self.planes > 0
        return np.packbits(bits, axis=1, bitorder="little").view("<i8")[:, 0]


def learn_quantizer(sample: np.ndarray, steps: int = 30, seed: int = 1) -> Quantizer:
    """Iterative quantisation over principal directions; short vectors get several rotations, 64 bits in all."""
    mean = sample.mean(0) if len(sample) else np.zeros(sample.shape[1])
    centred = sample - mean
    _, vectors = np.linalg.eigh(centred.T @ centred)
    main = vectors[:, ::-1][:, :BITS]
    projected, planes, random = centred @ main, [], np.random.default_rng(seed)
    while sum(p.shape[1] for p in planes) < BITS:
        rotation = np.linalg.qr(random.normal(size=(main.shape[1],) * 2))[0]
        for _ in range(steps):
            left, _, right = np.linalg.svd(projected.T @ np.where(projected @ rotation > 0, 1.0, -1.0))
            rotation = left @ right
        planes.append(main @ rotation)
    return Quantizer(mean, np.concatenate(planes, axis=1)[:, :BITS])


def dense_centres(sample: np.ndarray, cosine: float, least: int = DENSE) -> np.ndarray:
    """Centres of unit vectors that each hold at least ``least`` sample vectors within ``cosine``, densest first."""
    near = [np.flatnonzero(row >= cosine) for part in np.array_split(sample, max(1, len(sample) // 512)) for row in part @ sample.T]
    free, centres = np.ones(len(sample), bool), []
    for k in np.argsort([-len(n) for n in near], kind="stable"):
        members = near[k][free[near[k]]]
        if free[k] and len(members) >= least:
            centre = sample[members].mean(0)
            centre /= np.linalg.norm(centre)
            centres.append(centre)
            free[members] = False
            free[sample @ centre >= cosine] = False
    return np.array(centres).reshape(-1, sample.shape[1])


@dataclass
class HammingTables:
    """Several choices of code bits; rows that agree on one choice meet in its table."""

    masks: list[int]
    radius: int

    @classmethod
    def fitting(cls, rows: int, threshold: float, seed: int = 1) -> HammingTables:
        """Tables for ``rows`` codes: longer keys for more rows keep the groups small, and more tables make up for it."""
        differ = math.acos(threshold) / math.pi
        bits = min(max(12, math.ceil(math.log2(rows + 1)) - 12), BITS // 2)
        apart = np.arange(BITS - bits + 1)  # bits in which a pair at the threshold may differ, and still meet
        odds = np.array([math.comb(BITS, h) * differ**h * (1 - differ) ** (BITS - h) for h in apart.tolist()])
        meet = np.array([math.comb(BITS - h, bits) / math.comb(BITS, bits) for h in apart.tolist()])
        tables = 1
        while odds @ (1 - (1 - meet) ** tables) < 1 - MISSED:
            tables += 1
        random = np.random.default_rng(seed)
        orders = [random.permutation(BITS) for _ in range(-(-tables // (BITS // bits)))]
        chosen = [o[k * bits : (k + 1) * bits] for o in orders for k in range(BITS // bits)][:tables]
        masks = [sum(1 << int(b) for b in bits) for bits in chosen]
        spread = math.sqrt(BITS * differ * (1 - differ))
        return cls([m - (1 << BITS) if m >> (BITS - 1) else m for m in masks], round(BITS * differ + 3.5 * spread))

    def keys(self, code: Column) -> Column:
        """One (table, key) per table."""
        return F.array(*[F.struct(F.lit(k).alias("t"), code.bitwiseAND(F.lit(m)).alias("key")) for k, m in enumerate(self.masks)])

    def first_meetings(self, table: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of codes are close and don't meet in an earlier table, so that each is reported once."""
        apart = a ^ b
        keep = np.flatnonzero(np.bitwise_count(apart.view(np.uint64)) <= self.radius)  # of a signed number only the size counts
        for k, mask in enumerate(self.masks):
            keep = keep[(apart[keep] & mask != 0) | (table[keep] <= k)]
        return keep


def _row_pairs(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All positions i < j within groups of ``sizes`` rows laid one behind the other, about ``PAIRS`` at a time."""
    stop = np.repeat(np.cumsum(sizes), sizes)
    after = stop - np.arange(len(stop)) - 1
    cuts = np.searchsorted(np.cumsum(after), np.arange(0, after.sum(), PAIRS)[1:], side="right")
    for rows in np.split(np.arange(len(stop)), cuts):
        i, count = np.repeat(rows, after[rows]), after[rows]
        yield i, i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(count) - count, count)


def candidate_pairs(codes: DataFrame, tables: HammingTables) -> DataFrame:
    """Pairs ``a``, ``b`` of ``node`` that meet in a table and are close by code, but share no ``core``.

    A bucket of more than ``PART`` rows is dealt into parts, and each two parts meet in a group of their own.
    The rows of all tables are never broadcast: the planner takes them for as small as the codes that they come from.
    """
    keyed = codes.select("node", "code", "core", F.explode(tables.keys(F.col("code"))).alias("k")).select("node", "code", "core", "k.*")
    sizes = keyed.groupBy("t", "key").count().where("count > 1")
    parts = F.ceil(F.col("count") / PART).cast("int")
    dealt = keyed.hint("merge").join(sizes, ["t", "key"]).select("*", parts.alias("parts")).withColumn(
        "own", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    )
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    row = F.struct("node", "code", "core", "own")
    buckets = dealt.groupBy("t", "key", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y")).agg(
        F.collect_list(row).alias("rows")
    )

    def compare(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        t, x, y, sizes = (np.array(column) for column in list(zip(*held))[:4])
        node, code, core, own = (np.concatenate(column) for column in list(zip(*held))[4:])
        of = np.repeat(np.arange(len(sizes)), sizes)
        for i, j in _row_pairs(sizes):
            apart = (own[i] != own[j]) | (x == y)[of[i]]  # two parts: pairs within one belong to another group
            apart &= (core[i] != core[j]) | (core[i] < 0)
            i, j = i[apart], j[apart]
            keep = tables.first_meetings(t[of[i]], code[i], code[j])
            yield pa.RecordBatch.from_pydict({"a": node[i[keep]], "b": node[j[keep]]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, pairs = [], 0
        for batch in batches:
            rows, (t, x, y) = batch.column(3), (batch.column(k).to_numpy() for k in range(3))
            fields = [f.to_numpy(zero_copy_only=False) for f in rows.flatten().flatten()]
            stop = np.cumsum(rows.value_lengths().to_numpy())
            for k, end in enumerate(stop.tolist()):
                size = end - (stop[k - 1] if k else 0)
                if held and pairs + size * size // 2 > PAIRS:
                    yield from compare(held)
                    held, pairs = [], 0
                held.append((t[k], x[k], y[k], size, *[f[end - size : end] for f in fields]))
                pairs += size * size // 2
        if held:
            yield from compare(held)

    return buckets.select("t", "x", "y", "rows").mapInArrow(search, "a long, b long")


def cosine(a: Column, b: Column) -> Column:
    """Cosine in double precision; the shorter array counts as padded with zeros."""

    def dot(x: Column, y: Column) -> Column:
        products = F.zip_with(x, y, lambda p, q: F.coalesce(p.cast("double") * q.cast("double"), F.lit(0.0)))
        return F.aggregate(products, F.lit(0.0), lambda total, p: total + p)

    return dot(a, b) / F.sqrt(dot(a, a)) / F.sqrt(dot(b, b))


def _coded(distinct: DataFrame, threshold: float, columns: int) -> DataFrame:
    """Add ``code``, ``core`` (the dense centre that a vector lies at, or -1) and ``near`` (other centres in reach)."""
    half = math.cos(math.acos(threshold) / 2) + 1e-9
    reach = math.cos(min(math.pi, 1.5 * math.acos(threshold))) - 1e-9

    def unit(column: pa.Array) -> np.ndarray:
        rows = matrix(column, columns)
        rows = rows / np.abs(rows).max(1, keepdims=True)  # keeps the squares within range
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    chosen = distinct.select("embedding", F.xxhash64("node", "embedding").alias("order")).orderBy("order").limit(SAMPLE)
    sample = unit(pa.chunked_array(chosen.select("embedding").toArrow()["embedding"].chunks or [pa.array([], pa.list_(pa.float32()))]).combine_chunks())
    quantizer, centres = learn_quantizer(sample), dense_centres(sample, half)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = unit(batch.column(1))
            core, near = np.full(len(rows), -1), [[]] * len(rows)
            if len(centres):
                close = rows @ centres.T
                best = close.argmax(1)
                core = np.where(close.max(1) >= half, best, -1)
                within = close >= reach
                within[np.arange(len(rows)), best] &= core < 0
                near = [np.flatnonzero(w) for w in within]
            yield pa.RecordBatch.from_pydict(
                {"node": batch.column(0), "copies": batch.column(2), "code": quantizer.codes(rows),
                 "core": core.astype(np.int32), "near": pa.array(near, pa.list_(pa.int32()))}
            )

    return distinct.select("node", "embedding", "copies").mapInArrow(
        code, "node long, copies long, code long, core int, near array<int>"
    )


def near_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Per row of ``vectors`` (``vec_id``, ``embedding``) its links to others with a cosine of ``threshold`` or more.

    Returns ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the smallest ``vec_id`` reachable
    over links, its own included) and ``kept``, true for the row that stands for its component.

    No pair below the threshold is linked. Of pairs just above it about 95 in 100 are found, of closer
    ones more, and equal vectors always. A vector that is NULL, all zeros or holds a NULL or non-finite component
    has no links. A shorter vector counts as padded with zeros. Repeated rows link with each other. A row without
    ``vec_id`` counts as a link of others, and is never kept.
    """
    norm = F.exists("embedding", lambda x: x != 0)
    able = vectors.select("vec_id", "embedding").where(usable(F.col("embedding")) & norm)
    columns = width(able, "embedding")
    distinct = able.groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()))
    coded = stored(_coded(distinct, threshold, max(columns, 1)))
    members = coded.where("core >= 0")
    cores = members.groupBy("core").agg(F.min("node").alias("centre"), F.sum("copies").alias("size"))
    exposed = coded.select(F.explode("near").alias("core")).distinct()
    searched = coded.where("core < 0").unionByName(members.join(exposed, "core", "left_semi"))
    tables = HammingTables.fitting(searched.count(), threshold)
    pairs = stored(candidate_pairs(searched, tables))
    a, b = (distinct.select(F.col("node").alias(x), F.col("embedding").alias(f"v{x}"), F.col("copies").alias(f"n{x}")) for x in "ab")
    links = stored(pairs.hint("merge").join(a, "a").join(b, "b").where(cosine(F.col("va"), F.col("vb")) >= threshold).select("a", "b", "na", "nb"))
    both = links.select("a", "nb").union(links.select("b", "na")).groupBy(F.col("a").alias("node")).agg(F.sum("nb").alias("beyond"))
    stars = members.join(cores, "core").select(F.col("node").alias("a"), F.col("centre").alias("b"))
    components = connected_components(links.select("a", "b").union(stars))
    found = (
        coded.join(cores.select("core", "size"), "core", "left").join(both, "node", "left").join(components, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"),
                (F.coalesce("size", "copies") - 1 + F.coalesce("beyond", F.lit(0))).alias("n_links"))
    )
    found = stored(found.join(distinct.select("node", "first", "embedding"), "node"))
    lowest = found.groupBy("component").agg(F.min("first").alias("component_id"))
    placed = found.join(lowest, "component").select("embedding", "n_links", "component_id")
    linked = vectors.select("vec_id", "embedding").join(placed, "embedding", "left")
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return linked.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
