"""Embedding deduplication and vector codes against full comparisons of all vectors."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.llm import embedding_dedup, queries, vector_codes
from barwise.llm.text import stored

SCHEMA = "vec_id long, embedding array<float>, label int, node long, core int, code string"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, label, 0, 0, "x") for i, v, label in rows], SCHEMA)


def plain_links(rows, threshold=0.9) -> list[tuple]:
    """Links and components by comparing every two vectors."""
    units = []
    for _, v, _ in rows:
        able = v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)
        x = np.zeros(64)
        if able:
            x[: len(v)] = np.float32(v)
            x /= np.linalg.norm(x)
        units.append(x)
    linked = np.array(units) @ np.array(units).T >= threshold
    np.fill_diagonal(linked, False)
    group = list(range(len(rows)))
    for i, j in zip(*np.nonzero(linked)):
        old, new = group[i], group[j]
        group = [new if g == old else g for g in group]
    out = []
    for k, (i, _, _) in enumerate(rows):
        component = min((rows[m][0] for m in range(len(rows)) if group[m] == group[k] and rows[m][0] is not None), default=None)
        out.append((i, int(linked[k].sum()), component, i is not None and i == component))
    return out


def test_links_of_odd_vectors(spark):
    noise = random.Random(1)

    def near(v, by):
        return [x + noise.gauss(0, by) for x in v]

    bases = [[noise.gauss(0, 1) for _ in range(64)] for _ in range(60)]
    rows = [(1000 - k, b, 1) for k, b in enumerate(bases)]
    rows += [(2000 + k, near(bases[0], 0.1), 2) for k in range(150)]  # a dense group
    rows += [(3000 + k, near(bases[k % 20 + 1], 0.3), 2) for k in range(60)]
    rows += [(4000, bases[30], 1), (4000, bases[30], 1), (None, bases[31], 1), (None, None, None)]
    rows += [(5000, None, 1), (5001, [0.0] * 64, 1), (5002, [], 1), (5003, [1.0, None], 1), (5004, [math.nan] * 64, 1), (5005, [math.inf] + [1.0] * 63, 1)]
    rows += [(5006, [1.0, 2.0], 1), (5007, [2.0, 4.0, 0.0], 1)]
    got = sorted(map(tuple, embedding_dedup.near_vectors(frame(spark, rows)).collect()), key=str)
    assert got == sorted(plain_links(rows), key=str)


def test_recall_near_the_threshold():
    """Pairs right at a cosine of 0.9, made up for the test, meet in a table in at least 9 of 10 cases."""
    noise = np.random.default_rng(2)
    a, b = noise.normal(size=(2, 20_000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.9 * a + math.sqrt(1 - 0.81) * b / np.linalg.norm(b, axis=1, keepdims=True)
    for rows in (1000, 50_000, 10_000_000):
        tables = embedding_dedup.HammingTables.fitting(rows, 0.9)
        model = embedding_dedup.learn_quantizer(a[:5000])
        x, y = model.codes(a), model.codes(b)
        met = np.any([(x ^ y) & m == 0 for m in tables.masks], axis=0)
        close = tables.first_meetings(np.full(len(x), len(tables.masks)), x, x)  # equal codes meet in the first table
        assert len(close) == 0
        assert (met & (np.bitwise_count((x ^ y).view(np.uint64)) <= tables.radius)).mean() > 0.9


def plain_codes(rows) -> tuple[dict, str]:
    kept = sorted((i, [math.floor(1024 * float(np.float32(x))) for x in v], label) for i, v, label in rows)
    size = len(kept[0][1]) // 4
    parts = [[v[p * size : (p + 1) * size] for _, v, _ in kept] for p in range(4)]
    books = [[list(x) for x in part[:256]] for part in parts]

    def assigned(part, book):
        apart = ((np.array(part)[:, None] - np.array(book)) ** 2).sum(2)
        return apart.argmin(1), apart.min(1)

    for _ in range(4):
        for part, book in zip(parts, books):
            chosen, _ = assigned(part, book)
            for entry in set(chosen.tolist()):
                mine = [x for x, c in zip(part, chosen) if c == entry]
                book[entry] = [sum(column) // len(mine) for column in zip(*mine)]
    found = [assigned(part, book) for part, book in zip(parts, books)]
    codes = {
        i: ("".join(f"{c[k]:02x}" for c, _ in found), int(sum(d[k] for _, d in found)), label) for k, (i, _, label) in enumerate(kept)
    }
    return codes, ",".join(str(x) for book in books for entry in book for x in entry)


def check_codes(found, want):
    codes, text = want
    by_label = {}
    for _, error, label in codes.values():
        by_label[label] = by_label.get(label, 0) + error
    digest = hashlib.sha256(text.encode()).hexdigest()
    assert {tuple(r) for r in found} == {(i, code, error, by_label[label], digest) for i, (code, error, label) in codes.items()}


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_codes_of_a_whole_table(spark, data_root, size):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{size}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    rows = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    check_codes(queries.embedding_codes(spark, f"{data_root}/{size}").collect(), plain_codes(rows))


def test_codes_with_ties_and_large_components(spark):
    noise = random.Random(3)
    rows = [(i, [noise.choice([-3.0, 0.0, 0.0005, 9000.5]) for _ in range(8)], noise.choice([None, 1, 2])) for i in range(700)]
    codes, books = vector_codes.compress_vectors(frame(spark, rows))
    want = plain_codes(rows)
    assert books.text() == want[1]
    found = vector_codes.with_label_error(codes).withColumn("text", F.sha2(F.lit(books.text()), 256))
    check_codes(found.select("vec_id", "code", "error", "label_error", "text").collect(), want)


def test_tree_finds_what_a_full_search_finds():
    noise = np.random.default_rng(4)
    centres = noise.integers(-5000, 5000, (30, 6))
    points, queries = (centres[noise.integers(0, 30, n)] + noise.integers(-60, 60, (n, 6)) for n in (900, 500))
    position, apart = vector_codes.Gnat(points).nearest(queries)
    full = ((queries[:, None] - points) ** 2).sum(2)
    assert (position == full.argmin(1)).all() and (apart == full.min(1)).all()


def test_vectors_without_a_code(spark):
    rows = [(1, None, 1), (2, [1.0, None], 1), (3, [math.nan], 1), (4, [], 1), (5, [1.5], None), (5, [1.5], None)]
    codes, _ = vector_codes.compress_vectors(frame(spark, rows))
    assert sorted(tuple(r) for r in codes.select("vec_id", "error").collect()) == [(4, 0), (5, 0), (5, 0)]
    with pytest.raises(Exception, match="in size"):
        vector_codes.compress_vectors(frame(spark, [(1, [1e9], 1)]))[0].collect()


def test_empty_tables(spark):
    none = frame(spark, [])
    assert embedding_dedup.near_vectors(none).count() == 0
    assert vector_codes.compress_vectors(none)[0].count() == 0


def test_pairs_of_large_groups_come_in_slices(monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PAIRS", 10)
    sizes = np.array([1, 7, 2, 30, 1])
    slices = list(embedding_dedup._row_pairs(sizes))
    found = [(i, j) for a, b in slices for i, j in zip(a.tolist(), b.tolist())]
    group = np.repeat(np.arange(len(sizes)), sizes).tolist()
    assert len(slices) > 20
    assert sorted(found) == [(i, j) for i in range(41) for j in range(i + 1, 41) if group[i] == group[j]]


def test_rows_of_all_tables_are_not_broadcast(spark):
    codes = stored(spark.range(100).select(F.col("id").alias("node"), F.xxhash64("id").alias("code"), F.lit(-1).alias("core")))
    pairs = embedding_dedup.candidate_pairs(codes, embedding_dedup.HammingTables.fitting(100, 0.9))
    assert "BroadcastHashJoin" not in pairs._jdf.queryExecution().executedPlan().toString()
