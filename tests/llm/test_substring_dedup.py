"""Substring removal on small built texts: hot passages over several shards, periodic text, odd rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import plain
import pytest

from barwise.llm import substring_dedup
from barwise.llm.suffix_array import shares_prefix, suffix_order

SCHEMA = "doc_id long, text string, begin string, n_bytes string"


def test_suffix_order_equals_plain_sorting():
    random.seed(3)
    for _ in range(200):
        text = [random.randint(1, random.choice((1, 2, 4))) for _ in range(random.randint(1, 60))] + [0]
        order = suffix_order(np.array(text), 100)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = shares_prefix(np.array(text), order, 3)
        for before, own in zip(order, order[1:]):
            assert shared[own] == (len(text) - max(before, own) >= 3 and text[own : own + 3] == text[before : before + 3])


def built_texts() -> dict[int, str | None]:
    random.seed(5)
    letters = "abcdefgh éß"

    def fresh(n: int) -> str:
        return "".join(random.choices(letters, k=n))

    passage = fresh(120)
    docs = {i: fresh(random.randint(0, 90)) + passage[random.randint(0, 40) :] + fresh(30) for i in range(60)}
    docs |= {100 + i: "=" * random.randint(45, 400) for i in range(6)}
    docs |= {200 + i: passage for i in range(20)} | {300: None, 301: "", 302: passage[:49], 303: "ab" * 200 + passage}
    return docs


@pytest.mark.parametrize("group", [4096, 8])
def test_every_repeated_string_goes(spark, monkeypatch, group):
    monkeypatch.setattr(substring_dedup, "GROUP", group)
    docs = built_texts()
    rows = [(i, t, "x", "y") for i, t in docs.items()]
    out = substring_dedup.dedup_substrings(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = plain.without_repeats(docs)
    assert len(out) == len(docs)
    for row in out:
        digest = hashlib.sha256(row.kept).hexdigest()
        assert (row.n_bytes, row.n_removed, row.n_spans, digest) == expected[row.doc_id], row.doc_id


def test_rows_without_id_and_repeated_rows_stay(spark):
    text = "a passage that is repeated and well over fifty bytes long, word by word"
    rows = [(None, text, None, None), (4, text, None, None), (4, text, None, None)]
    out = substring_dedup.dedup_substrings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [bytes(r.kept).decode() for r in out] == [text] * 3


def test_empty_table(spark):
    assert substring_dedup.dedup_substrings(spark.createDataFrame([], SCHEMA)).count() == 0
