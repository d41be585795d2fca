"""Token alignment against a version that compares every two tokens of a text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from barwise.llm import alignment, queries
from barwise.llm.tokens import ByteTokenizer

TEXTS = [
    "The cat sat on the mat.", "The cat sat on the mat.", None, "", " ", "two  blanks", "naïve café – 東京 😀", "a<|endoftext|>b",
    "a literal ▁ mark", "tab\tand\nline", "ﬁ ligature", "x" * 700 + " end", "word " * 900,
]


def byte_values() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(moved)}


def aligned_plainly(texts: list[str | None]) -> list[tuple]:
    folder, values = os.environ["TOKENIZER_DIR"], byte_values()
    assert set(values) == set(ByteLevel.alphabet())
    of_a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    of_a.encode_special_tokens = True
    of_b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    links, groups, sizes, total = [], [], [], Counter()
    for text in texts:
        a = of_a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = of_b.encode(text) if text else []
        data_a = [bytes(values[c] for c in of_a.id_to_token(i)) for i in a]
        pieces = [of_b.id_to_piece(i) for i in b]
        data_b = [bytes([int(p[3:5], 16)]) if of_b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or not b"".join(data_a) == b"".join(data_b) == f" {text}".encode():
            a, b, data_a, data_b = [], [], [], []
        ends = [np.cumsum([len(x) for x in data]).tolist() for data in (data_a, data_b)]
        found = [
            (i, j)
            for i, end_a, size_a in zip(a, ends[0], map(len, data_a))
            for j, end_b, size_b in zip(b, ends[1], map(len, data_b))
            if end_a > end_b - size_b and end_b > end_a - size_a
        ]
        listed, start = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            sides = [[str(i) for i, end in zip(ids, e) if start < end <= cut] for ids, e in zip((a, b), ends)]
            listed.append("|".join(map(",".join, sides)))
            start = cut
        links.append(found)
        groups.append(listed)
        sizes.append((len(a), len(b)))
        total.update(found)
    best = {}
    for (_, j), n in total.items():
        best[j] = max(n, best.get(j, 0))
    return [
        (*size, len(listed), len(found), sum(total[p] == best[p[1]] for p in found), sum(total[p] for p in found), ";".join(listed))
        for size, found, listed in zip(sizes, links, groups)
    ]


def test_odd_texts(spark):
    docs = spark.createDataFrame([(None if i == 1 else 2**60 + i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, chunk string")
    found = [tuple(r) for r in alignment.align_tokenizers(docs.repartition(3)).collect()]
    ids = [None if i == 1 else 2**60 + i for i in range(len(TEXTS))]
    assert sorted(found, key=str) == sorted([(i, *row) for i, row in zip(ids, aligned_plainly(TEXTS))], key=str)


def test_query_on_whole_table(spark, data_root):
    data = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{data}/documents.parquet").orderBy("doc_id").collect()
    short = [d for d in docs if len(d.text or "") < 6000]
    rows = {r.doc_id: r for r in queries.aligned_tokens(spark, data).collect()}
    assert len(rows) == len(docs)
    for d, want in zip(short, aligned_plainly([d.text for d in short])):
        got = rows[d.doc_id]
        assert (got.n_a, got.n_b, got.n_groups, got.n_links) == want[:4]
        assert got.groups_sha256 == (hashlib.sha256(want[-1].encode()).hexdigest() if want[-1] else "")


@pytest.mark.parametrize("segment", [1, 2, 7, 1000])
def test_segments_do_not_change_links(segment):
    random = np.random.default_rng(segment)
    a, b = (np.unique(np.append(random.integers(1, 400, 150), 400)) for _ in range(2))
    whole, cut = alignment.align(a, b, 10_000), alignment.align(a, b, segment)
    assert sorted(zip(whole.a, whole.b)) == sorted(zip(cut.a, cut.b))
    assert (whole.cut_a == np.isin(a, b)).all() and (cut.cut_b == np.isin(b, a)).all()


def test_texts_that_the_fast_library_refuses():
    tokenizer = ByteTokenizer()
    assert tokenizer.encode("x" + " " * 1_200_000 + "<|endoftext|>", special=True)[-1] == 50256
    assert len(tokenizer.encode("x<|endoftext|>")) > 3


def test_empty_table(spark):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string")).count() == 0
