"""Every corpus query over whole tables against a plain version, odd rows included."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import plain
import pytest
from tokenizers import Tokenizer

from barwise.llm import queries
from barwise.llm.text import table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root) -> str:
    return f"{data_root}/{request.param}"


def texts(spark, folder) -> dict[int, str | None]:
    return {r.doc_id: r.text for r in table(spark, folder, "documents").select("doc_id", "text").collect()}


def test_url_verdicts(spark, folder):
    urls = {r.page_id: r.url for r in table(spark, folder, "pages").select("page_id", "url").collect()}
    rows = queries.url_verdicts(spark, folder).collect()
    assert len(rows) == table(spark, folder, "pages").count()
    for row in rows:
        host, path = plain.url_parts(urls[row.page_id])
        assert (row.host, row.path) == (host, path)
        rule = plain.url_rule(host, path)
        assert row.rule == (rule[0] if rule else None)
        assert row.verdict == rule[1] if rule else row.verdict in ("allow", "block")


def test_simhash_components(spark, folder):
    prints = {i: plain.fingerprint(t) for i, t in texts(spark, folder).items()}
    groups = plain.components(prints)
    rows = queries.simhash_components(spark, folder).collect()
    assert len(rows) == table(spark, folder, "documents").count()
    assert all((r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", groups[r.doc_id]) for r in rows)
    assert any(i != c for i, c in groups.items())


def test_secret_spans(spark, folder):
    docs = texts(spark, folder)
    for row in queries.secret_spans(spark, folder).collect():
        spans = plain.secrets(docs[row.doc_id])
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in spans]
        assert [row.n_assign, row.n_access, row.n_hex] == [
            sum(s[3] == kind for s in spans) for kind in ("assign", "access", "hex")
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(","))


def test_toxicity_scores_rank_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    toxic = {r.doc_id: r.toxic for r in table(spark, folder, "labels").collect()}
    rows = [r for r in queries.toxicity_scores(spark, folder).collect() if r.held_out and r.doc_id in toxic]
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    good, bad = ([r.score for r in rows if toxic[r.doc_id] == y] for y in (0, 1))
    wins = sum((b > g) + (b == g) / 2 for b in bad for g in good)
    assert wins / (len(good) * len(bad)) > 0.85
    assert sum(r.predicted for r in rows if not toxic[r.doc_id]) <= 0.01 * len(good)


def test_packed_sequences(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in texts(spark, folder).items()}
    bins, pieces, total = defaultdict(list), defaultdict(set), 0
    for row in queries.packed_sequences(spark, folder).collect():
        part = ids[row.doc_id][row.start : row.start + row.length]
        assert len(part) == row.length and plain.checksum(part) == row.ids_crc32
        bins[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id].add((row.piece, row.start, row.length))
        total += row.length
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    for doc_id, parts in pieces.items():
        end = 0
        for n, (piece, start, length) in enumerate(sorted(parts)):
            assert (piece, start) == (n, end) and (n == 0 or length == 2048)
            end += length
        assert end == len(ids[doc_id])
    assert len(bins) <= 1.02 * total / 2048 + 1


def test_benchmark_leaks(spark, folder):
    """All items that occur word for word are found, and nothing is found that shares no long passage."""
    docs = {i: " ".join((t or "").lower().split()) for i, t in texts(spark, folder).items()}
    items = {r.item_id: " ".join((r.text or "").lower().split()) for r in table(spark, folder, "benchmark").collect()}
    items = {i: t for i, t in items.items() if len(t) >= 24}
    found = {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, folder).collect()}
    assert {(d, i) for d, text in docs.items() for i, item in items.items() if item in text} <= found
    assert found
    for d, i in found:
        assert any(items[i][k : k + 24] in docs[d] for k in range(len(items[i]) - 23))


def test_document_licenses(spark, folder):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.", "MIT": "Released under the MIT License.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    }
    docs, seen = texts(spark, folder), 0
    for row in queries.document_licenses(spark, folder).collect():
        named = {name for name, notice in notices.items() if notice in (docs[row.doc_id] or "")}
        assert named <= set(row.licenses), (row, docs[row.doc_id][-200:])
        seen += len(named)
    assert seen


def test_quality_verdicts(spark, folder):
    docs = texts(spark, folder)
    for row in queries.quality_verdicts(spark, folder).collect():
        expected = plain.quality(docs[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == expected
        assert not (row.base_failed and row.kept)


def test_deduplicated_lines(spark, folder):
    docs = texts(spark, folder)
    expected = plain.without_repeated_lines(docs)
    assert expected != docs
    assert all(row.text == expected[row.doc_id] for row in queries.deduplicated_lines(spark, folder).collect())


def test_deduplicated_substrings(spark, folder):
    expected = plain.without_repeats(texts(spark, folder))
    rows = queries.deduplicated_substrings(spark, folder).collect()
    assert len(rows) == table(spark, folder, "documents").count()
    for row in rows:
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) == expected[row.doc_id]
