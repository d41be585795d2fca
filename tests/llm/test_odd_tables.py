"""Every operator on NULLs, empty and long texts, repeated rows, clashing column names and empty tables."""

from __future__ import annotations

import random
import time

import plain
import pytest
from pyspark.sql import functions as F

from barwise.llm import decontaminate, licenses, line_dedup, packing, quality, secrets, simhash, toxicity, url_filter

#: Extra columns named like those that operators add or use on the way.
SCHEMA = "doc_id long, text string, source string, key string, count string, node string, signals string, hash string, line string, n_lines string"
LINES = "first line of a passage\nsecond line of a passage\nthird line of a passage"
ITEM = "the quick brown fox jumps over the lazy dog while seven wizards pack a box with five dozen jugs"


def documents(spark, empty: bool = False):
    texts = [
        (1, LINES), (2, "own opening\n" + LINES + "\nown end"), (2, "own opening\n" + LINES + "\nown end"), (3, None), (4, ""),
        (None, LINES), (5, "word " * 60_000), (6, f"before {ITEM} after"), (7, "you idiot, you utter idiot"), (8, "\n\n \t\n"),
        (9, 'she wrote that "idiot" is a rude word'), (10, "you idiiot and stupd clown"), (11, "aé😀 token = 'abcDEF123456789xyz'"),
    ]
    rows = [(i, t, None if i == 3 else "s", *["x"] * 7) for i, t in texts]
    return spark.createDataFrame([] if empty else rows, SCHEMA)


def labels(spark, rows=()):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def benchmark(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


OPERATORS = {
    "simhash": lambda spark, docs: simhash.simhash_groups(docs),
    "near copies": lambda spark, docs: simhash.drop_near_copies(docs),
    "secrets": lambda spark, docs: secrets.find_secrets(docs),
    "toxicity": lambda spark, docs: toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels(spark))),
    "packing": lambda spark, docs: packing.pack_pieces(packing.token_pieces(docs)),
    "leaks": lambda spark, docs: decontaminate.drop_leaked(docs, benchmark(spark, ITEM, None, "")),
    "licences": lambda spark, docs: licenses.scan_licenses(docs),
    "quality": lambda spark, docs: quality.judge_quality(docs),
    "lines": lambda spark, docs: line_dedup.dedup_lines(docs),
    "urls": lambda spark, docs: url_filter.judge_urls(docs, [], url="text"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](spark, documents(spark, empty=True)).count() == 0


@pytest.mark.parametrize("name", ["simhash", "secrets", "licences", "quality", "lines", "urls"])
def test_every_row_has_a_result(spark, name):
    out = OPERATORS[name](spark, documents(spark))
    assert len(out.collect()) == 13


def ids(df) -> list:
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_near_copies(spark):
    docs = documents(spark)
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert ids(kept) == [1, 2, 2, 3, 5, 6, 7, 9, 10, 11, None]  # the texts without words form one group, 3


def test_toxic_terms_direct_misspelt_and_quoted(spark):
    docs = documents(spark)
    scores = {r.doc_id: r.score for r in toxicity.ToxicityModel().add_score(docs).collect()}
    assert scores[7] > 0.5 and scores[10] > 0.5 and scores[9] < 0.2 and scores[4] < 0.1
    assert 7 not in ids(toxicity.drop_toxic(docs, toxicity.ToxicityModel()))


@pytest.mark.parametrize("text", ["you “idiot”", "you idiot—go", "you idiot…", "quel\u00a0idiot\u202f!", "you ’idiiot’—really"])
def test_toxic_terms_next_to_other_punctuation(spark, text):
    """Made-up insults, each the only row, so that no other row can have shown the bare word before."""
    found = spark.createDataFrame([(text,)], "text string").select(toxicity.signals(F.col("text")).alias("s")).first().s
    assert sum(found) == 1


def test_leaks_with_edits(spark):
    edited = ITEM.replace("brown", "brwn").replace("wizards", "Wizzards").replace(" ", "  ")
    docs = documents(spark).where("doc_id < 7").unionByName(
        spark.createDataFrame([(20, edited, *["x"] * 8), (21, ITEM[:50], *["x"] * 8)], SCHEMA)
    )
    found = decontaminate.find_leaks(docs, benchmark(spark, ITEM)).collect()
    assert {r.doc_id: r.edits for r in found} == {6: 0, 20: 2}


def test_leaks_from_any_place_of_an_item():
    letters = random.Random(5)
    item = "".join(letters.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(233)).replace("  ", " x").strip()
    [index] = decontaminate.passage_indexes([(7, item)])
    for start in range(len(item) - 79):
        copy = item[start : start + 80]
        edited = copy[:20] + "#" + copy[21:40] + copy[41:60] + "##" + copy[60:]
        texts = [f"qq {part} zz".encode() for part in (copy, edited, copy[:60])]
        assert [(doc, item_id) for doc, item_id, *_ in index.search(texts)] == [(0, 7), (1, 7)], start


def test_drawn_lines_cost_little():
    """Made-up ruler lines and dotted contents, next to an item that is one and a real copy."""
    [short, index] = decontaminate.passage_indexes([(1, "-" * 200), (2, "=-" * 60), (3, ITEM), (4, ITEM[:30])])
    texts = ["-" * 100_000 + " " + ITEM, ("=-" * 40 + " ") * 300, "." * 50_000, "-" * 60]
    begun = time.monotonic()
    found = {(doc, item) for doc, item, *_ in index.search([decontaminate.folded(t) for t in texts])}
    assert found == {(0, 1), (0, 3), (1, 2)} and time.monotonic() - begun < 20


def test_ids_survive_beside_a_missing_one(spark):
    """Ids above 2**53 in one batch with a row without an id, and a text that the fast tokenizer refuses."""
    large = 2**60 + 1
    docs = spark.createDataFrame([(large, ITEM), (None, ITEM), (large + 2, "x" + " " * 1_000_000 + "y")], "doc_id long, text string").coalesce(1)
    assert ids(decontaminate.find_leaks(docs, benchmark(spark, ITEM))) == [large, None]
    assert ids(decontaminate.drop_leaked(docs, benchmark(spark, ITEM))) == [large + 2, None]
    packed = packing.pack_pieces(packing.token_pieces(docs)).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    assert {r.doc_id for r in packed} == {large, large + 2, None}
    assert {r.doc_id: r.n for r in packed}[large + 2] > 900_000


def test_repeated_lines(spark):
    out = {r.doc_id: r for r in line_dedup.dedup_lines(documents(spark)).collect()}
    assert out[1].text == LINES and out[None].text == LINES and out[3].text is None
    assert out[2].text == "own opening\nown end" and out[2].n_removed == 3


def test_licence_rules_need_their_order(spark):
    grant, condition = licenses.SENTENCES["mit-grant"], licenses.SENTENCES["mit-condition"]
    wrapped = grant.replace("a copy of", "a copy\n * of")
    texts = [f"{grant} {condition}", f"{condition} {grant}", f"MIT\n\n{wrapped}\n\n{condition.upper()}", "Released under the MIT License."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(docs).collect()}
    assert found == {0: ["MIT"], 1: [], 2: ["MIT"], 3: ["MIT"]}


APACHE_HEADER = """Copyright 2020 The Authors

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
GPL_HEADER = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""


def licenses_of(spark, texts) -> list[list[str]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.licenses for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()]


@pytest.mark.parametrize("header, name", [(APACHE_HEADER, "Apache-2.0"), (GPL_HEADER, "GPL-3.0")])
def test_standard_file_headers(spark, header, name):
    forms = [
        header,
        "\n\n".join(" ".join(paragraph.split()) for paragraph in header.split("\n\n")),
        "/*\n" + "".join(f" * {line}\n" for line in header.split("\n")) + " */\nint main() {}",
        "".join(f"# {line}\r\n" for line in header.split("\n")) + "import os",
    ]
    assert licenses_of(spark, forms) == [[name]] * len(forms)


def test_notices_and_titles_of_common_licences(spark):
    expected = {
        "This project is released under the MIT License.": ["MIT"],
        "Licensed under the MIT license or the Apache License, Version 2.0, at your option.": ["MIT", "Apache-2.0"],
        "The tool is distributed under the terms of the GNU Lesser General Public License v2.1.": ["LGPL-2.1"],
        "It is not licensed under the MIT License.": [],
        "Photos are available under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        GPL_HEADER.replace("Foundation, either version 3", "Foundation; either version 2"): ["GPL-2.0"],
        "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007\n\nCopyright": ["AGPL-3.0"],
        licenses.SENTENCES["mpl-header"]: ["MPL-2.0"],
        licenses.SENTENCES["isc-grant"]: ["ISC"],
        "CC0 1.0 Universal\n\nStatement of Purpose": ["CC0-1.0"],
    }
    assert licenses_of(spark, expected) == list(expected.values())


def test_notices_in_long_unpunctuated_texts(spark):
    tail, bsd = " word" * 3000, [licenses.SENTENCES[f"bsd-{part}"] for part in ("grant", "source", "binary", "name")]
    expected = {
        "Released under the MIT License" + tail: ["MIT"],
        tail + " released under the MIT License" + tail + " available under CC BY 4.0" + tail: ["MIT", "CC-BY-4.0"],
        " ".join(bsd): ["BSD-3-Clause"],
        " ".join(bsd[:3]): ["BSD-2-Clause"],
        " ".join(bsd[:3] + ["And more."] + bsd): ["BSD-3-Clause", "BSD-2-Clause"],
        "// SPDX-License-Identifier: MIT\nint x;": ["MIT"],
        "# SPDX-License-Identifier: (Apache-2.0 OR GPL-3.0-or-later)\n": ["Apache-2.0", "GPL-3.0"],
    }
    assert [sorted(x) for x in licenses_of(spark, expected)] == [sorted(x) for x in expected.values()]


def test_trigram_queries():
    assert secrets.trigram_query("[0-9a-f]{16,}") == []
    assert secrets.trigram_query("AKIA[A-Z0-9]+") == [frozenset({frozenset({"aki", "kia"})})]
    clauses = secrets.trigram_query("(?:token|secret+)x?")
    assert clauses and all(clauses)


def test_misspelt_learned_terms_are_found(spark):
    """Made-up labels: an invented insult in toxic texts, and a harmless word that differs from it in one letter."""
    rows = [("du " + ("blorfnak" if k % 4 == 0 else "blorfnek") + f" w{k}", int(k % 4 == 0)) for k in range(200)]
    known = toxicity.learn_words(spark.createDataFrame(rows, "text string, toxic int"))
    assert known.learned == {"blorfnak"} and known.harmless == {"blorfnek"}
    texts = ["blorfnak", "blorfnk", "blorfnek", "blorfnakken", "lower"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(toxicity.signals(F.col("text"), known).alias("s")).collect()
    assert [(r.s.misspelt, r.s.learned) for r in found[:4]] == [(0, 1), (1, 0), (0, 0), (0, 1)]


def test_secrets_in_long_lists(spark):
    """Made-up credentials: more than one run of them in a text, some too short to count, and the known token formats."""
    many = "é ".join(("token=" + "x" * (8 + k % 9)) if k % 3 else f"{k:016x}" for k in range(1000))
    tokens = {
        "hosting": "ghp_" + "a1B2" * 9, "chat": "xoxb-" + "1234567890-ab", "private_key": "-----BEGIN RSA PRIVATE KEY-----",
    }
    texts = [many, " ".join(tokens.values()), "ghp_" + "z" * 35 + " xoxb-123 -----BEGIN PUBLIC KEY-----"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.order, s.end, s.kind) for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    assert found[0] == plain.secrets(many) and len(found[0]) > 700
    assert {kind: texts[1][start:end] for start, _, end, kind in found[1]} == tokens
    assert found[2] == []


def test_boilerplate_lines_reject_a_document(spark):
    # Made-up pages of one host: a long footer on all of them, and little else on the first.
    footer = "all rights reserved by the owners of this site and by nobody else at all"
    rows = [(i, f"{footer}\npage {i} " + ("" if i == 0 else f"text{i} " * 1 + " ".join(f"w{i}x{k}" for k in range(40))), "h") for i in range(120)]
    kept = {r.doc_id: r.kept for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not kept.pop(0) and all(kept.values())


def test_boilerplate_lines_are_cut_from_the_text(spark):
    # Made-up pages: a footer in differing case, which another host has only once.
    pages = [(i, f"page {i}\n\n  {'Legal NOTICE' if i % 2 else 'legal notice'} \nend {i}", "h") for i in range(101)]
    pages += [(500, "legal notice\nown", "other"), (501, None, "h"), (7, "another text\nlegal notice", "h")]
    docs = spark.createDataFrame(pages, "doc_id long, text string, source string")
    found = sorted((r.doc_id, r.left) for r in quality.judge_quality(docs).where("left is not null").collect())
    cut = [(i, f"page {i}\n\nend {i}") for i in range(101)]
    assert found == sorted([*cut, (500, "legal notice\nown"), (7, "another text")])


def test_packing_plan_equals_best_fit_one_by_one():
    counts = {7: 9, 5: 14, 4: 3, 3: 21, 2: 2, 1: 30, 10: 2}
    plan = packing.plan_packing(counts, capacity=10)
    rooms: list[int] = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fits = [r for r in rooms if r >= length]
            if fits:
                rooms.remove(min(fits))
                rooms.append(min(fits) - length)
            else:
                rooms.append(10 - length)
    assert plan.sequences == len(rooms)


def test_wildcards():
    automaton = url_filter.WildcardAutomaton(["*.a.b/x**", "**longer" * 12, "*.é"])
    assert automaton.first_match([".a.b/xyz", ".q.a.b/x", ".a.b/y", "1longer" * 12, ".é", "", "./.a.b/x"]).tolist() == [0, 0, -1, 1, 2, -1, -1]
