"""Secrets in texts: regular expressions verified only where an inverted index of trigrams allows a match.

From each expression follow trigrams that any match must contain, as alternatives of sets. The index lists, for each
of those trigrams, the documents that contain it. Bringing the postings of a document together answers every rule's
query, and its expression then runs on the candidates alone. A rule without mandatory trigrams runs on every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.text import ascii_lower, let

#: One clause: at least one of its sets of trigrams must be present in full.
Clause = frozenset[frozenset[str]]
_MOST_STRINGS = 64
#: Matches located in one go.
_RUN = 64


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds the spans of a kind; those whose group ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule(
        "assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
TOKEN_RULES = (
    SecretRule("hosting", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def _trigrams(strings: set[str]) -> list[Clause]:
    """What containing one of ``strings`` implies; nothing if one is too short for a trigram."""
    if min(map(len, strings)) < 3:
        return []
    sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
    return [frozenset(s for s in sets if not any(other < s for other in sets))]


def _choices(members: list) -> set[str] | None:
    """The letters of a small character class, in lower case; None for a large or negated one."""
    letters: set[str] = set()
    for kind, value in members:
        if str(kind) == "LITERAL":
            letters.add(chr(value).lower())
        elif str(kind) == "RANGE" and value[1] - value[0] < 8:
            letters |= {chr(c).lower() for c in range(value[0], value[1] + 1)}
        else:
            return None
    return letters if len(letters) <= 8 else None


def _analyse(parsed: list) -> tuple[set[str] | None, list[Clause]]:
    """All strings that an expression matches, if few, else None; and clauses that hold for every match."""
    strings, whole, clauses = {""}, True, []
    for kind, value in parsed:
        own, more = None, []
        match str(kind):
            case "LITERAL":
                own = {chr(value).lower()}
            case "IN":
                own = _choices(value)
            case "AT" | "ASSERT" | "ASSERT_NOT":
                own = {""}
            case "SUBPATTERN":
                own, more = _analyse(value[-1])
            case "BRANCH":
                parts = [_analyse(part) for part in value[1]]
                if all(s is not None for s, _ in parts):
                    own = set().union(*(s for s, _ in parts))
                else:
                    each = [c + (_trigrams(s) if s else []) for s, c in parts]
                    more = [frozenset().union(*(c[0] for c in each))] if all(each) else []
            case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
                least, most, part = value
                inner, inside = _analyse(part)
                if inner is not None and (least, most) == (0, 1):
                    own = inner | {""}
                elif inner is not None and least == most and len(inner) ** least <= _MOST_STRINGS:
                    own = {"".join(x) for x in product(inner, repeat=least)}
                elif least:
                    more = inside + (_trigrams(inner) if inner else [])
        clauses += more
        if own is None or len(strings) * len(own) > _MOST_STRINGS:
            clauses += _trigrams(strings)
            strings, whole = own or {""}, False
        else:
            strings = {a + b for a in strings for b in own}
    return (strings, clauses) if whole else (None, clauses + _trigrams(strings))


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses over lower-case trigrams that every text with a match of ``pattern`` satisfies; empty if there are none."""
    strings, clauses = _analyse(list(re._parser.parse(pattern)))
    return clauses + (_trigrams(strings) if strings else [])


def trigram_postings(docs: DataFrame, trigrams: list[str], text: str = "text") -> DataFrame:
    """The inverted index: one row ``trigram``, ``doc_id`` for each of ``trigrams`` that a text contains in any case."""
    low = docs.where("doc_id is not null").select("doc_id", ascii_lower(F.col(text)).alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), t) for t in trigrams]))
    return low.select(F.explode(held).alias("trigram"), "doc_id")


def _allows(query: list[Clause], present: Column) -> Column:
    """Whether the trigrams of a document satisfy all clauses."""
    def held(grams: frozenset[str]) -> Column:
        return reduce(Column.__and__, [F.array_contains(present, g) for g in sorted(grams)])

    return reduce(Column.__and__, [reduce(Column.__or__, [held(s) for s in sorted(c, key=sorted)]) for c in query])


def _spans(text: Column, rule: SecretRule, order: int) -> Column:
    """All matches of a rule as structs ``start``, ``order``, ``end``, ``kind``, in code points, the end exclusive.

    A match starts where the lengths before it add up to. Each step of such a running sum copies the array made so far,
    so matches are taken in short runs: first where each run begins, then the matches within it.
    """
    nothing = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def measured(parts: Column) -> Column:
        """Per match: its distance from the match before, its length, and whether it is long enough to keep."""
        return F.transform(parts["found"], lambda found, i: F.struct(
            F.length(F.get(parts["between"], i)).alias("gap"), F.length(found).alias("length"),
            (F.length(F.regexp_extract(found, rule.pattern, rule.group)) >= rule.least).alias("kept"),
        ))

    def located(matches: Column) -> Column:
        def run(first: Column) -> Column:
            return F.slice(matches, first, _RUN)

        def next_run(starts: Column, first: Column) -> Column:
            width = F.aggregate(run(first), F.lit(0), lambda total, m: total + m["gap"] + m["length"])
            return F.concat(starts, F.array(F.element_at(starts, -1) + width))

        def next_match(state: Column, match: Column) -> Column:
            start = state["at"] + match["gap"]
            end = start + match["length"]
            span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
            out = F.when(match["kept"], F.concat(state["out"], F.array(span))).otherwise(state["out"])
            return F.struct(end.alias("at"), out.alias("out"))

        def spans(starts: Column) -> Column:
            return F.flatten(F.transform(firsts, lambda first, i: F.aggregate(
                run(first), F.struct(F.get(starts, i).alias("at"), nothing.alias("out")), next_match, lambda state: state["out"]
            )))

        firsts = F.sequence(F.lit(1), F.size(matches), F.lit(_RUN))
        return let(F.aggregate(firsts, F.array(F.lit(0)), next_run), spans)

    parts = F.struct(
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("found"), F.split(text, rule.pattern, -1).alias("between")
    )
    return F.when(text.rlike(rule.pattern), let(let(parts, measured), located))


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = BASE_RULES + TOKEN_RULES, text: str = "text") -> DataFrame:
    """Per document: ``doc_id`` and ``spans``, an array of ``start``, ``order``, ``end``, ``kind`` sorted by start.

    ``order`` is the rule's place in ``rules``. Texts without secrets, empty and NULL ones included, have an empty
    array. The index covers rows with a ``doc_id``; every rule runs on those without. Repeated rows all stay, and
    rows that share a ``doc_id`` share their postings, which only adds candidates.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted({gram for query in queries for clause in query for grams in clause for gram in grams})
    texts = docs.select("doc_id", F.coalesce(F.col(text), F.lit("")).alias("_text"))
    if trigrams:
        postings = trigram_postings(texts, trigrams, "_text")
        texts = texts.join(postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("_present")), "doc_id", "left")
    every = F.col("doc_id").isNull()
    found = []
    for order, (rule, query) in enumerate(zip(rules, queries)):
        spans = _spans(F.col("_text"), rule, order)
        found.append(F.when(every | _allows(query, F.col("_present")), spans) if query else spans)
    return texts.select("doc_id", F.sort_array(F.flatten(F.array_compact(F.array(*found)))).alias("spans"))
