"""URL allow and block lists, matched by one bit-parallel wildcard automaton.

All globs are packed into multiword Shift-And masks: one bit per matched prefix of each glob. A step over one
character of a URL moves every glob forward at once, and numpy takes that step for a whole batch of URLs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.text import ascii_lower

WORD_BITS = 64


@dataclass(frozen=True)
class UrlRule:
    """``glob`` is matched against a whole canonical URL, a dot followed by host and path.

    ``*`` stands for any run without a slash, ``**`` for any run. ``name`` is what the result reports as the rule;
    None for patterns that only set the verdict.
    """

    glob: str
    verdict: str
    name: str | None = None


def host_rule(host: str, path: str, verdict: str) -> UrlRule:
    """A rule for a host, all its subdomains, and every path that starts with ``path``."""
    return UrlRule(f"*.{host}{path}**", verdict, f"{host}{path}")


class WildcardAutomaton:
    """Finds, for each text of a batch, the first of ``globs`` that matches it whole."""

    def __init__(self, globs: Sequence[str]):
        literals, loops, finals = [None], [], []
        self.starts = []
        for glob in globs:
            at = len(literals) - 1
            self.starts.append(at)
            i = 0
            while i < len(glob):
                if glob[i] == "*":
                    free = glob[i : i + 2] == "**"
                    loops.append((at, free))
                    i += 1 + free
                else:
                    literals.append(glob[i])
                    at += 1
                    i += 1
            finals.append(at)
            literals.append(None)
        self.words = -(-len(literals) // WORD_BITS)
        self.finals = np.array(finals, dtype=np.int64)
        self.alphabet = np.array(sorted({ord(c) for c in literals if c} | {ord("/")}), dtype=np.uint32)
        self.step = np.zeros((len(self.alphabet) + 1, self.words), dtype=np.uint64)
        self.loop = np.zeros_like(self.step)
        slash = self._classes(np.array([ord("/")], dtype=np.uint32))[0]
        for at, char in enumerate(literals):
            if char:
                self._set(self.step[self._classes(np.array([ord(char)], dtype=np.uint32))[0]], at)
        for at, free in loops:
            for row in range(len(self.loop)):
                if free or row != slash:
                    self._set(self.loop[row], at)
        self.initial = np.zeros(self.words, dtype=np.uint64)
        for at in self.starts:
            self._set(self.initial, at)

    @staticmethod
    def _set(words: np.ndarray, bit: int) -> None:
        words[bit // WORD_BITS] |= np.uint64(1 << (bit % WORD_BITS))

    def _classes(self, codes: np.ndarray) -> np.ndarray:
        """The row of the masks for each code point; the last row stands for all that no glob names."""
        at = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == codes, at, len(self.alphabet))

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """The index of the first matching glob for each text, or -1."""
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        order = np.argsort(-lengths, kind="stable")
        chars = self._classes(np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4"))
        begins = (np.cumsum(lengths) - lengths)[order]
        ordered = lengths[order]
        state = np.tile(self.initial, (len(texts), 1))
        for i in range(int(ordered[0]) if len(texts) else 0):
            live = int(np.searchsorted(-ordered, -i, side="left"))
            char, now = chars[begins[:live] + i], state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(WORD_BITS - 1)
            state[:live] = (moved & self.step[char]) | (now & self.loop[char])
        hit = (state[:, self.finals // WORD_BITS] >> (self.finals % WORD_BITS).astype(np.uint64)) & np.uint64(1)
        found = np.empty(len(texts), dtype=np.int64)
        found[order] = np.where(hit.any(axis=1), hit.argmax(axis=1), -1) if self.finals.size else -1
        return found


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row; the first matching rule of the list decides.

    A NULL or malformed URL has an empty host and path, matches no rule for a host and gets ``default``. Columns
    that already have one of the four names are replaced. Repeated rows are judged alike and all stay.
    """
    rules = list(rules)
    automaton = WildcardAutomaton([r.glob for r in rules])

    @F.pandas_udf("int")
    def matched(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for urls in batches:
            yield pd.Series(automaton.first_match(urls.tolist()), dtype="int32")

    parts = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    found = parts.withColumn("rule", matched(F.concat(F.lit("."), "host", "path")))

    def pick(values: list[str | None]) -> Column:
        return F.get(F.array(*[F.lit(v).cast("string") for v in values]), F.col("rule"))

    return found.withColumns({
        "verdict": F.coalesce(pick([r.verdict for r in rules]), F.lit(default)) if rules else F.lit(default),
        "rule": pick([r.name for r in rules]) if rules else F.lit(None).cast("string"),
    })
