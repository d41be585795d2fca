"""Toxicity scores from abusive terms, misspelled ones included, weighed by the words around them.

The lexicon is a trie. Reading a word drives a Levenshtein automaton along all of the trie at once: a state holds
each trie node reachable with the letters read so far and the fewest edits that lead there. States and their
transitions are built when first met and kept, so most words cost one look-up per letter.

The built-in terms are common English insults. Further terms, in any language, and the stems of their inflections are
learned from labelled documents, which also tell which near words are harmless ("lower" isn't a misspelt "loser").
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.text import stored
from barwise.session import materialize

#: Terms of abuse in the lexicon.
ABUSE = (
    "asshole", "bastard", "clown", "cretin", "dickhead", "dimwit", "dipshit", "disgusting", "douchebag", "dumbass",
    "fucker", "fucking", "halfwit", "idiot", "imbecile", "jackass", "loser", "lowlife", "moron", "motherfucker", "nitwit",
    "numbskull", "pathetic", "scum", "scumbag", "shithead", "simpleton", "stupid", "trash", "worthless",
)
#: Words that report or discuss a term instead of aiming it at someone.
REPORTING = frozenset(("called", "insult", "quote", "quoted", "said", "says", "slur", "term", "word", "wrote"))
QUOTES = "\"'`«»‘’“”„"
SIGNALS = ("direct", "misspelt", "quoted", "learned")
#: Weights before any label is seen: the intercept, then one per signal. Labels pull away from these.
PRIOR = (-3.0, 3.5, 2.5, 0.3, 2.0)
#: Labelled documents to which a model is fitted at most.
FIT_DOCUMENTS = 10_000
STEM_LENGTHS = range(4, 10)
_TERM = re.compile(r"\w+")
_MEMO = 1_000_000
#: ASCII bytes outside words, turned into blanks to split texts fast.
_SPLIT = bytes(c if c > 127 or chr(c).isalnum() or chr(c) == "_" else 32 for c in range(256))


def edits_allowed(term: str) -> int:
    """Short terms must match exactly: one edit turns too many harmless words into them."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class FuzzyLexicon:
    """Recognises words within a few edits of a term; ``edits(word)`` is their number, or None.

    The first letter must be right: few misspellings touch it, and many harmless words differ in it alone.
    """

    def __init__(self, terms: Sequence[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        self.budget = [0]
        for term in terms:
            node, allowed = 0, edits_allowed(term)
            self.budget[0] = max(self.budget[0], allowed)
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.budget.append(0)
                node = self.children[node][letter]
                self.budget[node] = max(self.budget[node], allowed)
            self.ends[node] = allowed
        self.numbers: dict[frozenset, int] = {frozenset(): 0}
        self.states: list[frozenset] = [frozenset()]
        self.moves: list[dict[str, int]] = [{}]
        self.first = self._number(frozenset({(0, 0)}))

    def _with_skips(self, reached: dict[int, int]) -> frozenset:
        """Add the nodes reached by leaving out letters of a term."""
        todo = list(reached)
        while todo:
            node = todo.pop()
            for child in self.children[node].values():
                edits = reached[node] + 1
                if edits <= self.budget[child] and edits < reached.get(child, 99):
                    reached[child] = edits
                    todo.append(child)
        return frozenset(reached.items())

    def _number(self, state: frozenset) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
        return self.numbers[state]

    def _move(self, number: int, letter: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in self.states[number]:
            if not node:
                ways = [(self.children[0][letter], 0)] if letter in self.children[0] else []
            else:
                ways = [(node, edits + 1)]
                ways += [(child, edits + (own != letter)) for own, child in self.children[node].items()]
            for to, cost in ways:
                if cost <= self.budget[to] and cost < reached.get(to, 99):
                    reached[to] = cost
        return self._number(self._with_skips(reached))

    def edits(self, word: str) -> int | None:
        at = self.first
        for letter in word:
            moves = self.moves[at]
            if letter not in moves:
                if len(moves) > 4096:  # scripts with very many letters
                    moves.clear()
                moves[letter] = self._move(at, letter)
            at = moves[letter]
            if not at:
                return None
        return min((e for node, e in self.states[at] if e <= self.ends.get(node, -1)), default=None)


def context(words: list[re.Match], text: str, at: int, window: int) -> bool:
    """Whether the term at word ``at`` is quoted or reported within ``window`` words on either side."""
    near = words[max(0, at - window) : at]
    if any(w[0] in REPORTING for w in near):
        return True
    begin = near[0].start() if near else max(0, words[at].start() - 2)
    end = words[min(len(words) - 1, at + window)].end()
    before, after = text[begin : words[at].start()], text[words[at].end() : end + 1]
    opened = [c for k, c in enumerate(before) if c in QUOTES and not before[k - 1 : k].isalnum()]
    return bool(opened) and any(c in QUOTES and not after[k + 1 : k + 2].isalnum() for k, c in enumerate(after))


@dataclass(frozen=True)
class Vocabulary:
    """Terms of abuse, learned ones beside the built-in ones, word beginnings that mark abuse, and near words that don't."""

    terms: frozenset[str] = frozenset(ABUSE)
    learned: frozenset[str] = frozenset()
    stems: frozenset[str] = frozenset()
    harmless: frozenset[str] = frozenset()

    def lexicon(self) -> FuzzyLexicon:
        return FuzzyLexicon(sorted(self.terms | self.learned))


def signals(text: Column, known: Vocabulary = Vocabulary(), window: int = 5) -> Column:
    """A struct of counts per text: terms used directly, misspelt ones, quoted ones, and learned terms and stems."""

    @F.pandas_udf("direct int, misspelt int, quoted int, learned int")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        # A token can hold several words, since only ASCII splits it: a curly quote or a dash stays in it.
        lexicon, clean, telling, hits = known.lexicon(), set(), set(), {}

        def kind(word: str) -> int | None:
            if word in known.terms:
                return 0
            if word in known.learned or any(word[:n] in known.stems for n in STEM_LENGTHS):
                return 3
            return 1 if word not in known.harmless and lexicon.edits(word) is not None else None

        for texts in batches:
            out = np.zeros((len(texts), len(SIGNALS)), dtype=np.int32)
            for row, text in enumerate(texts):
                text = (text or "").lower()
                seen = set(text.encode().translate(_SPLIT).split())
                for token in seen - clean:
                    if token not in telling:
                        found = {word: k for word in _TERM.findall(token.decode()) if (k := kind(word)) is not None}
                        hits.update(found)
                        (telling if found else clean).add(token)
                if not telling.isdisjoint(seen):
                    words = list(_TERM.finditer(text))
                    for at, word in enumerate(words):
                        found = hits.get(word[0])
                        if found is not None:
                            out[row, 2 if context(words, text, at, window) else found] += 1
                if len(clean) > _MEMO:
                    clean.clear()
            yield pd.DataFrame(out, columns=SIGNALS)

    return count(text)


def _level(name: str) -> Column:
    """Counts on a logarithmic scale in half steps, so all labelled rows fall into few distinct cells."""
    return F.round(2 * F.log2(1 + F.col(f"_signals.{name}"))) / 2


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic weights, the intercept first and then one per signal, and the words that signals are found by."""

    weights: tuple[float, ...] = PRIOR
    vocabulary: Vocabulary = Vocabulary()

    def add_score(self, docs: DataFrame, text: str = "text", score: str = "score") -> DataFrame:
        """Add the probability, from 0 to 1, that a text is toxic. Nothing but the text is looked at."""
        scored = docs.withColumn("_signals", signals(F.col(text), self.vocabulary))
        total = F.lit(self.weights[0])
        for name, weight in zip(SIGNALS, self.weights[1:]):
            total = total + F.lit(weight) * _level(name)
        return scored.withColumn(score, 1 / (1 + F.exp(-total))).drop("_signals")


def learn_words(labelled: DataFrame) -> Vocabulary:
    """The words of a few labelled documents (``text``, ``toxic``) that mark abuse, and those that only look like it.

    A term or a beginning of 4 to 9 letters needs at least 6 documents, four fifths of them toxic, and an excess of 5
    standard deviations. A word within a few edits of a term is harmless if most of its documents are clean.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen, toxic = Counter(), Counter()
            for text, label in zip(batch["text"], batch["toxic"]):
                words = {word for word in _TERM.findall((text or "").lower()) if len(word) >= STEM_LENGTHS[0]}
                own = {(word[:n], False) for word in words for n in STEM_LENGTHS if len(word) >= n}
                own |= {(word, True) for word in words} | {("", False)}
                seen.update(own)
                if label:
                    toxic.update(own)
            rows = [(part, whole, n, toxic[part, whole]) for (part, whole), n in seen.items()]
            yield pd.DataFrame(rows, columns=["part", "whole", "n", "toxic"])

    counts = labelled.select("text", "toxic").mapInPandas(count, "part string, whole boolean, n long, toxic long")
    counts = counts.groupBy("part", "whole").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    counts = materialize(counts.where("whole or n > 5"))
    total = counts.where("part = ''").first()
    if not total or not 0 < total["toxic"] < total["n"]:
        return Vocabulary()
    rate = total["toxic"] / total["n"]
    excess = (F.col("toxic") - rate * F.col("n")) / F.sqrt(rate * (1 - rate) * F.col("n"))
    telling = counts.where((F.col("n") > 5) & (F.col("toxic") >= 0.8 * F.col("n")) & (excess > 5)).collect()
    learned, stems = (frozenset(row["part"] for row in telling if row["whole"] == whole) for whole in (True, False))
    known = Vocabulary(learned=learned, stems=stems)

    @F.pandas_udf("boolean")
    def near(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = known.lexicon()
        for words in batches:
            yield words.map(lambda word: lexicon.edits(word) is not None).astype(bool)

    alike = counts.where("whole and 2 * toxic < n").where(near("part")).select("part").collect()
    return replace(known, harmless=frozenset(row["part"] for row in alike))


def fit_toxicity(docs: DataFrame, labels: DataFrame, strength: float = 1.0) -> ToxicityModel:
    """Learn words and fit weights to labelled documents (``labels``: ``doc_id``, ``toxic``), by Newton's method.

    Of more than 10,000 labels a fixed sample by hash is used. Its rows are counted per distinct combination of
    levels before they reach the driver. ``strength`` is how firmly the prior weights are held; without labels
    they are the model.
    """
    labels = labels.where("toxic is not null").select("doc_id", "toxic")
    sample = F.broadcast(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCUMENTS))
    labelled = stored(docs.select("doc_id", "text").join(sample, "doc_id").select("text", "toxic").repartition(32))
    words = learn_words(labelled)
    counted = labelled.select("toxic", signals(F.col("text"), words).alias("_signals"))
    cells = counted.groupBy(*[_level(name).alias(name) for name in SIGNALS]).agg(
        F.count("*").alias("n"), F.sum("toxic").alias("toxic")
    ).toPandas()
    x = np.column_stack([np.ones(len(cells)), *(cells[name].to_numpy(float) for name in SIGNALS)])
    n, toxic = cells["n"].to_numpy(float), cells["toxic"].to_numpy(float)
    prior = np.array(PRIOR)
    weights = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - n * p) - strength * (weights - prior)
        change = np.linalg.solve(x.T @ (x * (n * p * (1 - p))[:, None]) + strength * np.eye(len(prior)), slope)
        weights = weights + np.clip(change, -2, 2)
        if np.abs(change).max() < 1e-9:
            break
    return ToxicityModel(tuple(float(w) for w in weights), words)


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """Keep the documents that score under ``limit``. Empty texts score lowest and stay."""
    return model.add_score(docs, score="_toxicity").where(F.col("_toxicity") < limit).drop("_toxicity")
