"""Suffix arrays by induced sorting, with numpy taking each induction step for a whole bucket at once."""

from __future__ import annotations

import numpy as np


def _suffix_types(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one. The last symbol must be the unique smallest."""
    change = np.flatnonzero(text[1:] != text[:-1])
    deciding = change[np.minimum(np.searchsorted(change, np.arange(len(text) - 1)), len(change) - 1)]
    return np.append(text[deciding] < text[deciding + 1], True)


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes from that of the ``leftmost`` smaller ones.

    Buckets are taken by first symbol, upwards for the larger suffixes and downwards for the smaller ones. Each
    suffix in a bucket places the suffix one symbol longer at the open end of that one's bucket.
    """
    buckets = int(text.max()) + 1

    def sweep(order: range, seeds: list[np.ndarray], wanted: bool) -> list[np.ndarray]:
        waiting: list[list[np.ndarray]] = [[] for _ in range(buckets)]
        done = [seeds[0][:0]] * buckets

        def place(now: np.ndarray, own: int) -> np.ndarray:
            before = now[now > 0] - 1
            before = before[smaller[before] == wanted]
            symbols = text[before]
            again = before[symbols == own]
            before, symbols = before[symbols != own], symbols[symbols != own]
            if len(before):
                by = np.argsort(symbols.astype(np.uint16), kind="stable")
                before, symbols = before[by], symbols[by]
                cuts = np.flatnonzero(symbols[1:] != symbols[:-1]) + 1
                for symbol, part in zip(symbols[np.append(0, cuts)].tolist(), np.split(before, cuts)):
                    waiting[symbol].append(part)
            return again

        for own in order:
            got, now = [], np.concatenate(waiting[own]) if waiting[own] else seeds[0][:0]
            while len(now):
                got.append(now)
                now = place(now, own)
            done[own] = np.concatenate(got) if got else seeds[0][:0]
            if len(seeds[own]):
                place(seeds[own], own)
        return done

    ends = np.cumsum(np.bincount(text[leftmost], minlength=buckets))[:-1]
    larger = sweep(range(buckets), np.split(leftmost, ends), False)
    falling = sweep(range(buckets - 1, -1, -1), [part[::-1] for part in larger], True)
    return np.concatenate([leftmost[:1]] + [x for c in range(1, buckets) for x in (larger[c], falling[c][::-1])])


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, sorted by their first ``depth`` symbols at least.

    ``text`` holds small non-negative integers and ends with its only 0. The leftmost smaller suffixes cut it into
    substrings. A first induction sorts and names the substrings, pairs of names are joined until they cover
    ``depth`` symbols, and a second induction orders everything else from them.
    """
    smaller = _suffix_types(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    by_symbol = leftmost[np.argsort(text[leftmost].astype(np.uint16), kind="stable")]
    order = _induce(text, smaller, by_symbol)
    is_leftmost = np.zeros(len(text), dtype=bool)
    is_leftmost[leftmost] = True
    order = order[is_leftmost[order]]
    ends = np.zeros(len(text), dtype=np.int64)
    ends[leftmost] = np.append(leftmost[1:], leftmost[-1])
    # Neighbours in the order are the same substring if they agree on every symbol up to the next leftmost one.
    left, right = order[:-1], order[1:]
    same = ends[left] - left == ends[right] - right
    rows, k = np.flatnonzero(same), 0
    while len(rows):
        inside = left[rows] + k <= ends[left[rows]]
        rows = rows[inside]
        equal = text[left[rows] + k] == text[right[rows] + k]
        same[rows[~equal]] = False
        rows, k = rows[equal], k + 1
    names = np.empty(len(text), dtype=np.int64)
    names[order] = np.append(0, np.cumsum(~same))
    rank, covered = names[leftmost], 2
    while covered < depth and rank.max() + 1 < len(rank):
        step = covered // 2
        key = rank * (len(rank) + 1) + np.append(rank[step:] + 1, np.zeros(min(step, len(rank)), dtype=np.int64))[: len(rank)]
        rank, covered = np.unique(key, return_inverse=True)[1], covered * 2
    return _induce(text, smaller, leftmost[np.argsort(rank, kind="stable")])


def shares_prefix(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """By text position: whether a suffix has its first ``length`` symbols in common with the one sorted before it.

    Symbols under 65536 are compared four at a time.
    """
    shared = np.zeros(len(text), dtype=bool)
    words = np.ndarray((len(text),), "<u8", np.append(text, [0, 0, 0]).astype("<u2"), strides=(2,)).copy()
    left, right = order[:-1], order[1:]
    rows = np.flatnonzero(np.maximum(left, right) + length <= len(text))
    for k in range(0, length, 4):
        differs = words[left[rows] + k] ^ words[right[rows] + k]
        rows = rows[differs << np.uint64(16 * max(0, k + 4 - length)) == 0]
    shared[right[rows]] = True
    return shared
