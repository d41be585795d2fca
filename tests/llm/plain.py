"""What the corpus queries must return, worked out document by document without Spark."""

from __future__ import annotations

import hashlib
import re
import struct
import zlib
from collections import Counter, defaultdict

import xxhash

BLANK = re.compile(r"[\x20\x09-\x0D]+")
UPPER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
HOST_RULES = {
    ("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow",
}


def words(text: str | None) -> list[str]:
    return [w for w in BLANK.split(text or "") if w]


def url_parts(url: str | None) -> tuple[str, str]:
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    return rest[:end].translate(UPPER), re.split("[?#]", rest[end:])[0]


def url_rule(host: str, path: str) -> tuple[str, str] | None:
    fits = [
        (len(h + p), h + p, verdict)
        for (h, p), verdict in HOST_RULES.items()
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return max(fits)[1:] if fits else None


def fingerprint(text: str | None) -> int:
    tokens = words((text or "").translate(UPPER))
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i : i + 4]) for i in range(max(1, len(tokens) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int]) -> dict[int, int]:
    ids = sorted(prints)
    group = {i: i for i in ids}

    def root(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for n, a in enumerate(ids):
        for b in ids[:n]:
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: root(i) for i in ids}


def secrets(text: str | None) -> list[tuple[int, int, int, str]]:
    text, found = text or "", []
    assign = r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for order, (kind, pattern, part, least) in enumerate(
        (("assign", assign, 2, 12), ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16))
    ):
        found += [(m.start(), order, m.end(), kind) for m in re.finditer(pattern, text) if len(m[part]) >= least]
    return sorted(found)


def quality(text: str | None) -> tuple:
    text, tokens = text or "", words(text)
    windows = defaultdict(list)
    for i in range(len(tokens) - 4):
        windows[tuple(tokens[i : i + 5])].append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)}
    lines = Counter(line for line in text.split("\n") if words(line))
    failed = len(tokens) < 10 or 100 * len(repeated) > 20 * len(tokens)
    return (
        len(tokens), sum(map(len, tokens)), len(re.findall("[#*$%&|<>]", text)),
        sum(n - 1 for n in lines.values()), len(repeated), failed,
    )


def without_repeats(docs: dict[int, str | None], length: int = 50) -> dict[int, tuple]:
    first, out = {}, {}
    for i in sorted(docs):
        data = (docs[i] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if first.setdefault(data[at : at + length], i) < i:
                gone[at : at + length] = b"\1" * length
        spans = len(re.findall(b"\1+", bytes(gone)))
        kept = bytes(c for c, g in zip(data, gone) if not g)
        out[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def without_repeated_lines(docs: dict[int, str | None]) -> dict[int, str | None]:
    seen, out = set(), {}
    for i in sorted(docs):
        lines = (docs[i] or "").split("\n")
        gone = set()
        for at in range(len(lines) - 2):
            window = tuple(line.strip(" ") for line in lines[at : at + 3])
            if window in seen:
                gone |= {at, at + 1, at + 2}
            seen.add(window)
        out[i] = "\n".join(line for at, line in enumerate(lines) if at not in gone) if gone else docs[i]
    return out


def checksum(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
