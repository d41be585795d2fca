"""Removal of every byte string of a given length that an earlier document already has.

A window of 50 bytes is known by its anchor: the smallest hash among its 16-byte strings. Equal windows have equal
anchors, so only stretches of text whose anchor occurs in several documents can repeat. These are brought together in
shards by anchor. The first document keeps each of several equal stretches. Where stretches with one anchor differ, a
suffix array of the shard finds the windows they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.suffix_array import shares_prefix, suffix_order
from barwise.llm.text import stored

LENGTH = 50
ANCHOR = 16
#: Bits of the filter that spares most stretches the shuffle. It only saves work: a full filter lets all pass.
FILTER_BITS = 28
PAGE_BITS = 1 << 19
#: Stretches with one anchor that a shard takes at most; more are dealt over several.
GROUP = 4096
SHARD_BYTES = 1 << 22
#: Bytes of text per bucket when anchors are counted.
BUCKET_BYTES = 1 << 24
#: Bytes of text searched at once, anchors merged at once, and stretches emitted at once.
_TOGETHER = 1 << 16
_MERGE = 1 << 21
_EMIT = 1 << 18
#: What a row weighs in a shard besides its bytes.
_ROW = 8
#: A span is sent as one number, where it begins times this plus its length, which is always under twice LENGTH.
_SPAN = 1 << 7


def _bounds(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where packed spans begin and end."""
    return spans // _SPAN, spans // _SPAN + spans % _SPAN


def stretches(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: anchor, number of the text, where a run begins and its bytes end."""
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    heads = np.cumsum(sizes) - sizes
    joined = b"".join(texts) + bytes(length)
    n = len(joined) - length + 1
    words = np.ndarray((len(joined) - 7,), "<u8", joined, strides=(1,)).copy()
    least = words[: len(joined) - ANCHOR + 1] * np.uint64(0x9E3779B97F4A7C15)
    least ^= words[ANCHOR - 8 :] * np.uint64(0xC2B2AE3D27D4EB4F)
    least ^= least >> np.uint64(29)
    least *= np.uint64(0xBF58476D1CE4E5B9)
    least ^= least >> np.uint64(32)
    size, wanted = 1, length - ANCHOR + 1
    while size < wanted:
        step = min(size, wanted - size)
        least = np.minimum(least[: len(least) - step], least[step:])
        size += step
    new = np.append(True, least[1:] != least[:-1])
    new[heads] = True
    new[np.maximum(heads, heads + sizes - length + 1)] = True  # windows from here on leave their text
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], n)
    own = np.searchsorted(heads, begins, side="right") - 1
    inside = begins + length <= heads[own] + sizes[own]
    begins, ends, own = begins[inside], ends[inside], own[inside]
    if len(begins) and (ends - begins).max() > length:  # periodic text: one anchor can last for very long
        parts = -(-(ends - begins) // length)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        begins, ends, own = np.repeat(begins, parts) + nth * length, np.repeat(ends, parts), np.repeat(own, parts)
        ends = np.minimum(begins + length, ends)
    # Least hashes are small numbers; the product spreads them over the whole range again.
    return least[begins] * np.uint64(0x9E3779B97F4A7C15), own, begins - heads[own], ends + length - 1 - heads[own]


def _text_groups(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Ids and texts of a few documents at a time, so that short ones share the cost of a call."""
    for batch in batches:
        ids, texts, held = [], [], 0
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids.append(doc_id)
            texts.append(text.encode())
            held += len(texts[-1])
            if held > _TOGETHER:
                yield np.array(ids, dtype=np.int64), texts
                ids, texts, held = [], [], 0
        if texts:
            yield np.array(ids, dtype=np.int64), texts


def _merged(anchor: np.ndarray, low: np.ndarray, high: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """One entry per anchor, in order: its smallest and largest document and how many stretches have it."""
    order = np.argsort(anchor)
    anchor = anchor[order]
    heads = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    return (
        anchor[heads], np.minimum.reduceat(low[order], heads), np.maximum.reduceat(high[order], heads),
        np.add.reduceat(count[order], heads),
    )


def shared_anchors(texts: DataFrame) -> DataFrame:
    """The anchors that several documents have, as pieces of a filter: ``page``, ``first`` and ``bits``.

    Rows with an ``anchor`` instead name one so frequent that its stretches are dealt over several ``parts``.

    Tasks merge their own anchors first and send them packed, one row per bucket of anchors, so a frequent anchor is
    one entry per task. Buckets grow in number with the text, not in size.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = np.uint64(1 + size // BUCKET_BYTES)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows(parts: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
            anchors, ids = (np.concatenate(x) for x in zip(*parts))
            anchor, low, high, count = _merged(anchors, ids, ids, np.ones_like(ids))
            bucket = (anchor >> np.uint64(32)) * buckets >> np.uint64(32)
            heads = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            # Bytes of equal weight lie together and differences are mostly 0, which compresses well.
            table = np.stack([anchor.view(np.int64), low, high - low, count - 1])
            pieces = np.split(table, heads[1:], axis=1)
            packed = [np.ascontiguousarray(x).view(np.uint8).reshape(-1, 8).T.tobytes() for x in pieces]
            return pd.DataFrame({"bucket": bucket[heads].astype(np.int64), "packed": packed})

        parts, held = [], 0
        for ids, own_texts in _text_groups(batches):
            anchors, own, _, _ = stretches(own_texts)
            if len(anchors):
                parts.append((anchors, ids[own]))
                held += len(anchors)
            if held > _MERGE:
                yield rows(parts)
                parts, held = [], 0
        if parts:
            yield rows(parts)

    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        tables = [np.frombuffer(x, np.uint8).reshape(8, -1).T.copy().view(np.int64).reshape(4, -1) for x in rows["packed"]]
        anchor, low, more, again = np.concatenate(tables, axis=1)
        anchor, low, high, count = _merged(anchor.view(np.uint64), low, low + more, again + 1)
        several = low < high
        parts = -(-count // GROUP)
        dealt = several & (parts > 1)
        divided = pd.DataFrame({"anchor": anchor[dealt].view(np.int64), "parts": parts[dealt]}, dtype="Int64")
        both = pd.concat([_filter_pieces(anchor[several]), divided])  # Int64 keeps all bits beside missing values
        return both.astype({name: "Int64" for name in ("page", "first", "anchor", "parts")})

    packed = texts.mapInPandas(pack, "bucket long, packed binary")
    return packed.groupBy("bucket").applyInPandas(shared, "page int, first int, bits binary, anchor long, parts int")


def _repeats(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """A number for the content of each stretch, and whether a smaller document among the rows has the same."""
    content = pd.factorize(rows["bytes"])[0]
    doc = rows["doc_id"].to_numpy(np.int64)
    first = np.full(int(content.max(initial=0)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, content, doc)
    return content, doc > first[content]


def _candidates(texts: DataFrame, keep: np.ndarray) -> DataFrame:
    """The stretches whose anchor passes the filter: ``anchor``, ``doc_id``, packed ``span`` and ``bytes``.

    Where a task sees that a smaller document has the same stretch, its bytes are settled and stay behind: they are
    empty, so much-repeated passages cost little to send.
    """
    filter_bits = texts.sparkSession.sparkContext.broadcast(keep)

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def unsettled(parts: list[pd.DataFrame]) -> pd.DataFrame:
            rows = pd.concat(parts, ignore_index=True)
            rows.loc[_repeats(rows)[1], "bytes"] = b""
            return rows

        parts, held = [], 0
        for ids, own_texts in _text_groups(batches):
            anchors, own, begins, ends = stretches(own_texts)
            slot = anchors >> np.uint64(64 - FILTER_BITS)
            word = filter_bits.value[(slot >> np.uint64(6)).astype(np.int64)]
            passed = (word >> (slot & np.uint64(63))) & np.uint64(1) == 1
            anchors, own, begins, ends = anchors[passed], own[passed], begins[passed], ends[passed]
            data = [own_texts[k][i:j] for k, i, j in zip(own.tolist(), begins.tolist(), ends.tolist())]
            parts.append(
                pd.DataFrame({
                    "anchor": anchors.view(np.int64), "doc_id": ids[own], "span": begins * _SPAN + ends - begins, "bytes": data,
                })
            )
            held += len(data)
            if held > _EMIT:
                yield unsettled(parts)
                parts, held = [], 0
        if parts:
            yield unsettled(parts)

    return texts.mapInPandas(emit, "anchor long, doc_id long, span long, bytes binary")


def _filter_pieces(anchors: np.ndarray) -> pd.DataFrame:
    """The filter bits of sorted anchors: ``page``, the first byte within it and the ``bits`` from there."""
    slot = (anchors >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    rows = []
    for own in np.split(slot, np.flatnonzero(slot[1:] // PAGE_BITS != slot[:-1] // PAGE_BITS) + 1):
        if len(own):
            page, begin = own[0] // PAGE_BITS, own[0] % PAGE_BITS // 8
            bits = np.zeros(own[-1] // 8 * 8 + 8 - own[0] // 8 * 8, dtype=bool)
            bits[own - own[0] // 8 * 8] = True
            rows.append((page, begin, np.packbits(bits, bitorder="little").tobytes()))
    return pd.DataFrame(rows, columns=["page", "first", "bits"])


def _filter_of(pieces: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has a bit for each anchor."""

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        page = np.zeros(PAGE_BITS // 8, dtype=np.uint8)
        for first, bits in zip(rows["first"], rows["bits"]):
            page[first : first + len(bits)] |= np.frombuffer(bits, np.uint8)
        return pd.DataFrame({"page": rows["page"].iloc[:1], "bits": [page.tobytes()]})

    bitmap = np.zeros((1 << FILTER_BITS) // PAGE_BITS * PAGE_BITS // 8, dtype=np.uint8).reshape(-1, PAGE_BITS // 8)
    for row in pieces.groupBy("page").applyInPandas(joined, "page int, bits binary").collect():
        bitmap[row["page"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.reshape(-1).view("<u8")


def _runs(doc: np.ndarray, start: np.ndarray, stretch: np.ndarray) -> pd.DataFrame:
    """Windows as spans of bytes, those that begin one after the other in one stretch joined."""
    new = np.ones(len(start), dtype=bool)
    new[1:] = (stretch[1:] != stretch[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1 if len(start) else first
    return pd.DataFrame({"doc_id": doc[first], "begin": start[first], "end": start[last] + LENGTH})


def equal_stretches(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The spans of stretches that a smaller document has whole, and the rows whose windows are still to compare."""
    content, again = _repeats(rows)
    spans = rows.loc[again, ["doc_id", "begin", "end"]]
    kinds = pd.Series(content).groupby(rows["anchor"].to_numpy())
    mixed = kinds.transform("min").ne(kinds.transform("max")).to_numpy() | rows["divided"].to_numpy(bool)
    return spans, rows[~again & mixed].reset_index(drop=True)


def shared_windows(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """For stretches in one shard: the spans that a smaller document has, and windows still open in divided groups."""
    sizes = rows["size"].to_numpy(np.int64)
    raw = np.frombuffer(b"\0".join(rows["bytes"]) + b"\0", dtype=np.uint8)
    own = np.repeat(np.arange(len(rows)), sizes + 1)
    offset = np.arange(len(raw)) - np.repeat(np.cumsum(sizes + 1) - sizes - 1, sizes + 1)
    text = raw.astype(np.int64) + 2
    text[np.cumsum(sizes + 1) - 1] = 1  # ends of stretches sort below all bytes
    text = np.append(text, 0)
    order = suffix_order(text, LENGTH)
    order = order[order < len(raw)]
    order = order[offset[order] + LENGTH <= sizes[own[order]]]
    shared = shares_prefix(text, order, LENGTH)
    group = np.cumsum(~shared[order])
    doc = rows["doc_id"].to_numpy(np.int64)[own[order]]
    least = np.full(int(group[-1]) + 1 if len(group) else 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, doc)
    later = np.sort(order[doc > least[group]])
    begin = rows["begin"].to_numpy(np.int64)
    spans = _runs(rows["doc_id"].to_numpy(np.int64)[own[later]], begin[own[later]] + offset[later], own[later])
    still = order[(doc == least[group]) & rows["divided"].to_numpy(bool)[own[order]]]
    data = raw.tobytes()
    hashes = np.array([xxhash.xxh64_intdigest(data[i : i + LENGTH]) for i in still.tolist()], dtype=np.uint64)
    windows = pd.DataFrame({
        "doc_id": rows["doc_id"].to_numpy(np.int64)[own[still]],
        "begin": begin[own[still]] + offset[still],
        "anchor": rows["anchor"].to_numpy(np.int64)[own[still]],
        "window": hashes.view(np.int64),
    })
    return spans, windows


def _in_shards(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Collect sorted rows up to a shard's size, cut where a group ends, and search each shard."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        settled = rows["size"] == 0
        spans, open_rows = equal_stretches(rows[~settled])
        both = pd.concat([rows.loc[settled, ["doc_id", "begin", "end"]], spans])
        if len(open_rows):
            spans, windows = shared_windows(open_rows)
            both = pd.concat([both, spans, windows.astype("Int64").assign(end=windows["begin"] + LENGTH)])
        for name in ("anchor", "window"):
            both[name] = (both[name] if name in both else pd.Series(pd.NA, index=both.index)).astype("Int64")
        both["span"] = both["begin"] * _SPAN + both["end"] - both["begin"]
        return both[["doc_id", "span", "anchor", "window"]]

    held = None
    for rows in groups:
        rows["size"] = np.fromiter(map(len, rows["bytes"]), dtype=np.int64, count=len(rows))
        rows["begin"], rows["end"] = _bounds(rows["span"].to_numpy(np.int64))
        rows["divided"] = rows["part"] >= 0
        held = rows if held is None else pd.concat([held, rows], ignore_index=True)
        while len(held) and (held["size"] + _ROW).sum() > SHARD_BYTES:
            anchor, part = held["anchor"].to_numpy(), held["part"].to_numpy()
            ends = np.flatnonzero((anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])) + 1
            if not len(ends):
                break
            reached = (held["size"] + _ROW).cumsum().to_numpy()[ends - 1]
            cut = int(ends[min(np.searchsorted(reached, SHARD_BYTES), len(ends) - 1)])
            yield search(held.iloc[:cut])
            held = held.iloc[cut:].reset_index(drop=True)
    if held is not None and len(held):
        yield search(held)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Packed spans ``doc_id``, ``span`` of bytes under windows that a document with a smaller ``doc_id`` has."""
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    several = stored(shared_anchors(texts))
    divided = stored(several.where("anchor is not null").select("anchor", "parts"))
    dealt = (
        _candidates(texts, _filter_of(several.where("page is not null")))
        .join(divided, "anchor", "left")
        .withColumn("part", F.coalesce(F.pmod(F.xxhash64("doc_id", "span"), "parts"), F.lit(-1)))
        .drop("parts").repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    )
    searched = stored(dealt.mapInPandas(_in_shards, "doc_id long, span long, anchor long, window long"))
    windows = searched.where("window is not null")
    first = windows.groupBy("anchor", "window").agg(F.min("doc_id").alias("first"))
    across = windows.join(first, ["anchor", "window"]).where("doc_id > first").select("doc_id", "span")
    return searched.where("window is null").select("doc_id", "span").union(across)


def dedup_substrings(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if a string of 50 bytes over it also begins in a document with a smaller ``doc_id``; strings are
    judged on the input and never cross documents. Texts are UTF-8 bytes; what remains may cut a character. Empty
    and NULL texts, texts under 50 bytes and rows without ``doc_id`` stay whole. Repeated rows are treated alike.
    """
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list("span")).alias("_spans"))
    joined = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text")).join(spans, "doc_id", "left")

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, found):
            data, removed, runs = text.encode(), 0, 0
            if spans is not None:
                begin, end = _bounds(spans)
                reach = np.maximum.accumulate(end)
                heads = np.flatnonzero(np.append(True, begin[1:] > reach[:-1]))
                tails = reach[np.append(heads[1:] - 1, len(reach) - 1)]
                starts = begin[heads]
                kept = [data[i:j] for i, j in zip([0, *tails.tolist()], [*starts.tolist(), len(data)])]
                removed, runs, data = int((tails - starts).sum()), len(heads), b"".join(kept)
            rows.append((data, removed, runs))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    done = joined.withColumn("_cut", cut("_text", "_spans"))
    return done.select("doc_id", F.octet_length("_text").cast("long").alias("n_bytes"), "_cut.*")
