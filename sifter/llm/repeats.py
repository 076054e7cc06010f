"""Removing passages that an earlier document holds already, byte for byte.

1. Every string of ``length`` bytes gets the smallest hash among the short strings in
   it as its anchor, so equal strings have equal anchors. Neighbours mostly share
   one: a text becomes a few fragments, each with the strings of one anchor.
2. Fragments are told apart by a digest, and equal ones are indexed once: only the
   fragments of the first document that holds them go on, if others with their anchor
   stand in another document. They are cut from the texts and brought together by anchor.
3. The different fragments of an anchor are indexed in shards, each with its
   Burrows-Wheeler transform. The transforms are merged by refining their
   interleaving: each pass takes the two bytes before every suffix, so after h passes it
   orders all suffixes by their first 2h bytes and knows which ones share them, without
   sorting the suffixes of all shards again. In the end, each interval is a string of
   ``length`` bytes with all its places.
4. Bytes inside a string that starts in a document with a smaller id are removed.

The fragments of an anchor with very many different ones are not gathered in one task:
their strings are grouped one by one, summed up before the shuffle.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm.texts import documents, map_texts
from sifter.session import cut_lineage

ANCHOR_BYTES = 20
TEXT_BLOCK = 1 << 22
MERGE_BYTES = 2_000_000
SHARD_BYTES = 100_000
PLACES_AT_ONCE = 200_000
COPY, COMPARED, CROWDED = 0, 1, 2
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xBF58476D1CE4E5B9)]


def _rolling_hash(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each string of ``width`` bytes, put together from powers of two."""
    n, done, span = len(data) - width + 1, 0, 1
    part, out = data.astype(np.uint64) * _ODD[0], np.zeros(n, np.uint64)
    while True:
        if width & span:
            out = (out * _ODD[1]) ^ part[done : done + n]
            done += span
        if done == width:
            break
        part = part[:-span] * _ODD[2] + (part[span:] ^ (part[span:] >> np.uint64(29)))
        span *= 2
    out = (out ^ (out >> np.uint64(32))) * _ODD[0]
    return out ^ (out >> np.uint64(29))


def anchored_fragments(text: bytes | None, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, digest, first byte and end of each fragment; each string of ``length`` bytes is in one.

    A fragment has at most ``length - width + 1`` strings, ``width`` being an anchor's bytes.
    """
    found = []
    data = np.frombuffer(text or b"", np.uint8)
    width = min(ANCHOR_BYTES, length)
    most = length - width + 1
    for start in range(0, len(data) - length + 1, TEXT_BLOCK):
        hashes = low = _rolling_hash(data[start : start + TEXT_BLOCK + length - 1], width)
        n, span = len(low) - (length - width), 1
        while span <= length - width:
            step = min(span, length - width + 1 - span)
            low = np.minimum(low[:-step], low[step:])
            span += step
        begins = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
        parts = -(-np.diff(begins, append=n) // most)
        if parts.max() > 1:
            # The text repeats itself here, and its anchor with it.
            inside = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            begins = np.repeat(begins, parts) + most * inside
        ends = np.append(begins[1:], n) - 1 + length
        # The hashes of pieces that together cover the fragment.
        digest = (ends - begins).astype(np.uint64)
        for at in range(0, most - 1 + length, width):
            digest = (digest ^ hashes[np.minimum(begins + at, ends - width)]) * _ODD[1]
            digest ^= digest >> np.uint64(32)
        found.append((low[begins].view(np.int64), digest.view(np.int64), start + begins, start + ends))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _transform(text: np.ndarray) -> np.ndarray:
    """Places of one shard's rotations in order; what stands before them is its transform."""
    n, span = len(text), 8
    pair = np.zeros(n, np.uint64)
    for k in range(span):
        pair = (pair << np.uint64(8)) | np.roll(text, -k)
    while True:
        order = np.argsort(pair)
        ordered = pair[order]
        new = np.concatenate([[False], ordered[1:] != ordered[:-1]])
        if new.sum() == n - 1:
            return order
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(new)
        pair = rank * np.uint64(n) + np.roll(rank, -span)
        span *= 2


def merged_intervals(shards: list[np.ndarray], length: int) -> list[np.ndarray]:
    """For each byte of each shard's text, a number that equal strings of ``length`` bytes share.

    ``shards`` are at most 256 texts that don't repeat themselves as a whole.
    """
    orders = [_transform(s) for s in shards]
    one = np.concatenate([s[order - 1] for s, order in zip(shards, orders, strict=True)])
    two = np.concatenate([s[order - 2] for s, order in zip(shards, orders, strict=True)]).astype(np.uint16) << 8 | one
    source = np.repeat(np.arange(len(shards), dtype=np.uint8), [len(s) for s in shards])
    starts = np.zeros(len(source), bool)  # where an interval of equal beginnings starts
    for before in [one] * (length % 2) + [two] * (length // 2):
        head = np.empty_like(before)
        head[np.argsort(source, kind="stable")] = before
        step = np.argsort(head, kind="stable")
        head, interval = head[step], np.cumsum(starts, dtype=np.int32)[step]
        source = source[step]
        starts[1:] = (head[1:] != head[:-1]) | (interval[1:] != interval[:-1])
    interval = np.cumsum(starts)[np.argsort(source, kind="stable")]
    out, at = [], 0
    for order in orders:
        numbers = np.empty(len(order), np.int64)
        numbers[order] = interval[at : at + len(order)]
        out.append(numbers)
        at += len(order)
    return out


def first_holders(fragments: list[bytes], docs: list[int], length: int) -> list[np.ndarray]:
    """For each string of ``length`` bytes in each fragment, the smallest document that holds it.

    ``fragments`` are distinct; ``docs`` has the smallest document of each. A shard's text is
    its fragments, each closed by a byte 255, which UTF-8 never has.
    """
    if not fragments:
        return []
    sizes = np.array([len(f) + 1 for f in fragments])
    shard = np.minimum(np.cumsum(sizes) // max(SHARD_BYTES, int(sizes.sum()) // 250 + int(sizes.max())), 255)
    cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(fragments)]
    texts = [b"\xff".join(fragments[a:b]) + b"\xff" for a, b in zip(cuts, cuts[1:], strict=False)]
    interval = np.concatenate(merged_intervals([np.frombuffer(t, np.uint8) for t in texts], length))
    begins = np.cumsum(sizes) - sizes
    counts = sizes - length
    places = np.arange(counts.sum()) + np.repeat(begins - np.cumsum(counts) + counts, counts)
    least = np.full(interval.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, interval[places], np.repeat(np.array(docs, np.int64), counts))
    return np.split(least[interval[places]], np.cumsum(counts)[:-1])


def likely_sharers(fragments: list[bytes], anchors: list[int], docs: list[int], length: int) -> list[int]:
    """Numbers of the fragments that may share a string of ``length`` bytes with another document's.

    Half of what such a string has besides its anchor, or more, stands on one side of the
    anchor. So fragments that share one also share an anchor with that many bytes beside it.
    """
    if not fragments:
        return []
    width = min(ANCHOR_BYTES, length)
    beside = (length - width + 1) // 2
    ends = np.cumsum([len(f) + 1 for f in fragments]) - 1
    begins = np.append(0, ends[:-1] + 1)
    data = np.frombuffer(b"\xff".join(fragments) + b"\xff", np.uint8)
    hashes = _rolling_hash(data, width)
    own = np.repeat(np.arange(len(fragments)), ends - begins + 1)[: len(hashes)]
    at = np.flatnonzero(hashes == np.array(anchors, np.int64).view(np.uint64)[own])
    own = own[at]
    before, after = at - beside >= begins[own], at + width + beside <= ends[own]
    longer = _rolling_hash(data, width + beside)
    _, keys = np.unique(np.concatenate([longer[at[before] - beside], longer[at[after]]]), return_inverse=True)
    own = np.concatenate([own[before], own[after]])
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    doc = np.array(docs, np.int64)[own[order]]
    several = np.minimum.reduceat(doc, starts) < np.maximum.reduceat(doc, starts)
    return np.unique(own[several[keys]]).tolist()


def repeated_spans(rows: list[tuple[int, int, int, bytes]], length: int) -> list[tuple[int, int, int]]:
    """(doc, first byte, end) of what earlier documents hold, from (anchor, doc, first byte, fragment)."""
    first: dict[bytes, int] = {}
    anchor_of: dict[bytes, int] = {}
    for anchor, doc, _, fragment in rows:
        if doc < first.setdefault(fragment, doc):
            first[fragment] = doc
        anchor_of[fragment] = anchor
    kinds = Counter(anchor_of.values())
    mixed = [f for f, anchor in anchor_of.items() if kinds[anchor] > 1]
    mixed = [mixed[i] for i in likely_sharers(mixed, [anchor_of[f] for f in mixed], [first[f] for f in mixed], length)]
    holders = dict(zip(mixed, first_holders(mixed, [first[f] for f in mixed], length), strict=True))
    spans = []
    for _, doc, start, fragment in rows:
        if first[fragment] < doc:
            spans.append((doc, start, start + len(fragment)))
        elif fragment in holders:
            earlier = holders[fragment] < doc
            if not earlier.any():
                continue
            earlier = np.concatenate([[False], earlier, [False]])
            edges = np.flatnonzero(earlier[1:] != earlier[:-1]).tolist()
            spans += [(doc, start + a, start + b - 1 + length) for a, b in zip(edges[::2], edges[1::2], strict=True)]
    return spans


def _compare(length: int):
    def rows(batches):
        held: list[tuple] = []
        size = 0
        for columns in batches:
            for row in zip(*columns, strict=True):
                if size > MERGE_BYTES and row[0] != held[-1][0]:
                    yield _columns(repeated_spans(held, length))
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        yield _columns(repeated_spans(held, length))

    return rows


def _columns(spans: list[tuple[int, int, int]]) -> dict[str, list]:
    return dict(zip(("doc_id", "begin", "end"), zip(*spans, strict=True) if spans else ([], [], []), strict=True))


def _find_anchors(length: int):
    """Rows of fragments. A place is the first byte above bit 32 and the size below, as texts end before 2**31."""

    def rows(batches):
        for ids, texts in batches:
            for at in range(0, len(ids), 500):
                found = [anchored_fragments(t, length) for t in texts[at : at + 500]]
                sizes = [len(f[0]) for f in found]
                yield {
                    "doc_id": np.repeat(np.array(ids[at : at + 500], np.int64), sizes),
                    "anchor": np.concatenate([f[0] for f in found]),
                    "digest": np.concatenate([f[1] for f in found]),
                    "place": np.concatenate([f[2] << 32 | f[3] - f[2] for f in found]),
                }

    return rows


def sorted_places(anchors: np.ndarray, digests: np.ndarray, docs: np.ndarray, most_together: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the places that matter, and what each is: COPY, COMPARED or CROWDED.

    A copy's fragment stands in an earlier document too. Of the others, those go on whose
    anchor has a fragment that begins in another document.
    """
    order = np.argsort(anchors, kind="stable")
    new = np.diff(anchors[order]) != 0
    alone = np.append(True, new) & np.append(new, True)
    order = order[~alone]
    if not len(order):
        return order, order
    order = order[np.lexsort((docs[order], digests[order], anchors[order]))]
    anchor, digest, doc = anchors[order], digests[order], docs[order]
    group = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    kind = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (digest[1:] != digest[:-1])))
    first = np.repeat(doc[kind], np.diff(kind, append=len(doc)))
    sizes = np.diff(group, append=len(doc))
    several = np.repeat(np.minimum.reduceat(first, group) < np.maximum.reduceat(first, group), sizes)
    copy = first < doc
    crowded = np.repeat(np.add.reduceat(~copy, group, dtype=np.int64) > most_together, sizes)
    what = np.where(copy, COPY, np.where(crowded, CROWDED, COMPARED))
    chosen = copy | several
    return order[chosen], what[chosen]


def _choose_places(most_together: int):
    """Keep the places that matter from rows that come sorted by anchor."""

    def chosen(held: list[list[np.ndarray]]) -> dict[str, np.ndarray]:
        anchors, digests, docs, places = (np.concatenate(c) for c in zip(*held, strict=True))
        rows, what = sorted_places(anchors, digests, docs, most_together)
        return {"doc_id": docs[rows], "anchor": anchors[rows], "place": places[rows], "what": what}

    def rows(batches):
        held: list[list[np.ndarray]] = []
        size = 0
        for columns in batches:
            anchors = columns[0]
            if not len(anchors):
                continue
            # Rows of the last anchor wait for those of the next batch.
            cut = int(np.searchsorted(anchors, anchors[-1]))
            if size >= PLACES_AT_ONCE and (cut or anchors[0] != held[-1][0][-1]):
                yield chosen([*held, [c[:cut] for c in columns]])
                held, size, columns = [], 0, [c[cut:] for c in columns]
            held.append(columns)
            size += len(columns[0])
        if held:
            yield chosen(held)

    return rows


def _cut_fragments(batches):
    for ids, texts, anchors, places in batches:
        for doc, text, own, packed in zip(ids, texts, anchors, places, strict=True):
            begins = [p >> 32 for p in packed]
            yield {
                "anchor": own,
                "doc_id": [doc] * len(own),
                "begin": begins,
                "fragment": [text[at : at + (p & 0xFFFFFFFF)] for at, p in zip(begins, packed, strict=True)],
            }


def _fragments(texts: DataFrame, places: DataFrame) -> DataFrame:
    by_doc = places.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "place")).alias("p"))
    lists = dict.fromkeys(("anchor", "place"), "array<bigint>")
    columns = {"doc_id": "bigint", "text": "binary", **lists}
    joined = texts.join(by_doc, "doc_id").select("doc_id", "text", "p.anchor", "p.place")
    return map_texts(joined, columns, _cut_fragments, "anchor long, doc_id long, begin long, fragment binary")


def _crowded_spans(fragments: DataFrame, length: int) -> DataFrame:
    """Repeated strings of anchors with very many places, each string grouped by itself."""
    each = fragments.select(
        "doc_id", "begin", "fragment", F.explode(F.sequence(F.lit(0), F.length("fragment") - length)).alias("i")
    ).select("doc_id", (F.col("begin") + F.col("i")).alias("begin"), F.expr(f"substring(fragment, i + 1, {length})").alias("string"))
    first = each.groupBy("string").agg(F.min("doc_id").alias("first"))
    return each.join(first, "string").where("first < doc_id").select("doc_id", "begin", (F.col("begin") + length).alias("end"))


def find_repeats(
    docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", most_together: int = 50_000
) -> DataFrame:
    """(doc_id, begin, end) of byte spans that consist of strings an earlier document holds.

    A document's spans may touch and overlap. Rows with a NULL id take no part.
    ``most_together`` is the number of fragments up to which an anchor's are compared in one task.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    texts = texts.where(F.col("doc_id").isNotNull() & (F.length("text") >= length))
    found = map_texts(
        texts, {"doc_id": "bigint", "text": "binary"}, _find_anchors(length), "doc_id long, anchor long, digest long, place long"
    )
    together = found.repartition("anchor").sortWithinPartitions("anchor")
    columns = dict.fromkeys(("anchor", "digest", "doc_id", "place"), "bigint")
    places = map_texts(
        together, columns, _choose_places(most_together), "doc_id long, anchor long, place long, what int", arrays=True
    )
    places = cut_lineage(places, "places")
    copies = places.where(F.col("what") == COPY).select(
        "doc_id", F.shiftright("place", 32).alias("begin"), F.expr("(place >> 32) + (place & 4294967295)").alias("end")
    )
    compared = _fragments(texts, places.where(F.col("what") == COMPARED)).repartition("anchor").sortWithinPartitions("anchor")
    columns = {"anchor": "bigint", "doc_id": "bigint", "begin": "bigint", "fragment": "binary"}
    spans = copies.union(map_texts(compared, columns, _compare(length), "doc_id long, begin long, end long"))
    crowded = places.where(F.col("what") == CROWDED)
    if not crowded.isEmpty():
        spans = spans.union(_crowded_spans(_fragments(texts, crowded), length))
    return spans


def _cut_rows(batches):
    for texts, begins, ends in batches:
        out: dict[str, list] = {"n_removed": [], "n_spans": [], "kept": []}
        for text, *places in zip(texts, begins, ends, strict=True):
            runs: list[list[int]] = []
            for begin, end in sorted(zip(*places, strict=True)) if places[0] else []:
                if runs and begin <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], end)
                else:
                    runs.append([begin, end])
            edges = [0, *(x for run in runs for x in run), None]
            out["n_removed"].append(sum(end - begin for begin, end in runs))
            out["n_spans"].append(len(runs))
            out["kept"].append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)) if runs else None)
        yield out


def without_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut from each text the bytes inside strings of ``length`` bytes that also start in a document
    with a smaller id.

    Strings are judged on the texts as given, and never cross documents. Returns one row per
    input row: row (the input row as a struct), n_removed (bytes), n_spans (maximal removed
    runs) and kept (the remaining bytes; a cut may part a character). NULL texts count as
    empty. Rows with a NULL id stay as they are; rows that share an id must share the text,
    and none of them counts as earlier.
    """
    spans = cut_lineage(find_repeats(docs, length, id_col, text_col), "repeated-spans")
    by_doc = spans.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("p"))
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(by_doc, F.col(f"row.`{id_col}`") == F.col("doc_id"), "left").select(
        "row", F.col(f"row.`{text_col}`").alias("text"), F.col("p.begin").alias("begin"), F.col("p.end").alias("end")
    )
    columns = {"text": "binary", "begin": "array<bigint>", "end": "array<bigint>"}
    cut = map_texts(joined, columns, _cut_rows, "n_removed long, n_spans long, kept binary", carry=True)
    text = F.coalesce(F.col("row.text").cast("binary"), F.lit("").cast("binary"))
    return cut.select("row.row", "n_removed", "n_spans", F.coalesce("kept", text).alias("kept"))


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and characters that a cut parts dropped."""
    cut = without_repeats(docs, length)
    text = F.when(F.col("n_removed") > 0, F.expr("replace(make_valid_utf8(cast(kept AS string)), '\\ufffd', '')"))
    text = F.coalesce(text, F.col("row.text"))
    own = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*(own.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with what is left of it once passages of earlier documents are cut."""
    cut = without_repeats(documents(spark, folder))
    return cut.select(
        "row.doc_id",
        F.coalesce(F.length(F.col("row.text").cast("binary")), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
