"""Finding paragraphs and passages that were copied from other documents, nearly word for word.

Both are sets of five-word shingles, and similar from a Jaccard index of 0.8 on.

Every line with a word is a paragraph. Equal sets are one; MinHash bands select those
of the others that may resemble one another. Texts made from one template collide in
bands too, so colliding paragraphs are only joined where they share a rare shingle:
with all shingles in one order, from rare to common, the first one that two similar sets
have in common stands near the beginning of both. The index of a pair is then computed
exactly. All paragraphs with such a shingle are compared with one of them first, and only
those that this leaves outside the largest group with all, so a large group of near copies
needs few pairs.

A copied paragraph may also stand somewhere inside a longer one. For these, texts are
compared in passages of ``size`` words that begin at words chosen by their own text,
which are the same words wherever it stands. Any run of ``reach`` words holds a whole
passage.

1. MinHash bands, each a single minimum as that gives the highest recall, select
   passages that may resemble one of another document.
2. Two similar sets of so few shingles differ by at most one shingle each, so they have
   a part in common that is a whole set or lacks one shingle. Grouping by these parts
   verifies the similarity exactly, finds every link, and needs no list of pairs.
3. Links make components; all but the passages of a component's first document go.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm.texts import documents, map_texts, scratch_tables
from sifter.operators.components import connected_components
from sifter.session import cut_lineage

SHINGLE = 5
BANDS = 3
# Of two paragraphs with an index of 0.8, these bands miss one pair in 4,500.
PARAGRAPH_BANDS, BAND_ROWS = 16, 4
# Shingles are ordered by how often those with the same last bits occur.
RARITY_BITS = 17
TEXT_BLOCK = 1 << 22
LINES_BLOCK = 1 << 18
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# Of sets that share all but one shingle each, the index is n / (n + 2); with one whole, n / (n + 1).
LEAST_IF_BOTH_DIFFER, LEAST_IF_ONE_DIFFERS = 8, 4
_SEEDS = np.random.default_rng(5).integers(0, 1 << 63, (PARAGRAPH_BANDS, BAND_ROWS, 2), np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[0]
    return x ^ (x >> np.uint64(29))


@lru_cache(1)
def _first_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(int(_ODD[2]), -1, 1 << 64)
    return tuple(np.cumprod(np.full(n, x, np.uint64)) for x in (int(_ODD[2]), inverse))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd number modulo 2**64, and of its inverse."""
    up, down = _first_powers(max(1 << 16, 1 << n.bit_length()))
    return up[:n], down[:n]


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Arrow lists of the given lengths, cut from ``values`` in order."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values.view(np.int64))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of each word (ASCII-lower-cased), and the words' first bytes and ends."""
    data = np.frombuffer(text.lower(), np.uint8)
    space = np.concatenate([[True], _SPACES[data], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    begins, ends = edges[::2], edges[1::2]
    up, down = _powers(len(data) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)])])
    return _mix((total[ends] - total[begins]) * down[begins]), begins, ends


def shingle_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of each run of SHINGLE words, and all words' first bytes and ends."""
    words, begins, ends = word_hashes(text)
    shingles = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
    for k in range(SHINGLE if len(shingles) else 0):
        shingles = _mix(shingles + words[k : k + len(shingles)])
    return shingles, begins, ends


def passages(text: bytes | None, size: int, reach: int, columns: tuple[str, ...]) -> dict[str, list[np.ndarray]]:
    """The given columns of one text's passages: first byte, end, a key of the shingle set, its bands and shingles.

    Each column comes in parts, to be concatenated. Shingles may repeat.
    """
    out: dict[str, list[np.ndarray]] = {c: [] for c in columns}
    text, start, width, last = text or b"", 0, size - SHINGLE + 1, -1
    while start < len(text):
        stop = start + TEXT_BLOCK
        while stop < len(text) and not _SPACES[text[stop]]:
            stop += 1
        shingles, begins, ends = shingle_hashes(text[start:stop])
        n = len(begins) - size + 1
        if n > 0:
            span = min(reach - size + 1, n)
            low, done = shingles[:n], 1
            while done < span:
                step = min(done, span - done)
                low = np.minimum(low[:-step], low[step:])
                done += step
            least = np.sort(low[np.concatenate([[True], low[1:] != low[:-1]])])
            found = np.searchsorted(least, shingles[:n])
            chosen = np.flatnonzero(least[np.minimum(found, len(least) - 1)] == shingles[:n])
            chosen = chosen[start + begins[chosen] > last]
            if len(chosen):
                last = start + int(begins[chosen[-1]])
            for column in columns:
                out[column].append(_column(column, start, chosen, shingles, begins, ends[size - 1 :], width))
        if stop >= len(text):
            break
        start += int(begins[-reach]) if len(begins) > reach else stop - start
    return out


def _column(
    name: str, start: int, chosen: np.ndarray, shingles: np.ndarray, begins: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    if name in ("begin", "end"):
        return start + (begins if name == "begin" else ends)[chosen]
    sets = shingles[chosen[:, None] + np.arange(width)]
    if name == "shingles":
        return sets
    if name == "bands":
        return np.stack([_mix(sets * _ODD[k + 1] + np.uint64(k)).min(1) for k in range(BANDS)], 1)
    sets = np.sort(sets, axis=1)
    new = np.concatenate([np.ones((len(sets), 1), bool), sets[:, 1:] != sets[:, :-1]], axis=1)
    return np.bitwise_xor.reduce(sets * new, axis=1).view(np.int64)


def _pieces(texts: list[bytes | None]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Lists of (text's number, first byte, bytes) of bounded size; only a single line can be longer."""
    held, size = [], 0
    for i, text in enumerate(texts):
        start, text = 0, text or b""
        while start < len(text):
            stop = text.find(b"\n", start + LINES_BLOCK) if len(text) - start > LINES_BLOCK else -1
            stop = len(text) if stop < 0 else stop + 1
            held.append((i, start, text[start:stop]))
            size, start = size + stop - start, stop
            if size >= LINES_BLOCK:
                yield held
                held, size = [], 0
    if held:
        yield held


def line_sets(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each line that has words, where its shingles start, and all lines' shingles.

    The shingles of a line are distinct and sorted. A line of fewer words than a shingle is one.
    """
    found, start = [], 0
    while start < len(text):
        stop = start + TEXT_BLOCK
        while stop < len(text) and not _SPACES[text[stop]]:
            stop += 1
        hashes, begins, ends = word_hashes(text[start:stop])
        found.append((hashes, begins + start, ends + start))
        start = stop
    words, begins, ends = (np.concatenate(x) for x in zip(*found, strict=True))
    if not len(words):
        return begins, ends, begins, words
    line = np.searchsorted(np.flatnonzero(np.frombuffer(text, np.uint8) == 10), begins)
    first = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]]))
    count = np.diff(np.append(first, len(words)))
    padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
    runs, short = np.zeros(len(words), np.uint64), np.zeros(len(first), np.uint64)
    for k in range(SHINGLE):
        runs = _mix(runs + padded[k : k + len(runs)])
        ended = count == k + 1
        short[ended] = runs[first[ended]]
    runs[first[count < SHINGLE]] = short[count < SHINGLE]
    owner = np.repeat(np.arange(len(first)), count)
    kept = np.arange(len(words)) - first[owner] <= np.maximum(count - SHINGLE, 0)[owner]
    runs, owner = runs[kept], owner[kept]
    order = np.lexsort((runs, owner))
    runs = runs[order]
    new = np.concatenate([[True], (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])])
    runs, owner = runs[new], owner[new]
    return begins[first], ends[first + count - 1], np.searchsorted(owner, np.arange(len(first))), runs


def _set_bands(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The MinHash bands of each set, one row per set."""
    bands = np.zeros((len(starts), PARAGRAPH_BANDS), np.uint64)
    for band, seeds in enumerate(_SEEDS):
        bands[:, band] = band + 1
        for flip, odd in seeds:
            bands[:, band] = _mix(bands[:, band] + _mix(np.minimum.reduceat((shingles ^ flip) * odd, starts)))
    return bands.view(np.int64)


def _paragraph_rows(with_line: bool):
    """Rows of (doc_id, begin, end, key, bands), or of (key, line) for the lines that can resemble another."""

    def rows(batches):
        for ids, texts in batches:
            for pieces in _pieces(texts):
                joined = b"\n".join(p[2] for p in pieces)
                begins, ends, starts, shingles = line_sets(joined)
                if not len(begins):
                    continue
                key = np.bitwise_xor.reduceat(shingles, starts).view(np.int64)
                stops = np.append(starts[1:], len(shingles))
                large = stops - starts >= LEAST_IF_ONE_DIFFERS
                if with_line:
                    spans = zip(begins[large].tolist(), ends[large].tolist(), strict=True)
                    yield {"key": key[large], "line": [joined[begin:end] for begin, end in spans]}
                    continue
                at = np.cumsum([0, *(len(p[2]) + 1 for p in pieces[:-1])])
                piece = np.searchsorted(at, begins, "right") - 1
                moved = np.array([p[1] for p in pieces])[piece] - at[piece]
                yield {
                    "doc_id": np.array([ids[p[0]] for p in pieces], np.int64)[piece],
                    "begin": begins + moved,
                    "end": ends + moved,
                    "key": key,
                    "bands": _lists(_set_bands(shingles, starts)[large].ravel(), large * PARAGRAPH_BANDS),
                }

    return rows


def _line_shingles(batches):
    """Rows of (key, shingles) from batches of keys and lines."""
    for keys, lines in batches:
        for pieces in _pieces(lines):
            _, _, starts, shingles = line_sets(b"\n".join(p[2] for p in pieces))
            yield {"key": [keys[p[0]] for p in pieces], "shingles": _lists(shingles, np.diff(np.append(starts, len(shingles))))}


def _passage_rows(size: int, reach: int, columns: tuple[str, ...]):
    own = tuple(c for c in columns if c != "doc_id")

    def rows(batches):
        for ids, texts in batches:
            for at in range(0, len(ids), 500):
                found = [passages(t, size, reach, own) for t in texts[at : at + 500]]
                counts = [sum(map(len, f["key"])) for f in found]
                if not sum(counts):
                    continue
                made = {c: np.concatenate([x for f in found for x in f[c]]) for c in own}
                for column in {"bands", "shingles"} & set(own):
                    values = made[column]
                    made[column] = _lists(values.ravel(), np.full(len(values), values.shape[1]))
                yield made | {"doc_id": np.repeat(np.array(ids[at : at + 500], np.int64), counts)}

    return rows


def _similar_sets(sets: DataFrame) -> DataFrame:
    """Links (a, b) between keys of shingle sets, from (key, shingles) rows."""
    n = F.size("shingles")
    itself = F.array(F.struct(F.col("key").alias("part"), n.alias("n")))
    without_one = F.transform(
        "shingles", lambda s: F.struct(F.col("key").bitwiseXOR(s).alias("part"), (n - 1).alias("n"))
    )
    parts = sets.select("key", F.explode(F.concat(itself, without_one)).alias("p")).select("key", "p.part", "p.n")
    # The grouping and the join below read one shuffle of the parts.
    parts = parts.where(F.col("n") >= LEAST_IF_ONE_DIFFERS).repartition("part", "n")
    whole = F.max(F.when(F.col("key") == F.col("part"), F.col("key")))
    hub = F.coalesce(whole, F.when(F.col("n") >= LEAST_IF_BOTH_DIFFER, F.min("key")))
    hubs = parts.groupBy("part", "n").agg(hub.alias("hub"), F.min("key").alias("low"), F.max("key").alias("high"))
    hubs = hubs.where("low < high AND hub IS NOT NULL")
    return parts.join(hubs, ["part", "n"]).where("key != hub").select("key", "hub").distinct()


def _resembling(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of keys whose sets have a Jaccard index of 0.8 at least."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("key").alias(side), F.col("shingles").alias(f"{side}_set")), side)
    total = F.size("a_set") + F.size("b_set")
    return pairs.where(9 * F.size(F.array_intersect("a_set", "b_set")) >= 4 * total).select("a", "b")


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """(shingle, key, n, rest) of each set's rarest shingles, among which a similar set has one too.

    ``n`` is the size of the set and ``rest`` how many of its shingles are not rarer than this one.
    Of two sets with an index of 0.8, the first common one has ``rest`` of at least 8/9 of
    the smaller set and 4/5 of the larger. The order is by counts in a table of fixed size.
    """
    bucket = F.col("shingle").bitwiseAND(F.lit((1 << RARITY_BITS) - 1))
    counted = sets.select(F.explode("shingles").alias("shingle")).groupBy(bucket.alias("bucket")).count().toArrow()
    counts = np.zeros(1 << RARITY_BITS, np.int64)
    counts[counted["bucket"].to_numpy()] = counted["count"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def rows(batches):
        for batch in batches:
            shingles = batch.column("shingles")
            sizes, values = shingles.value_lengths().to_numpy(), shingles.flatten().to_numpy()
            owner = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((values, shared.value[values & ((1 << RARITY_BITS) - 1)], owner))
            place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            first = place <= sizes[owner] // 5
            owner = owner[first]
            n = sizes[owner].astype(np.int64)
            columns = (values[order][first], batch.column("key").to_numpy()[owner], n, n - place[first])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["shingle", "key", "n", "rest"])

    return sets.select("key", "shingles").mapInArrow(rows, "shingle long, key long, n long, rest long")


def _may_resemble(a: str, b: str) -> Column:
    """Whether two sets can have an index of 0.8 if this is their rarest common shingle."""
    return 9 * F.least(f"{a}.rest", f"{b}.rest") >= 4 * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _with_hubs(rare: DataFrame) -> DataFrame:
    """The rows of shingles that can be the rarest common one of two sets, with a set to compare all others with."""
    # The set with the fewest rarer shingles has the fewest of its own, as an original among its copies.
    hub = F.min(F.struct((F.col("n") - F.col("rest")).alias("place"), "key", "n", "rest"))
    hubs = rare.groupBy("shingle").agg(
        hub.alias("hub"), F.min("key").alias("low"), F.max("key").alias("high"), F.max(9 * F.col("rest") >= 8 * F.col("n")).alias("near")
    )
    return rare.join(hubs.where("low < high AND near").select("shingle", "hub"), "shingle")


def _paragraph_groups(sets: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """(node, component) of the keys in (key, shingles) rows that resemble another."""
    members = store(_with_hubs(store(_rare_shingles(sets), "rare-shingles")), "shared-shingles")
    pairs = members.alias("a").where(F.col("key") != F.col("hub.key")).where(_may_resemble("a", "hub"))
    pairs = pairs.select(F.col("key").alias("a"), F.col("hub.key").alias("b")).distinct()
    links = store(_resembling(pairs, sets), "paragraph-links")
    grouped = members.drop("hub").join(connected_components(links), F.col("key") == F.col("node"), "left")
    grouped = store(grouped.withColumn("component", F.coalesce("component", "key")).drop("node"), "grouped-shingles")
    sizes = grouped.groupBy("shingle", "component").count()
    largest = sizes.groupBy("shingle").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    outside = grouped.join(largest, "shingle").where("component != largest").alias("a")
    others = outside.join(grouped.alias("b"), F.col("a.shingle") == F.col("b.shingle"))
    others = others.where(F.col("a.component") != F.col("b.component")).where(_may_resemble("a", "b"))
    others = others.select(F.least("a.key", "b.key").alias("a"), F.greatest("a.key", "b.key").alias("b")).distinct()
    return connected_components(links.union(_resembling(others, sets)))


def _copies(placed: DataFrame, groups: DataFrame) -> DataFrame:
    """(doc_id, begin, end, first_doc) of the places whose group a document with a smaller id holds too."""
    placed = placed.join(groups, F.col("key") == F.col("node"), "left").select(
        "doc_id", "begin", "end", F.coalesce("component", "key").alias("component")
    )
    firsts = placed.groupBy("component").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    firsts = firsts.where("first_doc < last_doc").drop("last_doc")
    return placed.join(firsts, "component").where("first_doc < doc_id").drop("component").distinct()


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    return texts.where(F.col("doc_id").isNotNull())


def copied_paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Whole paragraphs that are the same or nearly the same as one of a document with a smaller id.

    A paragraph is a line with at least one word. Returns (doc_id, begin, end, first_doc): byte
    offsets of its first word and of the end of its last, and the smallest doc_id of the documents
    that hold a paragraph of this component. NULL texts and rows with a NULL id have no
    paragraphs. Repeated rows are one document. Other columns are not read.
    """
    texts, types = _texts(docs, id_col, text_col), {"doc_id": "bigint", "text": "binary"}
    schema = "doc_id long, begin long, end long, key long, bands array<long>"
    with scratch_tables(docs.sparkSession) as store:
        placed = store(map_texts(texts, types, _paragraph_rows(False), schema), "paragraphs")
        bands = placed.where(F.size("bands") > 0).select("key", F.explode("bands").alias("band"))
        met = bands.groupBy("band").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
        members = store(bands.join(met.select("band"), "band", "left_semi").select("key").distinct(), "similar-paragraphs")
        # Lines are less to shuffle than their shingles.
        lines = map_texts(texts, types, _paragraph_rows(True), "key long, line binary")
        lines = lines.join(members, "key", "left_semi").dropDuplicates(["key"])
        sets = map_texts(lines, {"key": "bigint", "line": "binary"}, _line_shingles, "key long, shingles array<long>")
        sets = store(sets, "paragraph-sets")
        return cut_lineage(_copies(placed.drop("bands"), _paragraph_groups(sets, store)), "copied-paragraphs")


def copied_passages(
    docs: DataFrame, size: int = 16, reach: int = 51, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Passages that are the same or nearly the same as one of a document with a smaller id.

    Returns (doc_id, begin, end, first_doc): byte offsets in the text, and the smallest doc_id
    of the documents that hold a passage of this component. A run of ``reach`` words that two
    documents share is always found; shorter ones may be. Texts that are NULL or have fewer
    than ``size`` words, and rows with a NULL id, have no passages. Repeated rows are one
    document. Other columns are not read.
    """
    texts = _texts(docs, id_col, text_col)
    types = {"doc_id": "long", "begin": "long", "end": "long", "key": "long", "bands": "array<long>", "shingles": "array<long>"}

    def read(*columns: str) -> DataFrame:
        schema = ", ".join(f"{c} {types[c]}" for c in columns)
        return map_texts(texts, {"doc_id": "bigint", "text": "binary"}, _passage_rows(size, reach, columns), schema)

    with scratch_tables(docs.sparkSession) as store:
        placed = store(read("doc_id", "begin", "end", "key", "bands"), "passages")
        bands = placed.select("doc_id", "key", F.explode("bands").alias("band"))
        met = bands.groupBy("band").agg(
            *(f(c).alias(f"{name}_{c}") for c in ("key", "doc_id") for f, name in ((F.min, "low"), (F.max, "high")))
        )
        # Passages of one document overlap, so many resemble each other; these are no copies.
        met = met.where("low_key < high_key AND low_doc_id < high_doc_id").select("band")
        candidates = store(bands.join(met, "band").select("key").distinct(), "similar-passages")
        sets = read("key", "shingles").join(candidates, "key", "left_semi").dropDuplicates(["key"])
        sets = store(sets.withColumn("shingles", F.array_distinct("shingles")), "passage-sets")
        return cut_lineage(_copies(placed.drop("bands"), connected_components(_similar_sets(sets))), "copied-passages")


def repeated_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds copied paragraphs or passages, with how many, and the documents they first stand in."""
    docs = documents(spark, folder)
    whole = copied_paragraphs(docs).select("doc_id", "first_doc", F.lit(1).alias("paragraph"))
    inside = copied_passages(docs).select("doc_id", "first_doc", F.lit(0).alias("paragraph"))
    return whole.union(inside).groupBy("doc_id").agg(
        F.sum("paragraph").alias("n_paragraphs"),
        F.sum(1 - F.col("paragraph")).alias("n_passages"),
        F.sort_array(F.collect_set("first_doc")).alias("first_docs"),
    )
