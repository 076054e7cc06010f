"""Removing benchmark passages from training documents.

The normalised word windows of all benchmark items are broadcast as a hash set.
Documents are scanned where they are read: a window that starts with a word no
benchmark window starts with is passed over, any other is looked up, and a find is
an exact match of the words. Benchmarks too large for one broadcast are taken in
blocks of bounded size, whose finds are then put together by document.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm.texts import alnum_words, documents, map_texts
from sifter.session import cut_lineage

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


class BenchmarkWindows:
    """The word windows of benchmark items, by length, with the items that hold them."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.by_length: dict[int, dict[bytes, tuple]] = {}
        for item_id, text in items:
            words = alnum_words(text)
            width = min(window, len(words))
            for i in range(len(words) - width + 1 if words else 0):
                found = self.by_length.setdefault(width, {})
                key = b" ".join(words[i : i + width])
                if item_id not in found.get(key, ()):
                    found[key] = (*found.get(key, ()), item_id)
        self.heads: dict[bytes, list[int]] = {}
        for width, found in self.by_length.items():
            for head in {key.split(b" ", 1)[0] for key in found}:
                self.heads.setdefault(head, []).append(width)

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Maximal runs of hit words as (first, end) word numbers, and the items found."""
        runs: list[tuple[int, int]] = []
        items: set = set()
        heads, by_length = self.heads, self.by_length
        for i in [i for i, word in enumerate(words) if word in heads]:
            for width in heads[words[i]]:
                found = by_length[width].get(b" ".join(words[i : i + width]))
                if found and i + width <= len(words):
                    items.update(found)
                    if runs and i <= runs[-1][1]:
                        runs[-1] = (runs[-1][0], max(runs[-1][1], i + width))
                    else:
                        runs.append((i, i + width))
        return runs, items


def _merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The runs in order, with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(runs):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((first, end))
    return out


def without_words(text: bytes, runs: list[tuple[int, int]]) -> bytes:
    """The text without the words of each run and what lies between them."""
    at = [m.span() for m in _WORD.finditer(text.lower())]
    kept, last = [], 0
    for first, end in runs:
        kept.append(text[last : at[first][0]])
        last = at[end - 1][1]
    return b"".join([*kept, text[last:]])


def _scan_rows(shared):
    def rows(batches):
        windows = shared.value
        for texts, spans, items in batches:
            out: dict[str, list] = {"n_words": [], "n_hit": [], "spans": [], "items": [], "clean_text": []}
            for text, before, named in zip(texts, spans, items, strict=True):
                words = alnum_words(text)
                runs, found = windows.scan(words)
                runs = _merged([*runs, *zip(before[::2], before[1::2], strict=True)])
                out["n_words"].append(len(words))
                out["n_hit"].append(sum(end - first for first, end in runs))
                out["spans"].append([x for run in runs for x in run])
                out["items"].append(sorted({*named, *(i for i in found if i is not None)}))
                out["clean_text"].append(without_words(text, runs).decode() if runs else None)
            yield out

    return rows


def _blocks(benchmark: DataFrame, window: int, block_bytes: int):
    """Broadcast windows of the whole benchmark, in blocks of about ``block_bytes`` of text."""
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-size // block_bytes) or 1
    for k in range(n):
        block = benchmark if n == 1 else benchmark.where(F.pmod(F.xxhash64("text"), F.lit(n)) == k)
        windows = BenchmarkWindows([(r.item, bytes(r.text or b"")) for r in block.collect()], window)
        yield benchmark.sparkSession.sparkContext.broadcast(windows), k == n - 1


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = 4_000_000,
) -> DataFrame:
    """Find the benchmark items that occur in each document, and cut them out.

    An item's windows are all runs of ``window`` consecutive words; a shorter item is
    one window; an item without words has none. Returns one row per input row: row
    (the input row as a struct), n_words, n_hit (words inside windows), spans (first
    and end word number of each run of such words, flattened), items (the item ids as
    strings, sorted) and clean_text (the text without these runs, NULL if there are
    none). NULL texts have no words. Items with a NULL id mark words but can't be
    named; an item that occurs twice is named once. Where the benchmark takes several
    blocks, the finds are written before the next block, so one is in memory at a time.
    """
    wanted = benchmark.select(
        F.col(f"`{item_col}`").cast("string").alias("item"), F.col(f"`{item_text_col}`").cast("binary").alias("text")
    )
    none = F.array().cast("array<bigint>"), F.array().cast("array<string>")
    schema = "n_words long, n_hit long, spans array<long>, items array<string>, clean_text string"
    state = docs.select(F.struct("*").alias("row"), F.col(f"`{text_col}`").alias("text"), none[0].alias("spans"), none[1].alias("items"))
    for shared, last in _blocks(wanted, window, block_bytes):
        columns = {"text": "binary", "spans": "array<bigint>", "items": "array<string>"}
        rows = map_texts(state, columns, _scan_rows(shared), schema, carry=True)
        rows = rows.select("row.row", "row.text", *(f.split()[0] for f in schema.split(", ")))
        state = rows if last else cut_lineage(rows, "benchmark-hits")
    return state.drop("text")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its words inside benchmark windows and a digest of the items found."""
    hits = benchmark_hits(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return hits.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
