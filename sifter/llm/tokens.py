"""Exact token ids and counts of a byte-level BPE tokenizer, with a cache in front.

A single space between two visible characters always starts a new pre-token, so
a text can be cut there and the pieces encoded one by one with the same result.
Pieces recur (they are mostly words), which makes a cache of them far quicker
than encoding whole texts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sifter.llm.texts import default_tokenizer, documents, map_texts

# How byte-level BPE splits texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space that touches other white space or an end of the text.
_LOOSE_SPACE = re.compile(r"^ | $| \s|\s ")
_TIGHT_SPACE = re.compile(r"(?<=\S) (?=\S)")
# Runs of white space that are too long for the quick encoder's splitting.
_VAST_SPACE = re.compile(r"\s{50000}")


def pieces(text: str) -> list[str]:
    """The text cut before each single inner space, without these spaces."""
    return _TIGHT_SPACE.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Token ids as the ``tokenizers`` library gives them for a definition file.

    Plain byte-level BPE is encoded piece by piece with ``tiktoken``, which merges new
    words several times faster by the same vocabulary. Pieces with special tokens, and
    whole texts for any other kind of tokenizer, go through ``tokenizers`` itself.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        split = parts["pre_tokenizer"] or {}
        plain = split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space")
        self.by_piece = bool(plain and parts["model"]["type"] == "BPE" and not parts["normalizer"])
        self.special = [t["content"] for t in parts["added_tokens"]]
        if self.by_piece:
            byte_of, special = _byte_of(), set(self.special)
            ranks = {bytes(byte_of[c] for c in w): i for w, i in parts["model"]["vocab"].items() if w not in special}
            self.quick = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> list[int]:
        vast = len(text) > 50_000 and _VAST_SPACE.search(text)
        if self.by_piece and not vast and not any(s in text for s in self.special):
            return self.quick.encode_ordinary(text)
        return self.tokenizer.encode(text, add_special_tokens=False).ids


class PieceCache:
    """What ``value`` makes of each piece's ids, for the pieces of many texts.

    ``frequent`` seeds the cache and stays; pieces met later go when there are more
    than ``most`` of them. Keys are pieces that follow a space; a text's first
    piece has none before it and is encoded by itself.
    """

    def __init__(self, encoder: Encoder, value: Callable, frequent: dict | None = None, most: int = 250_000):
        self.encoder, self.value, self.most = encoder, value, most
        self.frequent = frequent or {}
        self.met: dict = dict(self.frequent)

    def look_up(self, text: str | None) -> list:
        """The values of the text's pieces in order; a NULL text has none."""
        if not text:
            return []
        ids, value = self.encoder.ids, self.value
        if not self.encoder.by_piece:
            return [value(ids(text))]
        first, *rest = pieces(text)
        met = self.met
        if len(met) > len(self.frequent) + self.most:
            met = self.met = dict(self.frequent)
        for piece in set(rest).difference(met):
            met[piece] = value(ids(" " + piece))
        return [value(ids(first)), *map(met.__getitem__, rest)]


def id_bytes(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit numbers."""
    return np.asarray(ids, "<u4").tobytes()


def frequent_lengths(encoder: Encoder) -> dict[str, int]:
    """Token counts of the words that the vocabulary itself holds after a space.

    BPE gives the most frequent pre-tokens an entry of their own, so this table
    covers most words of ordinary text, and is never larger than the vocabulary.
    """
    size = encoder.tokenizer.get_vocab_size(with_added_tokens=False)
    words = [encoder.tokenizer.decode([i]) for i in range(size)]
    words = [w[1:] for w in words if len(w) > 1 and w[0] == " " and not re.search(r"\s|\ufffd", w[1:])]
    return {w: len(encoder.ids(" " + w)) for w in words}


def count_tokens(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", rows_at_once: int = 500
) -> DataFrame:
    """Token count of every row's whole text, without a shuffle.

    The lengths of frequent words are broadcast (at most one per vocabulary
    entry); other pieces are encoded once per worker and cached there. Returns
    doc_id, n_bytes (of UTF-8) and n_tokens, one row per input row: repeated rows
    and NULL ids stay, NULL and empty texts have 0 of both, special strings inside
    texts count as the tokenizer takes them. Other columns are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(
        (definition, frequent_lengths(Encoder(definition)))
    )

    def rows(batches):
        definition, frequent = shared.value
        cache = PieceCache(Encoder(definition), len, frequent)
        for ids, texts in batches:
            for i in range(0, len(ids), rows_at_once):
                part = texts[i : i + rows_at_once]
                yield {
                    "doc_id": ids[i : i + rows_at_once],
                    "n_bytes": [len((t or "").encode()) for t in part],
                    "n_tokens": [sum(cache.look_up(t)) for t in part],
                }

    return map_texts(docs, {id_col: "bigint", text_col: "string"}, rows, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it has more tokens than ``limit``."""
    counts = count_tokens(documents(spark, folder), default_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
