"""Tokens of one tokenizer aligned with those of another, for the same texts.

Both sides are laid out as byte ranges. The later start of two tokens that share
bytes lies inside the other token, so an as-of merge in each direction finds all
overlaps: every token start meets the other side's covering token. Where both
sides end a token at the same byte, the text is cut into groups, the smallest
parts that both spell with whole tokens.

Two tokens that end together are suffixes of each other. The distinct pairs that
can ever be linked are therefore bounded by the two vocabularies (each token has
at most as many suffixes as bytes), whatever the corpus, and their counts are
small enough to broadcast.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sifter.llm.texts import default_tokenizer, documents, map_texts
from sifter.llm.tokens import Encoder
from sifter.session import cut_lineage

SPACE = "▁"  # stands for a space in SentencePiece vocabularies


def piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes of text that each piece of a SentencePiece vocabulary spells."""
    return [
        bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(SPACE, " ").encode()
        for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))
    ]


class TwoEncoders:
    """Token ids of texts by a byte-level BPE tokenizer (a) and a SentencePiece model (b).

    Both take a space before the text, and special strings as plain text.
    """

    def __init__(self, definition: str, model: bytes):
        self.a = Encoder(definition)
        self.a.tokenizer.encode_special_tokens = True
        self.a.special = []
        self.b = SentencePieceProcessor(model_proto=model)
        self.spelled = piece_bytes(self.b)
        self.a_lengths = np.array([len(self.a.quick.decode_single_token_bytes(i)) for i in range(self.a.quick.n_vocab)])
        self.b_lengths = np.array([len(s) for s in self.spelled])

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each side, all texts' ids in a row and their number per text.

        A text has no tokens if it is NULL or empty, or if b spells it with other bytes.
        """
        ids_b = self.b.encode([t or "" for t in texts], num_threads=1)
        for i, (text, ids) in enumerate(zip(texts, ids_b, strict=True)):
            if ids and b"".join(map(self.spelled.__getitem__, ids)) != (" " + text).encode():
                ids_b[i] = []
        ids_a = [self.a.ids(" " + t) if ids else [] for t, ids in zip(texts, ids_b, strict=True)]
        return [
            (np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(map(len, ids), np.int64)) for ids in (ids_a, ids_b)
        ]


def overlaps(
    a_doc: np.ndarray, a_length: np.ndarray, b_doc: np.ndarray, b_length: np.ndarray, end_together: bool = False
) -> pd.DataFrame:
    """All pairs of tokens of one document that share bytes, as numbers a and b in order.

    Each side is given by its tokens' documents (numbers that rise) and lengths in
    bytes; the lengths of a document add up to the same on both sides. With
    ``end_together``, only pairs with equal ends.
    """
    sides = []
    for name, doc, length in (("a", a_doc, a_length), ("b", b_doc, b_length)):
        end = np.cumsum(length)
        sides.append(pd.DataFrame({"doc": doc, "start": end - length, name: np.arange(len(end)), f"{name}_end": end}))
    a, b = sides
    found = [pd.merge_asof(a, b, on="start", by="doc"), pd.merge_asof(b, a, on="start", by="doc")]
    if end_together:
        found = [pairs[pairs.a_end == pairs.b_end] for pairs in found]
    # Equal starts meet in both directions and are kept once.
    found[1] = found[1][found[1].start > found[1].a_end - a_length[found[1].a]]
    return pd.concat(found).sort_values(["a", "b"] if not end_together else "a", kind="stable")


def _blocks(texts: list, most: int = 1 << 18) -> Iterator[list]:
    """The texts in lists of about ``most`` characters."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text or "")
        if size >= most:
            yield block
            block, size = [], 0
    if block:
        yield block


def map_alignments(
    docs: DataFrame,
    paths: tuple[str, str],
    columns: Callable[[dict[str, list[np.ndarray]]], dict[str, list]],
    schema: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_overlaps: bool = False,
) -> DataFrame:
    """Align every text and return its doc_id and what ``columns`` makes of the alignments.

    ``columns`` gets the arrays that ``align_tokens`` describes, each as a list with
    one array per text, for a block of texts at a time.
    """
    with open(paths[0], encoding="utf-8") as definition, open(paths[1], "rb") as model:
        shared = docs.sparkSession.sparkContext.broadcast((definition.read(), model.read()))

    def aligned(encoders: TwoEncoders, texts: list) -> dict[str, list[np.ndarray]]:
        (ids_a, count_a), (ids_b, count_b) = encoders.encode(texts)
        doc = np.arange(len(texts))
        tokens = np.repeat(doc, count_a), encoders.a_lengths[ids_a], np.repeat(doc, count_b), encoders.b_lengths[ids_b]

        def per_text(values: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
            return np.split(values.astype("<i4"), np.cumsum(counts)[:-1])

        out = {"ids_a": per_text(ids_a, count_a), "ids_b": per_text(ids_b, count_b)}
        for name, end_together in (("last", True), ("over", False))[: 1 + with_overlaps]:
            pairs = overlaps(*tokens, end_together)
            of, each = pairs["doc"].to_numpy(), np.bincount(pairs["doc"], minlength=len(texts))
            for side, counts in (("a", count_a), ("b", count_b)):
                out[f"{name}_{side}"] = per_text(pairs[side].to_numpy() - (np.cumsum(counts) - counts)[of], each)
        return out

    def rows(batches):
        encoders = TwoEncoders(*shared.value)
        for doc_ids, texts in batches:
            at = 0
            for block in _blocks(texts):
                yield {"doc_id": doc_ids[at : at + len(block)], **columns(aligned(encoders, block))}
                at += len(block)

    return map_texts(docs, {id_col: "bigint", text_col: "string"}, rows, f"doc_id long, {schema}")


def align_tokens(
    docs: DataFrame, tokenizer_path: str, model_path: str, with_overlaps: bool = False, **names: str
) -> DataFrame:
    """Align two tokenizers' tokens of every whole text, without a shuffle.

    ``tokenizer_path`` is a byte-level BPE definition (side a), ``model_path`` a
    SentencePiece model (side b). Both encode a space and the text. Returns one row
    per input row: doc_id; ids_a and ids_b, the token ids; and last_a and last_b,
    the positions of each group's last token on either side, which end together.
    ``with_overlaps`` adds over_a and over_b, the positions of all pairs of tokens
    that share bytes. All but doc_id are binary: little-endian 32-bit numbers.
    ``names`` may give other columns as id_col and text_col.

    NULL and empty texts, and texts that b spells with other bytes, have no tokens.
    Repeated rows and NULL ids stay; an empty table gives none; other columns are
    not read.
    """

    def as_bytes(alignments: dict[str, list[np.ndarray]]) -> dict[str, list]:
        return {name: [v.tobytes() for v in values] for name, values in alignments.items()}

    columns = ["ids_a", "ids_b", "last_a", "last_b", *["over_a", "over_b"][: 2 * with_overlaps]]
    schema = ", ".join(f"{c} binary" for c in columns)
    return map_alignments(docs, (tokenizer_path, model_path), as_bytes, schema, with_overlaps=with_overlaps, **names)


def groups_text(ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, written: list[str]) -> str:
    """Groups as ``a1,a2|b1;a3|b2,b3``: the ids of both sides in order.

    ``written`` holds each id three times: before a comma, a bar and a semicolon.
    """
    size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    # A group's tokens of a stand before its tokens of b.
    out = np.empty(len(ids_a) + len(ids_b), np.int64)
    marked_a, marked_b = 3 * ids_a.astype(np.int64), 3 * ids_b.astype(np.int64)
    marked_a[last_a] += 1
    marked_b[last_b] += 2
    out[np.arange(len(ids_a)) + np.repeat(np.cumsum(size_b) - size_b, size_a)] = marked_a
    out[np.arange(len(ids_b)) + np.repeat(np.cumsum(size_a), size_b)] = marked_b
    return "".join(map(written.__getitem__, out.tolist()))[:-1]


def summarise_alignments(docs: DataFrame, tokenizer_path: str, model_path: str, **names: str) -> DataFrame:
    """Sizes and a digest of each text's alignment, and how usual its links are in the corpus.

    A link is a pair of tokens that end together. Its count is the number of links
    anywhere with the same two ids. Returns doc_id, n_a, n_b, n_groups, n_links,
    n_best (links whose count is the highest of their b id, ties included), count_sum
    (of the links' counts) and groups_sha256 of ``groups_text`` ('' without tokens),
    for the same rows as ``align_tokens``.
    """
    ids_in_a = Tokenizer.from_file(tokenizer_path).get_vocab_size()
    ids_in_b = SentencePieceProcessor(model_file=model_path).get_piece_size()
    written: list[str] = []

    def digests(alignments: dict[str, list[np.ndarray]]) -> dict[str, list]:
        if not written:
            written.extend(f"{i}{mark}" for i in range(max(ids_in_a, ids_in_b)) for mark in ",|;")
        out = {"n_a": [], "n_b": [], "groups_sha256": [], "links": []}
        for a, b, last_a, last_b in zip(*alignments.values(), strict=True):
            text = groups_text(a, b, last_a, last_b, written)
            out["n_a"].append(len(a))
            out["n_b"].append(len(b))
            out["groups_sha256"].append(hashlib.sha256(text.encode()).hexdigest() if text else "")
            out["links"].append(a[last_a].astype(np.int64) * ids_in_b + b[last_b])
        return out

    schema = "n_a long, n_b long, groups_sha256 string, links array<bigint>"
    stored = cut_lineage(map_alignments(docs, (tokenizer_path, model_path), digests, schema, **names), "token-links")

    # At most one row per pair of tokens of which one ends the other: bounded by the vocabularies.
    counted = stored.select(F.explode("links").alias("link")).groupBy("link").count().toPandas().sort_values("link")
    best = counted["count"].groupby(counted["link"] % ids_in_b).transform("max") == counted["count"]
    shared = docs.sparkSession.sparkContext.broadcast(
        (counted["link"].to_numpy(np.int64), counted["count"].to_numpy(np.int64), best.to_numpy(np.int64))
    )

    def weigh(batches):
        known, count, best = shared.value
        for batch in batches:
            links = batch.column("links")
            at = np.searchsorted(known, links.flatten().to_numpy())
            ends = np.cumsum(pc.list_value_length(links).to_numpy())
            sums = [np.diff(np.concatenate([[0], np.cumsum(v[at])])[ends], prepend=0) for v in (best, count)]
            size = np.diff(ends, prepend=0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *(pa.array(v, pa.int64()) for v in (size, size, *sums)), batch.column("groups_sha256")],
                names=weighed.names,
            )

    names = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    weighed = StructType.fromDDL(", ".join(f"{n} long" for n in names) + ", groups_sha256 string")
    return stored.mapInArrow(weigh, weighed)


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies align in every document."""
    path = default_tokenizer()
    model = os.path.join(os.path.dirname(path), "piece_bpe_32k.model")
    return summarise_alignments(documents(spark, folder), path, model)
