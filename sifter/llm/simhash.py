"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two 64-bit fingerprints within ``max_bits`` differing bits meet in the middle:
some value lies within half that distance of both. So every distinct
fingerprint emits all values within half the radius, and the shuffle on these
values brings each pair of near fingerprints together. A value has a bounded
number of fingerprints near it, whatever the data, so no group is hot; copies
fall together before, when fingerprints are made distinct.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sifter.llm.texts import documents, map_texts, word_blocks
from sifter.operators.components import connected_components
from sifter.session import cut_lineage

BITS = 64
HASH_SEED = 42


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash over the text's word shingles, repeats included.

    Words are lower-cased in ASCII and parted by ASCII white space. A text of
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    ones, total = np.zeros(BITS, np.int64), 0
    for words in word_blocks(text, shingle_words - 1):
        width = min(shingle_words, len(words))
        shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width)), strict=False))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        total += len(hashes)
        for part in np.array_split(hashes.astype("<u8"), len(hashes) // 65536 + 1):
            bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def _fingerprints(shingle_words: int):
    def rows(batches):
        for ids, texts in batches:
            yield {"doc_id": ids, "fingerprint": [fingerprint(t, shingle_words) for t in texts]}

    return rows


def with_fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each input row as the struct ``row``, with its doc_id and fingerprint as in ``simhash_groups``."""
    columns = {id_col: "bigint", text_col: "binary"}
    return map_texts(docs, columns, _fingerprints(shingle_words), "doc_id long, fingerprint long", carry=True)


def _masks(flips: range) -> list[int]:
    """Signed 64-bit values with as many bits set as one of ``flips``."""
    masks = (sum(1 << b for b in bits) for n in flips for bits in combinations(range(BITS), n))
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    In the ball around a value, all members link to one hub from the inner half
    of the radius. Each link is within ``max_bits``, and any two fingerprints
    that near share a ball, so the links' components are those of all near pairs.
    """
    inner = max_bits // 2
    emitted = [(_masks(range(inner + 1)), True)]
    if max_bits % 2:
        emitted.append((_masks(range(inner + 1, inner + 2)), False))
    variants = [
        fingerprints.select(
            "fingerprint",
            F.lit(near).alias("near"),
            F.explode(F.array(*(F.col("fingerprint").bitwiseXOR(F.lit(m).cast("long")) for m in masks))).alias("value"),
        )
        for masks, near in emitted
    ]
    balls = variants[0] if len(variants) == 1 else variants[0].union(variants[1])
    hub = F.min(F.when(F.col("near"), F.col("fingerprint"))).over(Window.partitionBy("value"))
    pairs = balls.select("fingerprint", hub.alias("hub")).where("fingerprint != hub").distinct()
    return pairs.where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("hub"))) <= max_bits)


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Group documents whose SimHash fingerprints link within ``max_bits`` bits.

    Returns one row per input row: doc_id (long), fingerprint (long) and
    component_id, the smallest doc_id of the documents reachable over links,
    itself included. NULL texts count as texts without words, which share
    fingerprint 0. A row with a NULL id gets its group's component_id but never
    names a group (NULL if no member has an id). Repeated rows stay repeated; an
    empty table gives an empty result; other columns are not read.
    """
    prints = cut_lineage(
        map_texts(
            docs, {id_col: "bigint", text_col: "binary"}, _fingerprints(shingle_words), "doc_id long, fingerprint long"
        ),
        "fingerprints",
    )
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprint-groups")
    linked = connected_components(near_fingerprints(distinct, max_bits))
    grouped = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(grouped.join(names, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hex and the group of near copies it belongs to."""
    groups = simhash_groups(documents(spark, folder), shingle_words=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
