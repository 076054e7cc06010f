"""From raw documents to packed training windows, in five stages.

Each stage takes (spark, docs, folder of the store's tables) and returns the table
that the next one works on. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sifter.llm.decontaminate import benchmark_hits
from sifter.llm.packing import pack_documents
from sifter.llm.quality import quality_rules
from sifter.llm.repeats import remove_repeats
from sifter.llm.simhash import simhash_groups, with_fingerprints
from sifter.llm.texts import default_tokenizer, documents
from sifter.session import cut_lineage

# A document goes when more than this share of its words lies in benchmark passages.
MOST_BENCHMARK = 0.5
SHINGLE_WORDS = 3


def _with_text(text: Column, docs: DataFrame) -> list[Column]:
    """The columns of ``docs``, out of the struct ``row``, with another text."""
    own = {"text": text, "n_chars": F.length(text).cast("long")}
    return [own.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns]


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep, without their failed lines."""
    judged = quality_rules(docs).where("kept")
    return judged.select(_with_text(F.col("clean_text"), docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Rows with the same id and text are one document. Different texts with the same id are
    judged each by itself. Rows without an id can't be told apart by it and stay.
    """
    copies = simhash_groups(docs, shingle_words=SHINGLE_WORDS, max_bits=2).where("doc_id != component_id")
    copies = copies.select("doc_id", "fingerprint").distinct()
    kept = with_fingerprints(docs, SHINGLE_WORDS).join(copies, ["doc_id", "fingerprint"], "left_anti")
    same = Window.partitionBy("doc_id", F.sha2(F.col("row.text").cast("binary"), 256))
    once = F.row_number().over(same.orderBy(F.xxhash64("row")))
    return kept.select("row", once.alias("n")).where("n = 1 OR row.doc_id IS NULL").select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document holds already."""
    return remove_repeats(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages, and none that consist of them."""
    hits = benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    kept = hits.where(F.col("n_hit") <= MOST_BENCHMARK * F.col("n_words"))
    return kept.select(_with_text(F.coalesce("clean_text", "row.text"), docs))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in training windows of 2048 tokens, with their token ids."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark passages", cut_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the store's ``documents``; each writes the next one's input."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
