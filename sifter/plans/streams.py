"""Streaming jobs run over a store folder until caught up.

Each query streams one table of the store folder (a file or a folder of part
files), with sink and checkpoint folders under the checkpoint root; calling the
``run_*`` functions again with the same folders resumes where they stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sifter.session import scratch_path
from sifter.sources.tables import stream_path
from sifter.streaming import captures as cs
from sifter.streaming import sheets as ss


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def stream_dedup_captures(spark: SparkSession, base: str) -> DataFrame:
    sink, ckpt = _paths(spark, "stream-dedup")
    return cs.run_dedup_captures(spark, stream_path(base, "captures"), sink, ckpt, "*")


def stream_ad_contacts(spark: SparkSession, base: str) -> DataFrame:
    sink, ckpt = _paths(spark, "stream-contacts")
    return cs.run_ad_contacts(spark, stream_path(base, "captures"), sink, ckpt, "*")


def stream_new_ads_per_hour(spark: SparkSession, base: str) -> DataFrame:
    table, ckpt = _paths(spark, "stream-new-ads")
    return cs.run_new_ads_per_hour(spark, stream_path(base, "captures"), table, ckpt, "*")


def stream_phone_rows(spark: SparkSession, base: str) -> DataFrame:
    sink, ckpt = _paths(spark, "stream-phones")
    return ss.run_phone_rows(spark, stream_path(base, "contact_sheets"), sink, ckpt, "*")
