"""Choosing captures: the page a link to a URL key returns.

Following a link is a join against the capture table, so every job needs the
same answer to "which capture stands for this URL key". ``scan_captures``
gives it: the first successful (2xx) capture to arrive, i.e. the smallest
page_id. Repeated rows (re-ingestion) collapse because the choice is a
minimum.

The choice is one ``groupBy(url_key)`` over narrow columns, whose partial (map-side)
aggregation keeps one row per key per task before the shuffle, so a URL captured over
and over (a front page) costs one row per task, not one per capture. HTML is read
last, for the chosen pages. On a capture table stored in buckets of page_id
(``store_buckets``), no step moves it over the network.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.functions.urls import strip_fragment, with_url_columns
from sifter.session import cut_lineage
from sifter.sources.tables import CAPTURES_SCHEMA


def is_success():
    """2xx status; NULL or any other status is not a success."""
    return F.col("status").between(200, 299)


def with_url_key(captures: DataFrame, src: str = "url", dst: str = "url_key") -> DataFrame:
    return with_url_columns(captures, src, {"key": dst})


def capture_link(url_col="url", final_col="final_url"):
    """The URL a response answered for: after redirects, without fragment."""
    return strip_fragment(F.coalesce(F.col(final_col), F.col(url_col)))


def scan_captures(captures: DataFrame, bucketed: bool = False) -> DataFrame:
    """One row per URL key with a successful capture: the smallest page_id.

    Columns: url_key, page_id, url, link, fetched_at, html; NULL html is ''. Only 2xx
    rows count; the status filter reaches the parquet scan. ``bucketed`` tells that
    ``captures`` comes from ``read_buckets``.
    """
    ok = captures.where(is_success())
    keys = with_url_key(ok.select("page_id", "url")).where(F.col("url_key").isNotNull())
    chosen = keys.groupBy("url_key").agg(F.min("page_id").alias("page_id")).select("page_id")
    # Once written, the page_ids' size is known, and a small table of them is broadcast.
    chosen = cut_lineage(chosen, "chosen-pages")
    if bucketed:
        # Hashing the page_ids leaves the pages in their buckets, unsorted.
        chosen = chosen.hint("shuffle_hash")
    rows = ok.join(chosen, "page_id", "left_semi").dropDuplicates(["page_id"])
    return with_url_key(rows).select(
        "url_key", "page_id", "url", capture_link().alias("link"), "fetched_at", F.coalesce("html", F.lit("")).alias("html")
    )


def one_of_each(captures: DataFrame) -> DataFrame:
    """Captures with copies removed; only the HTML of repeated rows crosses the network."""
    counts = captures.groupBy("page_id").agg(F.count(F.lit(1)).alias("copies"))
    repeated = cut_lineage(counts.where("copies > 1").select("page_id"), "repeated-pages")
    several = captures.join(repeated, "page_id", "left_semi").dropDuplicates(["page_id"])
    return captures.join(repeated, "page_id", "left_anti").unionByName(several)


def _bucket_table(folder: str) -> str:
    return "captures_" + hashlib.sha256(folder.encode()).hexdigest()[:16]


def store_buckets(captures: DataFrame, folder: str, buckets: int) -> None:
    """Write captures to ``folder`` in buckets of page_id: one shuffle of HTML that later scans are spared."""
    spread = captures.repartition(buckets, "page_id")
    writer = spread.write.bucketBy(buckets, "page_id").format("parquet").option("path", folder)
    writer.saveAsTable(_bucket_table(folder))


def read_buckets(spark: SparkSession, folder: str, buckets: int) -> DataFrame:
    """The captures that ``store_buckets`` wrote, in this session or an earlier one."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CAPTURES_SCHEMA)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_bucket_table(folder)} ({columns}) USING parquet "
        f"CLUSTERED BY (page_id) INTO {buckets} BUCKETS LOCATION '{folder}'"
    )
    return spark.table(_bucket_table(folder))


def parse_chosen(captures: DataFrame, fields, keep=("url_key", "page_id", "link"), key_filter=None) -> DataFrame:
    """Fields of each URL key's chosen capture, parsed before any shuffle.

    Successful captures are parsed where they are read (a narrow
    ``mapInArrow``, repeated keys collapsed within each Arrow batch), and
    the first capture per key is then chosen among the compact parsed rows.
    The HTML is never shuffled: only extracted fields cross the network.
    ``key_filter`` (a Column on url_key) narrows the pages before parsing.
    """
    from sifter.operators.extract import extract_fields

    ok = with_url_key(
        captures.where(is_success()).select("page_id", "url", "final_url", "fetched_at", "html")
    ).where(F.col("url_key").isNotNull())
    if key_filter is not None:
        ok = ok.where(key_filter)
    ok = ok.withColumn("link", capture_link()).withColumn("html", F.coalesce(F.col("html"), F.lit("")))
    keep_all = tuple(dict.fromkeys(("url_key", "page_id", *keep)))
    parsed = extract_fields(ok, fields, keep=keep_all, first_per=("url_key", "page_id"))
    value_cols = [c for c in parsed.columns if c not in ("url_key", "page_id")]
    chosen = parsed.groupBy("url_key").agg(F.min(F.struct("page_id", *value_cols)).alias("c"))
    out = chosen.select("url_key", "c.page_id", *[F.col(f"c.{c}").alias(c) for c in value_cols])
    keep = tuple(keep)
    return out.select(*keep, *[c for c in value_cols if c not in keep])


def latest_captures(captures: DataFrame) -> DataFrame:
    """The newest successful capture of every URL key, with capture counts.

    Ties on fetched_at go to the larger page_id. ``captures`` counts the key's
    distinct page_ids of any status, ``successful`` those with 2xx.
    """
    keyed = with_url_key(captures.select("page_id", "status", "fetched_at", "url")).where(
        F.col("url_key").isNotNull()
    )
    ok = is_success()
    agg = keyed.groupBy("url_key").agg(
        F.max(F.when(ok, F.struct("fetched_at", "page_id"))).alias("best"),
        F.count_distinct("page_id").alias("captures"),
        F.count_distinct(F.when(ok, F.col("page_id"))).alias("successful"),
    )
    return agg.where(F.col("best").isNotNull()).select(
        "url_key",
        F.col("best.page_id").alias("page_id"),
        F.col("best.fetched_at").alias("fetched_at"),
        "captures",
        "successful",
    )
