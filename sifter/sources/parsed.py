"""A stored table of parsed pages that grows with each ingestion.

Parsing pages is most of a crawl's work, and a capture never changes. So each
capture is parsed once, when its batch is added, and every crawl and report over
the same captures reads the stored fields instead.

The folder holds one version per added batch (``pages/version=N``) and, for crawls,
tables with the first capture of every URL key (``chosen/upto=N/version=M``), each
made from the one before and the pages added since. A version counts once Spark's
commit has written its _SUCCESS marker, so a stop leaves no part of a batch visible.
Batches may be added in any order and cut in any way, by one writer at a time.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.functions.html import Field, Match
from sifter.operators.extract import CONTACT_FIELDS, LISTING_FIELDS, PRICE, extract_fields
from sifter.session import cut_lineage, remove_at_exit, scratch_path
from sifter.sources.captures import capture_link, is_success, with_url_key
from sifter.sources.versions import versions

BASE_HREF = Field("base_href", Match(tag="base", has_attrs=("href",)), output="attr:href")
PAGE_FIELDS = (BASE_HREF, *LISTING_FIELDS, *CONTACT_FIELDS, PRICE)
# Session setting: a shared folder where parsed pages are kept from one application to the next.
PARSED_DIR = "sifter.parsed.dir"

_SCHEMA = (
    "page_id bigint, url_key string, fetched_at timestamp, ingested_at timestamp, link string, base_href string, "
    "ad_hrefs array<string>, ad_hrefs_target array<string>, next_href string, next_href_target string, "
    "name string, category string, number string, price string"
)


def first_captures(parsed: DataFrame) -> DataFrame:
    """Per url_key, the row of its smallest page_id; rows without a key go."""
    values = [c for c in parsed.columns if c not in ("url_key", "page_id")]
    chosen = parsed.where("url_key IS NOT NULL").groupBy("url_key").agg(F.min(F.struct("page_id", *values)).alias("c"))
    return chosen.select("url_key", "c.*").select(*parsed.columns)


class ParsedPages:
    """The parsed pages kept in ``folder``: one row per successful capture (page_id)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _read(self, *parts: str) -> DataFrame:
        reader = self.spark.read.schema(_SCHEMA)
        return reader.parquet(*(f"{self.folder}/{p}" for p in parts)) if parts else self.spark.createDataFrame([], _SCHEMA)

    def _batches(self, after: int = -1) -> list[int]:
        return [n for n in versions(self.spark, f"{self.folder}/pages")[0] if n > after]

    def pages(self) -> DataFrame:
        """Every page added so far."""
        return self._read(*(f"pages/version={n}" for n in self._batches()))

    def add(self, captures: DataFrame) -> bool:
        """Parse the successful captures that the table doesn't hold yet and append them.

        Repeated rows count once, and a batch delivered again adds nothing. Which
        captures are new is found on page_ids alone; HTML is read for these only.
        """
        captures = captures.where(is_success())
        ids = captures.select("page_id").distinct()
        held = ids.join(self.pages().select("page_id", F.lit(True).alias("held")).distinct(), "page_id", "left")
        found = held.agg(F.count("page_id").alias("all"), F.count("held").alias("held")).first()
        if found["all"] == found["held"]:
            return False
        if found["held"]:
            # Usually few of a batch's captures are held already, or all of them.
            again = cut_lineage(held.where("held").select("page_id"), "held-pages")
            captures = captures.join(again, "page_id", "left_anti")
        rows = with_url_key(captures.select("page_id", "url", "final_url", "fetched_at", "ingested_at", "html"))
        rows = rows.withColumn("link", capture_link()).withColumn("html", F.coalesce("html", F.lit("")))
        keep = ("page_id", "url_key", "fetched_at", "ingested_at", "link")
        parsed = extract_fields(rows, PAGE_FIELDS, keep=keep, first_per=("page_id", "page_id"))
        _, nxt = versions(self.spark, f"{self.folder}/pages")
        target = f"{self.folder}/pages/version={nxt}"
        # Copies go after the parse, so that no page crosses the network.
        parsed.dropDuplicates(["page_id"]).select(*self._read().columns).write.mode("errorifexists").parquet(target)
        return True

    def chosen(self) -> DataFrame:
        """The first successful capture of every URL key, stored once per state of the table."""
        batches = self._batches()
        if not batches:
            return self._read()
        made = {n: f"chosen/upto={n}" for n in batches}
        finished = {n: versions(self.spark, f"{self.folder}/{path}") for n, path in made.items()}
        last = batches[-1]
        if not finished[last][0]:
            before = max((n for n in batches if finished[n][0]), default=-1)
            parts = [f"pages/version={n}" for n in batches if n > before]
            if before >= 0:
                parts.append(f"{made[before]}/version={finished[before][0][-1]}")
            target = f"{self.folder}/{made[last]}/version={finished[last][1]}"
            first_captures(self._read(*parts)).write.mode("errorifexists").parquet(target)
            finished[last] = ([finished[last][1]], 0)
        return self._read(f"{made[last]}/version={finished[last][0][-1]}")


def parsed_pages_of(spark: SparkSession, base: str) -> ParsedPages:
    """The parsed pages of the store at ``base``, without adding any.

    They are kept under the folder that ``sifter.parsed.dir`` names. Where it names
    none, they last as long as the application, under its checkpoint folder.
    """
    store = hashlib.sha256(base.rstrip("/").encode()).hexdigest()[:16]
    kept = spark.conf.get(PARSED_DIR, None)
    if kept:
        return ParsedPages(spark, f"{kept.rstrip('/')}/{store}")
    app = spark.sparkContext.applicationId
    if (app, store) not in _FOLDERS:
        _FOLDERS[app, store] = scratch_path(spark, "parsed-pages")
        remove_at_exit(spark, _FOLDERS[app, store])
    return ParsedPages(spark, _FOLDERS[app, store])


_FOLDERS: dict[tuple[str, str], str] = {}
