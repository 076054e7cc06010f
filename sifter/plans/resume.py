"""The crawl run in installments as captures are ingested.

Captures are taken in batches by ``ingested_at``. Each batch adds its captures to a
stored table of parsed pages, so only new ones are parsed, and the walk goes on from
the listings that earlier batches reached. After each batch the job writes these
listings, the contact table of everything ingested so far and then a commit marker,
all under a state folder on the shared filesystem.

Each marker holds the ingestion time up to which its batch went, in microseconds
since 1970, which no time zone can shift. A restart continues after the latest of
these, whatever bounds it is given, so captures that arrived meanwhile are neither
skipped nor applied twice; a batch interrupted before its marker is redone, with the
pages it has parsed. Because the chosen capture of a key is the first successful one
to arrive, and page_id grows with ingestion, the last batch's table equals the crawl
over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.plans.crawl import Crawl
from sifter.session import scratch_path
from sifter.sources.parsed import ParsedPages
from sifter.sources.tables import Store
from sifter.sources.versions import versions

def batch_bounds(captures: DataFrame, batches: int) -> list[int]:
    """Upper ingestion times of ``batches`` installments, in microseconds (the last is the latest)."""
    qs = [i / batches for i in range(1, batches)]
    ingested = F.unix_micros("ingested_at")
    row = captures.agg(F.percentile_approx(ingested, qs, 10000).alias("q"), F.max(ingested).alias("hi")).first()
    return sorted({*(row["q"] or []), row["hi"]} - {None})


def run_resumable_crawl(spark: SparkSession, base: str, state: str, bounds: list[int]) -> DataFrame | None:
    """Apply batches up to each of ``bounds`` that lies after the last committed one.

    Returns the latest committed contact table, if any.
    """
    store = Store(spark, base)
    pages = ParsedPages(spark, state)
    done, nxt = versions(spark, state, "commit/")
    last, reached = -(2**60), None
    if done:
        last = spark.read.parquet(f"{state}/version={done[-1]}/commit").first()["bound"]
        reached = spark.read.parquet(f"{state}/version={done[-1]}/reached")
    for bound in sorted(bounds):
        if bound <= last:
            continue
        after, upto = (F.timestamp_micros(F.lit(t)) for t in (last, bound))
        pages.add(store.captures.where((F.col("ingested_at") > after) & (F.col("ingested_at") <= upto)))
        # A batch that was stopped may have parsed pages beyond this bound; it then goes as far.
        bound = max(bound, pages.pages().agg(F.max(F.unix_micros("ingested_at"))).first()[0] or bound)
        captures = store.captures.where(F.col("ingested_at") <= F.timestamp_micros(F.lit(bound)))
        crawl = Crawl(
            spark, captures, store.start_urls, store.sites, store.robots_files,
            parsed=pages.chosen(), reached_before=reached,
        )
        crawl.reached.select("site_id", "url_key").write.parquet(f"{state}/version={nxt}/reached")
        reached = crawl.reached = spark.read.parquet(f"{state}/version={nxt}/reached")
        crawl.contacts.write.parquet(f"{state}/version={nxt}/contacts")
        spark.createDataFrame([(bound,)], "bound long").write.parquet(f"{state}/version={nxt}/commit")
        done, nxt, last = [*done, nxt], nxt + 1, bound
    return spark.read.parquet(f"{state}/version={done[-1]}/contacts") if done else None


def resume_crawl_contacts(
    spark: SparkSession, base: str, state: str | None = None, batches: int = 3
) -> DataFrame:
    """Crawl in ``batches`` installments, continuing what ``state`` holds of earlier runs."""
    bounds = batch_bounds(Store(spark, base).captures, batches)
    return run_resumable_crawl(spark, base, state or scratch_path(spark, "resume"), bounds).select(
        "site_id", "url_key", "link", "name", "category", "number"
    )
