"""Link operators: resolve, assign sites, filter by domain, dedup, follow.

Everything here is built-in Spark except URL resolution, which happens inside
the extraction task (see :mod:`sifter.operators.extract`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sifter.functions.urls import host_allowed, host_suffixes, with_url_columns
from sifter.operators.extract import explode_values


def resolve_hrefs(extracted: DataFrame, column: str = "ad_hrefs") -> DataFrame:
    """One row per extracted href: (url_key, pos, href, target, target_key).

    ``extracted`` comes from ``extract_fields`` with a resolving array field.
    An href that cannot be resolved, or does not give an http(s) URL that can
    be keyed, keeps its row with NULL target and target_key.
    """
    rows = explode_values(extracted.select("url_key", column, column + "_target"), column)
    rows = with_url_columns(rows, "target", {"key": "target_key"})
    return rows.select(
        "url_key",
        "pos",
        "href",
        F.when(F.col("target_key").isNotNull(), F.col("target")).alias("target"),
        "target_key",
    )


def site_domains(sites: DataFrame) -> DataFrame:
    """(site_id, domain): one row per allowed domain, lower case."""
    return sites.select(
        "site_id", F.explode(F.array_distinct(F.transform("allowed_domains", F.lower))).alias("domain")
    ).distinct()


def assign_sites(df: DataFrame, host_col, sites: DataFrame) -> DataFrame:
    """Attach ``site_id`` of every site whose allowed domains cover the host.

    An equi-join of the host's dot-separated suffixes against the sites'
    allowed domains: no cross join, and the sites side is tiny.
    Rows of no site are dropped.
    """
    host = F.col(host_col) if isinstance(host_col, str) else host_col
    with_suffix = df.withColumn("__dom", F.explode(host_suffixes(F.lower(host))))
    joined = with_suffix.join(site_domains(sites).withColumnRenamed("domain", "__dom"), "__dom")
    return joined.drop("__dom").distinct()


def dedup_requests(resolved: DataFrame) -> DataFrame:
    """One request per target key: smallest target URL and number of links.

    A partial (map-side) aggregate first, so a key linked from everywhere
    costs one row per task before the shuffle.
    """
    return (
        resolved.where(F.col("target_key").isNotNull())
        .groupBy(F.col("target_key").alias("url_key"))
        .agg(F.min("target").alias("url"), F.count(F.lit(1)).alias("links"))
    )


def follow_links(requests: DataFrame, scan: DataFrame) -> DataFrame:
    """The chosen capture behind each request; requests without one give nothing."""
    return requests.select("url_key", "url").join(
        scan.select("url_key", "page_id", "link"), "url_key"
    )
