"""Jobs over the capture table: keys, scans, extraction, link operators, profiles.

Each public function takes ``(spark, base)`` where ``base`` is the folder of
the store's parquet tables, and returns a DataFrame.

Time handling: days and hours are computed from epoch seconds
(``unix_seconds``), so they are UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.functions.phones import phone_rows
from sifter.functions.robots import parse_robots_rules as robots_rules_of
from sifter.functions.robots import robots_policy, with_robots
from sifter.functions.urls import host_allowed, with_url_columns
from sifter.operators.extract import (
    AD_LINKS,
    CATEGORY,
    CONTACT_FIELDS,
    NAME,
    NEXT_LINK,
    NUMBER,
    TITLE,
    explode_values,
    extract_fields,
)
from sifter.operators.links import assign_sites, dedup_requests as dedup_of
from sifter.operators.links import follow_links as follow_of
from sifter.operators.links import resolve_hrefs as resolve_of
from sifter.operators.ordering import renumber
from sifter.session import cut_lineage
from sifter.sources.captures import is_success, capture_link, latest_captures as latest_of
from sifter.sources.captures import parse_chosen
from sifter.sources.captures import scan_captures as scan_of
from sifter.sources.captures import with_url_key
from sifter.sources.parsed import parsed_pages_of
from sifter.sources.tables import Store

# An ad page's URL path ends in '-adv', digits and '.html'.
AD_PATH = r"-adv[0-9]+\.html$"


def utc_day(c):
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def utc_hour(c):
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / 3600) * 3600)


def status_class(c):
    return (
        F.when(c.between(200, 299), "2xx")
        .when(c.between(300, 399), "3xx")
        .when(c.between(400, 499), "4xx")
        .when(c.between(500, 599), "5xx")
        .otherwise("unknown")
    )


def key_path(c):
    """Path of a URL key (between the authority and '?')."""
    return F.regexp_extract(c, r"^[a-z]+://[^/?#]*([^?#]*)", 1)


def is_ad_key(c):
    return key_path(c).rlike(AD_PATH)


def _captures(spark: SparkSession, base: str) -> DataFrame:
    return Store(spark, base).captures


def narrow_distinct(captures: DataFrame, *cols) -> DataFrame:
    """Capture rows with copies removed, keeping only ``cols`` (+ page_id).

    Copies share a page_id and are identical, so ``first`` per page_id is
    exact; computing derived columns (like html byte length) before this
    step keeps the html out of the shuffle.
    """
    src = captures.select("page_id", *cols)
    return src.groupBy("page_id").agg(*[F.first(o).alias(o) for o in src.columns[1:]])


# -- keys and scans ---------------------------------------------------------

def canonical_url_keys(spark: SparkSession, base: str) -> DataFrame:
    """Canonical key of every distinct captured URL."""
    urls = _captures(spark, base).select("url").distinct()
    return with_url_key(urls).select("url", "url_key")


def scan_captures(spark: SparkSession, base: str) -> DataFrame:
    """One successful capture per URL key: the first to arrive."""
    return scan_of(_captures(spark, base))


def latest_captures(spark: SparkSession, base: str) -> DataFrame:
    """The newest successful capture of every URL key, with counts."""
    return latest_of(_captures(spark, base))


def seed_keys(spark: SparkSession, base: str) -> DataFrame:
    """Every start URL keyed, and whether a successful capture exists for it."""
    s = Store(spark, base)
    starts = with_url_key(s.start_urls.select("start_id", "site_id", "kind", "url"))
    ok = (
        with_url_key(s.captures.where(is_success()).select("url"))
        .select("url_key")
        .where(F.col("url_key").isNotNull())
        .distinct()
        .withColumn("captured", F.lit(True))
    )
    return starts.join(ok, "url_key", "left").select(
        "start_id", "site_id", "kind", "url", "url_key",
        F.coalesce(F.col("captured"), F.lit(False)).alias("captured"),
    )


def duplicate_captures(spark: SparkSession, base: str) -> DataFrame:
    """page_ids stored more than once, with their number of copies."""
    return (
        _captures(spark, base)
        .groupBy("page_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def capture_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Captures per host and status class: count, with body, bytes."""
    c = _captures(spark, base)
    pages = narrow_distinct(
        c,
        "url",
        "status",
        F.octet_length("html").alias("nbytes"),
        ((F.col("html").isNotNull()) & (F.col("html") != "")).alias("has_body"),
    )
    pages = with_url_columns(pages, "url", {"host": "host"})
    return pages.groupBy("host", status_class(F.col("status")).alias("status_class")).agg(
        F.count(F.lit(1)).alias("captures"),
        F.sum(F.col("has_body").cast("long")).alias("with_body"),
        F.coalesce(F.sum("nbytes"), F.lit(0)).cast("long").alias("bytes"),
    )


def redirect_map(spark: SparkSession, base: str) -> DataFrame:
    """Requested URL key to redirect target key, with how often it was seen."""
    pages = narrow_distinct(_captures(spark, base), "url", "final_url").where(
        F.col("final_url").isNotNull()
    )
    pages = with_url_columns(pages, "url", {"key": "from_key"})
    pages = with_url_columns(pages, "final_url", {"key": "to_key"})
    moved = pages.where(
        F.col("from_key").isNotNull() & F.col("to_key").isNotNull() & (F.col("from_key") != F.col("to_key"))
    )
    return moved.groupBy("from_key", "to_key").agg(F.count(F.lit(1)).alias("captures"))


def late_capture_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC fetch day: captures, those more than an hour late, largest delay."""
    pages = narrow_distinct(_captures(spark, base), "fetched_at", "ingested_at")
    delay = F.unix_micros("ingested_at") - F.unix_micros("fetched_at")
    return pages.groupBy(utc_day(F.col("fetched_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("captures"),
        F.sum((delay > 3600 * 1_000_000).cast("long")).alias("late"),
        F.floor(F.max(delay) / 1_000_000).cast("long").alias("max_delay_seconds"),
    )


# -- extraction ---------------------------------------------------------------

def extract_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Exactly one contact record per chosen capture, NULLs where nothing matches."""
    return parse_chosen(_captures(spark, base), CONTACT_FIELDS, keep=("url_key", "link"))


def extract_names(spark: SparkSession, base: str) -> DataFrame:
    return parse_chosen(_captures(spark, base), (NAME,), keep=("url_key",))


def extract_categories(spark: SparkSession, base: str) -> DataFrame:
    return parse_chosen(_captures(spark, base), (CATEGORY,), keep=("url_key",))


def extract_numbers(spark: SparkSession, base: str) -> DataFrame:
    return parse_chosen(_captures(spark, base), (NUMBER,), keep=("url_key",))


def extract_page_fields(spark: SparkSession, base: str) -> DataFrame:
    """Several declared fields from one parse per page: title, contact fields, next link."""
    out = parse_chosen(_captures(spark, base), (TITLE, NAME, CATEGORY, NUMBER, NEXT_LINK), keep=("url_key", "link"))
    return out.drop("next_href_target")


def _ad_link_rows(spark: SparkSession, base: str) -> DataFrame:
    ex = parse_chosen(_captures(spark, base), (AD_LINKS,), keep=("url_key",))
    return resolve_of(ex)


def extract_ad_links(spark: SparkSession, base: str) -> DataFrame:
    """Every ad anchor href of every chosen capture, raw, in document order."""
    ex = parse_chosen(_captures(spark, base), (AD_LINKS,), keep=("url_key",))
    return explode_values(ex.drop("ad_hrefs_target"), "ad_hrefs").select("url_key", "pos", "href")


def extract_next_links(spark: SparkSession, base: str) -> DataFrame:
    """Each chosen capture's next-page href, when it has a non-empty one."""
    ex = parse_chosen(_captures(spark, base), (NEXT_LINK,), keep=("url_key",))
    return ex.where(F.col("next_href").isNotNull()).select("url_key", "next_href")


def resolve_hrefs(spark: SparkSession, base: str) -> DataFrame:
    """Ad hrefs made absolute against each page's base, and keyed."""
    return _ad_link_rows(spark, base)


def filter_allowed_domains(spark: SparkSession, base: str) -> DataFrame:
    """Resolved ad links whose host the page's site may follow."""
    s = Store(spark, base)
    ex = cut_lineage(parse_chosen(s.captures, (AD_LINKS,), keep=("url_key", "link")), "ad-links")
    rows = resolve_of(ex.select("url_key", "ad_hrefs", "ad_hrefs_target"))
    rows = rows.where(F.col("target").isNotNull())
    page = with_url_columns(ex.select("url_key", "link"), "link", {"host": "page_host"})
    page_site = assign_sites(page.select("url_key", "page_host"), "page_host", s.sites).select(
        "url_key", "site_id"
    )
    rows = rows.join(page_site, "url_key").join(s.sites.select("site_id", "allowed_domains"), "site_id")
    rows = with_url_columns(rows, "target", {"host": "__host"})
    kept = rows.where(host_allowed(F.col("__host"), F.col("allowed_domains")))
    return kept.select("site_id", "url_key", "pos", "target", "target_key")


def filter_robots(spark: SparkSession, base: str, agent: str = "contactbot") -> DataFrame:
    """For every distinct captured http(s) URL: may ``agent`` fetch it?"""
    s = Store(spark, base)
    urls = with_url_columns(s.captures.select("url").distinct(), "url", {"origin": "origin"})
    urls = urls.where(F.col("origin").isNotNull())
    # Written first, so that its size is known to be small: one origin may hold most URLs.
    policy = cut_lineage(robots_policy(s.robots_files), "robots")
    decided = with_robots(urls, "url", F.lit(agent), policy, policy=True)
    return decided.select("url", "origin", "allowed")


def parse_robots_rules(spark: SparkSession, base: str) -> DataFrame:
    """Rule rows of every robots.txt: origin, agent, line, directive, pattern."""
    return robots_rules_of(Store(spark, base).robots_files)


def dedup_requests(spark: SparkSession, base: str) -> DataFrame:
    """One request per canonical target URL, with the number of links to it."""
    return dedup_of(_ad_link_rows(spark, base))


def follow_links(spark: SparkSession, base: str) -> DataFrame:
    """The chosen capture behind each deduplicated ad request."""
    ex = parse_chosen(_captures(spark, base), (AD_LINKS,), keep=("url_key", "page_id", "link"))
    ex = cut_lineage(ex, "ad-links")
    requests = dedup_of(resolve_of(ex))
    return follow_of(requests, ex.select("url_key", "page_id", "link"))


def store_parsed_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every successful capture with its parsed fields, from the table that crawl reports share.

    Captures that the table doesn't hold yet are parsed and appended first.
    """
    pages = parsed_pages_of(spark, base)
    pages.add(_captures(spark, base))
    return pages.pages().select(
        "page_id", "url_key", "fetched_at", "link", "base_href", "next_href", "ad_hrefs", "name", "category", "number"
    )


# -- ad pages -----------------------------------------------------------------

def ad_contacts(captures: DataFrame) -> DataFrame:
    """Contact fields of every ad page's chosen capture (ad keys filtered before parsing)."""
    return parse_chosen(
        captures, CONTACT_FIELDS, keep=("url_key", "link"), key_filter=is_ad_key(F.col("url_key"))
    )


def ad_phone_rows_of(captures: DataFrame) -> DataFrame:
    rows = phone_rows(ad_contacts(captures), "number")
    return rows.select("url_key", "name", "phone_pos", "phone")


def ad_phone_rows(spark: SparkSession, base: str) -> DataFrame:
    """For every captured ad page: its advertiser and one row per phone."""
    return ad_phone_rows_of(_captures(spark, base))


def _ad_captures(captures: DataFrame) -> DataFrame:
    """All capture rows (copies removed) whose URL keys to an ad path."""
    pages = narrow_distinct(captures, "url", "status", "fetched_at")
    pages = with_url_key(pages)
    return pages.where(F.col("url_key").isNotNull() & is_ad_key(F.col("url_key")))


def ad_lifetimes(spark: SparkSession, base: str) -> DataFrame:
    """Per ad key: first and last 2xx sighting, first later 404, capture count."""
    rows = _ad_captures(_captures(spark, base))
    span = rows.groupBy("url_key").agg(
        F.min(F.when(is_success(), F.col("fetched_at"))).alias("first_seen"),
        F.max(F.when(is_success(), F.col("fetched_at"))).alias("last_seen"),
        F.count(F.lit(1)).alias("captures"),
    ).where(F.col("first_seen").isNotNull())
    gone = (
        rows.where(F.col("status") == 404)
        .select("url_key", F.col("fetched_at").alias("t404"))
        .join(span.select("url_key", "last_seen"), "url_key")
        .where(F.col("t404") > F.col("last_seen"))
        .groupBy("url_key")
        .agg(F.min("t404").alias("removed_at"))
    )
    return span.join(gone, "url_key", "left").select(
        "url_key", "first_seen", "last_seen", "removed_at", "captures"
    )


def new_ads_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Ads first seen per host and UTC day (by fetch time, late rows included)."""
    rows = _ad_captures(_captures(spark, base)).where(is_success())
    first = rows.groupBy("url_key").agg(F.min("fetched_at").alias("first_seen"))
    first = with_url_columns(first, "url_key", {"host": "host"})
    return first.groupBy("host", utc_day(F.col("first_seen")).alias("day")).agg(
        F.count(F.lit(1)).alias("ads")
    )


FRONT_PAGE = (
    "https://bazar.example.com/axtar/?q=&sehife=1&bolme=-1&region=0&qiymet_min=&valyuta=azn"
)


def captures_of(captures: DataFrame, url: str) -> DataFrame:
    """Successful captures of one URL, by key; chosen where they are read, as they may be many."""
    wanted = captures.sparkSession.createDataFrame([(url,)], "url string").transform(with_url_key).select("url_key")
    rows = with_url_key(captures.where(is_success()).select("page_id", "url", "final_url", "fetched_at", "html"))
    return rows.join(F.broadcast(wanted), "url_key", "left_semi")


def front_page_churn(spark: SparkSession, base: str, front_url: str = FRONT_PAGE) -> DataFrame:
    """For each 2xx capture of a repeatedly captured listing: ads shown, and new ones.

    Captures are ordered by (fetched_at, page_id) with a distributed gapless
    numbering, and each capture's ad keys are compared with the previous
    capture's by an anti-join on (number - 1, key): no window over the key.
    """
    rows = captures_of(_captures(spark, base), front_url)
    ex = extract_fields(rows.withColumn("link", capture_link()), (AD_LINKS,), keep=("page_id", "fetched_at"))
    ex = cut_lineage(ex.dropDuplicates(["page_id"]), "front-pages")
    keys = (
        with_url_columns(explode_values(ex, "ad_hrefs"), "target", {"key": "ad_key"})
        .where(F.col("ad_key").isNotNull())
        .select("page_id", "ad_key")
        .distinct()
    )
    order = renumber(ex.select("page_id", "fetched_at"), ["fetched_at", "page_id"], "n")
    numbered = keys.join(order.select("page_id", "n"), "page_id")
    prev = numbered.select((F.col("n") + 1).alias("n"), "ad_key")
    fresh = numbered.join(prev, ["n", "ad_key"], "left_anti")
    counts = numbered.groupBy("page_id").agg(F.count(F.lit(1)).alias("ads"))
    news = fresh.groupBy("page_id").agg(F.count(F.lit(1)).alias("new_ads"))
    return (
        order.select("page_id", "fetched_at")
        .join(counts, "page_id", "left")
        .join(news, "page_id", "left")
        .select(
            "page_id",
            "fetched_at",
            F.coalesce(F.col("ads"), F.lit(0)).cast("long").alias("ads"),
            F.coalesce(F.col("new_ads"), F.lit(0)).cast("long").alias("new_ads"),
        )
    )


# -- approximate statistics ---------------------------------------------------

def approx_distinct_phones_per_site(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct phone texts per site (1% target error)."""
    s = Store(spark, base)
    rows = ad_phone_rows_of(s.captures).where(F.col("phone").isNotNull() & (F.col("phone") != ""))
    rows = with_url_columns(rows, "url_key", {"host": "host"})
    rows = assign_sites(rows.select("host", "phone"), "host", s.sites)
    return rows.groupBy("site_id").agg(
        F.approx_count_distinct("phone", rsd).cast("double").alias("estimated_phones")
    )


def approx_top_phones(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k most frequent phones over all ad pages (counts are exact here).

    Counting is a partial-aggregated groupBy; the top k is a distributed
    take-ordered, so no task sees more than its share of phones.
    """
    rows = ad_phone_rows_of(_captures(spark, base)).where(
        F.col("phone").isNotNull() & (F.col("phone") != "")
    )
    counts = rows.groupBy("phone").agg(F.count(F.lit(1)).alias("rows_est"))
    return counts.orderBy(F.col("rows_est").desc(), F.col("phone").asc()).limit(k)


def approx_html_size_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of html bytes per status class."""
    pages = narrow_distinct(
        _captures(spark, base),
        "status",
        F.octet_length("html").alias("size"),
    ).where(F.col("size").isNotNull())
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], 10000)
    agg = pages.groupBy(status_class(F.col("status")).alias("status_class")).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("q")
    )
    return agg.select(
        "status_class",
        "rows",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


# -- SQL statements of the same results, for checking with another engine ------

DUPLICATE_CAPTURES_SQL = """
SELECT page_id, count(*) AS copies FROM captures GROUP BY page_id HAVING count(*) > 1
"""

LATE_CAPTURE_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT page_id, fetched_at, ingested_at FROM captures)
SELECT DATE '1970-01-01' + CAST(floor(epoch(fetched_at) / 86400) AS INTEGER) AS day,
       count(*) AS captures,
       sum(CASE WHEN epoch_us(ingested_at) - epoch_us(fetched_at) > 3600000000 THEN 1 ELSE 0 END) AS late,
       CAST(floor(max(epoch_us(ingested_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY 1
"""
