"""The crawl as Spark jobs over captured pages.

A crawl starts at each site's listing start URLs, follows "next" links from
listing to listing (``walk_pagination``), collects the ad anchors of every
reached listing, keeps those whose target is on an allowed domain, allowed by
robots.txt for the site's agent and captured, and extracts one contact record
(link, name, category, number) per distinct ad page.

Plan shape:

1. ``parsed``: ad anchors, next link and contact fields of the first capture of
   every URL key, from the stored table of parsed pages (``sources.parsed``),
   after captures that it doesn't hold yet have been parsed and added. A second
   report on the same captures parses no page.
2. ``edges`` and ``seeds``: per-site next edges and starts after the domain,
   robots and capture checks; the site a URL belongs to is found by an
   equi-join of host suffixes against allowed domains.
3. ``reached``: pointer-doubling walk.
4. ``anchors`` with an outcome per anchor; ``contacts`` joins the distinct
   kept target keys back to ``parsed``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.functions.robots import robots_policy, with_deciding_rule, with_robots
from sifter.functions.urls import host_allowed, with_url_columns
from sifter.operators.extract import CONTACT_FIELDS, LISTING_FIELDS, explode_values
from sifter.functions.phones import phone_rows, piece_count
from sifter.operators.links import assign_sites
from sifter.operators.ranking import top_k_per_group
from sifter.operators.traverse import reachable_counts, walk_pagination
from sifter.session import cut_lineage, scratch_path
from sifter.sources.captures import parse_chosen, with_url_key
from sifter.sources.feeds import write_json_lines
from sifter.sources.parsed import ParsedPages, parsed_pages_of
from sifter.sources.tables import Store

CRAWL_FIELDS = LISTING_FIELDS + CONTACT_FIELDS


class Crawl:
    """All stages of one crawl over a capture store, built lazily.

    ``captures`` may be narrowed by the caller (for example to rows ingested
    before a cut-off); the other tables are used whole. ``pages`` is the stored
    table of parsed pages to read and extend; ``parsed`` gives the chosen pages
    themselves. ``reached_before`` (site_id, url_key) are listings that the same
    crawl reached over fewer captures: the walk only goes on from them.
    """

    def __init__(
        self,
        spark: SparkSession,
        captures: DataFrame,
        start_urls: DataFrame,
        sites: DataFrame,
        robots_files: DataFrame,
        parsed: DataFrame | None = None,
        pages: ParsedPages | None = None,
        reached_before: DataFrame | None = None,
    ):
        self.spark = spark
        self.captures = captures
        self.start_urls = start_urls
        self.sites = sites
        self.robots_files = robots_files
        self.pages = pages
        self.reached_before = reached_before
        if parsed is not None:
            self.__dict__["parsed"] = parsed

    @classmethod
    def from_store(cls, spark: SparkSession, base: str) -> "Crawl":
        s = Store(spark, base)
        return cls(spark, s.captures, s.start_urls, s.sites, s.robots_files, pages=parsed_pages_of(spark, base))

    # -- pages -----------------------------------------------------------
    @cached_property
    def parsed(self) -> DataFrame:
        """The first capture of every URL key: anchors, next link and contact fields."""
        if self.pages:
            self.pages.add(self.captures)
            return self.pages.chosen()
        return cut_lineage(parse_chosen(self.captures, CRAWL_FIELDS), "parsed")

    @cached_property
    def captured(self) -> DataFrame:
        """URL keys with a chosen capture."""
        return self.parsed.select("url_key")

    @cached_property
    def policy(self) -> DataFrame:
        """robots.txt of every origin as one row (see ``robots_policy``).

        Materialised once per crawl: starts, next edges and anchors all
        decide against it.
        """
        return cut_lineage(robots_policy(self.robots_files), "robots")

    def allowed(self, df: DataFrame, url_col: str, agent_col: str = "agent", out: str = "allowed") -> DataFrame:
        return with_robots(df, url_col, agent_col, self.policy, out=out, policy=True)

    @cached_property
    def site_rules(self) -> DataFrame:
        return self.sites.select("site_id", "allowed_domains", F.lower("user_agent").alias("agent"))

    # -- starts and next edges --------------------------------------------
    @cached_property
    def starts(self) -> DataFrame:
        """Listing starts: start_id, site_id, url, url_key, allowed, captured."""
        s = with_url_columns(
            self.start_urls.where(F.col("kind") == "listing").select("start_id", "site_id", "url"),
            "url",
            {"key": "url_key"},
        )
        s = s.join(self.site_rules.select("site_id", "agent"), "site_id", "left")
        s = self.allowed(s, "url")
        flag = self.captured.withColumn("captured", F.lit(True))
        s = s.join(flag, "url_key", "left")
        return s.select(
            "start_id",
            "site_id",
            "url",
            "url_key",
            F.coalesce(F.col("allowed"), F.lit(False)).alias("allowed"),
            F.coalesce(F.col("captured"), F.lit(False)).alias("captured"),
        )

    @cached_property
    def seeds(self) -> DataFrame:
        return (
            self.starts.where(F.col("allowed") & F.col("captured"))
            .select("site_id", "url_key")
            .distinct()
        )

    @cached_property
    def next_links(self) -> DataFrame:
        """Pages with a next link: url_key, next_href, next_target, next_key."""
        p = self.parsed.where(F.col("next_href").isNotNull()).select(
            "url_key", "next_href", "next_href_target"
        )
        p = with_url_columns(p, "next_href_target", {"key": "next_key", "host": "next_host"})
        return p.select(
            "url_key",
            "next_href",
            F.when(F.col("next_key").isNotNull(), F.col("next_href_target")).alias("next_target"),
            "next_key",
            "next_host",
        )

    @cached_property
    def edges(self) -> DataFrame:
        """Per-site next edges that a walk may follow."""
        nl = self.next_links.where(F.col("next_key").isNotNull())
        per_site = assign_sites(nl, "next_host", self.sites)
        per_site = per_site.join(self.site_rules.select("site_id", "agent"), "site_id")
        per_site = self.allowed(per_site, "next_target")
        ok = per_site.where(F.col("allowed")).join(
            self.captured.withColumnRenamed("url_key", "next_key"), "next_key", "left_semi"
        )
        return ok.select(
            "site_id", F.col("url_key").alias("src_key"), F.col("next_key").alias("dst_key")
        ).distinct()

    @cached_property
    def reached(self) -> DataFrame:
        """walk_pagination: (site_id, url_key, depth); depth is NULL if the walk goes on from an earlier one."""
        if self.reached_before is None:
            return walk_pagination(self.seeds, self.edges)
        # More captures only add links and starts, so what was reached stays reached.
        old = self.reached_before.select("site_id", "url_key")
        linked = self.edges.join(old.withColumnRenamed("url_key", "src_key"), ["site_id", "src_key"], "left_semi")
        border = self.seeds.union(linked.select("site_id", "dst_key")).join(old, ["site_id", "url_key"], "left_anti")
        ahead = self.edges.join(old.withColumnRenamed("url_key", "src_key"), ["site_id", "src_key"], "left_anti")
        new = walk_pagination(border, ahead).select("site_id", "url_key").join(old, ["site_id", "url_key"], "left_anti")
        return old.union(new).withColumn("depth", F.lit(None).cast("int"))

    # -- anchors -----------------------------------------------------------
    @cached_property
    def anchors(self) -> DataFrame:
        """Every ad anchor of every reached listing, with its outcome.

        Columns: site_id, listing_key, pos, href, target, target_key, host,
        outcome ('unresolvable', 'offsite', 'disallowed', 'not_captured' or
        'kept').
        """
        listing = self.reached.select("site_id", F.col("url_key").alias("listing_key"))
        pages = self.parsed.select(
            F.col("url_key").alias("listing_key"), "ad_hrefs", "ad_hrefs_target"
        )
        rows = explode_values(listing.join(pages, "listing_key"), "ad_hrefs")
        rows = with_url_columns(rows, "target", {"key": "target_key", "host": "host"})
        rows = rows.select(
            "site_id",
            "listing_key",
            "pos",
            "href",
            F.when(F.col("target_key").isNotNull(), F.col("target")).alias("target"),
            "target_key",
            "host",
        )
        rows = rows.join(self.site_rules, "site_id", "left")
        rows = rows.withColumn("on_site", host_allowed(F.col("host"), F.col("allowed_domains")))
        rows = self.allowed(rows, "target", out="robots_ok")
        flag = self.captured.select(F.col("url_key").alias("target_key"), F.lit(True).alias("is_captured"))
        rows = rows.join(flag, "target_key", "left")
        outcome = (
            F.when(F.col("target_key").isNull(), F.lit("unresolvable"))
            .when(~F.col("on_site"), F.lit("offsite"))
            .when(~F.coalesce(F.col("robots_ok"), F.lit(False)), F.lit("disallowed"))
            .when(F.col("is_captured").isNull(), F.lit("not_captured"))
            .otherwise(F.lit("kept"))
        )
        return cut_lineage(
            rows.select(
                "site_id", "listing_key", "pos", "href", "target", "target_key", "host",
                outcome.alias("outcome"),
            ),
            "anchors",
        )

    @cached_property
    def contacts(self) -> DataFrame:
        """crawl_contacts: (site_id, url_key, link, name, category, number)."""
        keys = (
            self.anchors.where(F.col("outcome") == "kept")
            .select("site_id", F.col("target_key").alias("url_key"))
            .distinct()
        )
        fields = self.parsed.select("url_key", "link", "name", "category", "number")
        return keys.join(fields, "url_key").select(
            "site_id", "url_key", "link", "name", "category", "number"
        )

    @cached_property
    def links(self) -> DataFrame:
        """collect_links: raw ad hrefs of reached listings."""
        return self.anchors.select("site_id", "listing_key", "pos", "href")


def crawl_contacts(spark: SparkSession, base: str, feed: str | None = None) -> DataFrame:
    """The full crawl: one contact record per distinct allowed, captured ad.

    The records are also written to ``feed`` as UTF-8 JSON lines.
    """
    contacts = cut_lineage(Crawl.from_store(spark, base).contacts, "contacts")
    write_json_lines(contacts, feed or scratch_path(spark, "feed"))
    return contacts


def collect_links(spark: SparkSession, base: str) -> DataFrame:
    """The link collector: raw ad hrefs of every reached listing."""
    return Crawl.from_store(spark, base).links


def _crawl(spark: SparkSession, base: str) -> Crawl:
    return Crawl.from_store(spark, base)


def crawl_phone_rows_of(contacts: DataFrame) -> DataFrame:
    """Contacts then one row per phone piece (phone_pos, phone)."""
    rows = phone_rows(contacts, "number")
    return rows.select(
        "site_id", "url_key", "link", "name", "category", "number", "phone_pos", "phone"
    )


def crawl_phone_rows(spark: SparkSession, base: str) -> DataFrame:
    """The crawl job and the cleaning step composed: one row per phone."""
    return crawl_phone_rows_of(_crawl(spark, base).contacts)


def walk_listings(spark: SparkSession, base: str) -> DataFrame:
    """Listings reachable from each site's starts, at their smallest depth."""
    return _crawl(spark, base).reached


def broken_pagination(spark: SparkSession, base: str) -> DataFrame:
    """Reached listings whose next link cannot be followed, with the reason."""
    return broken_pagination_of(_crawl(spark, base))


def broken_pagination_of(c: Crawl) -> DataFrame:
    rows = c.reached.select("site_id", "url_key").join(c.next_links, "url_key")
    rows = rows.join(c.site_rules, "site_id", "left")
    rows = rows.withColumn("on_site", host_allowed(F.col("next_host"), F.col("allowed_domains")))
    rows = c.allowed(rows, "next_target", out="robots_ok")
    flag = c.captured.select(F.col("url_key").alias("next_key"), F.lit(True).alias("is_captured"))
    rows = rows.join(flag, "next_key", "left")
    reason = (
        F.when(F.col("next_key").isNull(), F.lit("unresolvable"))
        .when(~F.col("on_site"), F.lit("offsite"))
        .when(~F.coalesce(F.col("robots_ok"), F.lit(False)), F.lit("disallowed"))
        .when(F.col("is_captured").isNull(), F.lit("not_captured"))
    )
    return rows.select("site_id", "url_key", "next_key", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def unreachable_listings(spark: SparkSession, base: str) -> DataFrame:
    """Captured listing pages that no site's walk reaches."""
    return unreachable_listings_of(_crawl(spark, base))


def unreachable_listings_of(c: Crawl) -> DataFrame:
    listings = c.parsed.where(
        (F.size("ad_hrefs") > 0) | F.col("next_href").isNotNull()
    ).select("url_key")
    missed = listings.join(c.reached.select("url_key"), "url_key", "left_anti")
    return with_url_columns(missed, "url_key", {"host": "host"})


def dead_ad_links(spark: SparkSession, base: str) -> DataFrame:
    """Allowed ad links of reached listings whose page was never captured."""
    a = _crawl(spark, base).anchors.where(F.col("outcome") == "not_captured")
    return a.groupBy("site_id", F.col("target_key").alias("url_key")).agg(
        F.count(F.lit(1)).alias("anchors"), F.count_distinct("listing_key").alias("listings")
    )


def dropped_links_report(spark: SparkSession, base: str) -> DataFrame:
    """Every ad anchor of reached listings, counted by outcome per site."""
    a = _crawl(spark, base).anchors
    return a.groupBy("site_id", "outcome").agg(
        F.count(F.lit(1)).alias("anchors"), F.count_distinct("target_key").alias("keys")
    )


def offsite_link_hosts(spark: SparkSession, base: str) -> DataFrame:
    """Hosts reached listings link ads to that the site may not follow."""
    a = _crawl(spark, base).anchors.where(F.col("outcome") == "offsite")
    return a.groupBy("site_id", "host").agg(
        F.count(F.lit(1)).alias("anchors"), F.count_distinct("target_key").alias("ads")
    )


def crawl_coverage_stats(spark: SparkSession, base: str) -> DataFrame:
    """One line per site: starts, listings reached, anchors, requests, contacts, phone rows."""
    c = _crawl(spark, base)
    starts = c.start_urls.where(F.col("kind") == "listing").groupBy("site_id").agg(
        F.count(F.lit(1)).alias("starts")
    )
    reached = c.reached.groupBy("site_id").agg(F.count(F.lit(1)).alias("reachable_listings"))
    anchors = c.anchors.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("ad_anchors"),
        F.count_distinct(
            F.when(F.col("outcome").isin("kept", "not_captured"), F.col("target_key"))
        ).alias("requests"),
    )
    contacts = c.contacts
    n_contacts = contacts.groupBy("site_id").agg(F.count(F.lit(1)).alias("contacts"))
    pieces = contacts.groupBy("site_id").agg(
        F.sum(F.greatest(piece_count("number"), F.lit(1))).alias("phone_rows")
    )
    out = c.sites.select("site_id")
    for part in (starts, reached, anchors, n_contacts, pieces):
        out = out.join(part, "site_id", "left")
    cols = ["starts", "reachable_listings", "ad_anchors", "requests", "contacts", "phone_rows"]
    return out.select("site_id", *[F.coalesce(F.col(x), F.lit(0)).cast("long").alias(x) for x in cols])


def start_url_report(spark: SparkSession, base: str) -> DataFrame:
    """Per listing start: allowed, captured, and listings its walk reaches alone."""
    c = _crawl(spark, base)
    counts = reachable_counts(c.edges).select("site_id", "url_key", F.col("n").alias("__n"))
    usable = F.col("allowed") & F.col("captured")
    return c.starts.join(counts, ["site_id", "url_key"], "left").select(
        "start_id",
        "site_id",
        "url_key",
        "allowed",
        "captured",
        F.when(usable, F.coalesce("__n", F.lit(1))).otherwise(0).cast("long").alias("reached_listings"),
    )


def listing_link_graph_of(c: Crawl) -> DataFrame:
    rows = explode_values(c.parsed.select("url_key", "ad_hrefs", "ad_hrefs_target"), "ad_hrefs")
    rows = with_url_columns(rows, "target", {"key": "dst_key"})
    ad_edges = (
        rows.where(F.col("dst_key").isNotNull())
        .groupBy(F.col("url_key").alias("src_key"), "dst_key")
        .agg(F.count(F.lit(1)).alias("anchors"))
        .withColumn("kind", F.lit("ad"))
    )
    next_edges = (
        c.next_links.where(F.col("next_key").isNotNull())
        .select(F.col("url_key").alias("src_key"), F.col("next_key").alias("dst_key"))
        .withColumn("anchors", F.lit(1).cast("long"))
        .withColumn("kind", F.lit("next"))
    )
    edges = ad_edges.unionByName(next_edges)
    flag = c.captured.select(F.col("url_key").alias("dst_key"), F.lit(True).alias("dst_captured"))
    return edges.join(flag, "dst_key", "left").select(
        "src_key",
        "dst_key",
        "kind",
        "anchors",
        F.coalesce(F.col("dst_captured"), F.lit(False)).alias("dst_captured"),
    )


def listing_link_graph(spark: SparkSession, base: str) -> DataFrame:
    """Edges between captured pages by URL key: listing-to-ad and listing-to-next."""
    return listing_link_graph_of(_crawl(spark, base))


def ad_link_fanin(spark: SparkSession, base: str) -> DataFrame:
    """How many distinct pages and anchors point at each captured ad page."""
    g = listing_link_graph_of(_crawl(spark, base))
    ads = g.where((F.col("kind") == "ad") & F.col("dst_captured"))
    return ads.groupBy(F.col("dst_key").alias("ad_key")).agg(
        F.count_distinct("src_key").alias("listings"), F.sum("anchors").cast("long").alias("anchors")
    )


def contacts_missing_fields(spark: SparkSession, base: str) -> DataFrame:
    """Per site and field: contacts lacking it (NULL only) and the total."""
    ct = _crawl(spark, base).contacts
    per = ct.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(F.col("name").isNull().cast("long")).alias("m_name"),
        F.sum(F.col("category").isNull().cast("long")).alias("m_category"),
        F.sum(F.col("number").isNull().cast("long")).alias("m_number"),
    )
    return per.select(
        "site_id",
        F.expr("stack(3, 'name', m_name, 'category', m_category, 'number', m_number) AS (field, missing)"),
        "total",
    ).select("site_id", "field", F.col("missing").cast("long"), F.col("total").cast("long"))


def contacts_per_category(spark: SparkSession, base: str) -> DataFrame:
    """Crawl contacts per site and category label (NULL is its own group)."""
    ct = _crawl(spark, base).contacts
    return ct.groupBy("site_id", "category").agg(
        F.count(F.lit(1)).alias("contacts"), F.count("number").alias("with_number")
    )


def phones_per_contact_histogram(spark: SparkSession, base: str) -> DataFrame:
    """How many contacts list 0, 1, 2, ... phone pieces, per site."""
    ct = _crawl(spark, base).contacts
    return ct.groupBy("site_id", piece_count("number").alias("pieces")).agg(
        F.count(F.lit(1)).alias("contacts")
    )


def _usable_phones(spark: SparkSession, base: str) -> DataFrame:
    rows = crawl_phone_rows_of(_crawl(spark, base).contacts)
    return rows.where(F.col("phone").isNotNull() & (F.col("phone") != ""))


def phone_directory(spark: SparkSession, base: str) -> DataFrame:
    """Every phone in the crawl with the ads, names and sites using it."""
    rows = _usable_phones(spark, base)
    return rows.groupBy("phone").agg(
        F.count_distinct("site_id", "url_key").alias("ads"),
        F.count_distinct("name").alias("names"),
        F.count_distinct("site_id").alias("sites"),
    )


def shared_phones(spark: SparkSession, base: str) -> DataFrame:
    """Phones used under two or more distinct advertiser names."""
    rows = _usable_phones(spark, base)
    names = (
        rows.where(F.col("name").isNotNull())
        .select("phone", "name")
        .distinct()
        .groupBy("phone")
        .agg(F.array_sort(F.collect_list("name")).alias("names"))
        .where(F.size("names") >= 2)
    )
    ads = rows.groupBy("phone").agg(F.count_distinct("site_id", "url_key").alias("ads"))
    return names.join(ads, "phone").select("phone", "names", "ads")


def top_advertisers(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k names with the most crawled ads per site (ties by name)."""
    ct = _crawl(spark, base).contacts.where(F.col("name").isNotNull())
    counts = ct.groupBy("site_id", "name").agg(F.count(F.lit(1)).alias("ads"))
    ranked = top_k_per_group(
        counts, ["site_id"], [F.col("ads").desc(), F.col("name").asc()], k, salt_on=["name"]
    )
    return ranked.select("site_id", "rank", "name", "ads")


def scrape_contacts(spark: SparkSession, base: str) -> DataFrame:
    """The single-page scraper: one contact record per ad start URL, no link following.

    Only captures of allowed starts are parsed.
    """
    c = _crawl(spark, base)
    starts = with_url_columns(
        c.start_urls.where(F.col("kind") == "ad").select("site_id", "url"), "url", {"key": "url_key"}
    )
    starts = starts.join(c.site_rules.select("site_id", "agent"), "site_id", "left")
    keys = c.allowed(starts, "url").where(F.col("allowed")).select("site_id", "url_key").distinct()
    keys = cut_lineage(keys, "ad-starts")
    pages = with_url_key(c.captures).join(keys, "url_key", "left_semi").drop("url_key")
    fields = parse_chosen(pages, CONTACT_FIELDS, keep=("url_key",))
    return keys.join(fields, "url_key").select("site_id", "url_key", "name", "category", "number")


def robots_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Ad links of reached listings refused by robots.txt, per site and deciding rule.

    One row per (site_id, origin, line, pattern) of the Disallow rule that
    refused them: anchors (refused anchors) and ads (distinct target keys),
    and share, the refused anchors over all the site's anchors that resolve
    and stay on its allowed domains.
    """
    c = _crawl(spark, base)
    eligible = c.anchors.where(F.col("outcome").isin("disallowed", "not_captured", "kept"))
    totals = eligible.groupBy("site_id").agg(F.count(F.lit(1)).alias("__total"))
    refused = eligible.where(F.col("outcome") == "disallowed").join(
        c.site_rules.select("site_id", "agent"), "site_id"
    )
    refused = with_deciding_rule(refused, "target", "agent", c.policy)
    per_rule = refused.groupBy(
        "site_id",
        F.col("robots_origin").alias("origin"),
        F.col("rule.line").alias("line"),
        F.col("rule.pattern").alias("pattern"),
    ).agg(F.count(F.lit(1)).alias("anchors"), F.count_distinct("target_key").alias("ads"))
    return per_rule.join(totals, "site_id").select(
        "site_id", "origin", "line", "pattern", "anchors", "ads",
        (F.col("anchors") / F.col("__total")).alias("share"),
    )
