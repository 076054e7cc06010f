"""The crawl on a small made-up site, and its counting laws on the store."""

import datetime as dt

from pyspark.sql import functions as F

from sifter.plans.crawl import Crawl, crawl_phone_rows_of
from sifter.sources.tables import CAPTURES_SCHEMA, ROBOTS_FILES_SCHEMA, SITES_SCHEMA, START_URLS_SCHEMA

T0 = dt.datetime(2026, 1, 1)
HOST = "https://ads.example.com"


def listing(ads, nxt):
    anchors = "".join(f'<a class="title_synopsis_adv" href="{h}">ad</a>' for h in ads)
    pager = f'<a href="{nxt}"><span class="pageoff">&raquo;</span></a>' if nxt else ""
    return f"<html><body>{anchors}{pager}</body></html>"


def ad(name, category, number):
    return (
        '<html><body><table><tr><td class="name_adder"><span itemprop="name">'
        f'{name}</span><br><span style="color: #777">{category}</span></td></tr></table>'
        f'<span itemprop="telephone">{number}</span></body></html>'
    )


def made_up_store(spark):
    # Made-up pages: three listings in a cycle, one unreachable listing,
    # ads reached in several spellings, an offsite, a disallowed, a dead link.
    pages = [
        (f"{HOST}/list/?p=1&c=2", listing(["/x-adv1.html", "//ads.example.com/x-adv1.html#c", "/x-adv2.html"], "?c=2&p=2")),
        (f"{HOST}/list/?p=2&c=2", listing(["../x-adv3.html", "https://other.example.net/x-adv4.html", "/private/x-adv5.html", "/x-adv6.html", "javascript:void(0)"], "?p=3&c=2")),
        (f"{HOST}/list/?p=3&c=2", listing(["HTTPS://ADS.EXAMPLE.COM/x-adv2.html"], "?p=1&c=2")),
        (f"{HOST}/list/?p=9&c=2", listing(["/x-adv7.html"], None)),
        (f"{HOST}/x-adv1.html", ad("Anar", "Cars", "050 1, 051 2")),
        (f"{HOST}/x-adv2.html", ad("Bəy &amp; Co", "Homes", "")),
        (f"{HOST}/x-adv3.html", "<html><body>nothing here</body></html>"),
        ("https://other.example.net/x-adv4.html", ad("Off", "Site", "1")),
        (f"{HOST}/private/x-adv5.html", ad("Hidden", "Private", "2")),
        (f"{HOST}/x-adv7.html", ad("Late", "Cars", "3")),
    ]
    caps = [
        (i + 1, url, None, 200, "text/html", T0, T0, html) for i, (url, html) in enumerate(pages)
    ]
    caps.append((100, f"{HOST}/x-adv6.html", None, 404, "text/html", T0, T0, "gone"))
    caps.append((1, pages[0][0], None, 200, "text/html", T0, T0, pages[0][1]))  # a re-ingested copy
    captures = spark.createDataFrame(caps, CAPTURES_SCHEMA)
    starts = spark.createDataFrame(
        [(1, 7, "listing", f"https://ADS.example.com/list/?c=2&p=1#top", T0)], START_URLS_SCHEMA
    )
    sites = spark.createDataFrame([(7, "Ads", "ads.example.com", ["ads.example.com"], "contactbot")], SITES_SCHEMA)
    robots = spark.createDataFrame(
        [(HOST, T0, 200, "User-agent: *\nDisallow: /private/\n")], ROBOTS_FILES_SCHEMA
    )
    return Crawl(spark, captures, starts, sites, robots)


def test_made_up_site(spark):
    c = made_up_store(spark)
    walk = sorted((r.url_key, r.depth) for r in c.reached.collect())
    assert walk == [
        (f"{HOST}/list/?c=2&p=1", 0),
        (f"{HOST}/list/?c=2&p=2", 1),
        (f"{HOST}/list/?c=2&p=3", 2),
    ]
    outcomes = {(r.listing_key[-1], r.pos): r.outcome for r in c.anchors.collect()}
    assert outcomes == {
        ("1", 0): "kept", ("1", 1): "kept", ("1", 2): "kept",
        ("2", 0): "kept", ("2", 1): "offsite", ("2", 2): "disallowed",
        ("2", 3): "not_captured", ("2", 4): "unresolvable",
        ("3", 0): "kept",
    }
    contacts = {r.url_key: (r.name, r.category, r.number) for r in c.contacts.collect()}
    assert contacts == {
        f"{HOST}/x-adv1.html": ("Anar", "Cars", "050 1, 051 2"),
        f"{HOST}/x-adv2.html": ("Bəy & Co", "Homes", None),
        f"{HOST}/x-adv3.html": (None, None, None),
    }
    phones = sorted((r.url_key[-6], r.phone_pos, r.phone) for r in crawl_phone_rows_of(c.contacts).collect())
    assert phones == [("1", 0, "050 1"), ("1", 1, "051 2"), ("2", 0, None), ("3", 0, None)]


def test_laws_on_store(spark, sf001):
    c = Crawl.from_store(spark, sf001)
    anchors = c.anchors
    assert anchors.count() == c.links.count()
    kept = anchors.where(F.col("outcome") == "kept").select("site_id", "target_key").distinct().count()
    assert kept == c.contacts.count()
    assert c.contacts.select("site_id", "url_key").distinct().count() == c.contacts.count()
    reached = c.reached
    assert reached.select("site_id", "url_key").distinct().count() == reached.count()


def test_reports_on_made_up_site(spark):
    from sifter.plans import crawl as plans

    c = made_up_store(spark)
    # The unreachable listing (p=9) has no next link; the walk's last page
    # links back to the first, which is captured and allowed, so nothing is broken.
    assert plans.broken_pagination_of(c).count() == 0
    starts = c.starts.collect()
    assert [(r.allowed, r.captured) for r in starts] == [(True, True)]
    unreachable = [r.url_key for r in plans.unreachable_listings_of(c).collect()]
    assert unreachable == [f"{HOST}/list/?c=2&p=9"]


def test_robots_coverage_agrees_with_outcomes(spark, sf001):
    from sifter.plans import crawl as plans

    cov = plans.robots_coverage(spark, sf001)
    per_site = {r.site_id: r[1] for r in cov.groupBy("site_id").agg(F.sum("anchors")).collect()}
    refused = plans.dropped_links_report(spark, sf001).where(F.col("outcome") == "disallowed")
    assert per_site == {r.site_id: r.anchors for r in refused.collect()}
    assert all(r.pattern is not None and 0 < r.share <= 1 for r in cov.collect())
