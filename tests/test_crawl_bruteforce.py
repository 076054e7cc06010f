"""The Spark crawl against a plain-Python crawl over the same store.

The Python crawl keys URLs with the independent keyer of test_urls, reads
robots.txt with its own small matcher, walks pages breadth-first and joins
with dictionaries; only the HTML field extraction is shared.
"""

import re
from collections import Counter
from urllib.parse import urljoin, urlsplit

import pyarrow.parquet as pq
import pytest

from sifter.functions.html import base_href, evaluate, parse_html
from sifter.operators.extract import AD_LINKS, CATEGORY, NAME, NEXT_LINK, NUMBER
from sifter.plans import crawl, pages
from sifter.plans.crawl import Crawl

from test_urls import py_key


def rows(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def py_robots(files):
    """origin -> (status, {agent: [(pattern, allow)]})"""
    out = {}
    for f in files:
        groups, agents, in_rules = {}, [], False
        if f["status"] is not None and 200 <= f["status"] <= 299 and f["body"] is not None:
            for line in re.split(r"\r\n|\r|\n", f["body"]):
                line = line.split("#", 1)[0]
                if ":" not in line:
                    continue
                name, value = line.split(":", 1)
                name, value = name.strip().lower(), value.strip()
                if name == "user-agent":
                    if in_rules or not agents:
                        agents, in_rules = [], False
                    agents.append(value.lower())
                    groups.setdefault(value.lower(), [])
                elif name in ("allow", "disallow"):
                    in_rules = True
                    if value and agents:
                        for a in agents:
                            groups[a].append((value, name == "allow"))
        out[f["origin"].lower()] = (f["status"], groups)
    return out


def _enc(s):
    return re.sub(r"%[0-9a-fA-F]{2}", lambda m: m.group(0).upper(), "".join(
        "".join(f"%{b:02X}" for b in ch.encode()) if (ch == " " or ord(ch) > 127) else ch for ch in s))


def py_allowed(robots, url, agent):
    p = urlsplit(url)
    origin = f"{p.scheme.lower()}://{p.netloc.lower()}"
    if origin not in robots:
        return True
    status, groups = robots[origin]
    if 500 <= status <= 599:
        return False
    if not (200 <= status <= 299):
        return True
    rules = groups.get(agent.lower(), groups.get("*"))
    if not rules:
        return True
    target = _enc(p.path or "/") + ("?" + _enc(p.query) if p.query else "")
    best = None
    for pat, allow in rules:
        pat = _enc(pat)
        anchored = pat.endswith("$")
        rx = "^" + ".*".join(re.escape(x) for x in (pat[:-1] if anchored else pat).split("*")) + ("$" if anchored else "")
        if re.search(rx, target):
            cand = (len(pat), allow)
            best = cand if best is None or cand > best else best
    return True if best is None else best[1]


def host_ok(host, domains):
    host = (host or "").lower()
    return any(host == d.lower() or host.endswith("." + d.lower()) for d in domains)


def py_crawl(base):
    caps = rows(base, "captures")
    scan = {}
    for c in caps:
        if c["status"] is None or not 200 <= c["status"] <= 299:
            continue
        k = py_key(c["url"])
        if k and (k not in scan or c["page_id"] < scan[k]["page_id"]):
            scan[k] = c
    parsed = {}
    for k, c in scan.items():
        link = (c["final_url"] or c["url"]).split("#", 1)[0]
        els = parse_html(c["html"] or "")
        bh = base_href(els)
        page_base = urljoin(link, bh) if bh is not None else link
        parsed[k] = dict(
            link=link,
            base=page_base,
            ads=evaluate(els, AD_LINKS),
            next=evaluate(els, NEXT_LINK),
            fields=(evaluate(els, NAME), evaluate(els, CATEGORY), evaluate(els, NUMBER)),
        )

    def target(base_url, href):
        try:
            t = urljoin(base_url, href)
            sp = urlsplit(t)
        except ValueError:
            return None, None
        if sp.scheme.lower() not in ("http", "https") or not sp.netloc:
            return None, None
        k = py_key(t)
        return (t, k) if k else (None, None)

    sites = {s["site_id"]: s for s in rows(base, "sites")}
    robots = py_robots(rows(base, "robots_files"))
    reached = {}
    for s in rows(base, "start_urls"):
        if s["kind"] != "listing":
            continue
        site = sites[s["site_id"]]
        k = py_key(s["url"])
        if k in parsed and py_allowed(robots, s["url"], site["user_agent"]):
            frontier = [(k, 0)]
            while frontier:
                v, d = frontier.pop()
                if reached.get((s["site_id"], v), 1 << 30) <= d:
                    continue
                reached[(s["site_id"], v)] = d
                nxt = parsed[v]["next"]
                if nxt is None:
                    continue
                t, tk = target(parsed[v]["base"], nxt)
                if tk is None or tk not in parsed:
                    continue
                if not host_ok(urlsplit(t).hostname, site["allowed_domains"]):
                    continue
                if not py_allowed(robots, t, site["user_agent"]):
                    continue
                frontier.append((tk, d + 1))
    contacts = {}
    outcomes = {}
    links = []
    for (sid, v) in reached:
        site = sites[sid]
        for pos, href in enumerate(parsed[v]["ads"]):
            t, tk = target(parsed[v]["base"], href)
            if tk is None:
                o = "unresolvable"
            elif not host_ok(urlsplit(t).hostname, site["allowed_domains"]):
                o = "offsite"
            elif not py_allowed(robots, t, site["user_agent"]):
                o = "disallowed"
            elif tk not in parsed:
                o = "not_captured"
            else:
                o = "kept"
                contacts[(sid, tk)] = (parsed[tk]["link"], *parsed[tk]["fields"])
            outcomes[(sid, v, pos)] = o
            links.append((sid, v, t, tk, o))
    store = dict(scan=scan, parsed=parsed, target=target, links=links, robots=robots, sites=sites)
    return reached, outcomes, contacts, store


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_crawl_matches_python(spark, data_dir, store):
    base = f"{data_dir}/{store}"
    reached, outcomes, contacts, _ = py_crawl(base)
    c = Crawl.from_store(spark, base)
    got_reached = {(r.site_id, r.url_key): r.depth for r in c.reached.collect()}
    assert got_reached == reached
    got_out = {(r.site_id, r.listing_key, r.pos): r.outcome for r in c.anchors.collect()}
    assert got_out == outcomes
    got = {(r.site_id, r.url_key): (r.link, r.name, r.category, r.number) for r in c.contacts.collect()}
    assert got == contacts


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_filter_robots_matches_python(spark, data_dir, store):
    from sifter.plans.pages import filter_robots

    base = f"{data_dir}/{store}"
    robots = py_robots(rows(base, "robots_files"))
    got = {r.url: r.allowed for r in filter_robots(spark, base).collect()}
    assert got
    for url, allowed in got.items():
        assert allowed == py_allowed(robots, url, "contactbot"), url


def alone(store, site_id, key):
    """How many listings a walk from one start reaches."""
    site, seen = store["sites"][site_id], set()
    while key in store["parsed"] and key not in seen:
        seen.add(key)
        page = store["parsed"][key]
        t, key = store["target"](page["base"], page["next"]) if page["next"] is not None else (None, None)
        if not t or not host_ok(urlsplit(t).hostname, site["allowed_domains"]) or not py_allowed(store["robots"], t, site["user_agent"]):
            break
    return len(seen)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_reports_match_python(spark, data_dir, name):
    base = f"{data_dir}/{name}"
    reached, _, contacts, store = py_crawl(base)
    parsed, links, sites = store["parsed"], store["links"], store["sites"]
    found = lambda df: sorted(map(tuple, df.collect()), key=repr)
    expect = lambda rows: sorted(rows, key=repr)

    def per(outcome, value):
        groups = {}
        for sid, v, t, tk, o in links:
            if o == outcome:
                groups.setdefault((sid, value(t, tk)), []).append((v, tk))
        return groups

    dead = per("not_captured", lambda t, tk: tk)
    assert found(crawl.dead_ad_links(spark, base)) == expect((*k, len(g), len({v for v, _ in g})) for k, g in dead.items())
    offsite = per("offsite", lambda t, tk: urlsplit(t).hostname)
    assert found(crawl.offsite_link_hosts(spark, base)) == expect((*k, len(g), len({tk for _, tk in g})) for k, g in offsite.items())

    starts, report, seeds, scraped = rows(base, "start_urls"), [], [], set()
    for s in starts:
        key = py_key(s["url"])
        allowed = py_allowed(store["robots"], s["url"], sites[s["site_id"]]["user_agent"])
        seeds.append((s["start_id"], s["site_id"], s["kind"], s["url"], key, key in parsed))
        if s["kind"] == "listing":
            n = alone(store, s["site_id"], key) if allowed and key in parsed else 0
            report.append((s["start_id"], s["site_id"], key, allowed, key in parsed, n))
        elif allowed and key in parsed:
            scraped.add((s["site_id"], key, *parsed[key]["fields"]))
    assert found(pages.seed_keys(spark, base)) == expect(seeds)
    assert found(crawl.start_url_report(spark, base)) == expect(report)
    assert found(crawl.scrape_contacts(spark, base)) == expect(scraped)

    requests, edges, resolved = {}, Counter(), []
    for v, page in parsed.items():
        for pos, href in enumerate(page["ads"]):
            t, tk = store["target"](page["base"], href)
            resolved.append((v, pos, href, t, tk))
            if tk:
                requests.setdefault(tk, []).append(t)
                edges[v, tk, "ad"] += 1
        if page["next"] is not None and (key := store["target"](page["base"], page["next"])[1]):
            edges[v, key, "next"] += 1
    assert found(pages.resolve_hrefs(spark, base)) == expect(resolved)
    assert found(pages.dedup_requests(spark, base)) == expect((k, min(ts), len(ts)) for k, ts in requests.items())
    followed = [(k, min(ts), store["scan"][k]["page_id"], parsed[k]["link"]) for k, ts in requests.items() if k in parsed]
    assert found(pages.follow_links(spark, base)) == expect(followed)
    assert found(crawl.listing_link_graph(spark, base)) == expect((*e, n, e[1] in parsed) for e, n in edges.items())
    fanin = {}
    for (_, to, kind), n in edges.items():
        if kind == "ad" and to in parsed:
            fanin.setdefault(to, []).append(n)
    assert found(crawl.ad_link_fanin(spark, base)) == expect((k, len(ns), sum(ns)) for k, ns in fanin.items())

    stats = []
    for sid in sites:
        own = [link for link in links if link[0] == sid]
        numbers = [c[3] for (s, _), c in contacts.items() if s == sid]
        stats.append((
            sid, sum(s["site_id"] == sid and s["kind"] == "listing" for s in starts), sum(s == sid for s, _ in reached), len(own),
            len({tk for *_, tk, o in own if o in ("kept", "not_captured")}), len(numbers), sum((n or "").count(",") + 1 for n in numbers),
        ))
    assert found(crawl.crawl_coverage_stats(spark, base)) == expect(stats)
