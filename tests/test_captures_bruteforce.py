"""Capture-level jobs against plain-Python versions over the same tables."""

import collections
import re

import pyarrow.parquet as pq
import pytest

from sifter.plans import pages, records

from test_urls import py_key

AD = re.compile(r"^[a-z]+://[^/?#]*([^?#]*)")


def caps(base):
    seen = {}
    for r in pq.read_table(f"{base}/captures.parquet").to_pylist():
        seen[r["page_id"]] = r
    return list(seen.values())


def ok(r):
    return r["status"] is not None and 200 <= r["status"] <= 299


def is_ad(key):
    return key is not None and re.search(r"-adv[0-9]+\.html$", AD.match(key).group(1)) is not None


def naive(t):
    return t.replace(tzinfo=None) if t is not None and t.tzinfo else t


@pytest.fixture(params=["sf0.01", "odd"])
def store(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_scan_and_latest(spark, store):
    rows = caps(store)
    first, last, n, n_ok = {}, {}, collections.Counter(), collections.Counter()
    for r in rows:
        k = py_key(r["url"])
        if k is None:
            continue
        n[k] += 1
        if ok(r):
            n_ok[k] += 1
            if k not in first or r["page_id"] < first[k]["page_id"]:
                first[k] = r
            if k not in last or (r["fetched_at"], r["page_id"]) > (last[k]["fetched_at"], last[k]["page_id"]):
                last[k] = r
    scan = {r.url_key: (r.page_id, r.link) for r in pages.scan_captures(spark, store).collect()}
    assert scan == {
        k: (r["page_id"], (r["final_url"] or r["url"]).split("#", 1)[0]) for k, r in first.items()
    }
    latest = {r.url_key: (r.page_id, r.captures, r.successful) for r in pages.latest_captures(spark, store).collect()}
    assert latest == {k: (r["page_id"], n[k], n_ok[k]) for k, r in last.items()}


def test_lifetimes_and_new_ads(spark, store):
    by_key = collections.defaultdict(list)
    for r in caps(store):
        k = py_key(r["url"])
        if is_ad(k):
            by_key[k].append(r)
    expected = {}
    per_day = collections.Counter()
    for k, rs in by_key.items():
        good = [naive(r["fetched_at"]) for r in rs if ok(r)]
        if not good:
            continue
        lo, hi = min(good), max(good)
        gone = [naive(r["fetched_at"]) for r in rs if r["status"] == 404 and naive(r["fetched_at"]) > hi]
        expected[k] = (lo, hi, min(gone) if gone else None, len(rs))
        per_day[(AD.match(k).group(0).split("://", 1)[1].split("/")[0].split(":")[0], lo.date())] += 1
    got = {
        r.url_key: (naive(r.first_seen), naive(r.last_seen), naive(r.removed_at), r.captures)
        for r in pages.ad_lifetimes(spark, store).collect()
    }
    assert got == expected
    days = {(r.host, r.day): r.ads for r in pages.new_ads_per_day(spark, store).collect()}
    assert days == dict(per_day)


def test_redirects_status_and_validation(spark, store):
    rows = caps(store)
    moved = collections.Counter()
    summary = collections.defaultdict(lambda: [0, 0, 0])
    reasons = {}
    for r in rows:
        a, b = py_key(r["url"]), py_key(r["final_url"]) if r["final_url"] is not None else None
        if a and b and a != b:
            moved[(a, b)] += 1
        m = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", r["url"])
        host = None
        if a is not None:
            host = m.group(1).rsplit("@", 1)[-1].split(":")[0].lower()
        s = r["status"]
        cls = "unknown" if s is None or not 200 <= s <= 599 else f"{s // 100}xx"
        e = summary[(host, cls)]
        e[0] += 1
        e[1] += 1 if r["html"] else 0
        e[2] += len(r["html"].encode()) if r["html"] is not None else 0
        reasons[r["page_id"]] = (
            "bad_url" if a is None else "no_status" if s is None else "not_ok" if not ok(r)
            else "empty_body" if not r["html"] else None
        )
    got = {(r.from_key, r.to_key): r.captures for r in pages.redirect_map(spark, store).collect()}
    assert got == dict(moved)
    got = {(r.host, r.status_class): [r.captures, r.with_body, r.bytes] for r in pages.capture_status_summary(spark, store).collect()}
    assert got == dict(summary)
    got = {r.page_id: (r.reason, r.valid) for r in records.validate_captures(spark, store).collect()}
    assert got == {p: (why, why is None) for p, why in reasons.items()}
