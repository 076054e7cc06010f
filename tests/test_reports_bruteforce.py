"""Contact reports against plain-Python aggregation of the crawl's contacts."""

import collections
import re

from sifter.plans import crawl


def split(number):
    return None if number is None else re.split(r",\s*", number)


def test_reports(spark, sf001):
    contacts = [tuple(r) for r in crawl.crawl_contacts(spark, sf001).collect()]
    phones = []
    for site, key, link, name, cat, number in contacts:
        pieces = split(number) or [None]
        for pos, p in enumerate(pieces):
            phones.append((site, key, name, p))
    got = crawl.crawl_phone_rows(spark, sf001).select("site_id", "url_key", "phone_pos", "phone").collect()
    expected = [(s, k, pos, p) for s, k, link, n, c, number in contacts for pos, p in enumerate(split(number) or [None])]
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)

    usable = [p for p in phones if p[3] not in (None, "")]
    by_phone = collections.defaultdict(list)
    for p in usable:
        by_phone[p[3]].append(p)
    directory = {
        ph: (len({(s, k) for s, k, _, _ in rs}), len({n for _, _, n, _ in rs if n is not None}), len({s for s, _, _, _ in rs}))
        for ph, rs in by_phone.items()
    }
    assert {r.phone: (r.ads, r.names, r.sites) for r in crawl.phone_directory(spark, sf001).collect()} == directory

    shared = {
        ph: (sorted({n for _, _, n, _ in rs if n is not None}), len({(s, k) for s, k, _, _ in rs}))
        for ph, rs in by_phone.items()
        if len({n for _, _, n, _ in rs if n is not None}) >= 2
    }
    assert {r.phone: (list(r.names), r.ads) for r in crawl.shared_phones(spark, sf001).collect()} == shared

    names = collections.Counter((s, n) for s, _, _, n, _, _ in contacts if n is not None)
    top = {}
    for site in {s for s, _ in names}:
        ranked = sorted(((-c, n) for (s, n), c in names.items() if s == site))[:10]
        for i, (c, n) in enumerate(ranked):
            top[(site, i + 1)] = (n, -c)
    assert {(r.site_id, r.rank): (r.name, r.ads) for r in crawl.top_advertisers(spark, sf001).collect()} == top

    per_cat = collections.defaultdict(lambda: [0, 0])
    hist = collections.Counter()
    missing = collections.defaultdict(lambda: [0, 0, 0, 0])
    for s, _, _, n, cat, number in contacts:
        per_cat[(s, cat)][0] += 1
        per_cat[(s, cat)][1] += number is not None
        hist[(s, 0 if number is None else len(split(number)))] += 1
        m = missing[s]
        m[0] += n is None
        m[1] += cat is None
        m[2] += number is None
        m[3] += 1
    assert {(r.site_id, r.category): [r.contacts, r.with_number] for r in crawl.contacts_per_category(spark, sf001).collect()} == dict(per_cat)
    assert {(r.site_id, r.pieces): r.contacts for r in crawl.phones_per_contact_histogram(spark, sf001).collect()} == dict(hist)
    got = {(r.site_id, r.field): (r.missing, r.total) for r in crawl.contacts_missing_fields(spark, sf001).collect()}
    exp = {}
    for s, (a, b, c, t) in missing.items():
        exp.update({(s, "name"): (a, t), (s, "category"): (b, t), (s, "number"): (c, t)})
    assert got == exp
