"""Phones, prices and templates of small made-up ad pages."""

import datetime as dt

from sifter.plans.market import price_guide_of, recovered_phones, templates
from sifter.sources.tables import CAPTURES_SCHEMA

T = dt.datetime(2026, 5, 1)


def captures(spark, *pages):
    """Each page as a successful capture of its own ad, stored twice."""
    rows = [
        (i, f"https://a.example.com/x-adv{i}.html", None, 200, "text/html", T + dt.timedelta(days=i), T, html)
        for i, html in enumerate(pages)
    ]
    return spark.createDataFrame(rows * 2, CAPTURES_SCHEMA)


def test_recovered_phones(spark):
    phone = '<span itemprop="telephone">{}</span>'.format
    pages = captures(
        spark,
        phone("050 012 34<!-- x --> 56"),
        phone("050 012 34 56;055 012 34 56"),
        phone("050 012 34 56, (055) 012-34-56") + phone("070<br>0501234567"),
        "<div class='big text'>Call <b>050</b> 765 43 21 or 12345<script>0501111111</script></div><div>0502222222</div>",
        phone("+994 50\u00a0123 45 67"),
        "no phone",
    )
    got = {(int(r.url_key[27:-5]), r.phone[4:], r.scraped) for r in recovered_phones(pages).collect()}
    assert got == {
        (0, "500123456", False), (1, "500123456", False), (1, "550123456", False),
        (2, "500123456", True), (2, "550123456", True), (2, "501234567", False),
        (3, "507654321", False), (4, "501234567", True),
    }


def test_templates(spark):
    page = '<html><body class="{}"><p>{}</p><span itemprop="telephone">{}</span></body></html>'.format
    pages = captures(
        spark, page("a", "x", "050"), page("a", "other text", "051"), page("a&amp;b", "x", ""),
        '<SPAN ITEMPROP="telephone" id="i">1</SPAN><b class="a"></b><b class="a"></b>', "", None, "<p>plain</p>",
    )
    got = {r.template: r for r in templates(pages).collect()}
    phone = "span||telephone|"
    assert {t: (r.pages, r.with_name, r.with_number, r.example) for t, r in got.items()} == {
        f"body|a||\n{phone}": (2, 0, 2, 0), f"body|a&b||\n{phone}": (1, 0, 0, 2), f"b|a||\n{phone}": (1, 0, 1, 3), "": (1, 0, 0, 6),
    }
    both = got[f"body|a||\n{phone}"]
    assert (both.host, both.first_seen, both.last_seen) == ("a.example.com", T, T + dt.timedelta(days=1))


def test_price_guide(spark):
    ads = [
        ("cars", "1 000 AZN", T), ("cars", "2000.5azn", T), ("cars", "Razılaşma", T), ("cars", "10 USD", T), ("cars", "7 AZN", T - dt.timedelta(1)),
        (None, None, T), ("Cars", "1.AZN", T), ("Cars", "3\u00a0AZN\n", T), ("Cars", "5AZN", T), ("Cars", "4AZN", T),
    ]
    table = spark.createDataFrame(ads, "category string, price string, fetched_at timestamp")
    got = {tuple(r) for r in price_guide_of(table).collect()}
    may = dt.date(2026, 5, 1)
    assert got == {
        ("cars", may, 4, 2, 1500.25), ("cars", dt.date(2026, 4, 1), 1, 1, 7.0), (None, may, 1, 0, None), ("Cars", may, 4, 3, 4.0),
    }
