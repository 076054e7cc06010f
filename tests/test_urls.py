"""URL keys: the stated laws, and a plain-Python keyer over real URLs and hrefs."""

import re

import duckdb

from sifter.functions.urls import resolve_url, url_host, url_key, with_url_columns

URI = re.compile(r"^(([^:/?#]+):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?$", re.S)


def _enc(s: str) -> str:
    out = []
    i = 0
    while i < len(s):
        ch = s[i]
        if ch == "%" and re.match(r"%[0-9A-Fa-f]{2}", s[i : i + 3]):
            out.append(s[i : i + 3].upper())
            i += 3
            continue
        if ch == " " or ord(ch) > 127:
            out.append("".join(f"%{b:02X}" for b in ch.encode("utf-8")))
        else:
            out.append(ch)
        i += 1
    return "".join(out)


def py_key(url):
    """Brute-force keyer written independently of the Spark expression."""
    if url is None:
        return None
    m = URI.match(url)
    scheme = (m.group(2) or "").lower()
    if scheme not in ("http", "https") or m.group(3) is None:
        return None
    auth = m.group(4).rsplit("@", 1)[-1]
    hm = re.match(r"^(\[[0-9A-Za-z:.]*\]|[^\[\]:]*)(:([^:]*))?$", auth, re.S)
    if not hm:
        return None
    host = hm.group(1).lower()
    port = hm.group(3) or ""
    if not host or (not host.startswith("[") and re.search(r"[\s<>\"{}|\\^`%\[\]]", host)):
        return None
    if hm.group(2) and not re.match(r"^[0-9]*$", port):
        return None
    path = _enc(m.group(5)) if m.group(5) else "/"
    pairs = [p for p in _enc(m.group(7) or "").split("&") if p]
    pairs.sort(key=lambda p: (p.split("=", 1)[0], p.split("=", 1)[1] if "=" in p else "", p))
    q = "?" + "&".join(pairs) if pairs else ""
    return f"{scheme}://{host}{':' + port if port else ''}{path}{q}"


def keys_of(spark, urls):
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    return [r[0] for r in df.select(url_key("u")).collect()]


def test_laws(spark):
    k = dict(
        zip(
            ["q1", "q2", "u1", "u2", "blank", "none", "http", "https", "slash", "noslash", "case", "lower"],
            keys_of(
                spark,
                [
                    "https://a.example.com/x?b=2&a=1#x",
                    "https://a.example.com/x?a=1&b=2",
                    "https://a.example.com/ə",
                    "https://a.example.com/%c9%99",
                    "https://a.example.com/x?a=",
                    "https://a.example.com/x",
                    "http://a.example.com/x",
                    "https://a.example.com/x",
                    "https://a.example.com/x/",
                    "https://a.example.com/x",
                    "https://A.Example.COM/Path",
                    "https://a.example.com/path",
                ],
            ),
        )
    )
    assert k["q1"] == k["q2"]
    assert k["u1"] == k["u2"] == "https://a.example.com/%C9%99"
    assert k["blank"] != k["none"]
    assert k["http"] != k["https"]
    assert k["slash"] != k["noslash"]
    assert k["case"] != k["lower"]
    assert k["case"].startswith("https://a.example.com/")


def test_unkeyable(spark):
    assert keys_of(spark, ["http://[bad", "javascript:void(0)", "//h/x", "https://h:x/", None]) == [None] * 5
    assert keys_of(spark, ["https://M.Example.com:8080"]) == ["https://m.example.com:8080/"]


def test_matches_plain_python_on_real_urls(spark, sf001):
    con = duckdb.connect()
    urls = [
        r[0]
        for r in con.execute(
            f"select distinct url from '{sf001}/captures.parquet' union "
            f"select distinct final_url from '{sf001}/captures.parquet' union "
            f"select url from '{sf001}/start_urls.parquet'"
        ).fetchall()
    ]
    # Odd spellings built for the test from real URLs.
    odd = []
    for u in urls[:50]:
        if u:
            odd += [u.upper(), u + "#frag", u.replace("%C9", "%c9"), u.replace("https://", "HTTPS://")]
    allu = [u for u in urls + odd]
    got = keys_of(spark, allu)
    assert got == [py_key(u) for u in allu]


def test_staged_columns_equal_single_expression(spark):
    df = spark.createDataFrame([("https://B.example.com/a b?z=1&y=2#f",), ("mailto:x",)], "u string")
    a = with_url_columns(df, "u", {"key": "k", "host": "h"}).collect()
    b = df.select(url_key("u").alias("k"), url_host("u").alias("h")).collect()
    assert [(r.k, r.h) for r in a] == [(r.k, r.h) for r in b]
    assert a[0].k == "https://b.example.com/a%20b?y=2&z=1"


def test_resolve():
    assert resolve_url("https://elan.example.net/", "elan/x-adv1.html") == "https://elan.example.net/elan/x-adv1.html"
    assert resolve_url("https://h.example.com/axtar/?q=", "../x.html") == "https://h.example.com/x.html"
    assert resolve_url("https://h.example.com/a", "http://[bad") is None
    assert resolve_url("https://h.example.com/a", "javascript:void(0)") is None
    assert resolve_url("https://h.example.com/a", "//o.example.net/p") == "https://o.example.net/p"
