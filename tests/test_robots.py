"""robots.txt rules and decisions on made-up files."""

from pyspark.sql import functions as F

from sifter.functions.robots import parse_robots_rules, with_robots

FILES = [
    ("https://a.example.com", 200, "# all\r\nUser-agent: *\r\nDisallow: /private/\r\nAllow: /private/open/\r\nDisallow: /*.pdf$\r\n\r\nUser-agent: otherbot\r\nDisallow: /\r\n"),
    ("https://b.example.com", 200, "User-Agent: ContactBot\nDisallow: /hidden/  # note\nallow: /hidden/public/\nDisallow:\n\nUser-agent: *\nDisallow: /\n"),
    ("https://c.example.com", 404, None),
    ("https://d.example.com", 503, None),
    ("https://e.example.com", 200, "Disallow: /before-any-agent\nUser-agent: a\nUser-agent: b\nDisallow: /x\n"),
]


def files(spark):
    return spark.createDataFrame(FILES, "origin string, status int, body string")


def test_rules(spark):
    rows = sorted(tuple(r) for r in parse_robots_rules(files(spark)).collect())
    assert ("https://a.example.com", "*", 3, "disallow", "/private/") in rows
    assert ("https://a.example.com", "*", 5, "disallow", "/*.pdf$") in rows
    assert ("https://b.example.com", "contactbot", 2, "disallow", "/hidden/") in rows
    assert ("https://b.example.com", "contactbot", 3, "allow", "/hidden/public/") in rows
    assert ("https://e.example.com", "a", 4, "disallow", "/x") in rows
    assert ("https://e.example.com", "b", 4, "disallow", "/x") in rows
    assert not [r for r in rows if r[4] == "/before-any-agent"]
    assert not [r for r in rows if r[0] in ("https://c.example.com", "https://d.example.com")]


def test_decisions(spark):
    urls = {
        "https://a.example.com/private/a": False,
        "https://a.example.com/private/open/a": True,
        "https://a.example.com/a.pdf": False,
        "https://a.example.com/a.pdf?x": True,
        "https://A.EXAMPLE.COM/private/x": False,
        "https://b.example.com/hidden/x": False,
        "https://b.example.com/hidden/public/x": True,
        "https://b.example.com/other": True,
        "https://c.example.com/anything": True,
        "https://d.example.com/anything": False,
        "https://z.example.com/no-file": True,
    }
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: r.allowed for r in with_robots(df, "url", F.lit("ContactBot"), files(spark)).collect()}
    assert got == urls
