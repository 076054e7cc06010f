"""Markup cases for the extraction presets."""

import random
from html.parser import HTMLParser

import pytest

from sifter.functions.html import Field, Match, _TreeBuilder, evaluate, parse_attributes, parse_html
from sifter.operators.extract import AD_LINKS, CATEGORY, NAME, NEXT_LINK, NUMBER, extract_fields


def ev(html, field):
    return evaluate(parse_html(html), field)


@pytest.mark.parametrize(
    "html,expected",
    [
        ('<span itemprop="telephone"> 1 <b>2</b>3</span>', " 1 "),
        ('<span itemprop="telephone"><b>1</b></span><span itemprop="telephone">2</span>', "2"),
        ('<span itemprop="telephone">1<!-- x -->2</span>', "1"),
        ('<span itemprop="telephone">050, 051\n</span>', "050, 051\n"),
        ('<span itemprop="telephone">050</b>1234567</span>', "0501234567"),
        ('<span itemprop="telephone">050</li></td><td>1</table>2</span>', "05012"),
        ('<span itemprop="telephone">050<!DOCTYPE html>1</span>', "0501"),
        ('<span itemprop="telephone">050<br>1</span>', "050"),
        ('<title><span itemprop="telephone">1</span></title><span itemprop="telephone">2</span>', "2"),
        ('<textarea><span itemprop="telephone">1</span></textarea><span itemprop="telephone">2</span>', "2"),
        ("", None),
    ],
)
def test_number(html, expected):
    assert ev(html, NUMBER) == expected


def test_name_and_category_rules():
    div = '<div class="name_adder"><span itemprop="name">N</span><span style="color: #777">C</span></div>'
    assert ev(div, NAME) is None
    assert ev(div, CATEGORY) == "C"
    assert ev('<table><tr><td class="name_adder">x<td><span itemprop="name">y</span></table>', NAME) is None
    cell = '<table><tr><td class="x name_adder"><b><span itemprop="name">Əli &amp; Co</span></b></td></tr></table>'
    assert ev(cell, NAME) == "Əli & Co"
    assert ev('<table><td class="name_adder"><span style="color:#777">C</span></td></table>', CATEGORY) is None
    # A cell start tag outside any table is dropped, as browsers do.
    assert ev('<div><td class="name_adder"><span itemprop="name">N</span></td></div>', NAME) is None
    assert ev('<table><tr><td class="name_adder"><span itemprop="name">  </span></td></tr></table>', NAME) == "  "


def test_ad_links():
    html = (
        '<script>var a="<a class=\\"title_synopsis_adv\\" href=\\"s\\">";</script>'
        '<!-- <a class="title_synopsis_adv" href="c"> -->'
        '<a class="title_synopsis_adv">no href</a>'
        '<a class="top title_synopsis_adv" href="?a=1&region=0&amp;b=2">1</a>'
        '<a class="title_synopsis_adv2" href="decoy">2</a>'
        '<a class="title_synopsis_adv" href="">3</a>'
        '<a class="title_synopsis_adv" href="x" href="y">4</a>'
    )
    assert ev(html, AD_LINKS) == ["?a=1&region=0&b=2", "", "x"]


@pytest.mark.parametrize(
    "html,expected",
    [
        ('<a href="x"><span class="pageoff">2</span><span>»</span></a>', "x"),
        ('<a href="x"><span class="pageoff on">»</span></a>', None),
        ('<a href="x"><span class="pageoff"> » </span></a>', None),
        ('<a href=""><span class="pageoff">&raquo;</span></a><a href="y"><span class="pageoff">»</span></a>', None),
        ('<a href="z"><b><span class="pageoff">»</span></b></a>', None),
        ('<a><span class="pageoff">»</span></a><a href="w"><span class="pageoff">&raquo;</span></a>', "w"),
    ],
)
def test_next_link(html, expected):
    assert ev(html, NEXT_LINK) == expected


def test_attribute_decoding():
    assert parse_attributes('<a href="?x=1&reg=2&amp;y=&lt;3&copy">')["href"] == "?x=1&reg=2&y=<3©"
    assert parse_attributes("<a HREF='a' href='b'>")["href"] == "a"


def test_extract_fields_resolves_against_base(spark):
    page = (
        '<html><head><base href="/elan/"></head><body>'
        '<a class="title_synopsis_adv" href="x-adv1.html">a</a>'
        '<a class="title_synopsis_adv" href="http://[bad">b</a>'
        '<a href="../p2"><span class="pageoff">»</span></a></body></html>'
    )
    df = spark.createDataFrame([("k", "https://elan.example.net/list/?p=1", page)], "url_key string, link string, html string")
    row = extract_fields(df, (AD_LINKS, NEXT_LINK)).collect()[0]
    assert row.ad_hrefs == ["x-adv1.html", "http://[bad"]
    assert row.ad_hrefs_target == ["https://elan.example.net/elan/x-adv1.html", None]
    assert row.next_href_target == "https://elan.example.net/p2"



def test_end_tags_close_open_paragraphs_but_not_cells():
    page = parse_html('<div class="text"><p>words</div><div class="phone">050</div>')
    first = next(e for e in page if e.attrs.get("class") == "text")
    phone = next(e for e in page if e.attrs.get("class") == "phone")
    assert phone.parent is first.parent
    page = parse_html('<div class="name_adder"><p>x</div><span style="color: #777">y</span>')
    assert next(e for e in page if e.tag == "span").parent.tag == "#document"
    page = parse_html('<a href="/top">top<table><tr><td class="name_adder"><a>b</a><span itemprop="name">Ali</span>')
    assert next(e for e in page if e.tag == "span").parent.tag == "td"


def test_title_is_text():
    title = Field("title", Match(tag="title"), output="all_text")
    assert ev("<title>A &amp; <b>B</b> &raquo;</title><p>C", title) == "A & <b>B</b> »"


def test_plain_tags_give_the_same_tree_as_the_general_parser(monkeypatch):
    # Made-up markup with plain tags next to odd ones.
    pieces = [
        '<a href="x>y" HREF="z" class="b c">', "</a>", "<A\nid=\"1\">", "<p>", "</P>", "<td>", '<br class="">', "<b/>", "</b >", "a > b",
        "<i x=1>", '<i x="&amp;">', "<title>", "</title>", "<script>", "</script>", '<u a="1"b="2">', "<s\t>", "</>", "< p>", '<x-y z="1">', "<!-- c -->", '<i q="',
    ]
    rnd = random.Random(5)
    pages = ["".join(rnd.choice(pieces) for _ in range(12)) for _ in range(3000)]

    def trees():
        return [[(e.tag, e.attrs, e.parent.order, [getattr(c, "value", None) for c in e.children]) for e in parse_html(p)] for p in pages]

    plain = trees()
    general = []
    for name in ("parse_starttag", "parse_endtag"):
        whole = getattr(HTMLParser, name)
        monkeypatch.setattr(_TreeBuilder, name, lambda self, i, whole=whole: general.append(i) or whole(self, i))
    assert trees() == plain and general


def test_plain_markup_is_read_in_one_go(monkeypatch):
    calls = []
    read = _TreeBuilder.parse_starttag
    monkeypatch.setattr(_TreeBuilder, "parse_starttag", lambda self, i: calls.append(i) or read(self, i))
    row = '<tr><td class="a">1 &amp; 2</td><td><a href="?p=1&amp;q=2">x</a></td></tr>'
    elements = parse_html(f"<table>{row * 50}</table>")
    assert calls == [0]
    assert [e.tag for e in elements] == ["table"] + ["tr", "td", "td", "a"] * 50
    assert elements[-1].attrs == {"href": "?p=1&q=2"} and elements[-3].direct_texts()[0].value == "1 & 2"
