"""The stored table of parsed pages: any batches give the same table, and no capture is parsed twice."""

import os

from sifter.plans.crawl import Crawl, dropped_links_report
from sifter.sources import parsed
from sifter.sources.captures import parse_chosen
from sifter.sources.parsed import ParsedPages
from sifter.sources.tables import Store

COLUMNS = ["page_id", "url_key", "link", "base_href", "ad_hrefs", "next_href", "name", "category", "number"]


def rows(df):
    return sorted((tuple(r) for r in df.select(*COLUMNS).collect()), key=repr)


def test_batches_do_not_matter(spark, data_dir, scratch):
    captures = Store(spark, os.path.join(data_dir, "odd")).captures
    at_once, in_parts = ParsedPages(spark, f"{scratch}/a"), ParsedPages(spark, f"{scratch}/b")
    assert at_once.pages().count() == 0 and at_once.chosen().count() == 0
    assert at_once.add(captures)
    for part in ("page_id % 3 = 1", "page_id % 3 < 2", "page_id % 2 = 0"):
        assert in_parts.add(captures.where(part))
        in_parts.chosen()
    # What a stopped batch leaves is never read.
    spark.range(3).write.parquet(f"{scratch}/b/pages/version=3")
    os.remove(f"{scratch}/b/pages/version=3/_SUCCESS")
    assert in_parts.add(captures) and not in_parts.add(captures) and not in_parts.add(captures.limit(0))
    ids = captures.where("status between 200 and 299").select("page_id").distinct().count()
    assert in_parts.pages().count() == ids
    assert rows(in_parts.pages()) == rows(at_once.pages())
    assert rows(in_parts.chosen()) == rows(at_once.chosen())
    fields = (*parsed.PAGE_FIELDS,)
    assert rows(in_parts.chosen()) == rows(parse_chosen(captures, fields))


def test_second_report_parses_no_page(spark, data_dir, monkeypatch):
    folder = os.path.join(data_dir, "sf0.001")
    Crawl.from_store(spark, folder).contacts.count()

    def refuse(*_, **__):
        raise AssertionError("a page was parsed again")

    monkeypatch.setattr(parsed, "extract_fields", refuse)
    assert dropped_links_report(spark, folder).count() > 0
