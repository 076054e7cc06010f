"""The crawl in installments with a stop equals the crawl over the whole table."""

import os
from datetime import timedelta

from sifter.plans.crawl import Crawl
from sifter.plans.resume import batch_bounds, run_resumable_crawl
from sifter.sources.tables import Store


def test_resume_equals_full(spark, sf001, scratch):
    caps = Store(spark, sf001).captures
    bounds = batch_bounds(caps, 3)
    assert run_resumable_crawl(spark, sf001, scratch, bounds[:1]) is not None
    # The restart cuts the rest differently and redoes a batch that has no commit
    # marker; a second restart changes nothing.
    os.makedirs(f"{scratch}/version=1/reached")
    hours = timedelta(hours=5) // timedelta(microseconds=1)
    bounds = [bounds[0] - hours, bounds[0] + hours, bounds[-1]]
    out = run_resumable_crawl(spark, sf001, scratch, bounds)
    again = run_resumable_crawl(spark, sf001, scratch, bounds)
    full = Crawl.from_store(spark, sf001).contacts
    cols = ["site_id", "url_key", "link", "name", "category", "number"]
    assert sorted(map(tuple, out.select(*cols).collect())) == sorted(map(tuple, full.select(*cols).collect()))
    assert again.count() == out.count()
