"""Scans of captures kept in buckets: the same pages, and HTML stays where it is."""

import os
import re

from pyspark.sql import functions as F

from sifter.sources.captures import one_of_each, read_buckets, scan_captures, store_buckets
from sifter.sources.tables import Store


def test_bucketed_scan_moves_no_html(spark, data_dir, scratch):
    captures = Store(spark, os.path.join(data_dir, "odd")).captures
    folder = f"{scratch}/captures"
    store_buckets(captures, folder, 4)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        scan = scan_captures(read_buckets(spark, folder, 4), bucketed=True)
        plan = scan._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        moved = re.findall(r"\(\d+\) Exchange\nInput.*", plan)
        assert moved and not any("html" in step for step in moved)
        found = scan.collect()
    finally:
        spark.conf.set(threshold, before)
    key = lambda r: (r.url_key, r.page_id, r.link, r.html)
    assert sorted(map(key, found)) == sorted(map(key, scan_captures(captures).collect()))


def test_copies_go(spark, data_dir):
    captures = Store(spark, os.path.join(data_dir, "odd")).captures
    rows = one_of_each(captures).select("page_id", "url").collect()
    assert len(rows) == len(set(rows)) == captures.select("page_id").distinct().count() < captures.count()


def test_captures_of_one_url_are_chosen_without_a_shuffle(spark, sf001):
    from sifter.plans.pages import FRONT_PAGE, captures_of

    captures = Store(spark, sf001).captures
    rows = captures_of(captures, FRONT_PAGE)
    assert rows.count() == captures.where((F.col("url") == FRONT_PAGE) & F.col("status").between(200, 299)).count() > 0
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan
