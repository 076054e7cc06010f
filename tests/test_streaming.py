"""Streams survive a restart: repeated rows across batches come out once."""

import datetime as dt
import os

from pyspark.sql import functions as F

from sifter.sources.tables import CAPTURES_SCHEMA
from sifter.streaming.captures import run_dedup_captures, run_new_ads_per_hour

T = dt.datetime(2026, 3, 1, 10, 30)


def cap(pid, url, status=200, hours=0):
    return (pid, url, None, status, "text/html", T + dt.timedelta(hours=hours), T + dt.timedelta(days=1), "<html></html>")


def test_dedup_across_batches_and_restart(spark, scratch):
    src = os.path.join(scratch, "in")
    sink, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    u = "https://a.example.com/x-adv{}.html"
    batch1 = [cap(1, u.format(1)), cap(2, u.format(2)), cap(2, u.format(2))]
    spark.createDataFrame(batch1, CAPTURES_SCHEMA).write.parquet(os.path.join(src, "b1"))
    run_dedup_captures(spark, src + "/b1", sink, ckpt)
    # A second file arrives holding a copy of page 2 and a new page 3; restart.
    batch2 = [cap(2, u.format(2)), cap(3, u.format(3))]
    spark.createDataFrame(batch2, CAPTURES_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "b2"))
    for f in os.listdir(os.path.join(src, "b2")):
        if f.endswith(".parquet"):
            os.link(os.path.join(src, "b2", f), os.path.join(src, "b1", "second-" + f))
    out = run_dedup_captures(spark, src + "/b1", sink, ckpt)
    assert sorted(r.page_id for r in out.collect()) == [1, 2, 3]
    again = run_dedup_captures(spark, src + "/b1", sink, ckpt)
    assert again.count() == 3


def test_late_rows_still_counted(spark, scratch):
    src = os.path.join(scratch, "in")
    u = "https://a.example.com/x-adv{}.html"
    spark.createDataFrame([cap(1, u.format(1), hours=5)], CAPTURES_SCHEMA).write.parquet(src)
    table, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "ckpt")
    run_new_ads_per_hour(spark, src, table, ckpt)
    # A capture fetched 4 hours earlier arrives late.
    spark.createDataFrame([cap(9, u.format(1), hours=1), cap(10, u.format(2), hours=0)], CAPTURES_SCHEMA).write.mode(
        "append"
    ).parquet(src)
    out = run_new_ads_per_hour(spark, src, table, ckpt)
    got = sorted((r.hour_start.hour, r.ads) for r in out.collect())
    assert got == [(10, 1), (11, 1)]
    assert out.agg(F.sum("ads")).first()[0] == 2


def test_phone_rows_stream_equals_batch_cleaning(spark, sf001, scratch):
    from sifter.plans.sheets import clean_rows
    from sifter.sources.tables import CONTACT_SHEETS_SCHEMA, read_contact_sheets
    from sifter.streaming.sheets import run_phone_rows

    sheets = read_contact_sheets(spark, sf001)
    src = os.path.join(scratch, "sheets")
    halves = sheets.randomSplit([0.5, 0.5], seed=3)
    halves[0].write.parquet(os.path.join(src, "a"))
    sink, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    run_phone_rows(spark, os.path.join(src, "a"), sink, ckpt)
    # The rest arrives later together with a second copy of the first half.
    rest = halves[1].unionByName(halves[0])
    rest.write.parquet(os.path.join(src, "b"))
    for f in os.listdir(os.path.join(src, "b")):
        if f.endswith(".parquet"):
            os.link(os.path.join(src, "b", f), os.path.join(src, "a", "late-" + f))
    out = run_phone_rows(spark, os.path.join(src, "a"), sink, ckpt)
    cols = ["file_name", "row_num", "link", "name", "category", "number", "price", "phone_pos", "phone"]
    expected = clean_rows(spark.read.schema(CONTACT_SHEETS_SCHEMA).parquet(f"{sf001}/contact_sheets.parquet"))
    assert sorted(map(tuple, out.select(*cols).collect())) == sorted(map(tuple, expected.select(*cols).collect()))


def test_ad_contact_stream_equals_batch(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from sifter.operators.extract import CONTACT_FIELDS, extract_fields
    from sifter.plans.pages import is_ad_key
    from sifter.sources.captures import capture_link, with_url_key
    from sifter.sources.tables import read_captures
    from sifter.streaming.captures import run_ad_contacts

    out = run_ad_contacts(spark, sf001, os.path.join(scratch, "o"), os.path.join(scratch, "c"), "captures.parquet")
    caps = with_url_key(read_captures(spark, sf001).where(F.col("status").between(200, 299)))
    caps = caps.where(F.col("url_key").isNotNull() & is_ad_key(F.col("url_key"))).dropDuplicates(["page_id"])
    caps = caps.withColumn("html", F.coalesce("html", F.lit(""))).withColumn("link", capture_link())
    batch = extract_fields(caps, CONTACT_FIELDS, keep=("page_id", "url_key", "fetched_at"), base_col=None)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, batch.select(*out.columns).collect()))


def test_new_ads_per_hour_equals_table_at_rest(spark, sf001, scratch):
    from sifter.plans.pages import is_ad_key, utc_hour
    from sifter.sources.captures import with_url_key
    from sifter.sources.tables import read_captures

    out = run_new_ads_per_hour(spark, sf001, os.path.join(scratch, "t"), os.path.join(scratch, "c"), "captures.parquet")
    rows = with_url_key(read_captures(spark, sf001).where(F.col("status").between(200, 299)))
    rows = rows.where(F.col("url_key").isNotNull() & is_ad_key(F.col("url_key")))
    first = rows.groupBy("url_key").agg(F.min("fetched_at").alias("t"))
    host = F.regexp_extract("url_key", r"^[a-z]+://([^/:?#]*)", 1)
    batch = first.groupBy(host.alias("host"), utc_hour(F.col("t")).alias("hour_start")).agg(F.count(F.lit(1)).alias("ads"))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, batch.collect()))


def test_capture_streams_read_a_table_of_part_files(spark, sf001, scratch):
    from sifter.plans import streams
    from sifter.sources.tables import read_captures

    read_captures(spark, sf001).repartition(3).write.parquet(os.path.join(scratch, "captures.parquet"))
    for query in (streams.stream_ad_contacts, streams.stream_dedup_captures, streams.stream_new_ads_per_hour):
        one, parts = query(spark, sf001), query(spark, scratch)
        assert one.count() > 0
        assert sorted(map(repr, parts.collect())) == sorted(map(repr, one.collect()))


def test_ad_contact_stream_without_captures_is_empty(spark, scratch):
    from sifter.streaming.captures import run_ad_contacts

    src = os.path.join(scratch, "in")
    os.mkdir(src)
    assert run_ad_contacts(spark, src, os.path.join(scratch, "o"), os.path.join(scratch, "c")).count() == 0


def test_phone_row_stream_reads_a_table_of_part_files(spark, sf001, scratch):
    from sifter.plans.streams import stream_phone_rows
    from sifter.sources.tables import read_contact_sheets

    read_contact_sheets(spark, sf001).repartition(3).write.parquet(os.path.join(scratch, "contact_sheets.parquet"))
    one, parts = stream_phone_rows(spark, sf001), stream_phone_rows(spark, scratch)
    assert one.count() > 0
    assert sorted(map(repr, parts.collect())) == sorted(map(repr, one.collect()))
