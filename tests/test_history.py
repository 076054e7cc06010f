"""Contact history: periods, and extension by a later run equals a fresh build."""

import datetime as dt
import os

from sifter.plans.records import contact_history_of, extend_contact_history
from sifter.sources.tables import CAPTURES_SCHEMA

T = dt.datetime(2026, 5, 1)
URL = "https://a.example.com/x-adv{}.html"


def page(number):
    return f'<html><body><span itemprop="telephone">{number}</span></body></html>'


def cap(pid, ad, hours, number, ingested_days=0, status=200):
    t = T + dt.timedelta(hours=hours)
    return (pid, URL.format(ad), None, status, "text/html", t, t + dt.timedelta(days=ingested_days), page(number))


def test_periods_and_extension(spark, scratch):
    first = [cap(1, 1, 0, "050"), cap(2, 1, 1, "050"), cap(3, 1, 2, "051"), cap(4, 2, 0, "070"), cap(4, 2, 0, "070")]
    later = [cap(5, 1, 3, "050", ingested_days=3), cap(6, 1, 1.5, "099", ingested_days=4), cap(7, 1, 9, "x", status=404, ingested_days=4)]
    df1 = spark.createDataFrame(first, CAPTURES_SCHEMA)
    df2 = spark.createDataFrame(first + later, CAPTURES_SCHEMA)
    table = os.path.join(scratch, "history")
    extend_contact_history(df1, table)
    # What a run leaves that is stopped before it records its mark.
    spark.range(3).write.parquet(f"{table}/version=1/history")
    extended = extend_contact_history(df2, table)
    fresh = contact_history_of(df2)
    key = lambda r: (r.url_key, r.valid_from)
    assert sorted(map(tuple, extended.collect())) == sorted(map(tuple, fresh.select(*extended.columns).collect()))
    rows = sorted(fresh.collect(), key=key)
    ad1 = [(r.number, r.captures, r.valid_to is None) for r in rows if r.url_key.endswith("adv1.html")]
    assert ad1 == [("050", 2, False), ("099", 1, False), ("051", 1, False), ("050", 1, True)]
    assert extend_contact_history(df2, table).count() == extended.count()
