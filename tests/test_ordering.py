"""Gapless renumbering and salted top-k against sorting in Python."""

import random

from pyspark.sql import functions as F

from sifter.operators.ordering import renumber
from sifter.operators.ranking import top_k_per_group


def test_renumber_gapless(spark):
    rnd = random.Random(3)
    rows = list({(rnd.choice("abcé"), rnd.randrange(50), rnd.randrange(3)) for _ in range(400)})
    df = spark.createDataFrame(rows, "f string, r long, p int")
    got = {(x.f, x.r, x.p): x.row_id for x in renumber(df, ["f", "r", "p"]).collect()}
    expected = {row: i for i, row in enumerate(sorted(rows, key=lambda t: (t[0].encode(), t[1], t[2])))}
    assert got == expected


def test_top_k_exact(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice([1, 2]), f"n{i}", rnd.randrange(6)) for i in range(300)]
    df = spark.createDataFrame(rows, "g long, name string, ads long")
    got = top_k_per_group(df, ["g"], [F.col("ads").desc(), F.col("name").asc()], 10, ["name"], buckets=7)
    got = sorted((r.g, r.rank, r.name) for r in got.collect())
    exp = []
    for g in (1, 2):
        ranked = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:10]
        exp += [(g, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(exp)


def test_renumber_many_rows_with_small_partitions(spark):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "4MB")
    try:
        rows = spark.range(300_000).select(
            F.hash("id").alias("k"), "id", F.sha2(F.col("id").cast("string"), 256).alias("a"), F.repeat(F.lit("x"), 50).alias("b")
        )
        seen = renumber(rows, ["k", "id"]).agg(
            F.count("*"), F.countDistinct("row_id"), F.min("row_id"), F.max("row_id")
        )
        assert tuple(seen.first()) == (300_000, 300_000, 0, 299_999)
    finally:
        spark.conf.unset(size)
