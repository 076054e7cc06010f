"""Runs of values across range partitions against a plain loop."""

import random

from sifter.operators.periods import value_runs


def test_runs_against_loop(spark):
    rnd = random.Random(9)
    rows = []
    for k in ["hot"] * 400 + [f"k{i}" for i in range(60)]:
        rows.append((k, len(rows), rnd.choice(["a", "b", None]), rnd.choice(["x", "x", "y"])))
    df = spark.createDataFrame(rows, "k string, t long, v string, u string").repartition(5)
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        got = sorted(tuple(r) for r in value_runs(df, "k", ["t"], ["v", "u"]).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected = []
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        by_key.setdefault(r[0], []).append(r)
    for k, rs in by_key.items():
        runs = []
        for r in rs:
            if runs and runs[-1][0][2:] == r[2:]:
                runs[-1].append(r)
            else:
                runs.append([r])
        for i, run in enumerate(runs):
            nxt = runs[i + 1][0][1] if i + 1 < len(runs) else None
            expected.append((k, i, run[0][1], run[0][2], run[0][3], len(run), nxt))
    assert got == sorted(expected)
