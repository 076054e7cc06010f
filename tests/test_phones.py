"""Phone splitting against Python's re.split, the cleaning step's own rule."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sifter.functions.phones import explode_phones, split_number

CASES = [
    ("a, b", ["a", "b"]),
    ("a,b,", ["a", "b", ""]),
    ("a,,b", ["a", "", "b"]),
    (" a ,  b", [" a ", "b"]),
    ("a,\u00a0b", ["a", "b"]),
    ("a,\n\tb", ["a", "b"]),
    ("a,\u200bb", ["a", "\u200bb"]),
    ("a;b", ["a;b"]),
    ("", [""]),
    (None, None),
]


def test_cases(spark):
    df = spark.createDataFrame([(x,) for x, _ in CASES], "number string")
    got = [r[0] for r in df.select(split_number("number")).collect()]
    assert got == [e for _, e in CASES]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab1 ,;\t\n\u00a0\u2003\u200b\u0085\x1c")), max_size=12), min_size=1, max_size=8))
def test_matches_python_split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "number string")
    got = [r[0] for r in df.select(split_number("number")).collect()]
    assert got == [re.split(r",\s*", t) for t in texts]


def test_explode_keeps_missing(spark):
    df = spark.createDataFrame([("r1", "a,b"), ("r2", None), ("r3", "")], "id string, number string")
    rows = explode_phones(df.withColumn("phones", split_number("number")), "phones")
    got = sorted((r.id, r.phone_pos, r.phone) for r in rows.collect())
    assert got == [("r1", 0, "a"), ("r1", 1, "b"), ("r2", 0, None), ("r3", 0, "")]
    assert rows.count() == df.select(F.greatest(F.size(split_number("number")), F.lit(1))).groupBy().sum().first()[0]
