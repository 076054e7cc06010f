"""Feed exports round-trip their records."""

import os

import pytest

from sifter.sources import feeds

# Made-up records with the awkward characters feeds must keep.
RECORDS = [
    ("https://a.example.com/x-adv1.html", "Əli, \"Co\"", "Cars", "0501234567, 055 111"),
    ("https://a.example.com/x-adv2.html", None, "", "line\nbreak"),
    ("https://a.example.com/x-adv3.html", "  padded  ", None, None),
]


@pytest.mark.parametrize("fmt", ["json", "jsonlines", "csv", "xml"])
def test_round_trip(spark, scratch, fmt):
    df = spark.createDataFrame(RECORDS, "link string, name string, category string, number string")
    path = os.path.join(scratch, fmt)
    write, read = {
        "json": (feeds.write_json_array, feeds.read_json_array),
        "jsonlines": (feeds.write_json_lines, feeds.read_json_lines),
        "csv": (feeds.write_csv, feeds.read_csv),
        "xml": (feeds.write_xml, feeds.read_xml),
    }[fmt]
    write(df.repartition(2), path)
    got = sorted(tuple(r) for r in read(spark, path).collect())
    expected = RECORDS
    if fmt == "csv":
        expected = [tuple(None if v == "" else v for v in r) for r in RECORDS]
    assert got == sorted(expected)
