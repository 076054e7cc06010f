"""Parsing holds few pages at a time, and frees each one without the garbage collector."""

import gc

import pyarrow as pa
from pyspark.sql import types as T

from sifter.functions.html import parse_html, release
from sifter.operators.extract import CATEGORY, PAGES_AT_ONCE, _extractor

PAGE = '<table><tr><td class="name_adder"><span style="color: #777">Cat {}</span></td></tr></table>'


def test_released_pages_leave_no_garbage():
    gc.collect()
    gc.disable()
    try:
        for i in range(50):
            elements = parse_html(PAGE.format(i))
            release(elements)
            del elements
        # Builders and roots aside, nothing of the 50 trees is left to collect.
        assert gc.collect() < 50
    finally:
        gc.enable()


def test_large_batches_are_parsed_in_parts():
    n = 3 * PAGES_AT_ONCE + 5
    batch = pa.record_batch({"page_id": [i // 2 for i in range(n)], "html": [PAGE.format(i) for i in range(n)]})
    schema = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("category", T.StringType())])
    for first_per, numbers in ((None, range(n)), (("page_id", "page_id"), range(0, n, 2))):
        parts = list(_extractor((CATEGORY,), ("page_id",), "html", None, schema, first_per)([batch]))
        assert max(p.num_rows for p in parts) <= PAGES_AT_ONCE
        rows = [(r["page_id"], r["category"]) for p in parts for r in p.to_pylist()]
        assert rows == [(i // 2, f"Cat {i}") for i in numbers]
