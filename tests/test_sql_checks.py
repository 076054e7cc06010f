"""Queries compared with their SQL statements run by DuckDB on the same tables."""

import math
import os

import duckdb
import pytest

from sifter.plans import pages, sheets

CASES = [
    (pages.duplicate_captures, pages.DUPLICATE_CAPTURES_SQL),
    (pages.late_capture_profile, pages.LATE_CAPTURE_PROFILE_SQL),
    (sheets.read_contact_sheets, sheets.READ_CONTACT_SHEETS_SQL),
    (sheets.split_sheet_phones, sheets.SPLIT_PHONES_SQL),
    (sheets.explode_sheet_phones, sheets.EXPLODE_PHONES_SQL),
    (sheets.renumber_rows, sheets.RENUMBER_ROWS_SQL),
    (sheets.repeated_sheet_rows, sheets.REPEATED_SHEET_ROWS_SQL),
    (sheets.sheet_phone_quality, sheets.SHEET_PHONE_QUALITY_SQL),
    (sheets.clean_contact_sheets, sheets.CLEAN_CONTACT_SHEETS_SQL),
]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, store, query, sql):
    base = os.path.join(data_dir, store)
    con = duckdb.connect()
    for t in ("captures", "contact_sheets"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in query(spark, base).collect()]
    assert _rows(got) == _rows(expected)
