"""Workbooks: hand-written XML parts, round trips, rollover and the cleaning job."""

import io
import os
import zipfile

import pytest

from sifter.plans.sheets import NA_MARKERS, clean_contact_workbooks, clean_workbook_table
from sifter.sources.workbooks import _Written, _XlsxWriter, decode_workbooks, read_workbooks, workbook_bytes, write_workbooks

M = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def hand_written(path):
    """A workbook as another tool might write it: shared and rich strings,
    a numeric cell, a skipped cell, and a second sheet listed first in the zip."""
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{M}" xmlns:r="{R}"><sheets>'
        '<sheet name="Data" sheetId="1" r:id="rId7"/><sheet name="Notes" sheetId="2" r:id="rId3"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId3" Type="x" Target="worksheets/notes.xml"/>'
        '<Relationship Id="rId7" Type="x" Target="/xl/worksheets/data.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{M}"><si><t>number</t></si><si><t>name</t></si>'
        "<si><r><t>Əli </t></r><r><t>Co</t></r><rPh><t>x</t></rPh></si><si><t>N/A</t></si></sst>",
        "xl/worksheets/data.xml": f'<worksheet xmlns="{M}"><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>1</v></c><c r="C1" t="s"><v>0</v></c></row>'
        '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="C2"><v>501234567</v></c></row>'
        '<row r="4"><c r="C4" t="inlineStr"><is><t>+994 050, 051</t></is></c></row>'
        '<row r="5"><c r="A5" t="str"><v>x</v></c><c r="C5" t="s"><v>3</v></c></row>'
        "</sheetData></worksheet>",
        "xl/worksheets/notes.xml": f'<worksheet xmlns="{M}"><sheetData><row r="1"><c t="inlineStr"><is><t>number</t></is></c></row>'
        '<row r="2"><c t="inlineStr"><is><t>ignored</t></is></c></row></sheetData></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for k, v in parts.items():
            z.writestr(k, v)
    with open(path, "wb") as fh:
        fh.write(buf.getvalue())


def test_hand_written(spark, scratch):
    hand_written(os.path.join(scratch, "a.xlsx"))
    rows = read_workbooks(spark, scratch, ["name", "number", "price"], NA_MARKERS).collect()
    got = sorted((r.row_num, r.name, r.number, r.price) for r in rows)
    assert got == [(2, "Əli Co", "501234567", None), (4, None, "+994 050, 051", None), (5, "x", None, None)]


def test_round_trip_and_rollover(spark, scratch):
    # Made-up values with leading zeros, '+', '=', markup characters and a line break.
    data = [(i, f"0{i:03d}", "+1" if i % 2 else "=x", None if i % 3 == 0 else "<a>&\n") for i in range(25)]
    df = spark.createDataFrame(data, "row_id long, a string, b string, c string").repartition(3)
    out = os.path.join(scratch, "out")
    write_workbooks(df, out, ["a", "b", "c"], order_col="row_id", max_rows=10)
    (write,) = os.listdir(out)
    files = sorted(f for f in os.listdir(f"{out}/{write}") if f.endswith(".xlsx"))
    assert len(files) >= 3 and not write.startswith("_")
    back = read_workbooks(spark, out, ["a", "b", "c"]).collect()
    assert sorted((r.a, r.b, r.c) for r in back) == sorted((a, b, c) for _, a, b, c in data)
    blank = spark.createDataFrame([(0, "", None)], "row_id long, a string, b string")
    write_workbooks(blank, os.path.join(scratch, "blank"), ["a", "b"], order_col="row_id")
    assert [tuple(r)[2:] for r in read_workbooks(spark, os.path.join(scratch, "blank"), ["a", "b"]).collect()] == [(None, None)]
    firsts = []
    for f in files:
        rows = [r for r in back if r.file_name == f]
        firsts.append(min(r.a for r in rows))
    assert firsts == sorted(firsts)


def test_header_only_and_clean_job(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    header = ["link", "name", "category", "number", "price"]
    with open(os.path.join(src, "empty.xlsx"), "wb") as fh:
        fh.write(workbook_bytes([("Sheet1", header, [])]))
    rows = [["l1", "n", "c", "050, 051", "1"], ["l2", "n", "c", "N/A", None], ["l3", None, None, "", "-"]]
    with open(os.path.join(src, "b.xlsx"), "wb") as fh:
        fh.write(workbook_bytes([("Sheet1", header, rows), ("Notes", ["number"], [["x, y"]])]))
    out = clean_contact_workbooks(spark, src, os.path.join(scratch, "dst"), max_rows=2)
    got = sorted((r.row_id, r.link, r.phone_pos, r.phone, r.price) for r in out.collect())
    assert got == [(0, "l1", 0, "050", "1"), (1, "l1", 1, "051", "1"), (2, "l2", 0, None, None), (3, "l3", 0, None, "-")]
    written = read_workbooks(spark, os.path.join(scratch, "dst"), ["link", "phone"]).collect()
    assert sorted((r.link, r.phone) for r in written) == [("l1", "050"), ("l1", "051"), ("l2", None), ("l3", None)]


def test_every_character_survives_and_appends_add_up(spark, scratch):
    # Made-up control characters and text that looks like an escape.
    odd = ["a\r\nb\rc", "\x01\x0b\x1f", "_x000D_", "__x0041_x", "\ufffe|\uffff", "\t tab "]
    df = spark.createDataFrame(list(enumerate(odd)), "row_id long, a string")
    for _ in range(2):
        write_workbooks(df, scratch, ["a"], order_col="row_id")
    back = [r.a for r in read_workbooks(spark, scratch, ["a"]).collect()]
    assert sorted(back) == sorted(odd * 2)


def test_failed_commit_leaves_no_file(scratch):
    with open(os.path.join(scratch, "earlier.xlsx"), "wb") as fh:
        fh.write(b"kept")
    writer = _XlsxWriter({"path": scratch, "columns": "a", "order_col": "n", "max_rows": "1"}, None)
    done = writer.write(iter([{"a": "x", "n": 0}, {"a": "y", "n": 1}]))
    assert len(done.names) == 2
    with pytest.raises(OSError):
        writer.commit([done, _Written(["missing.xlsx"])])
    assert os.listdir(scratch) == ["earlier.xlsx"]


def test_workbooks_appear_all_at_once(spark, scratch):
    """What a driver that dies right before or after the one rename leaves."""
    writer = _XlsxWriter({"path": scratch, "columns": "a", "order_col": "n", "max_rows": "1"}, None)
    done = writer.write(iter([{"a": "x", "n": 0}, {"a": "y", "n": 1}]))
    writer.write(iter([{"a": "from a dead attempt", "n": 0}]))
    shown = lambda: [f for folder, _, names in os.walk(scratch) if "/_" not in folder for f in names]
    assert shown() == []
    writer.commit([done, None])
    assert len(shown()) == 2 and not any(name.startswith("_") for name in os.listdir(scratch))
    assert sorted(r.a for r in read_workbooks(spark, scratch, ["a"]).collect()) == ["x", "y"]


def test_long_workbooks_come_in_parts(spark):
    rows = [[str(i)] for i in range(50_000)]
    whole = workbook_bytes([("S", ["a"], rows)])
    files = spark.createDataFrame([(1, whole), (2, whole[:-50])], "file_id long, content binary")
    found = decode_workbooks(files, ["a"]).collect()
    assert [(r.row_num, r.a) for r in found if r.file_id == 1] == [(i + 2, str(i)) for i in range(50_000)]
    assert [r.problem is None for r in found if r.file_id == 2] == [False]


def test_workbooks_kept_as_rows(spark, scratch):
    hand_written(os.path.join(scratch, "a.xlsx"))
    with open(os.path.join(scratch, "a.xlsx"), "rb") as fh:
        good = fh.read()
    late = workbook_bytes([("S", ["number", "price"], [["050,051", None], [None, None], ["N/A", None], [None, None]])])
    files = [(2, "b", good), (1, "a", late), (3, "c", b"no workbook"), (4, "d", good[:300]), (5, "b", good)]
    df = spark.createDataFrame(files, "file_id long, file_name string, content binary")
    rows = clean_workbook_table(df, f"{scratch}/out").orderBy("row_id").collect()
    of_good = [(2, 0, "501234567"), (3, 0, None), (4, 0, "+994 050"), (4, 1, "051"), (5, 0, None)]
    of_late = [(2, 0, "050"), (2, 1, "051"), (3, 0, None), (4, 0, None)]
    expected = [(1, *r) for r in of_late] + [(2, *r) for r in of_good] + [(5, *r) for r in of_good]
    assert [(r.file_id, r.row_num, r.phone_pos, r.phone) for r in rows] == expected
    assert [r.row_id for r in rows] == list(range(len(expected)))
    assert {r.file_id for r in spark.read.parquet(f"{scratch}/out/unreadable").collect()} == {3, 4}
    assert read_workbooks(spark, f"{scratch}/out/workbooks", ["phone"]).count() == len(expected)
