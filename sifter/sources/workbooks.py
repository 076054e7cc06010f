"""Excel workbooks (.xlsx) as a Spark source and sink.

Reading: a ``mapInArrow`` stage decodes each workbook's bytes on an executor (a
workbook is a zip of XML parts and cannot be split, so parallelism is per file).
Only the first sheet is read, found through the workbook's relationships; row 1
is the header; shared, inline and rich-text strings and skipped cells are
handled; every value is returned as text, numbers as decimal text, and error
cells and cells equal to a missing-value marker become NULL.

Writing: a Python data source (``format("sifter_xlsx")``). Each task streams its
rows, in order, into workbooks of at most ``max_rows`` data rows in a hidden folder
of this write. The job commit renames that folder, which shows all workbooks at once:
whenever the driver stops, either all are there or none. (Object stores can't rename
folders; there, files are moved one by one.) A write that fails removes what it made,
and appending adds another folder and never replaces earlier workbooks. Every value is written
as an inline string cell (leading zeros and '+' survive), characters that XML
can't hold as ``_x000D_``-style escapes, NULL and '' as an empty cell, with one
header row and no index column. File names begin with the first row's order
number, so name order is row order when the input is range-partitioned on it.

Files are written through Arrow's file systems: mounted folders, hdfs:// where
libhdfs is installed, s3:// and gs://.
"""

from __future__ import annotations

import io
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal
from itertools import islice
from urllib.parse import urlparse
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from sifter.session import ship_package

MAX_SHEET_ROWS = 1_048_575  # data rows per sheet under one header row (2**20 - 1)
# A zip entry of unknown size may hold 2 GiB; a workbook ends well before that.
MAX_SHEET_BYTES = 1 << 30
ROWS_AT_ONCE = 20_000  # rows of a workbook that a reading task holds

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Characters that XML can't hold or would change, and text that looks like their escape.
_TO_ESCAPE = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")


# -- encoding ------------------------------------------------------------------

def _col_letter(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _cell(ref: str, value) -> str:
    if value is None or value == "":
        return ""
    text = escape(_TO_ESCAPE.sub(lambda m: f"_x{ord(m[0]):04X}_", str(value)))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def sheet_xml(header: Sequence[str], rows: Iterable[Sequence]) -> Iterator[bytes]:
    """The sheet's XML, one piece per row."""
    letters = [_col_letter(i) for i in range(len(header))]

    def row_xml(n, values):
        cells = "".join(_cell(f"{letter}{n}", v) for letter, v in zip(letters, values))
        return f'<row r="{n}">{cells}</row>'.encode()

    yield f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><worksheet xmlns="{_NS["m"]}"><sheetData>'.encode()
    yield row_xml(1, header)
    for n, row in enumerate(rows, start=2):
        yield row_xml(n, row)
    yield b"</sheetData></worksheet>"


def write_workbook(out, sheets: Sequence[tuple[str, Sequence[str], Iterable[Sequence]]]) -> None:
    """Stream a workbook of ``(name, header, rows)`` sheets, in order, to the file ``out``."""
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        overrides = "".join(
            f'<Override PartName="/xl/worksheets/sheet{i}.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            for i in range(1, len(sheets) + 1)
        )
        z.writestr(
            "[Content_Types].xml",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            f"{overrides}</Types>",
        )
        z.writestr(
            "_rels/.rels",
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="{_NS["rel"]}">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
            'relationships/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        )
        entries = "".join(
            f'<sheet name="{escape(name)}" sheetId="{i}" r:id="rId{i}"/>'
            for i, (name, _, _) in enumerate(sheets, start=1)
        )
        z.writestr(
            "xl/workbook.xml",
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><workbook xmlns="{_NS["m"]}" '
            f'xmlns:r="{_NS["r"]}"><sheets>{entries}</sheets></workbook>',
        )
        rels = "".join(
            f'<Relationship Id="rId{i}" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
            f'relationships/worksheet" Target="worksheets/sheet{i}.xml"/>'
            for i in range(1, len(sheets) + 1)
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="{_NS["rel"]}">'
            f"{rels}</Relationships>",
        )
        for i, (_, header, rows) in enumerate(sheets, start=1):
            with z.open(f"xl/worksheets/sheet{i}.xml", "w") as part:
                for piece in sheet_xml(header, rows):
                    part.write(piece)


def workbook_bytes(sheets: Sequence[tuple[str, Sequence[str], Iterable[Sequence]]]) -> bytes:
    buf = io.BytesIO()
    write_workbook(buf, sheets)
    return buf.getvalue()


# -- decoding ------------------------------------------------------------------

def _text_of(el) -> str:
    """Text of a string item: its <t>, or the <t> of each rich-text run (<r>).

    Phonetic runs (<rPh>) are not part of the cell's text.
    """
    m = _NS["m"]
    parts = []
    for child in el:
        if child.tag == f"{{{m}}}t":
            parts.append(child.text or "")
        elif child.tag == f"{{{m}}}r":
            t = child.find("m:t", _NS)
            if t is not None:
                parts.append(t.text or "")
    return _ESCAPED.sub(lambda e: chr(int(e[1], 16)), "".join(parts))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise ValueError("first sheet not found")


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _number_text(v: str) -> str:
    """Decimal text of a stored number, without exponent; whole numbers digits only."""
    number = float(v)
    return str(int(number)) if number.is_integer() else format(Decimal(repr(number)), "f")


def _value(cell, shared: list[str]) -> str | None:
    """A cell's text: '' if it is empty, None if it holds an error."""
    kind, v, inline = cell.get("t", "n"), cell.find("m:v", _NS), cell.find("m:is", _NS)
    if kind == "inlineStr":
        return _text_of(inline) if inline is not None else ""
    if v is None or not v.text:
        return ""
    if kind == "e":
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    return _number_text(v.text) if kind == "n" else v.text


def read_first_sheet(content: bytes) -> Iterator[tuple[int, dict[int, str | None]]]:
    """(row number, {column index: value}) for every row stored in the first sheet."""
    row_tag = f"{{{_NS['m']}}}row"
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in sst.findall("m:si", _NS)]
        number = 0
        with z.open(_first_sheet_path(z)) as part:
            parents: list[ET.Element] = []
            for event, row in ET.iterparse(part, events=("start", "end")):
                if event == "start":
                    parents.append(row)
                    continue
                parents.pop()
                if row.tag != row_tag:
                    continue
                number = int(row.get("r", number + 1))
                cells: dict[int, str | None] = {}
                col = -1
                for c in row.findall("m:c", _NS):
                    col = _col_index(c.get("r")) if c.get("r") else col + 1
                    cells[col] = _value(c, shared)
                # Rows that were read don't stay in the tree.
                parents[-1].remove(row)
                yield number, cells


def used_rows(rows: Iterable[tuple[int, dict]]) -> Iterator[tuple[int, dict]]:
    """Every row up to the last one that holds a value, those not stored as empty rows."""
    last = 0
    for number, cells in rows:
        if any(v != "" for v in cells.values()):
            yield from ((n, {}) for n in range(last + 1, number))
            yield number, cells
            last = number


# What decoding a damaged or foreign file raises.
_UNREADABLE = (
    zipfile.BadZipFile, zlib.error, EOFError, ET.ParseError,
    LookupError, ValueError, AttributeError, NotImplementedError, RuntimeError,
)


def decode_workbooks(
    files: DataFrame, columns: Sequence[str], markers: Sequence[str] = (), only_used: bool = False
) -> DataFrame:
    """Rows of the first sheet of every workbook in ``files``, whose column ``content`` holds bytes.

    The other columns of ``files`` repeat, followed by row_num (the sheet row;
    the header is row 1), ``columns`` as text, matched to header names, and
    ``problem``. A value in ``markers`` becomes NULL. A file that is no readable
    workbook gives a single row with the reason in ``problem`` and no row_num.
    ``only_used`` takes every row up to the last one holding a value, blank ones
    between included, instead of the rows that the file stores. A long workbook is
    read twice, first to see that it is whole, so that its rows are never held together.
    """
    ship_package(files.sparkSession)
    keep = [f for f in files.schema.fields if f.name != "content"]
    schema = T.StructType(
        [*keep, T.StructField("row_num", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in (*columns, "problem")]
    )
    names, missing = [f.name for f in keep], frozenset(markers)

    def table(content):
        rows = read_first_sheet(content)
        where: dict = {}
        for number, cells in used_rows(rows) if only_used else rows:
            if number == 1:
                where = {name: i for i, name in sorted(cells.items(), reverse=True)}
                continue
            values = [cells.get(where.get(c)) or None for c in columns]
            yield (number, *[None if v in missing else v for v in values], None)

    def parts(content):
        """The workbook's rows in lists of bounded length, once all of it has proved readable."""
        rows = table(content)
        try:
            first = [*islice(rows, ROWS_AT_ONCE)]
            more = next(rows, None)
            for _ in rows:
                pass
        except _UNREADABLE as e:
            first, more = [(None, *[None] * len(columns), f"{type(e).__name__}: {e}")], None
        yield first
        if more:
            rows = islice(table(content), len(first), None)
            while part := [*islice(rows, ROWS_AT_ONCE)]:
                yield part

    def run(batches):
        types = [pa.int64(), *[pa.string()] * (len(columns) + 1)]
        for batch in batches:
            for i, content in enumerate(batch.column("content")):
                for rows in parts(content.as_py()):
                    same = batch.select(names).take(pa.array([i] * len(rows), pa.int64()))
                    cells = list(zip(*rows)) or [()] * len(types)
                    yield pa.RecordBatch.from_arrays(
                        [*same.columns, *map(pa.array, cells, types)], names=schema.names
                    )

    return files.select(*names, "content").mapInArrow(run, schema)


def read_workbooks(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    markers: Sequence[str] = (),
    glob: str = "*.xlsx",
    only_used: bool = False,
) -> DataFrame:
    """Rows of the first sheet of every workbook under ``path``: file_name, row_num, ``columns``.

    A file that is no readable workbook fails the job; see ``decode_workbooks``.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    named = files.select(F.regexp_extract("path", "[^/]*$", 0).alias("file_name"), "content")
    rows = decode_workbooks(named, columns, markers, only_used)
    failed = F.raise_error(F.concat("file_name", F.lit(" is no readable workbook: "), "problem"))
    row_num = F.when(F.col("problem").isNull(), F.col("row_num")).otherwise(failed.cast("long"))
    return rows.select("file_name", row_num.alias("row_num"), *columns)


# -- writing -------------------------------------------------------------------

def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """Arrow's file system for a path or URI, and the path in it."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), urlparse(path).path
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


class _Written(WriterCommitMessage):
    def __init__(self, names):
        self.names = names


class _XlsxWriter(DataSourceWriter):
    def __init__(self, options, schema):
        self.path = options["path"]
        self.max_rows = int(options.get("max_rows", MAX_SHEET_ROWS))
        self.order_col = options.get("order_col") or None
        self.columns = [c for c in options.get("columns", "").split(",") if c] or [
            f.name for f in schema.fields if f.name != self.order_col
        ]
        self.sheet = options.get("sheet_name", "Sheet1")
        # Created once on the driver and shipped to every task, whose files, those of
        # dead attempts included, are all in this write's folder.
        self.job = uuid.uuid4().hex

    def write(self, iterator):
        files, folder = self._hidden()
        files.create_dir(folder, recursive=True)
        names = []
        row = next(iterator, None)

        def sheet_rows():
            """Rows of one workbook; the row after them waits in ``row``."""
            nonlocal row
            taken = size = 0
            while row is not None and taken < self.max_rows and size < MAX_SHEET_BYTES:
                values = [row[c] for c in self.columns]
                yield values
                taken += 1
                size += sum(60 + 6 * len(str(v)) for v in values if v is not None)
                row = next(iterator, None)

        while row is not None:
            tag = f"{row[self.order_col]:020d}" if self.order_col else uuid.uuid4().hex
            names.append(f"part-{tag}-{uuid.uuid4().hex}.xlsx")
            with files.open_output_stream(f"{folder}/{names[-1]}") as out:
                write_workbook(out, [(self.sheet, self.columns, sheet_rows())])
        return _Written(names)

    def _hidden(self):
        """The file system, and the folder of this write while it isn't complete."""
        files, folder = file_system(self.path)
        return files, f"{folder}/_write-{self.job}"

    def commit(self, messages):
        files, folder = self._hidden()
        shown = folder.replace("/_write-", "/write-")
        wanted = {name for m in messages if m for name in m.names}
        try:
            found = {f.base_name for f in files.get_file_info(pafs.FileSelector(folder, allow_not_found=True))}
            if wanted - found:
                raise FileNotFoundError(f"workbooks are missing from {folder}: {sorted(wanted - found)}")
            for name in found - wanted:
                files.delete_file(f"{folder}/{name}")
            if wanted and isinstance(files, (pafs.LocalFileSystem, pafs.HadoopFileSystem)):
                files.move(folder, shown)
            else:
                for name in wanted:
                    files.move(f"{folder}/{name}", f"{shown}/{name}")
        except Exception:
            self.abort(messages)
            raise

    def abort(self, messages):
        files, folder = self._hidden()
        for made in (folder, folder.replace("/_write-", "/write-")):
            if files.get_file_info(made).type == pafs.FileType.Directory:
                files.delete_dir(made)


class XlsxDataSource(DataSource):
    """``format("sifter_xlsx")``: write rows as workbooks (see module doc)."""

    @classmethod
    def name(cls):
        return "sifter_xlsx"

    def writer(self, schema, overwrite):
        return _XlsxWriter(self.options, schema)


def write_workbooks(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    order_col: str | None = None,
    max_rows: int = MAX_SHEET_ROWS,
) -> None:
    """Write ``columns`` of ``df`` as workbooks under ``path``, all or nothing.

    With ``order_col`` the rows are range-partitioned and sorted on it, so
    each file holds consecutive rows and file names sort in row order.
    """
    spark = df.sparkSession
    ship_package(spark)
    spark.dataSource.register(XlsxDataSource)
    out = df.select(*columns, *([order_col] if order_col and order_col not in columns else []))
    if order_col:
        out = out.repartitionByRange(F.col(order_col)).sortWithinPartitions(order_col)
    (
        out.write.format("sifter_xlsx")
        .mode("append")
        .option("path", path)
        .option("max_rows", str(max_rows))
        .option("columns", ",".join(columns))
        .option("order_col", order_col or "")
        .save()
    )
