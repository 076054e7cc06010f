"""The cleaning step: contact sheets to one row per phone, renumbered.

Input is the contact_sheets table: rows of hand-exported workbooks as text
cells (file_name, sheet_index, row_num and the sheet's columns). The cleaning
step reads the first sheet with the header in row 1 and pandas' default
missing-value markers as NULL, splits ``number`` at commas (plus following
whitespace), gives each piece its own row, and numbers the rows 0, 1, 2 ...
in source order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.functions.phones import explode_phones, is_blank, split_number
from sifter.operators.ordering import renumber
from sifter.session import cut_lineage, scratch_path
from sifter.sources.workbooks import MAX_SHEET_ROWS, decode_workbooks, read_workbooks, write_workbooks
from sifter.sources.tables import Store

SHEET_COLUMNS = ("link", "name", "category", "number", "price")

# Cell texts pandas reads as missing by default (exact, case-sensitive), plus ''.
NA_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def markers_to_null(c: str, markers=NA_MARKERS):
    return F.when(F.col(c).isin(*markers), F.lit(None)).otherwise(F.col(c)).alias(c)


def first_sheet_rows(sheets: DataFrame, markers=NA_MARKERS) -> DataFrame:
    """First-sheet rows, copies removed, markers as NULL; every value stays text."""
    first = sheets.where(F.col("sheet_index") == 0).select(
        "file_name", "row_num", *[markers_to_null(c, markers) for c in SHEET_COLUMNS]
    )
    return first.dropDuplicates(["file_name", "row_num"])


def read_contact_sheets(spark: SparkSession, base: str) -> DataFrame:
    """Contact sheets as the cleaning step reads them."""
    return first_sheet_rows(Store(spark, base).contact_sheets)


def split_sheet_phones(spark: SparkSession, base: str) -> DataFrame:
    """Each sheet row's number cut into phone pieces."""
    rows = read_contact_sheets(spark, base)
    return rows.select("file_name", "row_num", "number", split_number("number").alias("phones"))


def explode_sheet_phones(spark: SparkSession, base: str) -> DataFrame:
    """One row per phone piece with its 0-based position."""
    rows = split_sheet_phones(spark, base).select("file_name", "row_num", "phones")
    return explode_phones(rows, "phones")


def clean_rows(sheets: DataFrame) -> DataFrame:
    """First-sheet rows split, exploded and renumbered (row_id)."""
    rows = first_sheet_rows(sheets).withColumn("__phones", split_number("number"))
    rows = explode_phones(rows, "__phones")
    rows = renumber(rows, ["file_name", "row_num", "phone_pos"], "row_id")
    return rows.select(
        "file_name", "row_num", *SHEET_COLUMNS, "phone_pos", "phone", "row_id"
    )


def renumber_rows(spark: SparkSession, base: str) -> DataFrame:
    """Gapless 0-based numbering of the exploded phone rows in source order."""
    rows = explode_sheet_phones(spark, base)
    return renumber(rows, ["file_name", "row_num", "phone_pos"], "row_id").select(
        "file_name", "row_num", "phone_pos", "row_id"
    )


def repeated_sheet_rows(spark: SparkSession, base: str) -> DataFrame:
    """Per file and sheet with repeated workbook rows: rows and extra copies."""
    s = Store(spark, base).contact_sheets
    per_row = s.groupBy("file_name", "sheet_index", "row_num").agg(F.count(F.lit(1)).alias("n"))
    per_sheet = per_row.groupBy("file_name", "sheet_index").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("n") - 1).cast("long").alias("extra_copies")
    )
    return per_sheet.where(F.col("extra_copies") >= 1)


def phone_class(c):
    stripped = F.regexp_replace(F.regexp_replace(c, r"[ \x{a0}\-()]", ""), r"^\+", "")
    return (
        F.when(c.isNull(), "null")
        .when(c == "", "empty")
        .when(is_blank(c), "blank")
        .when(stripped.rlike(r"^[0-9]+$"), "digits")
        .otherwise("other")
    )


def sheet_phone_quality_of(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy(phone_class(F.col("phone")).alias("class")).agg(
        F.count(F.lit(1)).alias("phones"),
        F.count_distinct("file_name", "row_num").alias("sheet_rows"),
    )


def sheet_phone_quality(spark: SparkSession, base: str) -> DataFrame:
    """Profile cleaned phone pieces: null, empty, blank, digits or other."""
    rows = first_sheet_rows(Store(spark, base).contact_sheets).withColumn(
        "__phones", split_number("number")
    )
    return sheet_phone_quality_of(explode_phones(rows, "__phones"))


OUTPUT_COLUMNS = ("link", "name", "category", "number", "price", "phone")


def clean(rows: DataFrame) -> DataFrame:
    """Sheet rows (file_name, row_num, sheet columns) split, exploded, renumbered."""
    rows = explode_phones(rows.withColumn("__phones", split_number("number")), "__phones")
    rows = renumber(rows, ["file_name", "row_num", "phone_pos"], "row_id")
    return rows.select("file_name", "row_num", *SHEET_COLUMNS, "phone_pos", "phone", "row_id")


def clean_contact_workbooks(
    spark: SparkSession, src: str, dst: str, max_rows: int = MAX_SHEET_ROWS
) -> DataFrame:
    """The cleaning job on workbook files: read first sheets, one row per phone, write.

    Reads every workbook under ``src`` (first sheet, header row 1, markers as
    NULL), gives each phone its own row numbered in source order, writes
    workbooks of at most ``max_rows`` rows under ``dst`` and returns the rows.
    """
    rows = read_workbooks(spark, src, SHEET_COLUMNS, NA_MARKERS, only_used=True)
    cleaned = cut_lineage(clean(rows), "cleaned")
    write_workbooks(cleaned, dst, OUTPUT_COLUMNS, order_col="row_id", max_rows=max_rows)
    return cleaned


def decoded_rows(files: DataFrame) -> DataFrame:
    """Rows of each file's first sheet, or the problem of a file that is no readable workbook."""
    files = files.select("file_id", "file_name", "content")
    return cut_lineage(decode_workbooks(files, SHEET_COLUMNS, NA_MARKERS, only_used=True), "decoded")


def readable_rows(files: DataFrame) -> DataFrame:
    """The contact rows of all readable workbooks, before their phones are split."""
    return decoded_rows(files).where("problem IS NULL")


def clean_workbook_table(files: DataFrame, dst: str) -> DataFrame:
    """The cleaning job on workbooks kept as rows (file_id, file_name, content).

    Writes the cleaned rows, in order of file_id, row_num and phone_pos, as
    workbooks to ``dst``/workbooks, and the files that are no readable workbook,
    with the reason, as a table to ``dst``/unreadable. Returns the cleaned rows.
    """
    decoded = decoded_rows(files)
    unreadable = decoded.where("problem IS NOT NULL").select("file_id", "file_name", "problem")
    unreadable.write.parquet(f"{dst}/unreadable")
    rows = explode_phones(
        decoded.where("problem IS NULL").withColumn("__phones", split_number("number")), "__phones"
    )
    rows = renumber(rows, ["file_id", "row_num", "phone_pos"], "row_id").select(
        "file_id", "file_name", "row_num", *SHEET_COLUMNS, "phone_pos", "phone", "row_id"
    )
    cleaned = cut_lineage(rows, "cleaned")
    write_workbooks(cleaned, f"{dst}/workbooks", OUTPUT_COLUMNS, "row_id")
    return cleaned


def clean_stored_workbooks(spark: SparkSession, base: str, dst: str | None = None) -> DataFrame:
    """The cleaning job over the store's contact_workbooks table."""
    dst = dst or scratch_path(spark, "stored-workbooks")
    return clean_workbook_table(Store(spark, base).contact_workbooks, dst)


def clean_contact_sheets(spark: SparkSession, base: str, dst: str | None = None) -> DataFrame:
    """The cleaning job over the contact_sheets table, writing workbooks to ``dst``."""
    cleaned = clean_rows(Store(spark, base).contact_sheets)
    cleaned = cut_lineage(cleaned, "cleaned")
    write_workbooks(cleaned, dst or scratch_path(spark, "clean-workbooks"), OUTPUT_COLUMNS, "row_id")
    return cleaned


def write_contact_workbooks(
    spark: SparkSession, base: str, max_rows: int = MAX_SHEET_ROWS, dst: str | None = None
) -> DataFrame:
    """Write the cleaned rows as workbooks and return what reads back from them."""
    dst = dst or scratch_path(spark, "workbooks")
    write_workbooks(clean_rows(Store(spark, base).contact_sheets), dst, OUTPUT_COLUMNS, "row_id", max_rows)
    return read_workbooks(spark, dst, OUTPUT_COLUMNS).select(*OUTPUT_COLUMNS)


__all__ = [
    "clean_contact_sheets",
    "clean_contact_workbooks",
    "clean_stored_workbooks",
    "write_contact_workbooks",
    "NA_MARKERS",
    "clean_rows",
    "first_sheet_rows",
    "read_contact_sheets",
    "renumber_rows",
    "repeated_sheet_rows",
    "sheet_phone_quality",
]

# -- SQL statements of the same results, for checking with another engine ------

_MARKERS_SQL = ", ".join("'" + m.replace("'", "''") + "'" for m in NA_MARKERS)
_FIRST_SHEET_SQL = f"""
SELECT DISTINCT file_name, row_num,
  {", ".join(f"CASE WHEN {c} IN ({_MARKERS_SQL}) THEN NULL ELSE {c} END AS {c}" for c in SHEET_COLUMNS)}
FROM contact_sheets WHERE sheet_index = 0
"""

READ_CONTACT_SHEETS_SQL = _FIRST_SHEET_SQL

SPLIT_PHONES_SQL = f"""
SELECT file_name, row_num, number,
       string_split_regex(number, ',[\\t-\\r\\x{{1c}}-\\x{{20}}\\x{{85}}\\p{{Z}}]*') AS phones
FROM ({_FIRST_SHEET_SQL})
"""

EXPLODE_PHONES_SQL = f"""
WITH s AS ({SPLIT_PHONES_SQL})
SELECT file_name, row_num, CAST(i AS INTEGER) AS phone_pos,
       CASE WHEN phones IS NULL THEN NULL ELSE phones[i + 1] END AS phone
FROM s, LATERAL (SELECT unnest(range(CASE WHEN phones IS NULL THEN 1 ELSE len(phones) END)) AS i)
"""

RENUMBER_ROWS_SQL = f"""
SELECT file_name, row_num, phone_pos,
       row_number() OVER (ORDER BY file_name, row_num, phone_pos) - 1 AS row_id
FROM ({EXPLODE_PHONES_SQL})
"""

REPEATED_SHEET_ROWS_SQL = """
WITH r AS (SELECT file_name, sheet_index, row_num, count(*) AS n FROM contact_sheets
           GROUP BY file_name, sheet_index, row_num)
SELECT file_name, sheet_index, count(*) AS rows, sum(n - 1) AS extra_copies
FROM r GROUP BY file_name, sheet_index HAVING sum(n - 1) >= 1
"""

_EXPLODED_ROWS_SQL = f"""
WITH s AS (
  SELECT *, string_split_regex(number, ',[\\t-\\r\\x{{1c}}-\\x{{20}}\\x{{85}}\\p{{Z}}]*') AS phones
  FROM ({_FIRST_SHEET_SQL})
)
SELECT file_name, row_num, link, name, category, number, price, CAST(i AS INTEGER) AS phone_pos,
       CASE WHEN phones IS NULL THEN NULL ELSE phones[i + 1] END AS phone
FROM s, LATERAL (SELECT unnest(range(CASE WHEN phones IS NULL THEN 1 ELSE len(phones) END)) AS i)
"""

CLEAN_CONTACT_SHEETS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY file_name, row_num, phone_pos) - 1 AS row_id
FROM ({_EXPLODED_ROWS_SQL})
"""

SHEET_PHONE_QUALITY_SQL = f"""
SELECT CASE
         WHEN phone IS NULL THEN 'null'
         WHEN phone = '' THEN 'empty'
         WHEN regexp_full_match(phone, '[\\t-\\r\\x{{1c}}-\\x{{20}}\\x{{85}}\\p{{Z}}]+') THEN 'blank'
         WHEN regexp_full_match(
                regexp_replace(regexp_replace(phone, '[ \\x{{a0}}()-]', '', 'g'), '^\\+', ''), '[0-9]+')
           THEN 'digits'
         ELSE 'other' END AS class,
       count(*) AS phones,
       count(DISTINCT (file_name, row_num)) AS sheet_rows
FROM ({_EXPLODED_ROWS_SQL})
GROUP BY 1
"""
