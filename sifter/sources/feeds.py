"""Feed exports of contact records: JSON array, JSON lines, CSV and XML.

All are written as UTF-8 by Spark's own writers, one file per partition, and
read back with declared schemas. NULL fields are kept in JSON (written as
``null``), written as empty fields in CSV, and omitted as elements in XML.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_FIELDS = ("link", "name", "category", "number")


def record_schema(fields: Sequence[str] = RECORD_FIELDS) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


def _wrap_array(batches: Iterable[pa.RecordBatch]):
    """Per partition: '[', the JSON objects separated by commas, ']'."""
    first = True
    for batch in batches:
        lines = batch.column(0).to_pylist()
        out = []
        for line in lines:
            if first:
                out.append("[")
                out.append(line)
                first = False
            else:
                out.append("," + line)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], names=["value"])
    if not first:
        yield pa.RecordBatch.from_arrays([pa.array(["]"], pa.string())], names=["value"])


def write_json_array(df: DataFrame, path: str, fields: Sequence[str] = RECORD_FIELDS) -> None:
    """Each output file holds one JSON array of objects, keys in ``fields`` order."""
    lines = df.select(
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value")
    )
    lines.mapInArrow(_wrap_array, "value string").write.text(path)


def read_json_array(spark: SparkSession, path: str, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    return spark.read.schema(record_schema(fields)).option("multiLine", "true").json(path)


def write_json_lines(df: DataFrame, path: str, fields: Sequence[str] = RECORD_FIELDS) -> None:
    """One JSON object per line; NULL written as null, never omitted."""
    df.select(*fields).write.option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    return spark.read.schema(record_schema(fields)).json(path)


_CSV = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, fields: Sequence[str] = RECORD_FIELDS) -> None:
    """CSV with a header; quoted only where a comma, quote or line break needs it."""
    df.select(*fields).write.options(**_CSV).csv(path)


def read_csv(spark: SparkSession, path: str, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    return spark.read.schema(record_schema(fields)).options(**_CSV).option("multiLine", "true").csv(path)


def write_xml(df: DataFrame, path: str, fields: Sequence[str] = RECORD_FIELDS) -> None:
    """XML documents with root ``items`` and one ``item`` per record."""
    (
        df.select(*fields)
        .write.format("xml")
        .option("rootTag", "items")
        .option("rowTag", "item")
        .option("encoding", "UTF-8")
        .save(path)
    )


def read_xml(spark: SparkSession, path: str, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    return (
        spark.read.format("xml")
        .schema(record_schema(fields))
        .option("rowTag", "item")
        .option("ignoreSurroundingSpaces", "false")
        .load(path)
    )
