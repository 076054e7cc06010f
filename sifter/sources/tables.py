"""Declared schemas and readers for the capture store's tables.

Every reader passes an explicit schema, so no job depends on inference
(inference would, for example, turn a phone cell '0501234567' into a number).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CAPTURES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("final_url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

START_URLS_SCHEMA = T.StructType(
    [
        T.StructField("start_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

SITES_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("allowed_domains", T.ArrayType(T.StringType())),
        T.StructField("user_agent", T.StringType()),
    ]
)

ROBOTS_FILES_SCHEMA = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

CONTACT_SHEETS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("sheet_index", T.IntegerType()),
        T.StructField("row_num", T.LongType()),
        T.StructField("link", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("number", T.StringType()),
        T.StructField("price", T.StringType()),
    ]
)

CONTACT_WORKBOOKS_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SCHEMAS = {
    "captures": CAPTURES_SCHEMA,
    "start_urls": START_URLS_SCHEMA,
    "sites": SITES_SCHEMA,
    "robots_files": ROBOTS_FILES_SCHEMA,
    "contact_sheets": CONTACT_SHEETS_SCHEMA,
    "contact_workbooks": CONTACT_WORKBOOKS_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_path(base: str, name: str) -> str:
    """The path by which a file stream reads one table, be it a file or a folder of part files.

    A stream takes a single file only from a pattern, so the name stands as one.
    """
    return f"{base.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of the store at ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_captures(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "captures")


def read_start_urls(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "start_urls")


def read_sites(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sites")


def read_robots_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "robots_files")


def read_contact_sheets(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "contact_sheets")


class Store:
    """The tables of one capture store, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    @property
    def captures(self) -> DataFrame:
        return read_captures(self.spark, self.base)

    @property
    def start_urls(self) -> DataFrame:
        return read_start_urls(self.spark, self.base)

    @property
    def sites(self) -> DataFrame:
        return read_sites(self.spark, self.base)

    @property
    def robots_files(self) -> DataFrame:
        return read_robots_files(self.spark, self.base)

    @property
    def contact_sheets(self) -> DataFrame:
        return read_contact_sheets(self.spark, self.base)

    @property
    def contact_workbooks(self) -> DataFrame:
        return read_table(self.spark, self.base, "contact_workbooks")
