"""Streaming jobs over captures as they are ingested.

Each job reads a folder of parquet capture files as a file stream (new files
are new rows), keeps its progress in a checkpoint folder and writes to a
sink whose commits are tied to that checkpoint, so a restart neither repeats
nor loses output. ``run_*`` functions process everything available and stop
(``availableNow``); pass the same paths again to resume.

Deduplication keeps every page_id seen in the state store (copies can arrive
at any time, so no watermark can bound it); at scale use the RocksDB state
store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.operators.extract import CONTACT_FIELDS, extract_fields
from sifter.plans.pages import is_ad_key
from sifter.sources.captures import is_success, with_url_key
from sifter.sources.tables import CAPTURES_SCHEMA


def capture_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CAPTURES_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run(df: DataFrame, sink: str, checkpoint: str) -> None:
    q = (
        df.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def dedup_stream(stream: DataFrame) -> DataFrame:
    """Each page_id once, with all its columns, across batches and restarts."""
    return stream.dropDuplicates(["page_id"])


def run_dedup_captures(spark: SparkSession, folder: str, sink: str, checkpoint: str, file_glob: str = "*.parquet") -> DataFrame:
    _run(dedup_stream(capture_stream(spark, folder, file_glob)), sink, checkpoint)
    return spark.read.schema(CAPTURES_SCHEMA).parquet(sink)


def ad_contact_stream(stream: DataFrame) -> DataFrame:
    """Qualifying ad captures, each page_id once, with extracted contact fields."""
    rows = with_url_key(stream.where(is_success()))
    rows = rows.where(F.col("url_key").isNotNull() & is_ad_key(F.col("url_key")))
    rows = rows.withColumn("html", F.coalesce("html", F.lit("")))
    fields = extract_fields(rows, CONTACT_FIELDS, keep=("page_id", "url_key", "fetched_at"), base_col=None)
    # Copies go after the parse, so that no page crosses the network.
    return fields.dropDuplicates(["page_id"])


def run_ad_contacts(spark: SparkSession, folder: str, sink: str, checkpoint: str, file_glob: str = "*.parquet") -> DataFrame:
    contacts = ad_contact_stream(capture_stream(spark, folder, file_glob))
    _run(contacts, sink, checkpoint)
    return spark.read.schema(contacts.schema).parquet(sink).select(
        "page_id", "url_key", "fetched_at", "name", "category", "number"
    )


def first_seen_stream(stream: DataFrame) -> DataFrame:
    """Per ad key, the earliest qualifying fetched_at seen so far (update mode)."""
    rows = with_url_key(stream.where(is_success()).select("url", "fetched_at"))
    rows = rows.where(F.col("url_key").isNotNull() & is_ad_key(F.col("url_key")))
    return rows.groupBy("url_key").agg(F.min("fetched_at").alias("first_seen"))


def run_new_ads_per_hour(spark: SparkSession, folder: str, table: str, checkpoint: str, file_glob: str = "*.parquet") -> DataFrame:
    """Hourly counts of newly seen ads by event time; late rows still count.

    The stream keeps each ad key's earliest fetched_at in state with no
    watermark, so nothing is dropped for lateness. Each micro-batch's changed
    keys are merged into a key table written as version ``batch_id``; a
    replayed batch rewrites the same version, so it is applied once. The
    hourly counts are an aggregate over the latest version.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        batch = batch.persist()
        prev = _latest_version(s, table, below=batch_id)
        if prev is None:
            merged = batch
        else:
            old = s.read.schema(batch.schema).parquet(f"{table}/version={prev}")
            merged = old.join(batch.select("url_key"), "url_key", "left_anti").unionByName(batch)
        merged.write.mode("overwrite").parquet(f"{table}/version={batch_id}")
        batch.unpersist()

    q = (
        first_seen_stream(capture_stream(spark, folder, file_glob))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    latest = _latest_version(spark, table)
    if latest is None:
        keys = spark.createDataFrame([], "url_key string, first_seen timestamp")
    else:
        keys = spark.read.parquet(f"{table}/version={latest}")
    return hourly_new_ads(keys)


def hourly_new_ads(first_seen: DataFrame) -> DataFrame:
    keyed = first_seen.withColumn(
        "host", F.regexp_extract("url_key", r"^[a-z]+://([^/:?#]*)", 1)
    )
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("first_seen") / 3600) * 3600)
    return keyed.groupBy("host", hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("ads"))


def _latest_version(spark: SparkSession, table: str, below: int | None = None) -> int | None:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    found = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            v = int(name.split("=", 1)[1])
            if below is None or v < below:
                found.append(v)
    return max(found) if found else None


__all__ = [
    "ad_contact_stream",
    "capture_stream",
    "dedup_stream",
    "first_seen_stream",
    "hourly_new_ads",
    "run_ad_contacts",
    "run_dedup_captures",
    "run_new_ads_per_hour",
]
