"""The cleaning step as a stream: sheet rows in, one row per phone out.

Rows repeated across batches (a workbook loaded twice) are dropped by
(file_name, row_num) in the state store; output goes to an append-only
parquet sink tied to the checkpoint, so it is never retracted and a restart
neither repeats nor loses rows. A stream has no global order, so no row_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sifter.functions.phones import explode_phones, split_number
from sifter.plans.sheets import SHEET_COLUMNS, markers_to_null
from sifter.sources.tables import CONTACT_SHEETS_SCHEMA


def sheet_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet") -> DataFrame:
    return (
        spark.readStream.schema(CONTACT_SHEETS_SCHEMA).option("pathGlobFilter", file_glob).parquet(folder)
    )


def phone_row_stream(stream: DataFrame) -> DataFrame:
    first = stream.where("sheet_index = 0").dropDuplicates(["file_name", "row_num"])
    rows = first.select("file_name", "row_num", *[markers_to_null(c) for c in SHEET_COLUMNS])
    rows = explode_phones(rows.withColumn("__phones", split_number("number")), "__phones")
    return rows.select("file_name", "row_num", *SHEET_COLUMNS, "phone_pos", "phone")


def run_phone_rows(spark: SparkSession, folder: str, sink: str, checkpoint: str, file_glob: str = "*.parquet") -> DataFrame:
    rows = phone_row_stream(sheet_stream(spark, folder, file_glob))
    q = (
        rows.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(rows.schema).parquet(sink)
