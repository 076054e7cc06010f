"""Gapless row numbering without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sifter.session import cut_lineage

def renumber(df: DataFrame, order: Sequence[str], out: str = "row_id") -> DataFrame:
    """Add ``out``: the 0-based rank of each row by ``order`` (which must be unique).

    The rows are range-partitioned on ``order`` and written with their range's
    number, as Spark may cut the ranges elsewhere when it computes them again.
    Each range is numbered by a
    window over that range only, and a table of range sizes (one row per
    partition, so its size is bounded by the partition count) gives each
    range its offset. No task ever holds more than one range.
    """
    cols = [F.col(c) for c in order]
    ranged = cut_lineage(df.repartitionByRange(*cols).withColumn("__pid", F.spark_partition_id()), "ranges")
    local = ranged.withColumn(
        "__i", F.row_number().over(Window.partitionBy("__pid").orderBy(*cols)) - 1
    )
    sizes = local.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    return (
        local.join(F.broadcast(offsets), "__pid")
        .withColumn(out, (F.col("__off") + F.col("__i")).cast("long"))
        .drop("__pid", "__i", "__off")
    )
