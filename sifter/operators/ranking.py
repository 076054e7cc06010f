"""Top-k per group without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_on: Sequence[str],
    buckets: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (which must break all ties).

    Two windows: first per (group, hash bucket of ``salt_on``), keeping k rows
    per bucket, then per group over at most ``k * buckets`` candidates. The
    global top k is inside the union of the bucket top k's, so the result is
    exact, and no task ever sorts more than one bucket of a hot group.
    """
    bucket = F.pmod(F.hash(*[F.col(c) for c in salt_on]), F.lit(buckets))
    w1 = Window.partitionBy(*group, "__bucket").orderBy(*order)
    pre = (
        df.withColumn("__bucket", bucket)
        .withColumn("__bucket_rank", F.row_number().over(w1))
        .where(F.col("__bucket_rank") <= k)
        .drop("__bucket_rank", "__bucket")
    )
    w2 = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(w2).cast("int")).where(
        F.col(rank_col) <= k
    )
