"""Runs of unchanged values per key ("gaps and islands"), without a per-key window.

Rows are range-partitioned on (key, order...), so a key with a huge number of
rows spans several partitions instead of landing in one task. Inside each
(partition, key) slice a window finds where values change; a small table of
slice boundaries (first and last row of each slice, one row per slice)
supplies the row before each slice's first row and the number of runs that
started in earlier slices of the same key. Run ends come from an equi-join of
run n with run n + 1, not from a window over the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sifter.session import cut_lineage

def _same(cols: Sequence[str], left: str, right: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return cond


def value_runs(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per run of equal ``values`` within ``key`` in ``order``.

    Columns: key, run (0-based), the run's first row's ``order`` and
    ``values``, rows (its length) and next_start (the next run's first
    ``order[0]``, NULL for the last run). Values compare NULL-equal.
    """
    order = list(order)
    values = list(values)
    ranged = df.select(key, *order, *values).repartitionByRange(F.col(key), *[F.col(c) for c in order])
    # Written once: Spark may cut the ranges elsewhere when it computes them again.
    ranged = cut_lineage(ranged.withColumn("__pid", F.spark_partition_id()), "ranges")
    w = Window.partitionBy("__pid", key).orderBy(*order)
    local = ranged
    for c in values:
        local = local.withColumn(f"__prev_{c}", F.lag(c).over(w))
    local = local.withColumn("__i", F.row_number().over(w))
    changed = ~_same(values, "", "__prev_")
    local = local.withColumn("__start", F.when(F.col("__i") == 1, F.lit(None)).otherwise(changed.cast("int")))

    first = local.where(F.col("__i") == 1).select(
        "__pid", key, *[F.col(c).alias(f"__first_{c}") for c in values]
    )
    lasts = local.groupBy("__pid", key).agg(
        F.max(F.struct("__i", *values)).alias("__last"),
        F.sum(F.coalesce("__start", F.lit(0))).alias("__starts"),
    )
    bounds = first.join(lasts, ["__pid", key])
    # The slice before is the key's slice with the next smaller partition id;
    # a key has at most one slice per partition, so this window is small.
    by_key = Window.partitionBy(key).orderBy("__pid")
    cont = bounds.select(
        "*",
        F.lag("__pid").over(by_key).alias("__prev_pid"),
        *[F.lag(F.col(f"__last.{c}")).over(by_key).alias(f"__pl_{c}") for c in values],
    )
    first_starts = F.when(F.col("__prev_pid").isNull(), F.lit(1)).otherwise(
        (~_same(values, "__first_", "__pl_")).cast("int")
    )
    slices = cont.select(
        "__pid", key, (F.col("__starts") + first_starts).alias("__n"), first_starts.alias("__fs")
    )
    before = Window.partitionBy(key).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    rows = local.join(slices.select("__pid", key, "__offset", "__fs"), ["__pid", key])
    start = F.when(F.col("__i") == 1, F.col("__fs")).otherwise(F.col("__start"))
    run_cum = F.sum(start).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("run", (F.col("__offset") + run_cum - 1).cast("long"))
    runs = rows.groupBy(key, "run").agg(
        F.min(F.struct(*order, *values)).alias("__first"), F.count(F.lit(1)).alias("rows")
    )
    nxt = runs.select(
        F.col(key), (F.col("run") - 1).alias("run"), F.col(f"__first.{order[0]}").alias("next_start")
    )
    out = runs.join(nxt, [key, "run"], "left")
    return out.select(
        key, "run", *[F.col(f"__first.{c}").alias(c) for c in order + values], "rows", "next_start"
    )
