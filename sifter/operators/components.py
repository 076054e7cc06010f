"""Connected components of a graph given as an edge table.

Alternates two steps on the edges until nothing changes. The large-star step
links every larger neighbour of a node to the smallest node it can see; the
small-star step links a node's smaller neighbours, and the node itself, to the
smallest of them. Both keep the components and shrink their depth, so a chain
of n nodes needs about log n rounds, and both are a minimum (summed up before
the shuffle) joined back to the edges, so a node with very many edges is a
skewed join that Spark can split, never one task's list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sifter.session import remove_at_exit, remove_now, scratch_path, write_scratch


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("seen"))
    return (
        both.join(least, "node")
        .where("other > node")
        .select(F.col("other").alias("high"), F.least("node", "seen").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("seen"))
    moved = edges.join(least, "high").select(F.col("low").alias("high"), F.col("seen").alias("low"))
    return moved.union(least).where("high != low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (its first two columns) with their component.

    Returns (node, component), one row per node that has an edge to another
    node; component is the smallest node of the component. Edges with a NULL
    end, loops and repeated edges add nothing.
    """
    spark = edges.sparkSession
    a, b = edges.columns[:2]
    edges = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low"))).distinct()
    last, state = None, None
    while True:
        seen = Observation()
        checksum = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        step = edges.observe(seen, F.count(F.lit(1)).alias("n"), checksum.alias("sum"))
        path = scratch_path(spark, "components")
        stars = write_scratch(step, path)
        if last:
            remove_now(spark, last)
        if seen.get == state or not seen.get["n"]:
            remove_at_exit(spark, path)
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                stars.select("low", "low").distinct()
            )
        last, state = path, seen.get
        edges = _small_star(_large_star(stars))
