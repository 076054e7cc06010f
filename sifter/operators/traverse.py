"""Reachability over next links by pointer doubling.

Each listing has at most one next link, so the link graph is functional.
After round ``k`` the reached set holds every node within ``4**k - 1``
steps of a start, at its smallest depth, and the jump table maps each node
to the node ``4**k`` steps ahead. A round extends the reached set by one,
two and three jumps and composes the table with itself twice (self-joins),
so chains of length ``n`` take about ``log4(n) + 1`` rounds; a round that
adds no node ends the walk, which also ends cycles.

The reached set and the jump table are kept as one tagged state table that
is written once per round to the shared checkpoint folder, so plans stay
short, a lost executor recomputes at most one round, and each round is a
single job. The number of reached nodes comes back to the driver through an
``Observation`` of that same write; no rows do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sifter.operators.components import connected_components
from sifter.session import remove_at_exit, remove_now, scratch_path, write_scratch

_REACHED, _JUMP = "r", "j"


class _State:
    """A table that each round replaces; only the latest one is kept."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.path = spark, name, None

    def write(self, table: DataFrame, measure: Column) -> tuple[DataFrame, int]:
        """The table as written, and the sum of ``measure`` over it."""
        seen = Observation()
        path = scratch_path(self.spark, self.name)
        written = write_scratch(table.observe(seen, F.sum(measure).alias("sum")), path)
        if self.path:
            remove_now(self.spark, self.path)
        self.path = path
        remove_at_exit(self.spark, path)
        return written, int(seen.get["sum"] or 0)


def _compose(x: DataFrame, y: DataFrame) -> DataFrame:
    """Jump table x followed by y: (e, a, b) with a -x-> m -y-> b."""
    return (
        x.alias("x")
        .join(y.alias("y"), (F.col("x.e") == F.col("y.e")) & (F.col("x.b") == F.col("y.a")))
        .select(F.col("x.e").alias("e"), F.col("x.a").alias("a"), F.col("y.b").alias("b"))
    )


def _extend(reached: DataFrame, table: DataFrame, steps: int) -> DataFrame:
    return (
        reached.alias("r")
        .join(table.alias("j"), (F.col("r.e") == F.col("j.e")) & (F.col("r.a") == F.col("j.a")))
        .select(
            F.col("r.g").alias("g"),
            F.col("r.e").alias("e"),
            F.col("j.b").alias("a"),
            (F.col("r.depth") + F.lit(steps)).alias("depth"),
        )
    )


def walk_pagination(
    seeds: DataFrame, edges: DataFrame, group: str = "site_id", edge_group: str = "site_id"
) -> DataFrame:
    """Every node reachable from ``seeds`` along ``edges``, at its smallest depth.

    seeds: (group, edge_group, url_key); edges: (edge_group, src_key, dst_key)
    with at most one edge per (edge_group, src_key). Reached nodes are kept
    per ``group``; walks of several groups share one edge set (for example
    one walk per start over its site's edges) without copying it.
    Returns (group, url_key, depth int).
    """
    start = seeds.select(
        F.lit(_REACHED).alias("kind"),
        F.col(group).cast("string").alias("g"),
        F.col(edge_group).cast("string").alias("e"),
        F.col("url_key").alias("a"),
        F.lit(None).cast("string").alias("b"),
        F.lit(0).cast("long").alias("depth"),
    ).distinct()
    jumps = edges.select(
        F.lit(_JUMP).alias("kind"),
        F.lit(None).cast("string").alias("g"),
        F.col(edge_group).cast("string").alias("e"),
        F.col("src_key").alias("a"),
        F.col("dst_key").alias("b"),
        F.lit(None).cast("long").alias("depth"),
    ).distinct()
    group_type = seeds.schema[group].dataType
    kept, found = _State(seeds.sparkSession, "walk"), (F.col("kind") == _REACHED).cast("int")
    state, size = kept.write(start.unionByName(jumps), found)
    step = 1
    while True:
        reached = state.where(F.col("kind") == _REACHED)
        jump = state.where(F.col("kind") == _JUMP).select("e", "a", "b")
        # Jump tables for 2 and 3 steps of the current length, and the next
        # round's table (4 steps), all from joins within this round's job.
        j2 = _compose(jump, jump)
        j3 = _compose(j2, jump)
        j4 = _compose(j2, j2)
        ahead = [
            _extend(reached, table, mult * step)
            for mult, table in ((1, jump), (2, j2), (3, j3))
        ]
        grown = reached.select("g", "e", "a", "depth")
        for part in ahead:
            grown = grown.unionByName(part)
        grown = (
            grown.groupBy("g", "e", "a")
            .agg(F.min("depth").alias("depth"))
            .select(F.lit(_REACHED).alias("kind"), "g", "e", "a", F.lit(None).cast("string").alias("b"), "depth")
        )
        nxt = j4.select(
            F.lit(_JUMP).alias("kind"), F.lit(None).cast("string").alias("g"), "e", "a", "b",
            F.lit(None).cast("long").alias("depth"),
        )
        state, new_size = kept.write(grown.unionByName(nxt), found)
        if new_size == size:
            break
        size = new_size
        step *= 4
    return state.where(F.col("kind") == _REACHED).select(
        F.col("g").cast(group_type).alias(group),
        F.col("a").alias("url_key"),
        F.col("depth").cast("int").alias("depth"),
    )


def _rank(chains: DataFrame, group: str) -> DataFrame:
    """List ranking: pointers jump twice as far in each round until they end.

    chains: (group, url_key, ahead, n): a node, the next one it points to (NULL at a
    chain's end) and how many nodes are counted before that one. Returns the same with
    every chain followed to its end, or, where a pointer goes round in a circle, until
    it has surely gone all the way into it. One row per node is stored each round.
    """
    kept = _State(chains.sparkSession, "ranks")
    state, moving = kept.write(chains, F.col("ahead").isNotNull().cast("int"))
    steps, before = 1, None
    # A round that ends no pointer leaves only endless ones; these need as many steps as there are nodes.
    while moving and (moving != before or steps < moving):
        before = moving
        other = state.select(
            group, F.col("url_key").alias("ahead"), F.col("ahead").alias("beyond"), F.col("n").alias("more"), F.lit(True).alias("found")
        )
        # A node that nothing leads on from has no row and counts itself.
        state, moving = kept.write(
            state.join(other, [group, "ahead"], "left").select(
                group, "url_key", F.col("beyond").alias("ahead"),
                (F.col("n") + F.when(F.col("found"), F.col("more")).when(F.col("ahead").isNotNull(), 1).otherwise(0)).alias("n"),
            ),
            F.col("ahead").isNotNull().cast("int"),
        )
        steps *= 2
    return state


def reachable_counts(edges: DataFrame, group: str = "site_id") -> DataFrame:
    """How many nodes each node reaches alone along ``edges``, itself included.

    edges: (group, src_key, dst_key) with at most one edge per (group, src_key).
    Returns (group, url_key, n) for every node with an edge; all others reach only
    themselves. Chains are ranked once; a circle is then contracted to a node that
    counts for all its members, and what leads into it is ranked again.
    """
    links = edges.select(group, F.col("src_key").alias("url_key"), F.col("dst_key").alias("ahead"), F.lit(1).cast("long").alias("n"))
    ranked = _rank(links, group)
    ended = ranked.where("ahead IS NULL").select(group, "url_key", "n")
    endless = ranked.where("ahead IS NOT NULL")
    if endless.isEmpty():
        return ended
    # All members of a circle are where some pointer stands, and nothing else is.
    inside = endless.select(group, F.col("ahead").alias("url_key")).distinct()
    circles = links.join(inside, [group, "url_key"], "left_semi")
    node = [F.concat_ws("\u0001", F.col(group).cast("string"), c) for c in ("url_key", "ahead")]
    members = circles.select(group, "url_key", "ahead", node[0].alias("node"))
    labels = connected_components(circles.select(*node))
    # A page whose next link leads to itself is a circle of one.
    members = members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    whole = members.join(sizes, "component").select(group, "url_key", F.lit(None).cast("string").alias("ahead"), "n")
    tails = links.join(endless, [group, "url_key"], "left_semi").join(inside, [group, "url_key"], "left_anti")
    return ended.unionByName(_rank(whole.unionByName(tails), group).select(group, "url_key", "n"))
