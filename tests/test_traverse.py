"""The pointer-doubling walk against a plain breadth-first search."""

import random

from sifter.operators.traverse import reachable_counts, walk_pagination


def bfs(seeds, nxt):
    best = {}
    for g, s in seeds:
        d, v, seen = 0, s, set()
        while v is not None and v not in seen:
            seen.add(v)
            key = (g, v)
            best[key] = min(best.get(key, d), d)
            v = nxt.get((g, v))
            d += 1
    return best


def test_random_functional_graphs(spark):
    rnd = random.Random(7)
    for _ in range(3):
        n = rnd.randint(5, 60)
        nxt = {}
        for g in (1, 2):
            for v in range(n):
                r = rnd.random()
                if r < 0.85:
                    nxt[(g, f"n{v}")] = f"n{v + 1}" if r < 0.7 else f"n{rnd.randrange(n)}"
        seeds = [(1, "n0"), (1, f"n{n // 2}"), (2, f"n{rnd.randrange(n)}"), (2, "n0")]
        sdf = spark.createDataFrame(seeds, "site_id long, url_key string")
        edf = spark.createDataFrame(
            [(g, a, b) for (g, a), b in nxt.items()], "site_id long, src_key string, dst_key string"
        )
        got = {(r.site_id, r.url_key): r.depth for r in walk_pagination(sdf, edf).collect()}
        assert got == bfs(seeds, nxt)


def test_cycle_and_self_loop(spark):
    seeds = spark.createDataFrame([(1, "a")], "site_id long, url_key string")
    edges = spark.createDataFrame(
        [(1, "a", "b"), (1, "b", "c"), (1, "c", "a"), (1, "d", "d")], "site_id long, src_key string, dst_key string"
    )
    got = sorted(tuple(r) for r in walk_pagination(seeds, edges).collect())
    assert got == [(1, "a", 0), (1, "b", 1), (1, "c", 2)]


def test_reachable_counts(spark):
    rnd = random.Random(3)
    # A long chain, circles with tails into them, a self-loop, and random links in a second group.
    nxt = {(1, f"c{i}"): f"c{i + 1}" for i in range(37)}
    nxt |= {(1, f"r{i}"): f"r{(i + 1) % 5}" for i in range(5)} | {(1, f"t{i}"): f"t{i + 1}" if i < 9 else "r2" for i in range(10)}
    nxt |= {(1, "s"): "s", (1, "u"): "s"} | {(2, f"n{v}"): f"n{rnd.randrange(60)}" for v in range(40)}
    rows = [(g, a, b) for (g, a), b in nxt.items()]
    edges = spark.createDataFrame(rows, "site_id long, src_key string, dst_key string")
    got = {(r.site_id, r.url_key): r.n for r in reachable_counts(edges).collect()}
    assert got == {key: len(bfs([key], nxt)) for key in nxt}
    assert reachable_counts(edges.where("site_id > 2")).count() == 0
