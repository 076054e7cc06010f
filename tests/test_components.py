"""Connected components against union-find, long chains and odd edges."""

import random

from sifter.operators.components import connected_components
from sifter.plans.records import advertiser_entities_of


def components(spark, edges):
    df = spark.createDataFrame(edges, "a long, b long")
    return {r.node: r.component for r in connected_components(df).collect()}


def test_against_union_find(spark):
    rnd = random.Random(11)
    edges = [(rnd.randrange(120), rnd.randrange(120)) for _ in range(70)]
    parent = {n: n for e in edges for n in e}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    expected = {n: find(n) for a, b in edges if a != b for n in (a, b)}
    assert components(spark, edges + edges[:5]) == expected


def test_chain_and_odd_edges(spark):
    chain = list(range(2000))
    random.Random(5).shuffle(chain)
    edges = list(zip(chain, chain[1:]))
    assert set(components(spark, edges).values()) == {0}
    assert components(spark, [(3, 3), (None, 4), (5, None)]) == {}


def test_contacts_without_phones_stay_alone(spark):
    rows = [
        (1, "http://a.example/1", None),
        (2, "http://a.example/1", " "),
        (1, "http://a.example/2", "050, 051"),
        (1, "http://a.example/3", "051"),
    ]
    got = advertiser_entities_of(spark.createDataFrame(rows, "site_id long, url_key string, number string"))
    assert {(r.site_id, r.url_key[-1]): (r.entity[-1], r.size) for r in got.collect()} == {
        (1, "1"): ("1", 1), (2, "1"): ("1", 1), (1, "2"): ("2", 2), (1, "3"): ("2", 2),
    }
