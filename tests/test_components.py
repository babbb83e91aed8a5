"""Connected components against a union-find, on chains, stars and odd links."""

from __future__ import annotations

import random

from voyagelog.operators.components import connected_components
from voyagelog.plans.identity import link_components


def _union_find(links):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        x, y = sorted((find(a), find(b)))
        root[y] = x
    return {x: find(x) for x in root}


def test_components_equal_union_find(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(0, 260)]                       # a long chain
    links += [(1000, 1001 + i) for i in range(200)]                   # a hub
    links += [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(180)]
    links += [(5000, 5000), (0, 1), (1, 0)]                           # itself, repeats, both directions
    df = spark.createDataFrame([*links, (None, 7000), (7001, None)], "a long, b long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _union_find(links)


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_member_chain_of_many_guids_is_one_cluster(spark):
    edges = [(f"g{i:04d}", f"t{i + j}") for i in range(230) for j in (0, 1)]
    got = link_components(spark.createDataFrame(edges, "guid string, tuid string")).collect()
    assert len(got) == 230 and {r.label for r in got} == {"g0000"}
