"""Moments within stretches of time against a plain search."""

from __future__ import annotations

import random

from voyagelog.operators.intervals import moments_within


def test_every_pair_is_found_once(spark):
    rng = random.Random(1)
    spans = [0, 1, 3_600_000, 3_600_001, 10**9, 10**13, 2**60]                       # a moment to absurdly long
    time = lambda: rng.choice([None, rng.randrange(-10**7, 10**8), rng.randrange(30) * 3_600_000])
    stretches = [(rng.choice(["hot", "hot", "b", None]), i, b, None if b is None else b + rng.choice(spans)) for i, b in enumerate(time() for _ in range(200))]
    moments = [(rng.choice(["hot", "hot", "b", None]), i, time()) for i in range(200)]
    got = moments_within(spark.createDataFrame(stretches, "k string, x int, b long, e long"),
                         spark.createDataFrame(moments, "k string, y int, t long"), ["k"], "b", "e", "t").collect()
    want = [(x, y) for k, x, b, e in stretches for q, y, t in moments if k and k == q and None not in (b, t) and b <= t <= e]
    assert sorted((r.x, r.y) for r in got) == sorted(want)
