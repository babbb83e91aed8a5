"""The as-of join against a plain search."""

from __future__ import annotations

import random

from voyagelog.operators.asof import HOUR_MS, latest_before


def test_latest_fact_before_each_event(spark):
    rng = random.Random(1)
    moment = lambda: rng.choice([None, rng.randrange(-3 * HOUR_MS, 9 * HOUR_MS), HOUR_MS * rng.randrange(4), rng.randrange(50)])
    rows = lambda n: [(rng.choice(["hot"] * 5 + ["b", "c", None]), moment()) for _ in range(n)]
    events, facts = rows(300), rows(300)
    got = latest_before(spark.createDataFrame(events + events[:5], "k string, t long"), spark.createDataFrame(facts, "k string, s long"),
                        ["k"], "t", "s", "before").collect()
    plain = lambda k, t: max((s for q, s in facts if k == q and k is not None and None not in (s, t) and s < t), default=None)
    assert sorted(map(tuple, got), key=str) == sorted(((k, t, plain(k, t)) for k, t in events + events[:5]), key=str)
