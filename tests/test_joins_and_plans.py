"""Cohort join forms agree with a brute-force scan; plans keep their intended shape."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from voyagelog.plans import navigation, traffic
from voyagelog.sources.archive import archive_lines, cohort_lines


def ids(df):
    return sorted((r.file_path, r.line_no) for r in df.select("file_path", "line_no").collect())


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_bounded_per_user_views_limit_before_the_shuffle(spark, sf001):
    plan = _plan(navigation.last_events_per_user(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_positions_and_next_rows_match_brute_force(spark):
    from voyagelog.operators.ordering import positions, with_next

    # made-up events: one very active key spread over many parts, ties and repeated rows
    rows = [("hot", t // 3, f"l{t % 7}") for t in range(300)] + [("cold", 5, "a"), ("cold", 5, "a"), ("cold", 1, "z")]
    df = spark.createDataFrame(rows, "k string, ts_ms bigint, line string").withColumn("one", F.lit(1))
    got = positions(df, "k", split_ms=10, running={"upto": "one"}).orderBy("k", "step")
    assert got.where(F.col("upto") != F.col("step")).count() == 0
    got = with_next(got, "k", "step", ["line"]).orderBy("k", "step").collect()
    for key in ("hot", "cold"):
        mine = [r for r in got if r.k == key]
        want = sorted((t, line) for k, t, line in rows if k == key)
        assert [r.step for r in mine] == list(range(1, len(want) + 1))
        assert [(r.ts_ms, r.line) for r in mine] == want
        assert [r.line_next for r in mine] == [w[1] for w in want[1:]] + [None]


def test_following_rows_match_brute_force(spark):
    from voyagelog.operators.ordering import with_following

    # made-up events: parts with one, two and many rows, ties broken by text
    rows = [("hot", t, f"l{t % 5}") for t in (0, 10, 11, 25, 26, 27, 40, 41, 60, 99)] + \
        [("cold", 5, "b"), ("cold", 5, "a")]
    df = spark.createDataFrame(rows, "k string, ts_ms bigint, line string")
    got = with_following(df, "k", ["line", "ts_ms"], split_ms=10).collect()
    for key in ("hot", "cold"):
        want = sorted((t, line) for k, t, line in rows if k == key)
        mine = sorted((r for r in got if r.k == key), key=lambda r: (r.ts_ms, r.line))
        assert [(r.ts_ms_next, r.line_next) for r in mine] == [tuple(w) for w in want[1:]] + [(None, None)]
        assert [r.line_next2 for r in mine] == [w[1] for w in want[2:]] + [None, None]


def test_dense_ids_are_a_permutation(spark):
    from voyagelog.operators.ordering import dense_ids

    # made-up keys with repeats
    df = spark.createDataFrame([(f"k{i % 37}",) for i in range(200)], "k string")
    ids = dense_ids(df, "k", buckets=8).collect()
    assert sorted(r.id for r in ids) == list(range(37))
    assert len({r.k for r in ids}) == 37


def test_row_level_orderings_never_window_by_user_or_session_alone(spark, sf001):
    import re

    for job in (navigation.ordered_user_timeline, navigation.page_transitions, navigation.gap_sessions):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        for spec in re.findall(r"windowspecdefinition\(([^,]+), ([^,]+),", plan):
            first, second = (s.split("#")[0].strip() for s in spec)
            if first in ("guid", "session_id") and second.startswith(("ts_ms", "line")):
                raise AssertionError(f"{job.__name__} orders a whole {first} in one window")


def test_reports_without_the_text_do_not_shuffle_it(spark, sf0001):
    plan = traffic.top_pages_daily(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    above_scan = plan[:plan.index("from_json")] if "from_json" in plan else plan
    assert "first(line#" not in above_scan and "sha2" in plan
