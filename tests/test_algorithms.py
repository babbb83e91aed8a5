"""Jobs without a SQL statement of their result, checked against brute force,
error bounds or held-out accuracy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from frames import duck_connection
from voyagelog.plans import identity, models, navigation, traffic
from voyagelog.plans.traffic import APPROX_DAILY_USERS_EXACT_SQL


def test_page_rank_matches_power_iteration(spark, sf001):
    got = {r.page_name: r.rank for r in navigation.page_rank(spark, sf001).collect()}
    pairs = navigation.transitions(spark, sf001, need_guid=True).groupBy("from_page", "to_page").count().collect()
    nodes = sorted({e.from_page for e in pairs} | {e.to_page for e in pairs})
    edges = [e for e in pairs if e.from_page != e.to_page]
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for e in edges:
        m[idx[e.to_page], idx[e.from_page]] += e["count"]
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = np.where(out > 0, r / np.where(out > 0, out, 1), 0.0)
        nxt = 0.15 / n + 0.85 * (m @ flow + r[out == 0].sum() / n)
        if np.abs(nxt - r).sum() < 1e-14:
            r = nxt
            break
        r = nxt
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-9)
    for p in nodes:
        assert got[p] == pytest.approx(r[idx[p]], abs=1e-8)


def test_identity_clusters_match_union_find(spark, sf001):
    links = identity.member_links(spark, sf001).collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for link in links:
        a, b = find(("g", link.guid)), find(("t", link.tuid))
        if a != b:
            parent[a] = b
    comps = {}
    for link in links:
        comps.setdefault(find(("g", link.guid)), set()).add(link.guid)
    want = {g: min(members) for members in comps.values() for g in members}
    got = {r.guid: r for r in identity.identity_clusters(spark, sf001).collect()}
    assert {g: r.cluster_id for g, r in got.items()} == want
    for r in got.values():
        assert r.cluster_guids == sum(1 for v in want.values() if v == r.cluster_id)


def test_approx_daily_users_within_bounds(spark, sf001):
    exact = duck_connection(sf001).execute(APPROX_DAILY_USERS_EXACT_SQL).df()
    want = {(str(r.day)[:10], None if r.site_id != r.site_id else int(r.site_id)): r.users
            for r in exact.itertuples()}
    got = {(str(r.day), r.site_id): r.users_est for r in traffic.approx_daily_users(spark, sf001).collect()}
    assert set(got) == set(want)
    for key, est in got.items():
        true = want[key]
        assert abs(est - true) <= (2 if true < 40 else 0.05 * true)


def test_approx_heavy_ips_reports_exactly_the_heavy_addresses(spark, sf001):
    from voyagelog.sources.archive import messages

    rows = messages(spark, sf001, ["ip"], columns=[]).where(F.col("ip").isNotNull())
    total = rows.count()
    counts = {r.ip: r["count"] for r in rows.groupBy("ip").count().collect()}
    got = {r.ip: r for r in traffic.approx_heavy_ips(spark, sf001).collect()}
    for ip, c in counts.items():
        if c >= 0.01 * total:
            assert ip in got
        if c < 0.005 * total:
            assert ip not in got
    for ip, r in got.items():
        assert abs(r.messages_est - counts[ip]) <= 0.005 * total


def test_approx_dwell_quantiles_rank_error(spark, sf001):
    dwell = {}
    for r in navigation.dwell_times(spark, sf001).collect():
        dwell.setdefault(r.page_name, []).append(r.dwell_ms)
    for r in navigation.approx_dwell_quantiles(spark, sf001).collect():
        values = sorted(dwell[r.page_name])
        n = len(values)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def _auc(scored, labels, on):
    joined = scored.join(labels, on)
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)


def test_conversion_propensity_beats_the_floor(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = models.session_features(spark, root).select("session_id", "label")
    scored = models.conversion_propensity(spark, root)
    assert scored.agg(F.min("score"), F.max("score")).first()[0] >= 0.0
    assert _auc(scored, labels, "session_id") >= 0.65


def test_bot_detection_beats_the_floor(spark, sf001):
    labels = models.bot_features(spark, sf001).select("file_path", "line_no", "label")
    assert _auc(models.bot_detection(spark, sf001), labels, ["file_path", "line_no"]) >= 0.8


def test_segments_cover_every_user_with_pages(spark, sf001):
    segs = models.user_path_clusters(spark, sf001)
    from voyagelog.sources.archive import messages
    users = (messages(spark, sf001, ["guid", "page_name"], columns=[])
             .where(F.col("guid").isNotNull() & F.col("page_name").isNotNull()).select("guid").distinct().count())
    assert segs.count() == segs.select("guid").distinct().count() == users


def test_recommendations_skip_viewed_hotels(spark, sf001):
    recs = models.hotel_recommendations(spark, sf001, k=5)
    from voyagelog.plans.travel import listings
    from voyagelog.sources.archive import messages
    viewed = (messages(spark, sf001, ["guid", "action", "entity_raw"], columns=[])
              .where(F.col("action") == "VIEW_DETAIL")
              .select("guid", F.explode(listings(F.col("entity_raw"))).alias("h"))
              .select("guid", F.col("h.hotel_id").alias("hotel_id")))
    assert recs.join(viewed, ["guid", "hotel_id"]).count() == 0
    seen = viewed.where(F.col("hotel_id").isNotNull()).distinct()
    n_items = seen.select("hotel_id").distinct().count()
    per_user = {r.guid: r["count"] for r in seen.groupBy("guid").count().collect()}
    got = {r.guid: r["count"] for r in recs.groupBy("guid").count().collect()}
    assert {g: min(5, n_items - v) for g, v in per_user.items() if min(5, n_items - v) > 0} == got


def test_sequential_patterns_meet_support(spark, sf001):
    pats = models.sequential_page_patterns(spark, sf001, min_support=0.3).collect()
    assert pats and all(p.support >= 0.3 - 1e-12 for p in pats)


def test_co_view_pairs_match_brute_force(spark):
    import itertools
    import random

    from voyagelog.plans.travel import co_view_pairs

    # made-up sessions: a few big ones viewing most hotels, many small ones
    rnd = random.Random(7)
    sessions = {f"s{i}": set(rnd.sample(range(12), rnd.randint(1, 4))) for i in range(40)}
    sessions.update({f"big{i}": set(range(12)) - {i} for i in range(4)})
    rows = [(s, h) for s, hs in sessions.items() for h in hs]
    views = spark.createDataFrame(rows, "session_id string, hotel_id bigint")
    counts = {}
    for hs in sessions.values():
        for a, b in itertools.combinations(sorted(hs), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    want = {k: v for k, v in counts.items() if v >= 3}
    got = {(r.hotel_a, r.hotel_b): r.sessions for r in co_view_pairs(views, 3).collect()}
    assert got == want


def test_demand_forecast_is_as_good_as_the_recent_mean(spark, sf001):
    import datetime as dt

    from voyagelog.functions.messages import utc_day
    from voyagelog.plans.hotels import region_demand_forecast
    from voyagelog.plans.travel import search_region
    from voyagelog.sources.archive import messages

    start = dt.date(2024, 2, 26)
    msgs = messages(spark, sf001, ["action", "ts_ms", "entity_raw"], columns=[], distinct_lines=True).where("action = 'SEARCH'")
    found = msgs.select(search_region(F.col("entity_raw")).alias("region"), utc_day(F.col("ts_ms")).alias("day")).collect()
    searches = [(r.region, r.day) for r in found if r.region is not None and r.day is not None]
    regions = {r for r, day in searches if day < start}
    days = [start + dt.timedelta(days=i) for i in range(7)]
    forecast = {(r.region_id, r.day): r.searches_est for r in region_demand_forecast(spark, sf001, start).collect()}
    assert set(forecast) == {(r, d) for r in regions for d in days}
    recent = [r for r, day in searches if start - dt.timedelta(days=28) <= day < start]
    error = sum((x - searches.count(k)) ** 2 for k, x in forecast.items())
    plain = sum((recent.count(r) / 28 - searches.count((r, d))) ** 2 for r in regions for d in days)
    assert min(forecast.values()) >= 0 and error <= 1.05 * plain
