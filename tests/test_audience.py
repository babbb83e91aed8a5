"""Estimated users of any period against exact counts."""

from __future__ import annotations

import datetime as dt
import json

from frames import duck_connection
from voyagelog.functions.messages import MESSAGES_CTE_SQL
from voyagelog.plans.audience import  users_in_period

EXACT_SQL = f"""
WITH {MESSAGES_CTE_SQL},
u AS (SELECT DISTINCT guid, CAST(to_timestamp(ts_ms // 1000) AT TIME ZONE 'UTC' AS DATE) AS day FROM msgs
      WHERE is_object AND guid IS NOT NULL AND ts_ms BETWEEN -62135596800000 AND 253402300799999),
d AS (SELECT DISTINCT day FROM u)
SELECT a.day, b.day, (SELECT count(DISTINCT guid) FROM u WHERE u.day BETWEEN a.day AND b.day) FROM d a JOIN d b ON a.day <= b.day
"""


def close(estimate: float, exact: int) -> bool:
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_every_period_is_close(spark, sf001):
    exact = {(a, b): n for a, b, n in duck_connection(sf001).execute(EXACT_SQL).fetchall()}
    got = {(r.from_day, r.to_day): r.users_est for r in users_in_period(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(close(got[period], n) for period, n in exact.items())
