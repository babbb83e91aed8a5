"""Users behind one address, on made-up messages."""

from __future__ import annotations

import json

from voyagelog.plans.households import MEETING_GAP_MS as DAY
from voyagelog.plans.households import shared_address_users
from voyagelog.session import scratch_path


def test_visits_that_meet(spark, sf0001):
    visits = [("1.1.1.1", "a", "s1", 0, 10), ("1.1.1.1", "b", "s2", 10 + DAY, 20 + DAY), ("1.1.1.1", "C", "s3", 21 + 2 * DAY, 5 * DAY),
              ("1.1.1.1", "B", "s4", 3 * DAY, 4 * DAY), ("1.1.1.1", "b", "s5", 0, 0), ("2.2.2.2", "a", "s6", 5, 5), ("2.2.2.2", "c", None, 5, 5),
              ("2.2.2.2", "d", "s6", 5, 5), (None, "a", "s7", 5, 5), ("3.3.3.3", "a", "s8", -(10**15), 10**15), ("3.3.3.3", "b", "s9", 7, 7)]
    lines = [json.dumps({"context": {"user": {"guid": guid}, "sessionId": session, "clientInfo": {"ipAddress": ip}}, "utcTimestamp": at})
             for ip, guid, session, begin, end in visits for at in (begin, end)]
    root = scratch_path(spark, "households")
    row = spark.read.parquet(f"{sf0001}/ui_messages.parquet").first().asDict()
    schema = spark.read.parquet(f"{sf0001}/ui_messages.parquet").schema
    spark.createDataFrame([row | {"line": x, "line_no": i} for i, x in enumerate(lines)], schema).write.parquet(f"{root}/ui_messages.parquet")
    got = shared_address_users(spark, root)
    assert sorted(map(tuple, got.collect())) == [
        ("1.1.1.1", "a", "b", 2, 0), ("1.1.1.1", "b", "c", 1, 3 * DAY), ("2.2.2.2", "a", "d", 1, 5), ("3.3.3.3", "a", "b", 1, 7)]
