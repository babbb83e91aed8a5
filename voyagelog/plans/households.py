"""Users behind one address: households, and accounts that are shared or abused."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelog.functions.messages import MESSAGES_CTE_SQL
from voyagelog.operators.intervals import moments_within
from voyagelog.session import materialize
from voyagelog.sources import archive as src

#: Visits meet if at most this much time lies between them.
MEETING_GAP_MS = 86_400_000


def shared_address_users(spark: SparkSession, root: str, gap_ms: int = MEETING_GAP_MS) -> DataFrame:
    """Pairs of users with visits from one IP address that overlap or lie at most ``gap_ms`` apart.

    A visit is one session of a user at an address. GUIDs count in lower case. ``meetings`` counts
    pairs of such visits, and ``first_ts`` is when both of the earliest pair had begun.
    """
    msgs = src.messages(spark, root, ["guid", "session_id", "ip", "ts_ms"], columns=[])
    visits = materialize(msgs.select("ip", F.lower("guid").alias("guid"), "session_id", "ts_ms").dropna()
                         .groupBy("ip", "guid", "session_id").agg(F.min("ts_ms").alias("begin"), F.max("ts_ms").alias("end")), "visits")
    # Of two visits that meet, the later one begins before the earlier one is over for longer than the gap.
    earlier = visits.select("ip", F.col("guid").alias("guid_a"), F.col("session_id").alias("session_a"), F.col("begin").alias("begin_a"),
                            (F.col("end") + gap_ms).alias("until_a"))
    later = visits.select("ip", F.col("guid").alias("guid_b"), F.col("session_id").alias("session_b"), F.col("begin").alias("begin_b"))
    met = (moments_within(earlier, later, ["ip"], "begin_a", "until_a", "begin_b")
           .where((F.col("guid_a") != F.col("guid_b"))
                  & (F.struct("begin_a", "guid_a", "session_a") < F.struct("begin_b", "guid_b", "session_b"))))
    return (met.groupBy("ip", F.least("guid_a", "guid_b").alias("guid_a"), F.greatest("guid_a", "guid_b").alias("guid_b"))
            .agg(F.count(F.lit(1)).alias("meetings"), F.min("begin_b").alias("first_ts")))


SHARED_ADDRESS_USERS_SQL = f"""
WITH {MESSAGES_CTE_SQL},
v AS (
  SELECT json_extract_string(line, '$.context.clientInfo.ipAddress') AS ip, lower(guid) AS guid,
    json_extract_string(line, '$.context.sessionId') AS session_id, min(ts_ms) AS b, max(ts_ms) AS e
  FROM msgs WHERE is_object AND guid IS NOT NULL AND ts_ms IS NOT NULL GROUP BY 1, 2, 3
)
SELECT x.ip, x.guid AS guid_a, y.guid AS guid_b, count(*) AS meetings, min(greatest(x.b, y.b)) AS first_ts
FROM v x JOIN v y ON x.ip = y.ip AND x.guid < y.guid AND x.b <= y.e + {MEETING_GAP_MS} AND y.b <= x.e + {MEETING_GAP_MS}
WHERE x.session_id IS NOT NULL AND y.session_id IS NOT NULL
GROUP BY 1, 2, 3
"""
