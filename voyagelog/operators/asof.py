"""As-of join: for every event, the latest fact before it.

Facts are first reduced to the latest of each key and hour. An event meets those of
earlier hours, one row for each, and single facts only in its own hour. So a key
with very many events and facts makes neither a long window nor a row for each pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def latest_before(events: DataFrame, facts: DataFrame, keys: list[str], at: str, fact_at: str, found: str) -> DataFrame:
    """``events`` with ``found``: the greatest ``fact_at`` below ``at`` among facts of equal ``keys``, null if there is none.

    A null key or time matches nothing. Times are whole milliseconds.
    """
    hour = lambda column: F.floor(F.col(column) / HOUR_MS)
    times = facts.select(*keys, F.col(fact_at).alias("_fact"), hour(fact_at).alias("_fact_hour")).distinct()
    hours = times.groupBy(*keys, "_fact_hour").agg(F.max("_fact").alias("_fact"))
    timed = events.select(*keys, F.col(at).alias("_at"), hour(at).alias("_hour")).distinct()
    earlier = timed.join(hours, keys).where(F.col("_fact_hour") < F.col("_hour"))
    same = timed.join(times.withColumnRenamed("_fact_hour", "_hour"), [*keys, "_hour"]).where(F.col("_fact") < F.col("_at"))
    latest = (earlier.select(*keys, "_at", "_fact").unionByName(same.select(*keys, "_at", "_fact"))
              .groupBy(*keys, "_at").agg(F.max("_fact").alias(found)))
    return events.withColumn("_at", F.col(at)).join(latest, [*keys, "_at"], "left").select(*events.columns, found)
