"""Distinct users of any period of days, from a small stored summary of each day.

The table of summaries only grows: counting a day again adds a new summary, and the
latest one of each day counts. Summaries are HyperLogLog sketches, which can be united
without counting anybody twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voyagelog.functions.messages import utc_day
from voyagelog.plans.navigation import timed_user_messages
from voyagelog.session import materialize, scratch_path

#: Logarithm of a sketch's size: 8 kB, with a standard error under 1 %.
SKETCH_SIZE = 14


def store_daily_users(spark: SparkSession, root: str, table: str, day: dt.date | None = None) -> None:
    """Add the summary of every day with messages to ``table``, or that of one ``day`` only, even if nobody is left on it."""
    users = timed_user_messages(spark, root).select(utc_day(F.col("ts_ms")).alias("day"), "guid").where("day IS NOT NULL")
    if day is None:
        users = users.groupBy("day")
    else:
        users = users.where(F.col("day") == F.lit(day)).groupBy(F.lit(day).alias("day"))
    summary = users.agg(F.hll_sketch_agg("guid", F.lit(SKETCH_SIZE)).alias("users"), F.count(F.lit(1)).alias("messages"))
    if day is not None:
        one = spark.range(1).select(F.lit(day).alias("day"))
        summary = one.join(summary, "day", "left").withColumn("messages", F.coalesce("messages", F.lit(0)))
    summary.withColumn("counted_at", F.current_timestamp()).write.mode("append").parquet(table)


def users_by_period(spark: SparkSession, table: str) -> DataFrame:
    """``from_day, to_day, users_est`` for every period between two days with messages, from the stored summaries alone.

    Summaries are united for runs of 1, 2, 4, 8, ... days once. Any period is made up of two such runs, which may overlap.
    """
    latest = (spark.read.parquet(table).groupBy("day").agg(F.max_by(F.struct("users", "messages"), "counted_at").alias("last"))
              .where("last.messages > 0").select("day", "last.users"))
    days = materialize(latest.withColumn("at", F.row_number().over(Window.orderBy("day"))), "daily-users")     # a row for each day
    runs = [days.select("at", "users")]
    count = days.count()
    while 2 ** len(runs) <= count:
        half = 2 ** (len(runs) - 1)
        second = runs[-1].select((F.col("at") - half).alias("at"), F.col("users").alias("more"))
        runs.append(materialize(runs[-1].join(second, "at").select("at", F.hll_union("users", "more").alias("users")), "users-of-runs"))
    all_runs = runs[0].withColumn("level", F.lit(0))
    for level, run in enumerate(runs[1:], 1):
        all_runs = all_runs.unionByName(run.withColumn("level", F.lit(level)))
    begin, end = days.select(F.col("day").alias("from_day"), F.col("at").alias("first")), days.select(F.col("day").alias("to_day"), F.col("at").alias("last"))
    # The number of binary digits is exact, unlike a logarithm.
    level = F.length(F.bin(F.col("last") - F.col("first") + 1)) - 1
    periods = (begin.join(end, F.col("first") <= F.col("last")).withColumn("level", level)
               .withColumn("second", F.col("last") - F.expr("shiftleft(1, level)") + 1))
    return (periods.join(all_runs.toDF("first", "users_a", "level"), ["first", "level"]).join(all_runs.toDF("second", "users_b", "level"), ["second", "level"])
            .select("from_day", "to_day", F.hll_sketch_estimate(F.hll_union("users_a", "users_b")).cast("double").alias("users_est")))


def users_in_period(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users of every period of days, by way of a new table of daily summaries."""
    table = scratch_path(spark, "daily-users")
    store_daily_users(spark, root, table)
    return users_by_period(spark, table)
