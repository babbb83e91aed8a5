"""A/B test jobs: exposure counts checked against the registry, and conversion by bucket.

Exposures come from ``context.tests`` (exploded per message). The registry
(``experiments``) is a fixed-size reference table that Spark broadcasts while
it stays under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelog.functions.messages import MESSAGES_CTE_SQL, is_confirmation, tests, utc_day
from voyagelog.plans.conversions import UTC_DAY_SQL
from voyagelog.plans.navigation import timed_user_messages
from voyagelog.session import load_table
from voyagelog.sources import archive as src


def experiment_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Users exposed to each test bucket per day, with registry and date-range checks."""
    msgs = timed_user_messages(spark, root, ["tests_raw"])
    exp = (msgs.select("guid", utc_day(F.col("ts_ms")).alias("day"), F.explode(tests(F.col("tests_raw"))).alias("t"))
           .select("guid", "day", F.col("t.test_id").alias("test_id"), F.col("t.bucket").alias("bucket"))
           .where(F.col("test_id").isNotNull() & F.col("bucket").isNotNull()))
    per = exp.groupBy("test_id", "bucket", "day").agg(F.countDistinct("guid").alias("users"))
    reg = load_table(spark, root, "experiments").select(
        "test_id", "start_date", "end_date", "bucket_count", F.lit(True).alias("registered"))
    joined = per.join(reg, "test_id", "left")
    registered = F.coalesce(F.col("registered"), F.lit(False))
    in_range = (registered & (F.col("day") >= F.col("start_date"))
                & (F.col("end_date").isNull() | (F.col("day") <= F.col("end_date")))
                & (F.col("bucket") < F.col("bucket_count")))
    return joined.select("test_id", "bucket", "day", "users", registered.alias("registered"),
                         F.coalesce(in_range, F.lit(False)).alias("in_range"))


EXPERIMENT_EXPOSURE_SQL = f"""
WITH {MESSAGES_CTE_SQL},
e AS (SELECT guid, {UTC_DAY_SQL} AS day, TRY_CAST(json_extract_string(t.value, '$.testId') AS BIGINT) AS test_id,
        TRY_CAST(json_extract_string(t.value, '$.bucketValue') AS BIGINT) AS bucket
      FROM msgs, json_each(msgs.line, '$.context.tests') t
      WHERE is_object AND guid IS NOT NULL AND ts_ms IS NOT NULL),
p AS (SELECT test_id, bucket, day, count(DISTINCT guid) AS users FROM e
      WHERE test_id IS NOT NULL AND bucket IS NOT NULL GROUP BY 1, 2, 3)
SELECT p.test_id, bucket, day, users, x.test_id IS NOT NULL AS registered,
  coalesce(x.test_id IS NOT NULL AND day >= x.start_date AND (x.end_date IS NULL OR day <= x.end_date)
           AND bucket < x.bucket_count, false) AS in_range
FROM p LEFT JOIN experiments x ON p.test_id = x.test_id
"""


def experiment_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Booking conversion per registered test bucket, lift over control and a pooled z statistic.

    A user seen in two buckets of one test is left out of that test.
    """
    msgs = src.messages(spark, root, ["guid", "tests_raw", "page_name"], columns=[])
    msgs = msgs.where(F.col("guid").isNotNull())
    converted = msgs.groupBy("guid").agg(F.max(is_confirmation(F.col("page_name"))).alias("conv"))
    exposures = (msgs.select("guid", F.explode(tests(F.col("tests_raw"))).alias("t"))
                 .select("guid", F.col("t.test_id").alias("test_id"), F.col("t.bucket").alias("bucket"))
                 .where(F.col("test_id").isNotNull() & F.col("bucket").isNotNull()).distinct())
    reg = load_table(spark, root, "experiments").select("test_id", "control_bucket")
    exposures = exposures.join(reg.select("test_id"), "test_id", "left_semi")
    single = (exposures.groupBy("test_id", "guid")
              .agg(F.countDistinct("bucket").alias("nb"), F.min("bucket").alias("bucket"))
              .where(F.col("nb") == 1).drop("nb"))
    per = (single.join(converted, "guid")
           .groupBy("test_id", "bucket")
           .agg(F.count(F.lit(1)).alias("users"), F.count_if("conv").cast("bigint").alias("converters")))
    per = per.withColumn("rate", F.col("converters") / F.col("users"))
    ctrl = per.join(reg, "test_id").where(F.col("bucket") == F.col("control_bucket")) \
        .select("test_id", F.col("users").alias("cu"), F.col("converters").alias("cc"), F.col("rate").alias("cr"))
    joined = per.join(reg, "test_id").join(ctrl, "test_id", "left")
    is_control = F.col("bucket") == F.col("control_bucket")
    pooled = (F.col("converters") + F.col("cc")) / (F.col("users") + F.col("cu"))
    se = F.sqrt(pooled * (1 - pooled) * (F.lit(1.0) / F.col("users") + F.lit(1.0) / F.col("cu")))
    lift = F.when(~is_control & F.col("cu").isNotNull(), F.col("rate") - F.col("cr"))
    z = F.when(~is_control & F.col("cu").isNotNull() & (se > 0), (F.col("rate") - F.col("cr")) / se)
    return joined.select("test_id", "bucket", "users", "converters", "rate", lift.alias("lift"), z.alias("z"))


EXPERIMENT_CONVERSION_SQL = f"""
WITH {MESSAGES_CTE_SQL},
m AS (SELECT * FROM msgs WHERE is_object AND guid IS NOT NULL),
conv AS (SELECT guid, bool_or(coalesce(contains(page_name, 'Confirmation'), false)) AS conv FROM m GROUP BY guid),
e AS (SELECT DISTINCT guid, TRY_CAST(json_extract_string(t.value, '$.testId') AS BIGINT) AS test_id,
        TRY_CAST(json_extract_string(t.value, '$.bucketValue') AS BIGINT) AS bucket
      FROM m, json_each(m.line, '$.context.tests') t),
e2 AS (SELECT test_id, guid, min(bucket) AS bucket FROM e
       WHERE test_id IS NOT NULL AND bucket IS NOT NULL AND test_id IN (SELECT test_id FROM experiments)
       GROUP BY test_id, guid HAVING count(DISTINCT bucket) = 1),
p AS (SELECT test_id, bucket, count(*) AS users, count(*) FILTER (WHERE conv) AS converters,
        count(*) FILTER (WHERE conv) / count(*) AS rate
      FROM e2 JOIN conv USING (guid) GROUP BY test_id, bucket),
j AS (SELECT p.*, x.control_bucket, c.users AS cu, c.converters AS cc, c.rate AS cr
      FROM p JOIN experiments x ON p.test_id = x.test_id
      LEFT JOIN p c ON c.test_id = p.test_id AND c.bucket = x.control_bucket),
z AS (SELECT *, (converters + cc) / (users + cu) AS pooled FROM j)
SELECT test_id, bucket, users, converters, rate,
  CASE WHEN bucket <> control_bucket AND cu IS NOT NULL THEN rate - cr END AS lift,
  CASE WHEN bucket <> control_bucket AND cu IS NOT NULL
        AND sqrt(pooled * (1 - pooled) * (1.0 / users + 1.0 / cu)) > 0
       THEN (rate - cr) / sqrt(pooled * (1 - pooled) * (1.0 / users + 1.0 / cu)) END AS z
FROM z
"""
