"""Booking conversion reporting: daily rates, funnels, repeat buyers, time to convert, rollups.

All of these are aggregations keyed by user, day, site or brand; distinct
counts use Spark's two-level distinct aggregation and site/brand lookups join
the small ``sites`` table, which Spark broadcasts while it stays under the
broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voyagelog.functions.messages import MESSAGES_CTE_SQL, is_confirmation, site_id, utc_day, utc_month
from voyagelog.plans.navigation import timed_user_messages
from voyagelog.session import load_table
from voyagelog.sources import archive as src


def daily_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Per event day and site: active users, converting users, confirmations and the rate."""
    msgs = timed_user_messages(spark, root, ["page_name", "site_raw"], distinct_lines=True)
    rows = msgs.select("guid", utc_day(F.col("ts_ms")).alias("day"), site_id(F.col("site_raw")).alias("site_id"),
                       is_confirmation(F.col("page_name")).alias("conf"))
    per = (rows.groupBy("day", "site_id")
           .agg(F.countDistinct("guid").alias("users"),
                F.countDistinct(F.when(F.col("conf"), F.col("guid"))).alias("converters"),
                F.count_if("conf").cast("bigint").alias("confirmations")))
    sites = load_table(spark, root, "sites").select("site_id", "site_name")
    return (per.join(sites, "site_id", "left")
            .select("day", "site_id", "site_name", "users", "converters", "confirmations",
                    (F.col("converters") / F.col("users")).alias("rate")))


DISTINCT_TIMED_CTE_SQL = """
dt AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line ORDER BY file_path, line_no) AS rn
                      FROM msgs WHERE is_object AND guid IS NOT NULL AND ts_ms IS NOT NULL) WHERE rn = 1)"""

UTC_DAY_SQL = "CAST(to_timestamp(ts_ms // 1000) AT TIME ZONE 'UTC' AS DATE)"

DAILY_CONVERSIONS_SQL = f"""
WITH {MESSAGES_CTE_SQL}, {DISTINCT_TIMED_CTE_SQL},
r AS (SELECT guid, {UTC_DAY_SQL} AS day,
        TRY_CAST(json_extract_string(line, '$.context.site.siteId') AS BIGINT) AS site_id,
        coalesce(contains(page_name, 'Confirmation'), false) AS conf FROM dt),
a AS (SELECT day, site_id, count(DISTINCT guid) AS users, count(DISTINCT guid) FILTER (WHERE conf) AS converters,
        count(*) FILTER (WHERE conf) AS confirmations FROM r GROUP BY day, site_id)
SELECT day, a.site_id, s.site_name, users, converters, confirmations, converters / users AS rate
FROM a LEFT JOIN sites s ON a.site_id = s.site_id
"""

# Funnel stages by case-sensitive page-name marker, lowest first.
FUNNEL_STAGES = ((1, ("Search",)), (2, ("Details", "Infosite")), (3, ("Checkout",)), (4, ("Confirmation",)))


def funnel_stage(page):
    """Highest funnel stage a page name matches (0 for none)."""
    expr = F.lit(0)
    for stage, markers in FUNNEL_STAGES:
        cond = F.lit(False)
        for m in markers:
            cond = cond | F.coalesce(page.contains(m), F.lit(False))
        expr = F.when(cond, F.lit(stage)).otherwise(expr)
    return expr


def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Users reaching each booking-funnel stage (or a later one) per line of business."""
    msgs = src.messages(spark, root, ["guid", "domain", "page_name"], columns=[])
    msgs = msgs.where(F.col("guid").isNotNull() & F.col("domain").isNotNull())
    per_user = msgs.groupBy("domain", "guid").agg(F.max(funnel_stage(F.col("page_name"))).alias("top"))
    per_domain = per_user.groupBy("domain").agg(
        *[F.count_if(F.col("top") >= s).cast("bigint").alias(f"s{s}") for s, _ in FUNNEL_STAGES])
    stages = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(f"s{s}").alias("users")) for s, _ in FUNNEL_STAGES])
    return per_domain.select("domain", "s1", F.explode(stages).alias("x")).select(
        "domain", F.col("x.stage").cast("int").alias("stage"), F.col("x.users").alias("users"),
        F.when(F.col("s1") > 0, F.col("x.users") / F.col("s1")).alias("share"))


CONVERSION_FUNNEL_SQL = f"""
WITH {MESSAGES_CTE_SQL},
m AS (SELECT guid, json_extract_string(line, '$.domain') AS domain,
        CASE WHEN contains(page_name, 'Confirmation') THEN 4 WHEN contains(page_name, 'Checkout') THEN 3
             WHEN contains(page_name, 'Details') OR contains(page_name, 'Infosite') THEN 2
             WHEN contains(page_name, 'Search') THEN 1 ELSE 0 END AS st
      FROM msgs WHERE is_object AND guid IS NOT NULL AND json_extract_string(line, '$.domain') IS NOT NULL),
u AS (SELECT domain, guid, max(st) AS top FROM m GROUP BY domain, guid),
s AS (SELECT * FROM (VALUES (1), (2), (3), (4)) v(stage)),
c AS (SELECT domain, stage, count(*) FILTER (WHERE top >= stage) AS users FROM u, s GROUP BY domain, stage)
SELECT c.domain, CAST(c.stage AS INTEGER) AS stage, c.users,
  CASE WHEN c1.users > 0 THEN c.users / c1.users END AS share
FROM c JOIN c c1 ON c.domain = c1.domain AND c1.stage = 1
"""


def repeat_converters(spark: SparkSession, root: str) -> DataFrame:
    """Users with booking confirmations in two or more distinct sessions."""
    msgs = src.messages(spark, root, ["guid", "page_name", "session_id", "ts_ms"], columns=[], distinct_lines=True)
    conf = msgs.where(F.col("guid").isNotNull() & is_confirmation(F.col("page_name"))
                      & F.col("session_id").isNotNull())
    return (conf.groupBy("guid")
            .agg(F.countDistinct("session_id").alias("n_sessions"), F.count(F.lit(1)).alias("n_messages"),
                 F.min("ts_ms").alias("first_ts"), F.max("ts_ms").alias("last_ts"))
            .where(F.col("n_sessions") >= 2))


REPEAT_CONVERTERS_SQL = f"""
WITH {MESSAGES_CTE_SQL},
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line ORDER BY file_path, line_no) AS rn
                     FROM msgs WHERE is_object) WHERE rn = 1),
c AS (SELECT guid, json_extract_string(line, '$.context.sessionId') AS sid, ts_ms FROM d
      WHERE guid IS NOT NULL AND contains(page_name, 'Confirmation')
        AND json_extract_string(line, '$.context.sessionId') IS NOT NULL)
SELECT guid, count(DISTINCT sid) AS n_sessions, count(*) AS n_messages, min(ts_ms) AS first_ts, max(ts_ms) AS last_ts
FROM c GROUP BY guid HAVING count(DISTINCT sid) >= 2
"""


def time_to_convert(spark: SparkSession, root: str) -> DataFrame:
    """Per buyer: first seen, first confirmation, seconds between, messages before it."""
    msgs = timed_user_messages(spark, root, ["page_name"], distinct_lines=True)
    msgs = msgs.select("guid", "ts_ms", is_confirmation(F.col("page_name")).alias("conf"))
    buyers = (msgs.groupBy("guid")
              .agg(F.min("ts_ms").alias("first_ts"), F.min(F.when(F.col("conf"), F.col("ts_ms"))).alias("first_conf_ts"))
              .where(F.col("first_conf_ts").isNotNull()))
    before = (msgs.join(buyers.select("guid", "first_conf_ts"), "guid")
              .groupBy("guid").agg(F.count_if(F.col("ts_ms") < F.col("first_conf_ts")).cast("bigint").alias("n_before")))
    return (buyers.join(before, "guid")
            .select("guid", "first_ts", "first_conf_ts",
                    ((F.col("first_conf_ts") - F.col("first_ts")) / F.lit(1000.0)).alias("seconds"), "n_before"))


TIME_TO_CONVERT_SQL = f"""
WITH {MESSAGES_CTE_SQL}, {DISTINCT_TIMED_CTE_SQL},
b AS (SELECT guid, min(ts_ms) AS first_ts, min(ts_ms) FILTER (WHERE contains(page_name, 'Confirmation')) AS first_conf_ts
      FROM dt GROUP BY guid)
SELECT b.guid, first_ts, first_conf_ts, (first_conf_ts - first_ts) / 1000.0 AS seconds,
  (SELECT count(*) FROM dt WHERE dt.guid = b.guid AND dt.ts_ms < b.first_conf_ts) AS n_before
FROM b WHERE first_conf_ts IS NOT NULL
"""


def conversion_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Confirmations and users by brand, domain and event month, with subtotals and a grand total."""
    msgs = src.messages(spark, root, ["guid", "page_name", "ts_ms", "domain", "site_raw"], columns=[],
                        distinct_lines=True)
    conf = msgs.where(is_confirmation(F.col("page_name")) & F.col("ts_ms").isNotNull())
    sites = load_table(spark, root, "sites").select("site_id", "brand")
    rows = (conf.select("guid", F.coalesce("domain", F.lit("unknown")).alias("domain"),
                        utc_month(F.col("ts_ms")).alias("month"), site_id(F.col("site_raw")).alias("site_id"))
            .join(sites, "site_id", "left")
            .withColumn("brand", F.coalesce("brand", F.lit("unknown"))))
    level = (F.lit(3) - F.grouping("brand") - F.grouping("domain") - F.grouping("month")).cast("int")
    return (rows.rollup("brand", "domain", "month")
            .agg(level.alias("level"), F.count(F.lit(1)).alias("confirmations"), F.countDistinct("guid").alias("users"))
            .select("brand", "domain", "month", "level", "confirmations", "users"))


CONVERSION_ROLLUP_SQL = f"""
WITH {MESSAGES_CTE_SQL},
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line ORDER BY file_path, line_no) AS rn
                     FROM msgs WHERE is_object) WHERE rn = 1),
c AS (SELECT guid, coalesce(json_extract_string(line, '$.domain'), 'unknown') AS domain,
        CAST(date_trunc('month', to_timestamp(ts_ms // 1000) AT TIME ZONE 'UTC') AS DATE) AS month,
        TRY_CAST(json_extract_string(line, '$.context.site.siteId') AS BIGINT) AS site_id
      FROM d WHERE contains(page_name, 'Confirmation') AND ts_ms IS NOT NULL),
r AS (SELECT coalesce(s.brand, 'unknown') AS brand, domain, month, guid FROM c LEFT JOIN sites s ON c.site_id = s.site_id)
SELECT brand, domain, month, CAST(3 - grouping(brand) - grouping(domain) - grouping(month) AS INTEGER) AS level,
  count(*) AS confirmations, count(DISTINCT guid) AS users
FROM r GROUP BY ROLLUP (brand, domain, month)
"""


DAY_MS = 86_400_000


def booking_survival(spark: SparkSession, root: str) -> DataFrame:
    """By whole days since their first message: the share of users who have not booked yet (Kaplan-Meier).

    Users who have not booked count for as long as the archive covers them, so recent ones don't lower the share.
    """
    msgs = src.messages(spark, root, ["guid", "ts_ms", "page_name"], columns=["received_at"])
    users = (msgs.where(F.col("guid").isNotNull() & F.col("ts_ms").isNotNull()).groupBy("guid")
             .agg(F.min("ts_ms").alias("start"), F.min(F.when(F.col("page_name").contains("Confirmation"), F.col("ts_ms"))).alias("booked_at")))
    until = load_table(spark, root, "ui_messages").agg(F.unix_millis(F.max("received_at"))).first()[0]
    length = F.greatest(F.coalesce("booked_at", F.lit(until)) - F.col("start"), F.lit(0))
    days = (users.groupBy(F.floor(length / DAY_MS).alias("day"))
            .agg(F.count("booked_at").alias("booked"), F.count_if(F.col("booked_at").isNull()).alias("still_open")))
    in_order = Window.orderBy("day")                    # a row for each day
    left = F.sum(F.col("booked") + F.col("still_open")).over(Window.orderBy(F.desc("day")))
    return (days.withColumn("at_risk", left)
            .select("day", "at_risk", "booked", "still_open",
                    F.product(1 - F.col("booked") / F.col("at_risk")).over(in_order).alias("share_unbooked")))


BOOKING_SURVIVAL_SQL = f"""
WITH {MESSAGES_CTE_SQL},
u AS (SELECT guid, min(ts_ms) AS start, min(ts_ms) FILTER (WHERE contains(page_name, 'Confirmation')) AS booked_at
      FROM msgs WHERE is_object AND guid IS NOT NULL AND ts_ms IS NOT NULL GROUP BY guid),
d AS (SELECT greatest(coalesce(booked_at, (SELECT epoch_ms(max(received_at)) FROM ui_messages)) - start, 0) // {DAY_MS} AS day,
        count(booked_at) AS booked, count(*) - count(booked_at) AS still_open FROM u GROUP BY 1),
r AS (SELECT *, sum(booked + still_open) OVER (ORDER BY day DESC) AS at_risk FROM d)
SELECT day, CAST(at_risk AS BIGINT) AS at_risk, booked, still_open, product(1 - booked / at_risk) OVER (ORDER BY day) AS share_unbooked FROM r
"""
