"""Traffic reporting: top pages, domain pivots, audience mix, heavy users and IPs,
approximate dashboards, retention and per-site user samples.

Approximate jobs use bounded-memory sketches (HyperLogLog++ for distinct
users, a frequent-items sketch for heavy hitters) so their cost stays
flat as the number of users or addresses grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voyagelog.functions.keys import seeded_md5
from voyagelog.functions.messages import (MESSAGES_CTE_SQL, country, is_bot, monday_of, site_id,
                                          utc_day)
from voyagelog.plans.conversions import UTC_DAY_SQL
from voyagelog.plans.navigation import timed_user_messages
from voyagelog.session import ensure_checkpoint_dir
from voyagelog.sources import archive as src


def top_pages_daily(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most viewed pages of each event day, with views and distinct users."""
    msgs = src.messages(spark, root, ["ts_ms", "page_name", "guid"], columns=[], distinct_lines=True)
    msgs = msgs.where(F.col("ts_ms").isNotNull() & F.col("page_name").isNotNull())
    per = (msgs.groupBy(utc_day(F.col("ts_ms")).alias("day"), "page_name")
           .agg(F.count(F.lit(1)).alias("views"), F.countDistinct("guid").alias("users")))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("views").desc(), F.col("page_name")))
    return (per.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int"), "page_name", "views", "users"))


TOP_PAGES_DAILY_SQL = f"""
WITH {MESSAGES_CTE_SQL},
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line ORDER BY file_path, line_no) AS rn
                     FROM msgs WHERE is_object AND ts_ms IS NOT NULL AND page_name IS NOT NULL) WHERE rn = 1),
p AS (SELECT {UTC_DAY_SQL} AS day, page_name, count(*) AS views, count(DISTINCT guid) AS users FROM d GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY views DESC, page_name) AS rank FROM p)
SELECT day, CAST(rank AS INTEGER) AS rank, page_name, views, users FROM r WHERE rank <= 10
"""

# Lines of business shown as their own pivot column.
PIVOT_DOMAINS = ("HOTEL", "AIR", "CAR", "PACKAGE")


def domain_daily_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Daily message volume with one column per line of business."""
    msgs = src.messages(spark, root, ["ts_ms", "domain"], columns=[])
    msgs = msgs.where(F.col("ts_ms").isNotNull())
    cols = [F.count_if(F.coalesce(F.col("domain") == d, F.lit(False))).cast("bigint").alias(d.lower())
            for d in PIVOT_DOMAINS]
    known = F.coalesce(F.col("domain").isin(*PIVOT_DOMAINS), F.lit(False))
    return (msgs.groupBy(utc_day(F.col("ts_ms")).alias("day"))
            .agg(*cols, F.count_if(~known).cast("bigint").alias("other"), F.count(F.lit(1)).alias("total")))


DOMAIN_DAILY_PIVOT_SQL = f"""
WITH {MESSAGES_CTE_SQL},
m AS (SELECT {UTC_DAY_SQL} AS day, json_extract_string(line, '$.domain') AS domain
      FROM msgs WHERE is_object AND ts_ms IS NOT NULL)
SELECT day, count(*) FILTER (WHERE domain = 'HOTEL') AS hotel, count(*) FILTER (WHERE domain = 'AIR') AS air,
  count(*) FILTER (WHERE domain = 'CAR') AS car, count(*) FILTER (WHERE domain = 'PACKAGE') AS package,
  count(*) FILTER (WHERE domain IS NULL OR domain NOT IN ('HOTEL', 'AIR', 'CAR', 'PACKAGE')) AS other,
  count(*) AS total
FROM m GROUP BY day
"""


def audience_mix(spark: SparkSession, root: str) -> DataFrame:
    """Messages, users and bot share per device channel, operating system and country."""
    msgs = src.messages(spark, root, ["channel_type", "os", "coords_raw", "guid", "bot_raw"], columns=[])
    rows = msgs.select(F.col("channel_type"), "os", country(F.col("coords_raw")).alias("country"), "guid",
                       F.coalesce(is_bot(F.col("bot_raw")), F.lit(False)).alias("bot"))
    return (rows.groupBy("channel_type", "os", "country")
            .agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("guid").alias("users"),
                 (F.count_if("bot") / F.count(F.lit(1))).alias("bot_share")))


AUDIENCE_MIX_SQL = f"""
WITH {MESSAGES_CTE_SQL},
m AS (SELECT json_extract_string(line, '$.context.channelType') AS channel_type,
        json_extract_string(line, '$.context.clientInfo.os') AS os,
        json_extract_string(line, '$.context.clientInfo.coords.country') AS country, guid,
        coalesce(json_extract(line, '$.context.clientInfo.requestMadeByBot') = 'true'::JSON, false) AS bot
      FROM msgs WHERE is_object)
SELECT channel_type, os, country, count(*) AS messages, count(DISTINCT guid) AS users,
  count(*) FILTER (WHERE bot) / count(*) AS bot_share
FROM m GROUP BY 1, 2, 3
"""


def heavy_users(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` users with the most messages, with share, bot messages, IPs and sessions."""
    msgs = src.messages(spark, root, ["guid", "bot_raw", "ip", "session_id"], columns=[])
    msgs = msgs.where(F.col("guid").isNotNull())
    per = (msgs.groupBy("guid")
           .agg(F.count(F.lit(1)).alias("messages"),
                F.count_if(F.coalesce(is_bot(F.col("bot_raw")), F.lit(False))).cast("bigint").alias("bot_messages"),
                F.countDistinct("ip").alias("ips"), F.countDistinct("session_id").alias("sessions")))
    # The per-user table feeds both the top-k and the grand total: written once to the
    # checkpoint folder so the archive is parsed once.
    ensure_checkpoint_dir(spark)
    per = per.checkpoint()
    total = per.select(F.sum("messages"))
    top = per.orderBy(F.col("messages").desc(), F.col("guid")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("messages").desc(), F.col("guid")))
    return top.select(rank.cast("int").alias("rank"), "guid", "messages",
                      (F.col("messages") / total.scalar()).alias("share"), "bot_messages", "ips", "sessions")


HEAVY_USERS_SQL = f"""
WITH {MESSAGES_CTE_SQL},
m AS (SELECT guid, ip, json_extract_string(line, '$.context.sessionId') AS sid,
        coalesce(json_extract(line, '$.context.clientInfo.requestMadeByBot') = 'true'::JSON, false) AS bot
      FROM msgs WHERE is_object AND guid IS NOT NULL),
p AS (SELECT guid, count(*) AS messages, count(*) FILTER (WHERE bot) AS bot_messages, count(DISTINCT ip) AS ips,
        count(DISTINCT sid) AS sessions FROM m GROUP BY guid),
r AS (SELECT *, row_number() OVER (ORDER BY messages DESC, guid) AS rank FROM p)
SELECT CAST(rank AS INTEGER) AS rank, guid, messages, messages / (SELECT count(*) FROM m) AS share,
  bot_messages, ips, sessions FROM r WHERE rank <= 100
"""


def client_ip_profile(spark: SparkSession, root: str, shared_users: int = 5) -> DataFrame:
    """Per client IP: messages, distinct users, bot messages, and whether many users share it."""
    msgs = src.messages(spark, root, ["ip", "guid", "bot_raw"], columns=[])
    msgs = msgs.where(F.col("ip").isNotNull())
    return (msgs.groupBy("ip")
            .agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("guid").alias("users"),
                 F.count_if(F.coalesce(is_bot(F.col("bot_raw")), F.lit(False))).cast("bigint").alias("bot_messages"))
            .withColumn("shared", F.col("users") >= shared_users))


CLIENT_IP_PROFILE_SQL = f"""
WITH {MESSAGES_CTE_SQL},
m AS (SELECT ip, guid,
        coalesce(json_extract(line, '$.context.clientInfo.requestMadeByBot') = 'true'::JSON, false) AS bot
      FROM msgs WHERE is_object AND ip IS NOT NULL)
SELECT ip, count(*) AS messages, count(DISTINCT guid) AS users, count(*) FILTER (WHERE bot) AS bot_messages,
  count(DISTINCT guid) >= 5 AS shared
FROM m GROUP BY ip
"""


# ------------------------------------------------------------------ approximate dashboards

def approx_daily_users(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per event day and site (HyperLogLog++, duplicate-insensitive)."""
    msgs = timed_user_messages(spark, root, ["site_raw"])
    return (msgs.groupBy(utc_day(F.col("ts_ms")).alias("day"), site_id(F.col("site_raw")).alias("site_id"))
            .agg(F.approx_count_distinct("guid", rsd).cast("double").alias("users_est")))


def approx_heavy_ips(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Client IPs carrying at least ``threshold`` of all traffic, found in one pass and bounded memory.

    Spark's frequent-items sketch counts no address too low, and none too high by more than
    a small part of ``threshold``, as it tracks a hundred times more addresses than can reach it.
    """
    msgs = src.messages(spark, root, ["ip"], columns=[]).where(F.col("ip").isNotNull())
    most = int(2 / threshold)
    found = msgs.agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(ip, {most}, {50 * most})").alias("top"))
    share = F.col("messages") / F.col("total")
    return (found.select("total", F.inline("top").alias("ip", "messages")).where(share >= threshold)
            .select("ip", F.col("messages").cast("double").alias("messages_est"), share.alias("share_est")))


def retention_by_first_week(spark: SparkSession, root: str) -> DataFrame:
    """Users by first-seen week and how many return in each later week (zeros included)."""
    msgs = timed_user_messages(spark, root)
    weeks = msgs.select("guid", monday_of(utc_day(F.col("ts_ms"))).alias("week")).distinct()
    first = weeks.groupBy("guid").agg(F.min("week").alias("first_week"))
    active = (weeks.join(first, "guid")
              .select("first_week", (F.datediff("week", "first_week") / 7).cast("int").alias("weeks_after"), "guid")
              .groupBy("first_week", "weeks_after").agg(F.count(F.lit(1)).alias("users")))
    cohorts = first.groupBy("first_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_week = weeks.select(F.max("week"))
    grid = cohorts.select("first_week", "cohort_size", F.explode(F.sequence(
        F.lit(0), (F.datediff(last_week.scalar(), F.col("first_week")) / 7).cast("int"))).alias("weeks_after"))
    return (grid.join(active, ["first_week", "weeks_after"], "left")
            .select("first_week", "weeks_after", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
                    "cohort_size"))


RETENTION_BY_FIRST_WEEK_SQL = f"""
WITH {MESSAGES_CTE_SQL},
w AS (SELECT DISTINCT guid, {UTC_DAY_SQL} - CAST((isodow({UTC_DAY_SQL}) - 1) AS INTEGER) AS week
      FROM msgs WHERE is_object AND guid IS NOT NULL AND ts_ms IS NOT NULL),
f AS (SELECT guid, min(week) AS first_week FROM w GROUP BY guid),
c AS (SELECT first_week, count(*) AS cohort_size FROM f GROUP BY first_week),
g AS (SELECT first_week, cohort_size,
        unnest(range(0, CAST(((SELECT max(week) FROM w) - first_week) / 7 AS INTEGER) + 1)) AS weeks_after FROM c),
a AS (SELECT f.first_week, CAST((w.week - f.first_week) / 7 AS INTEGER) AS weeks_after, count(*) AS users
      FROM w JOIN f ON w.guid = f.guid GROUP BY 1, 2)
SELECT g.first_week, CAST(g.weeks_after AS INTEGER) AS weeks_after, coalesce(a.users, 0) AS users, cohort_size
FROM g LEFT JOIN a ON g.first_week = a.first_week AND g.weeks_after = a.weeks_after
"""


def stratified_user_sample(spark: SparkSession, root: str, n: int = 20, seed: int = 0) -> DataFrame:
    """A reproducible ``n`` users per site: smallest seeded MD5 of the GUID, ties by GUID."""
    msgs = src.messages(spark, root, ["site_raw", "guid"], columns=[])
    pairs = (msgs.select(site_id(F.col("site_raw")).alias("site_id"), "guid")
             .where(F.col("site_id").isNotNull() & F.col("guid").isNotNull()).distinct())
    order = Window.partitionBy("site_id").orderBy(seeded_md5(seed, "guid"), F.col("guid"))
    return (pairs.withColumn("pick", F.row_number().over(order)).where(F.col("pick") <= n)
            .select("site_id", "guid", F.col("pick").cast("int")))


STRATIFIED_USER_SAMPLE_SQL = f"""
WITH {MESSAGES_CTE_SQL},
p AS (SELECT DISTINCT TRY_CAST(json_extract_string(line, '$.context.site.siteId') AS BIGINT) AS site_id, guid
      FROM msgs WHERE is_object),
r AS (SELECT site_id, guid, row_number() OVER (PARTITION BY site_id ORDER BY md5('0:' || guid), guid) AS pick
      FROM p WHERE site_id IS NOT NULL AND guid IS NOT NULL)
SELECT site_id, guid, CAST(pick AS INTEGER) AS pick FROM r WHERE pick <= 20
"""

APPROX_DAILY_USERS_EXACT_SQL = f"""
WITH {MESSAGES_CTE_SQL}
SELECT {UTC_DAY_SQL} AS day, TRY_CAST(json_extract_string(line, '$.context.site.siteId') AS BIGINT) AS site_id,
  count(DISTINCT guid) AS users
FROM msgs WHERE is_object AND guid IS NOT NULL AND ts_ms IS NOT NULL GROUP BY 1, 2
"""


# ------------------------------------------------------------------ active users

#: Calendar days that each measure of the audience looks back, its own day included.
ACTIVE_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}


def rolling_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and monthly active users of every day with a message, and the share of daily in monthly ones.

    A user's active day counts from that day until the window has passed or the next
    active day takes over. So each adds one start and one end per measure, and running
    totals over one row per day give the number of distinct users, without repeating a
    user for every day of a window.
    """
    msgs = src.messages(spark, root, ["guid", "ts_ms"], columns=[])
    active = (msgs.select("guid", utc_day(F.col("ts_ms")).alias("day"))
              .where(F.col("guid").isNotNull() & F.col("day").isNotNull()).distinct())
    following = F.lead("day").over(Window.partitionBy("guid").orderBy("day"))

    def change(day, users: dict[str, int]):
        return F.struct(day.alias("day"), *(F.lit(users.get(m, 0)).alias(m) for m in ACTIVE_WINDOWS))

    ends = [change(F.least("following", F.date_add("start", n)), {m: -1}) for m, n in ACTIVE_WINDOWS.items()]
    starts = change(F.col("start"), dict.fromkeys(ACTIVE_WINDOWS, 1))
    changes = (active.select(F.col("day").alias("start"), following.alias("following"))
               .select(F.inline(F.array(starts, *ends)))
               .groupBy("day").agg(*(F.sum(m).alias(m) for m in ACTIVE_WINDOWS)))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)   # one row per day
    totals = changes.select("day", *(F.sum(m).over(so_far).alias(m) for m in ACTIVE_WINDOWS)).where(F.col("dau") > 0)
    return totals.select("*", (F.col("dau") / F.col("mau")).alias("stickiness"))


ROLLING_ACTIVE_USERS_SQL = f"""
WITH {MESSAGES_CTE_SQL},
a AS (SELECT DISTINCT guid, {UTC_DAY_SQL} AS day FROM msgs WHERE is_object AND guid IS NOT NULL
      AND ts_ms BETWEEN -62135596800000 AND 253402300799999),
d AS (SELECT DISTINCT day FROM a),
n AS (
  SELECT d.day, count(DISTINCT guid) FILTER (WHERE a.day = d.day) AS dau,
    count(DISTINCT guid) FILTER (WHERE a.day > d.day - 7) AS wau, count(DISTINCT guid) AS mau
  FROM d JOIN a ON a.day <= d.day AND a.day > d.day - 30 GROUP BY d.day
)
SELECT day, dau, wau, mau, dau / mau AS stickiness FROM n
"""
