"""Navigation jobs: sessions, page transitions, dwell times, timelines, paths to booking.

Design notes:

* Whole-session facts (first page, last page, booked, time range) are plain
  aggregates (``min_by``/``max_by`` over a ``(ts_ms, line)`` key), so Spark
  combines them map-side and a very active session never has to sit in one
  buffer.
* Consecutive-message facts (transitions, dwell, trigrams) use ``lead`` over a
  session window ordered by ``(ts_ms, line)``.
* Bounded per-key views (last k events, top pages) filter on ``row_number``,
  which Spark plans as a partial group limit before the shuffle.
* Idle-gap sessions use ``session_window``: a message within the gap of the
  previous one (the gap itself included) extends the session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voyagelog.functions.messages import MESSAGES_CTE_SQL, is_confirmation
from voyagelog.operators.ordering import positions, with_following
from voyagelog.operators.paths import count_paths, join_steps, number_steps, path_per_key, rank_by_count
from voyagelog.session import ensure_checkpoint_dir
from voyagelog.sources import archive as src

SESSION_GAP_MS = 1_800_000


def _order_key() -> Column:
    return F.struct("ts_ms", "line")


def session_messages(spark: SparkSession, root: str, fields=(), need_page: bool = False,
                     distinct_lines: bool = True) -> DataFrame:
    """One-object messages with non-null session id and ts_ms (page name too if asked)."""
    wanted = list(dict.fromkeys(["session_id", "ts_ms", "page_name", *fields]))
    msgs = src.messages(spark, root, wanted, columns=[], distinct_lines=distinct_lines)
    msgs = msgs.where(F.col("session_id").isNotNull() & F.col("ts_ms").isNotNull())
    if need_page:
        msgs = msgs.where(F.col("page_name").isNotNull())
    return msgs


def timed_user_messages(spark: SparkSession, root: str, fields=(), distinct_lines: bool = False,
                        columns=()) -> DataFrame:
    """One-object messages with non-null guid and ts_ms."""
    wanted = list(dict.fromkeys(["guid", "ts_ms", *fields]))
    msgs = src.messages(spark, root, wanted, columns=list(columns), distinct_lines=distinct_lines)
    return msgs.where(F.col("guid").isNotNull() & F.col("ts_ms").isNotNull())


# ------------------------------------------------------------------ session summaries

def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per client session id: user, time range, size, distinct pages, booked, entry domain."""
    msgs = session_messages(spark, root, ["guid", "domain"])
    return (msgs.groupBy("session_id")
            .agg(F.min("guid").alias("guid"), F.min("ts_ms").alias("start_ts"), F.max("ts_ms").alias("end_ts"),
                 F.count(F.lit(1)).alias("n_messages"), F.countDistinct("page_name").alias("n_pages"),
                 F.max(is_confirmation(F.col("page_name"))).alias("converted"),
                 F.min_by("domain", _order_key()).alias("domain")))


SESSION_MSGS_CTE_SQL = """
smsgs AS (
  SELECT *, json_extract_string(line, '$.context.sessionId') AS session_id,
         json_extract_string(line, '$.domain') AS domain
  FROM (SELECT *, row_number() OVER (PARTITION BY line ORDER BY file_path, line_no) AS rn
        FROM msgs WHERE is_object)
  WHERE rn = 1 AND json_extract_string(line, '$.context.sessionId') IS NOT NULL AND ts_ms IS NOT NULL
)"""

SESSION_SUMMARY_SQL = f"""
WITH {MESSAGES_CTE_SQL}, {SESSION_MSGS_CTE_SQL}
SELECT session_id, min(guid) AS guid, min(ts_ms) AS start_ts, max(ts_ms) AS end_ts, count(*) AS n_messages,
  count(DISTINCT page_name) AS n_pages, bool_or(coalesce(contains(page_name, 'Confirmation'), false)) AS converted,
  (arg_min({{'v': domain}}, (ts_ms, line))).v AS domain
FROM smsgs GROUP BY session_id
"""


def gap_sessions(spark: SparkSession, root: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per-user sessions cut after ``gap_ms`` of inactivity, numbered in time order.

    A message ends a session when the user's next message is more than
    ``gap_ms`` later (or there is none). Positions, a running count of
    confirmation messages and each message's successor come from the
    hour-split ordering operators, so a very active user is spread over many
    tasks; only the session-end rows (one per session) are ordered per user.
    """
    msgs = timed_user_messages(spark, root, ["page_name"], distinct_lines=True)
    msgs = msgs.select("guid", "ts_ms", "line", is_confirmation(F.col("page_name")).cast("bigint").alias("conf"))
    steps = positions(msgs, "guid", name="pos", running={"conf_upto": "conf"}, following=["ts_ms"],
                      forget=["line"])
    ends = steps.where(F.col("ts_ms_next").isNull() | (F.col("ts_ms_next") - F.col("ts_ms") > gap_ms))
    firsts = steps.where(F.col("pos") == 1).select("guid", F.col("ts_ms").alias("first_ts"))
    w = Window.partitionBy("guid").orderBy("pos")
    sessions = ends.join(firsts, "guid").select(
        "guid", F.row_number().over(w).cast("bigint").alias("session_no"),
        F.coalesce(F.lag("ts_ms_next").over(w), F.col("first_ts")).alias("start_ts"),
        F.col("ts_ms").alias("end_ts"),
        (F.col("pos") - F.coalesce(F.lag("pos").over(w), F.lit(0))).alias("n_messages"),
        (F.col("conf_upto") - F.coalesce(F.lag("conf_upto").over(w), F.lit(0)) > 0).alias("converted"))
    return sessions


GAP_SESSIONS_SQL = f"""
WITH {MESSAGES_CTE_SQL},
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line ORDER BY file_path, line_no) AS rn
                     FROM msgs WHERE is_object AND guid IS NOT NULL AND ts_ms IS NOT NULL) WHERE rn = 1),
g AS (SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY guid ORDER BY ts_ms, line) <= 1800000
                     THEN 0 ELSE 1 END AS new_session FROM d),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY guid ORDER BY ts_ms, line
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g)
SELECT guid, CAST(session_no AS BIGINT) AS session_no, min(ts_ms) AS start_ts, max(ts_ms) AS end_ts,
  count(*) AS n_messages, bool_or(coalesce(contains(page_name, 'Confirmation'), false)) AS converted
FROM s GROUP BY guid, session_no
"""


def abandoned_checkouts(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that reached a checkout page but never a booking confirmation."""
    msgs = session_messages(spark, root, ["guid", "domain"], distinct_lines=False)
    checkout = F.coalesce(F.col("page_name").contains("Checkout"), F.lit(False))
    last_checkout = F.max(F.when(checkout, F.struct("ts_ms", "line", "page_name", "domain")))
    sessions = (msgs.groupBy("session_id")
                .agg(F.min("guid").alias("guid"), last_checkout.alias("c"),
                     F.max(is_confirmation(F.col("page_name"))).alias("booked")))
    return (sessions.where(F.col("c").isNotNull() & ~F.col("booked"))
            .select("session_id", "guid", F.col("c.page_name").alias("last_checkout_page"),
                    F.col("c.ts_ms").alias("last_checkout_ts"), F.col("c.domain").alias("domain")))


ABANDONED_CHECKOUTS_SQL = f"""
WITH {MESSAGES_CTE_SQL},
m AS (SELECT *, json_extract_string(line, '$.context.sessionId') AS session_id,
             json_extract_string(line, '$.domain') AS domain
      FROM msgs WHERE is_object AND ts_ms IS NOT NULL AND json_extract_string(line, '$.context.sessionId') IS NOT NULL),
s AS (
  SELECT session_id, min(guid) AS guid,
    arg_max(page_name, (ts_ms, line)) FILTER (WHERE contains(page_name, 'Checkout')) AS last_checkout_page,
    max(ts_ms) FILTER (WHERE contains(page_name, 'Checkout')) AS last_checkout_ts,
    (arg_max({{'v': domain}}, (ts_ms, line)) FILTER (WHERE contains(page_name, 'Checkout'))).v AS domain,
    bool_or(coalesce(contains(page_name, 'Checkout'), false)) AS has_checkout,
    bool_or(coalesce(contains(page_name, 'Confirmation'), false)) AS booked
  FROM m GROUP BY session_id
)
SELECT session_id, guid, last_checkout_page, last_checkout_ts, domain FROM s WHERE has_checkout AND NOT booked
"""


def landing_exit_pages(spark: SparkSession, root: str) -> DataFrame:
    """Per page: sessions starting and ending on it, and bookings among them."""
    msgs = session_messages(spark, root, need_page=True)
    sessions = (msgs.groupBy("session_id")
                .agg(F.min_by("page_name", _order_key()).alias("first_page"),
                     F.max_by("page_name", _order_key()).alias("last_page"),
                     F.max(is_confirmation(F.col("page_name"))).alias("booked")))
    ends = sessions.select(F.explode(F.array(
        F.struct(F.col("first_page").alias("page_name"), F.lit(True).alias("landing"), "booked"),
        F.struct(F.col("last_page").alias("page_name"), F.lit(False).alias("landing"), "booked"))).alias("e")) \
        .select("e.*")
    return (ends.groupBy("page_name")
            .agg(F.count_if("landing").cast("bigint").alias("landings"),
                 F.count_if(F.col("landing") & F.col("booked")).cast("bigint").alias("landing_conversions"),
                 F.count_if(~F.col("landing")).cast("bigint").alias("exits"),
                 F.count_if(~F.col("landing") & ~F.col("booked")).cast("bigint").alias("exit_without_booking")))


LANDING_EXIT_PAGES_SQL = f"""
WITH {MESSAGES_CTE_SQL}, {SESSION_MSGS_CTE_SQL},
s AS (
  SELECT session_id, arg_min(page_name, (ts_ms, line)) AS first_page, arg_max(page_name, (ts_ms, line)) AS last_page,
    bool_or(contains(page_name, 'Confirmation')) AS booked
  FROM smsgs WHERE page_name IS NOT NULL GROUP BY session_id
),
e AS (SELECT first_page AS page_name, true AS landing, booked FROM s
      UNION ALL SELECT last_page, false, booked FROM s)
SELECT page_name, count(*) FILTER (WHERE landing) AS landings,
  count(*) FILTER (WHERE landing AND booked) AS landing_conversions,
  count(*) FILTER (WHERE NOT landing) AS exits, count(*) FILTER (WHERE NOT landing AND NOT booked) AS exit_without_booking
FROM e GROUP BY page_name
"""


# ------------------------------------------------------------------ transitions

def page_steps(spark: SparkSession, root: str, extra=(), need_guid: bool = False,
               two_ahead: bool = False) -> DataFrame:
    """Session messages with a page name, with the next page and next time in the session.

    With ``need_guid`` only messages carrying a user GUID take part in the
    sequence. Followers come from :func:`voyagelog.operators.ordering.with_following`,
    so a very long session is spread over many tasks.
    """
    msgs = session_messages(spark, root, extra, need_page=True)
    if need_guid:
        msgs = msgs.where(F.col("guid").isNotNull())
    steps = with_following(msgs.select("session_id", "ts_ms", "line", "page_name", *extra), "session_id",
                           ["page_name", "ts_ms"], forget=["line"])
    return steps.select("session_id", "ts_ms", "page_name", *extra,
                        F.col("page_name_next").alias("next_page"), F.col("ts_ms_next").alias("next_ts"),
                        F.col("page_name_next2").alias("next_page2"))


def transitions(spark: SparkSession, root: str, need_guid: bool = False) -> DataFrame:
    """``session_id, from_page, to_page`` for every consecutive pair in a session."""
    steps = page_steps(spark, root, ("guid",) if need_guid else (), need_guid)
    return (steps.where(F.col("next_page").isNotNull())
            .select("session_id", F.col("page_name").alias("from_page"), F.col("next_page").alias("to_page")))


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Transition counts between consecutive pages of users' sessions, with distinct sessions."""
    return (transitions(spark, root, need_guid=True).groupBy("from_page", "to_page")
            .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("session_id").alias("n_sessions")))


TRANSITIONS_CTE_SQL = """
t AS (
  SELECT session_id, page_name AS from_page,
    lead(page_name) OVER (PARTITION BY session_id ORDER BY ts_ms, line) AS to_page
  FROM smsgs WHERE page_name IS NOT NULL AND guid IS NOT NULL
)"""

PAGE_TRANSITIONS_SQL = f"""
WITH {MESSAGES_CTE_SQL}, {SESSION_MSGS_CTE_SQL},
t AS (
  SELECT session_id, page_name AS from_page,
    lead(page_name) OVER (PARTITION BY session_id ORDER BY ts_ms, line) AS to_page
  FROM smsgs WHERE page_name IS NOT NULL AND guid IS NOT NULL
)
SELECT from_page, to_page, count(*) AS n, count(DISTINCT session_id) AS n_sessions
FROM t WHERE to_page IS NOT NULL GROUP BY from_page, to_page
"""


def next_page_top(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """For each page, the ``k`` most frequent next pages with their share of departures.

    Transitions are those of :func:`page_transitions` (messages with a user GUID).
    """
    steps = page_steps(spark, root, ("guid",), need_guid=True)
    pairs = (steps.where(F.col("next_page").isNotNull())
             .groupBy(F.col("page_name").alias("from_page"), F.col("next_page").alias("to_page"))
             .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("from_page")
    ranked = pairs.select("from_page", "to_page", "n",
                          F.sum("n").over(w).alias("total"),
                          F.row_number().over(w.orderBy(F.col("n").desc(), F.col("to_page"))).alias("rank"))
    return (ranked.where(F.col("rank") <= k)
            .select("from_page", F.col("rank").cast("int"), "to_page", "n", (F.col("n") / F.col("total")).alias("share")))


NEXT_PAGE_TOP_SQL = f"""
WITH {MESSAGES_CTE_SQL}, {SESSION_MSGS_CTE_SQL}, {TRANSITIONS_CTE_SQL},
p AS (SELECT from_page, to_page, count(*) AS n FROM t WHERE to_page IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, sum(n) OVER (PARTITION BY from_page) AS total,
             row_number() OVER (PARTITION BY from_page ORDER BY n DESC, to_page) AS rank FROM p)
SELECT from_page, CAST(rank AS INTEGER) AS rank, to_page, n, n / total AS share FROM r WHERE rank <= 3
"""


def dwell_times(spark: SparkSession, root: str) -> DataFrame:
    """``page_name, dwell_ms``: time to the next message in the same session."""
    steps = page_steps(spark, root)
    return (steps.where(F.col("next_ts").isNotNull())
            .select("page_name", (F.col("next_ts") - F.col("ts_ms")).alias("dwell_ms")))


def page_dwell_time(spark: SparkSession, root: str) -> DataFrame:
    """Per page: dwell count, mean, lower median and maximum.

    Visits are counted by dwell and gathered by second (at most 1,000 dwells each). The
    median is looked up in running totals over a page's seconds, so that a busy page
    costs no more than its dwells differ.
    """
    by_second = (dwell_times(spark, root).groupBy("page_name", "dwell_ms").agg(F.count(F.lit(1)).alias("visits"))
                 .groupBy("page_name", F.floor(F.col("dwell_ms") / 1000).alias("second"))
                 .agg(F.sum("visits").alias("in_second"), F.sum(F.col("dwell_ms") * F.col("visits").cast("double")).alias("total"),
                      F.max("dwell_ms").alias("longest"), F.sort_array(F.collect_list(F.struct("dwell_ms", "visits"))).alias("dwells")))
    page = Window.partitionBy("page_name")
    n = F.sum("in_second").over(page)
    before = F.sum("in_second").over(page.orderBy("second")) - F.col("in_second")
    seconds = by_second.select("page_name", "in_second", "dwells", n.alias("n"), (F.sum("total").over(page) / n).alias("mean_ms"),
                               F.max("longest").over(page).alias("max_ms"), (F.ceil(n / 2) - before).alias("rank"))
    start = F.struct(F.col("rank").alias("left"), F.lit(None).cast("bigint").alias("dwell_ms"))
    median = F.aggregate("dwells", start, lambda a, d: F.when(a["left"] > 0, F.struct(
        (a["left"] - d["visits"]).alias("left"), d["dwell_ms"].alias("dwell_ms"))).otherwise(a), lambda a: a["dwell_ms"])
    return (seconds.where((F.col("rank") > 0) & (F.col("rank") <= F.col("in_second")))
            .select("page_name", "n", "mean_ms", median.alias("median_ms"), "max_ms"))


DWELL_CTE_SQL = """
dw AS (
  SELECT page_name, lead(ts_ms) OVER (PARTITION BY session_id ORDER BY ts_ms, line) - ts_ms AS dwell_ms
  FROM smsgs WHERE page_name IS NOT NULL
)"""

PAGE_DWELL_TIME_SQL = f"""
WITH {MESSAGES_CTE_SQL}, {SESSION_MSGS_CTE_SQL}, {DWELL_CTE_SQL}
SELECT page_name, count(*) AS n, avg(dwell_ms) AS mean_ms, quantile_disc(dwell_ms, 0.5) AS median_ms,
  max(dwell_ms) AS max_ms
FROM dw WHERE dwell_ms IS NOT NULL GROUP BY page_name
"""


def approx_dwell_quantiles(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Per page: exact dwell count and approximate p50/p90/p99 in one pass.

    ``percentile_approx`` keeps a bounded sketch per page; with ``accuracy``
    1000 the rank error is at most n/1000.
    """
    q = F.percentile_approx("dwell_ms", [0.5, 0.9, 0.99], accuracy)
    return (dwell_times(spark, root).groupBy("page_name")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("page_name", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def frequent_page_trigrams(spark: SparkSession, root: str, min_sessions: int = 20) -> DataFrame:
    """Three consecutive page names found in at least ``min_sessions`` sessions."""
    steps = page_steps(spark, root, two_ahead=True)
    grams = steps.where(F.col("next_page2").isNotNull()).select(
        "session_id", F.col("page_name").alias("page1"), F.col("next_page").alias("page2"),
        F.col("next_page2").alias("page3"))
    return (grams.groupBy("page1", "page2", "page3")
            .agg(F.countDistinct("session_id").alias("n_sessions"), F.count(F.lit(1)).alias("n"))
            .where(F.col("n_sessions") >= min_sessions))


FREQUENT_PAGE_TRIGRAMS_SQL = f"""
WITH {MESSAGES_CTE_SQL}, {SESSION_MSGS_CTE_SQL},
g AS (
  SELECT session_id, page_name AS page1,
    lead(page_name) OVER (PARTITION BY session_id ORDER BY ts_ms, line) AS page2,
    lead(page_name, 2) OVER (PARTITION BY session_id ORDER BY ts_ms, line) AS page3
  FROM smsgs WHERE page_name IS NOT NULL
)
SELECT page1, page2, page3, count(DISTINCT session_id) AS n_sessions, count(*) AS n
FROM g WHERE page3 IS NOT NULL GROUP BY 1, 2, 3 HAVING count(DISTINCT session_id) >= 20
"""


# ------------------------------------------------------------------ per-user views

def ordered_user_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every user's messages in time order (ties by text) with a 1-based step."""
    msgs = timed_user_messages(spark, root, ["page_name"])
    return positions(msgs, "guid", name="step").select("guid", "step", "ts_ms", "page_name", "line")


ORDERED_USER_TIMELINE_SQL = f"""
WITH {MESSAGES_CTE_SQL}
SELECT guid, row_number() OVER (PARTITION BY guid ORDER BY ts_ms, line) AS step, ts_ms, page_name, line
FROM msgs WHERE is_object AND guid IS NOT NULL AND ts_ms IS NOT NULL
"""


def last_events_per_user(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each user's ``k`` most recent messages; a partial per-user limit runs before the shuffle."""
    msgs = timed_user_messages(spark, root, ["page_name"])
    ranked = number_steps(msgs, "guid", ("ts_ms", "line"), "recency", descending=True)
    return (ranked.where(F.col("recency") <= k)
            .select("guid", F.col("recency").cast("int"), "ts_ms", "page_name", "line"))


LAST_EVENTS_PER_USER_SQL = f"""
WITH {MESSAGES_CTE_SQL},
r AS (SELECT guid, CAST(row_number() OVER (PARTITION BY guid ORDER BY ts_ms DESC, line DESC) AS INTEGER) AS recency,
             ts_ms, page_name, line
      FROM msgs WHERE is_object AND guid IS NOT NULL AND ts_ms IS NOT NULL)
SELECT * FROM r WHERE recency <= 5
"""


def buyer_prefix(msgs: DataFrame, keep: int) -> DataFrame:
    """For each buyer, the confirmation row and the ``keep`` rows just before it.

    ``msgs`` holds one-object messages with guid and ts_ms (repeats kept). The
    first confirmation per user is an aggregate; the rows before it are a
    bounded top-k per user, so no whole history is held at once. Output:
    ``guid, pos`` (0 = the confirmation, 1 = the row before it, ...) plus the
    message columns.
    """
    key = F.struct("ts_ms", "line")
    first = (msgs.where(is_confirmation(F.col("page_name")))
             .groupBy("guid").agg(F.min(key).alias("first_conf")))
    conf_rows = (msgs.join(first, "guid")
                 .where(key == F.col("first_conf"))
                 .withColumn("pos", F.row_number().over(Window.partitionBy("guid").orderBy("line")) - 1)
                 .where(F.col("pos") == 0))
    before = msgs.join(first, "guid").where(key < F.col("first_conf"))
    before = number_steps(before, "guid", ("ts_ms", "line"), "pos", descending=True).where(F.col("pos") <= keep)
    return conf_rows.unionByName(before)


def short_page_paths(spark: SparkSession, root: str) -> DataFrame:
    """Rank the last three pages each buyer saw up to and including the first confirmation."""
    msgs = timed_user_messages(spark, root, ["page_name"])
    rows = buyer_prefix(msgs, 2)
    paths = (rows.groupBy("guid")
             .agg(F.sort_array(F.collect_list(F.struct(F.col("pos").alias("p"), "page_name")), asc=False)
                  .alias("steps"))
             .select(join_steps(F.transform("steps", lambda s: s.getField("page_name")), " > ").alias("path")))
    return paths.groupBy("path").agg(F.count(F.lit(1)).alias("n")).select("n", "path") \
        .orderBy(F.col("n").desc(), F.col("path"))


SHORT_PAGE_PATHS_SQL = f"""
WITH {MESSAGES_CTE_SQL},
m AS (SELECT guid, page_name, row_number() OVER (PARTITION BY guid ORDER BY ts_ms, line) AS pos,
             coalesce(contains(page_name, 'Confirmation'), false) AS conf
      FROM msgs WHERE is_object AND guid IS NOT NULL AND ts_ms IS NOT NULL),
f AS (SELECT guid, min(pos) AS fp FROM m WHERE conf GROUP BY guid),
p AS (SELECT m.guid, string_agg(coalesce(page_name, ''), ' > ' ORDER BY pos) AS path
      FROM m JOIN f ON m.guid = f.guid WHERE pos BETWEEN fp - 2 AND fp GROUP BY m.guid)
SELECT count(*) AS n, path FROM p GROUP BY path
"""


def session_paths_to_booking(spark: SparkSession, root: str, sep: str = " > ") -> DataFrame:
    """Rank the page paths of booking sessions, from landing up to the first confirmation.

    The first confirmation of a session is an aggregate; the pages up to it
    are gathered per session in time order (ties by text) and identical paths
    are counted.
    """
    msgs = session_messages(spark, root, need_page=True)
    key = F.struct("ts_ms", "line")
    first = (msgs.where(is_confirmation(F.col("page_name")))
             .groupBy("session_id").agg(F.min(key).alias("first_conf")))
    upto = msgs.join(first, "session_id").where(key <= F.col("first_conf"))
    paths = path_per_key(upto, "session_id", "page_name", sep)
    return rank_by_count(count_paths(paths))


SESSION_PATHS_TO_BOOKING_SQL = f"""
WITH {MESSAGES_CTE_SQL}, {SESSION_MSGS_CTE_SQL},
p AS (SELECT * FROM smsgs WHERE page_name IS NOT NULL),
f AS (SELECT session_id, min((ts_ms, line)) AS fc FROM p WHERE contains(page_name, 'Confirmation') GROUP BY session_id),
u AS (SELECT p.* FROM p JOIN f ON p.session_id = f.session_id WHERE (p.ts_ms, p.line) <= f.fc),
paths AS (SELECT session_id, string_agg(page_name, ' > ' ORDER BY ts_ms, line) AS path FROM u GROUP BY session_id)
SELECT count(*) AS n, path FROM paths GROUP BY path
"""


def channel_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Credit each buyer's first booking to the channel of its first and its last prior message."""
    msgs = timed_user_messages(spark, root, ["page_name", "marketing_channel"])
    key = F.struct("ts_ms", "line")
    first = (msgs.where(is_confirmation(F.col("page_name")))
             .groupBy("guid").agg(F.min(F.struct("ts_ms", "line", "marketing_channel")).alias("conf")))
    joined = msgs.join(first, "guid")
    per_buyer = joined.groupBy("guid").agg(
        F.min_by("marketing_channel", key).alias("first_channel"),
        F.max(F.when(key < F.struct(F.col("conf.ts_ms"), F.col("conf.line")),
                     F.struct("ts_ms", "line", "marketing_channel"))).alias("prev"),
        F.first("conf").alias("conf"))
    last = F.when(F.col("prev").isNotNull(), F.col("prev.marketing_channel")).otherwise(F.col("conf.marketing_channel"))
    credits = per_buyer.select(F.explode(F.array(
        F.struct(F.lit("first").alias("model"), F.coalesce("first_channel", F.lit("none")).alias("channel")),
        F.struct(F.lit("last").alias("model"), F.coalesce(last, F.lit("none")).alias("channel")))).alias("c"))
    return credits.groupBy("c.model", "c.channel").agg(F.count(F.lit(1)).alias("conversions"))


CHANNEL_ATTRIBUTION_SQL = f"""
WITH {MESSAGES_CTE_SQL},
m AS (SELECT guid, json_extract_string(line, '$.context.marketingChannelType') AS ch,
             row_number() OVER (PARTITION BY guid ORDER BY ts_ms, line) AS pos,
             coalesce(contains(page_name, 'Confirmation'), false) AS conf
      FROM msgs WHERE is_object AND guid IS NOT NULL AND ts_ms IS NOT NULL),
f AS (SELECT guid, min(pos) AS fp FROM m WHERE conf GROUP BY guid),
b AS (
  SELECT f.guid,
    (SELECT coalesce(ch, 'none') FROM m WHERE m.guid = f.guid AND m.pos = 1) AS first_channel,
    (SELECT coalesce(ch, 'none') FROM m WHERE m.guid = f.guid AND m.pos = greatest(f.fp - 1, 1)) AS last_channel
  FROM f
)
SELECT 'first' AS model, first_channel AS channel, count(*) AS conversions FROM b GROUP BY 2
UNION ALL
SELECT 'last', last_channel, count(*) FROM b GROUP BY 2
"""


# ------------------------------------------------------------------ page rank

def page_rank(spark: SparkSession, root: str, damping: float = 0.85, tol: float = 1e-10, block: int = 20) -> DataFrame:
    """PageRank of pages over the session transition graph (weights = transition counts).

    Transitions are those of :func:`page_transitions` (messages with a user GUID); a page
    with none but to itself is ranked too. Every table in the loop has a row per page or
    edge. A page without successors spreads its rank evenly over all pages. That
    adds the same to each, as the share that every page gets anyway does, so it only scales the
    result: the loop leaves it out, and the ranks are scaled to a sum of one at the end.

    Steps are chained in blocks. After each, the ranks are checkpointed to the shared
    folder and the change of the last step is tested; it shrinks by ``damping`` with every step.
    """
    ensure_checkpoint_dir(spark)
    pairs = (transitions(spark, root, need_guid=True).groupBy(F.col("from_page").alias("src"), F.col("to_page").alias("dst"))
             .agg(F.count(F.lit(1)).alias("w")).checkpoint())
    nodes = pairs.select(F.explode(F.array("src", "dst")).alias("page")).distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("page").alias("page_name"), F.lit(0.0).alias("rank"))
    edges = pairs.where("src <> dst")
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    flows = edges.join(out, "src").select("src", "dst", (damping * F.col("w") / F.col("out")).alias("p")).checkpoint()
    base = nodes.withColumn("rank", F.lit(1.0 / n))

    def step(ranks: DataFrame) -> DataFrame:
        moved = flows.join(ranks, F.col("src") == F.col("page")).select(F.col("dst").alias("page"), (F.col("rank") * F.col("p")).alias("rank"))
        return moved.unionByName(base).groupBy("page").agg(F.sum("rank").alias("rank"))

    ranks, change = base, tol
    while change >= tol:
        for _ in range(block - 1):
            ranks = step(ranks)
        previous = ranks.checkpoint()
        ranks = step(previous).checkpoint()
        change, total = (ranks.join(previous.withColumnRenamed("rank", "old"), "page")
                         .agg(F.sum(F.abs(F.col("rank") - F.col("old"))), F.sum("rank")).first())
    return ranks.select(F.col("page").alias("page_name"), (F.col("rank") / total).alias("rank"))
