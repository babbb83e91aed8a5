"""What was true of a user at any time: periods of equal sign-in and site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelog.functions.messages import MESSAGES_CTE_SQL, site_id
from voyagelog.operators.ordering import positions, with_following
from voyagelog.plans.navigation import timed_user_messages
from voyagelog.session import scratch_path

STATE = ["tuid", "registered", "site_id"]


def state_periods(messages: DataFrame) -> DataFrame:
    """``guid, valid_from, valid_to`` and the state of every period, from ``guid, ts_ms, line`` and the state's columns.

    A period ends where the user's next one begins, and the last one has no end. Of several messages at one
    moment the one with the greatest line counts. A very active user is spread over many tasks by the hour.
    """
    state = F.struct(*STATE)
    moments = messages.groupBy("guid", "ts_ms").agg(F.max(F.struct("line", state.alias("state"))).alias("last")).select("guid", "ts_ms", "last.state")
    steps = positions(moments, "guid", tiebreak=(), following=["ts_ms", "state"])
    first = F.when(F.col("step") == 1, F.struct("ts_ms", "state"))
    changed = F.when(F.col("ts_ms_next").isNotNull() & ~F.col("state").eqNullSafe(F.col("state_next")),
                     F.struct(F.col("ts_ms_next").alias("ts_ms"), F.col("state_next").alias("state")))
    begun = steps.select("guid", F.explode(F.array_compact(F.array(first, changed))).alias("period")).select("guid", "period.*")
    return (with_following(begun, "guid", ["ts_ms"], tiebreak=())
            .select("guid", F.col("ts_ms").alias("valid_from"), F.col("ts_ms_next").alias("valid_to"), "state.*"))


def store_state_history(spark: SparkSession, root: str, table: str) -> None:
    """Write the history of all users as a new table, sorted by user and start, so that reads of one user skip most of it."""
    registered = F.when(F.col("registered") == "true", True).when(F.col("registered") == "false", False)
    msgs = timed_user_messages(spark, root, ["tuid", "registered", "site_raw"])
    periods = state_periods(msgs.select("guid", "ts_ms", "line", "tuid", registered.alias("registered"), site_id(F.col("site_raw")).alias("site_id")))
    periods.repartitionByRange("guid", "valid_from").sortWithinPartitions("guid", "valid_from").write.parquet(table)


def user_state_history(spark: SparkSession, root: str) -> DataFrame:
    """Each user's sign-in and site as periods in time, as written to a new table."""
    table = scratch_path(spark, "user-states")
    store_state_history(spark, root, table)
    return spark.read.parquet(table)


USER_STATE_HISTORY_SQL = f"""
WITH {MESSAGES_CTE_SQL},
m AS (
  SELECT guid, ts_ms, json_extract_string(line, '$.context.user.tuid') AS tuid, TRY_CAST(json_extract_string(line, '$.context.user.registered') AS BOOLEAN) AS registered,
    TRY_CAST(json_extract_string(line, '$.context.site.siteId') AS BIGINT) AS site_id
  FROM msgs WHERE is_object AND guid IS NOT NULL AND ts_ms IS NOT NULL QUALIFY row_number() OVER (PARTITION BY guid, ts_ms ORDER BY line DESC) = 1
),
c AS (
  SELECT *, row_number() OVER w = 1 OR tuid IS DISTINCT FROM lag(tuid) OVER w OR registered IS DISTINCT FROM lag(registered) OVER w
    OR site_id IS DISTINCT FROM lag(site_id) OVER w AS begins FROM m WINDOW w AS (PARTITION BY guid ORDER BY ts_ms)
)
SELECT guid, ts_ms AS valid_from, lead(ts_ms) OVER (PARTITION BY guid ORDER BY ts_ms) AS valid_to, tuid, registered, site_id FROM c WHERE begins
"""
