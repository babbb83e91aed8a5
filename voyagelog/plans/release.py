"""A message table for analysts and partners that identifies nobody."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelog.functions.messages import MESSAGES_CTE_SQL, site_id, sub_parse
from voyagelog.session import materialize, scratch_path
from voyagelog.sources import archive as src

#: A city is named only if at least so many users were seen in it.
LEAST_USERS = 5


def pseudonym(value: Column, salt: str) -> Column:
    """A key that stands for ``value`` throughout a release; without the salt it can't be traced back or matched to another release."""
    return F.sha2(F.concat(F.lit(salt), value), 256)


def release_rows(spark: SparkSession, root: str, salt: str) -> DataFrame:
    """Every message with keys in place of users and sessions, and its city if enough users share it."""
    msgs = src.messages(spark, root, ["ts_ms", "guid", "session_id", "site_raw", "domain", "page_name", "coords_raw"], columns=["archive_date"])
    place = sub_parse(F.col("coords_raw"), "country string, city string")
    rows = msgs.select("archive_date", "ts_ms", pseudonym(F.col("guid"), salt).alias("user_key"), pseudonym(F.col("session_id"), salt).alias("session_key"),
                       site_id(F.col("site_raw")).alias("site_id"), "domain", "page_name", place.getField("country").alias("country"),
                       place.getField("city").alias("city"))
    rows = materialize(rows, "release-rows")
    shared = (rows.where("city IS NOT NULL").groupBy("country", "city").agg(F.countDistinct("user_key").alias("users"))
              .where(F.col("users") >= LEAST_USERS).select(F.struct("country", "city").alias("shared")))
    named = rows.join(shared, F.struct("country", "city") == F.col("shared"), "left")
    return named.withColumn("city", F.col("shared.city")).drop("shared")


def anonymous_release(spark: SparkSession, root: str, salt: str = "release-1") -> DataFrame:
    """Publish the messages without lines, identifiers or addresses as a new table by archive date, and return it as written.

    Use a secret salt of its own for each release that mustn't be joined to another.
    """
    table = scratch_path(spark, "release")
    rows = release_rows(spark, root, salt)
    rows.write.partitionBy("archive_date").parquet(table)
    return spark.read.schema(rows.schema).parquet(table).select(*rows.columns)


ANONYMOUS_RELEASE_SQL = f"""
WITH {MESSAGES_CTE_SQL},
m AS (
  SELECT *, json_extract_string(line, '$.context.clientInfo.coords.country') AS country, json_extract_string(line, '$.context.clientInfo.coords.city') AS town
  FROM msgs WHERE is_object
),
c AS (SELECT country, town, count(DISTINCT guid) >= {LEAST_USERS} AS enough FROM m GROUP BY ALL)
SELECT archive_date, ts_ms, sha256('release-1' || guid) AS user_key, sha256('release-1' || json_extract_string(line, '$.context.sessionId')) AS session_key,
  TRY_CAST(json_extract_string(line, '$.context.site.siteId') AS BIGINT) AS site_id, json_extract_string(line, '$.domain') AS domain, page_name,
  m.country, CASE WHEN enough THEN m.town END AS city
FROM m LEFT JOIN c ON m.country IS NOT DISTINCT FROM c.country AND m.town IS NOT DISTINCT FROM c.town
"""
