"""Table-building jobs: typed archive ingest and keyed upserts (user profiles, cohorts).

Storage is plain Parquet folders; every write is idempotent:

* ``run_archive_ingest`` writes the typed message table and the quarantine
  partitioned by ``archive_date`` with dynamic partition overwrite, so
  re-running a day replaces exactly that day. A day is recorded in the
  ``_ingested`` log only after its data is committed; a stopped run resumes
  with the days that are not yet logged, and a half-written day is simply
  rewritten (no loss, no duplicates).
* Upserts keep numbered versions of a keyed table plus a log of merged
  inputs (days or list names). A merge reads the newest logged version,
  combines it with the new input in one full outer join, writes the next
  version and then logs the input; an input already in the log is a no-op.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voyagelog.functions.messages import MESSAGES_CTE_SQL, is_confirmation, parse_messages, site_id
from voyagelog.session import read_or_empty, scratch_path
from voyagelog.sources import archive as src
from voyagelog.sources import cohort as cohort_src

TYPED_COLUMNS = ("file_path", "line_no", "archive_date", "received_at", "guid", "ts_ms", "page_name", "ip",
                 "session_id", "site_id", "domain", "action", "line")

# Declared typed-table schema (never inferred on read).
TYPED_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("guid", T.StringType()),
    T.StructField("ts_ms", T.LongType()), T.StructField("page_name", T.StringType()),
    T.StructField("ip", T.StringType()), T.StructField("session_id", T.StringType()),
    T.StructField("site_id", T.LongType()), T.StructField("domain", T.StringType()),
    T.StructField("action", T.StringType()), T.StructField("line", T.StringType()),
    T.StructField("archive_date", T.DateType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("archive_date", T.DateType())])


def typed_messages(lines: DataFrame) -> DataFrame:
    """Archive rows with the typed message columns and ``is_corrupt``."""
    parsed = parse_messages(lines, ["guid", "ts_ms", "page_name", "ip", "session_id", "site_raw", "domain",
                                    "action"])
    return parsed.withColumn("site_id", site_id(F.col("site_raw"))).drop("site_raw")


# ------------------------------------------------------------------ archive ingest

def _log_path(table_dir: str) -> str:
    return os.path.join(table_dir, "_ingested")


def ingested_days(spark: SparkSession, table_dir: str) -> DataFrame:
    """Days already committed to the typed table (empty if none)."""
    return read_or_empty(spark, _log_path(table_dir), "archive_date date")


def replace_days(rows: DataFrame, folder: str, days: list) -> None:
    """Replace the partitions of ``days`` by ``rows``; a day that had rows and has none now becomes empty."""
    spark = rows.sparkSession
    before = {r[0] for r in read_or_empty(spark, folder, "archive_date date").select("archive_date").distinct().collect()}
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("archive_date").parquet(folder))
    again = before.intersection(days)
    if again:
        filled = {r[0] for r in rows.where(F.col("archive_date").isin(list(again))).select("archive_date").distinct().collect()}
        for day in sorted(again - filled):
            empty = spark.createDataFrame([], rows.drop("archive_date").schema)
            empty.write.mode("overwrite").parquet(os.path.join(folder, f"archive_date={day}"))


def run_archive_ingest(spark: SparkSession, lines: DataFrame, table_dir: str, quarantine_dir: str,
                       days: Iterable | None = None, redo: bool = False, days_per_job: int | None = None) -> None:
    """Ingest archive rows into the typed table and quarantine, by archive day.

    ``days`` restricts the run (default: every day present); without ``redo``
    days already logged are skipped, which is how a stopped run resumes.
    ``days_per_job`` bounds how many days one Spark job commits at a time.
    """
    present = lines.select("archive_date").distinct()
    if days is not None:
        present = present.where(F.col("archive_date").isin(list(days)))
    if not redo:
        present = present.join(ingested_days(spark, table_dir), "archive_date", "left_anti")
    pending = sorted(r[0] for r in present.collect())  # one row per day, not per message
    step = days_per_job or max(len(pending), 1)
    for i in range(0, len(pending), step):
        batch = pending[i:i + step]
        typed = typed_messages(lines.where(F.col("archive_date").isin(batch)))
        good = typed.where(~F.col("is_corrupt")).select(*[f.name for f in TYPED_SCHEMA.fields])
        bad = typed.where(F.col("is_corrupt")).select("file_path", "line_no", "line", "archive_date")
        replace_days(good, table_dir, batch)
        replace_days(bad, quarantine_dir, batch)
        spark.createDataFrame([(d,) for d in batch], "archive_date date").write.mode("append") \
            .parquet(_log_path(table_dir))


def read_typed_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed message table with its declared schema."""
    return spark.read.schema(TYPED_SCHEMA).parquet(table_dir).select(*TYPED_COLUMNS)


def archive_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Ingest the whole archive into a fresh typed table and return the table as written."""
    base = target or scratch_path(spark, "archive-ingest")
    table_dir, quarantine_dir = os.path.join(base, "messages"), os.path.join(base, "quarantine")
    lines = src.archive_lines(spark, root, ["file_path", "line_no", "archive_date", "received_at", "line"])
    run_archive_ingest(spark, lines, table_dir, quarantine_dir)
    return read_typed_table(spark, table_dir)


# ------------------------------------------------------------------ versioned keyed tables

class VersionedTable:
    """A keyed Parquet table kept as numbered versions plus a log of merged inputs."""

    def __init__(self, spark: SparkSession, path: str, schema: str, input_type: str = "string"):
        self.spark, self.path, self.schema, self.input_type = spark, path, schema, input_type

    def _log(self) -> DataFrame:
        return read_or_empty(self.spark, os.path.join(self.path, "_merged"), f"input {self.input_type}, version int")

    def merged_inputs(self) -> DataFrame:
        return self._log().select("input").distinct()

    def current_version(self) -> int:
        v = self._log().agg(F.max("version")).first()[0]
        return int(v) if v is not None else 0

    def read(self) -> DataFrame:
        v = self.current_version()
        if v == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(os.path.join(self.path, f"v={v}"))

    def commit(self, merged: DataFrame, inputs: list) -> None:
        v = self.current_version() + 1
        merged.write.mode("overwrite").parquet(os.path.join(self.path, f"v={v}"))
        self.spark.createDataFrame([(i, v) for i in inputs], f"input {self.input_type}, version int") \
            .write.mode("append").parquet(os.path.join(self.path, "_merged"))


# ------------------------------------------------------------------ user profiles

PROFILE_STATE = ("guid string, first_ts bigint, last_ts bigint, n_messages bigint, n_confirmations bigint, "
                 "last struct<ts_ms:bigint,line:string,ip:string>")


def profile_increment(msgs: DataFrame) -> DataFrame:
    """Per-user summary of a batch of messages, in the state layout."""
    timed = msgs.where(F.col("guid").isNotNull() & F.col("ts_ms").isNotNull())
    return timed.groupBy("guid").agg(
        F.min("ts_ms").alias("first_ts"), F.max("ts_ms").alias("last_ts"), F.count(F.lit(1)).alias("n_messages"),
        F.count_if(is_confirmation(F.col("page_name"))).cast("bigint").alias("n_confirmations"),
        F.max(F.struct("ts_ms", "line", "ip")).alias("last"))


def merge_profiles(current: DataFrame, increment: DataFrame) -> DataFrame:
    """Combine two profile states key by key (associative and commutative)."""
    a, b = current.alias("a"), increment.alias("b")

    def pick(fn, col):
        return fn(F.col(f"a.{col}"), F.col(f"b.{col}"))

    def add(col):
        return F.coalesce(F.col(f"a.{col}"), F.lit(0)) + F.coalesce(F.col(f"b.{col}"), F.lit(0))

    return a.join(b, F.col("a.guid") == F.col("b.guid"), "full_outer").select(
        F.coalesce("a.guid", "b.guid").alias("guid"),
        pick(F.least, "first_ts").alias("first_ts"), pick(F.greatest, "last_ts").alias("last_ts"),
        add("n_messages").alias("n_messages"), add("n_confirmations").alias("n_confirmations"),
        pick(F.greatest, "last").alias("last"))


def upsert_profile_days(spark: SparkSession, lines: DataFrame, table: VersionedTable, days: list) -> bool:
    """Merge the given archive days into the profile table; days already merged are skipped.

    Returns whether anything was merged.
    """
    done = {r[0] for r in table.merged_inputs().collect()}  # one row per merged day
    new_days = [d for d in days if d not in done]
    if not new_days:
        return False
    day_msgs = parse_messages(lines.where(F.col("archive_date").isin(new_days)), ["guid", "ts_ms", "page_name", "ip"],
                              keep_corrupt=False)
    table.commit(merge_profiles(table.read(), profile_increment(day_msgs)), new_days)
    return True


def profile_view(state: DataFrame) -> DataFrame:
    return state.select("guid", "first_ts", "last_ts", "n_messages", "n_confirmations",
                        F.col("last.ip").alias("last_ip"))


def user_profile_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build the per-user profile table by merging archive days into an existing table.

    All but the newest day are merged first, then the newest day on its own,
    then the newest day again (a no-op), which exercises the incremental path.
    """
    table = VersionedTable(spark, target or scratch_path(spark, "user-profiles"), PROFILE_STATE, "date")
    lines = src.archive_lines(spark, root, ["archive_date", "line"])
    days = sorted(r[0] for r in lines.select("archive_date").distinct().collect())
    if days:
        upsert_profile_days(spark, lines, table, days[:-1])
        upsert_profile_days(spark, lines, table, days[-1:])
        upsert_profile_days(spark, lines, table, days[-1:])
    return profile_view(table.read())


# ------------------------------------------------------------------ cohort lists

COHORT_STATE = "guid string, lists array<string>, n_rows bigint"


def merge_cohort_lists(current: DataFrame, increment: DataFrame) -> DataFrame:
    a, b = current.alias("a"), increment.alias("b")
    return a.join(b, F.col("a.guid") == F.col("b.guid"), "full_outer").select(
        F.coalesce("a.guid", "b.guid").alias("guid"),
        F.array_sort(F.array_union(F.coalesce("a.lists", F.array().cast("array<string>")),
                                   F.coalesce("b.lists", F.array().cast("array<string>")))).alias("lists"),
        (F.coalesce(F.col("a.n_rows"), F.lit(0)) + F.coalesce(F.col("b.n_rows"), F.lit(0))).alias("n_rows"))


def upsert_cohort_list(spark: SparkSession, cohort_lines: DataFrame, table: VersionedTable, list_name: str,
                       rejects_dir: str | None = None) -> bool:
    """Merge one uploaded list into the keyed cohort table; a list merged before is a no-op."""
    if table.merged_inputs().where(F.col("input") == list_name).limit(1).count():
        return False
    rows = cohort_src.keyed_cohort_rows(cohort_lines.where(F.col("list_name") == list_name))
    if rejects_dir:
        # A folder for each list, so that a retry replaces its rejects.
        (rows.where(~F.col("is_key")).select("list_name", "line").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("list_name").parquet(rejects_dir))
    inc = (rows.where("is_key").groupBy(F.col("key").alias("guid"))
           .agg(F.array(F.lit(list_name)).alias("lists"), F.count(F.lit(1)).alias("n_rows")))
    table.commit(merge_cohort_lists(table.read(), inc), [list_name])
    return True


def cohort_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge every uploaded cohort list, one list at a time, into a keyed cohort table."""
    base = target or scratch_path(spark, "cohort-upsert")
    table = VersionedTable(spark, os.path.join(base, "keys"), COHORT_STATE)
    lines = src.cohort_lines(spark, root)
    names = sorted(r[0] for r in lines.select("list_name").distinct().collect())  # one row per list
    for name in names:
        upsert_cohort_list(spark, lines, table, name, os.path.join(base, "rejected"))
    if names:
        upsert_cohort_list(spark, lines, table, names[0], os.path.join(base, "rejected"))
    return table.read()



ARCHIVE_INGEST_SQL = f"""
WITH {MESSAGES_CTE_SQL}
SELECT file_path, line_no, archive_date, received_at, guid, ts_ms, page_name, ip,
  json_extract_string(line, '$.context.sessionId') AS session_id,
  TRY_CAST(json_extract_string(line, '$.context.site.siteId') AS BIGINT) AS site_id,
  json_extract_string(line, '$.domain') AS domain, json_extract_string(line, '$.action') AS action, line
FROM msgs WHERE is_object
"""

USER_PROFILE_UPSERT_SQL = f"""
WITH {MESSAGES_CTE_SQL}
SELECT guid, min(ts_ms) AS first_ts, max(ts_ms) AS last_ts, count(*) AS n_messages,
  count(*) FILTER (WHERE contains(page_name, 'Confirmation')) AS n_confirmations,
  (arg_max({{'v': ip}}, (ts_ms, line))).v AS last_ip
FROM msgs WHERE is_object AND guid IS NOT NULL AND ts_ms IS NOT NULL GROUP BY guid
"""

COHORT_UPSERT_SQL = r"""
WITH k AS (SELECT list_name, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS guid FROM cohort_lines)
SELECT guid, list_sort(list(DISTINCT list_name)) AS lists, count(*) AS n_rows FROM k
WHERE regexp_full_match(guid, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
GROUP BY guid
"""
