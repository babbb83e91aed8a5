"""Privacy erasure: the archive without any line that belongs to or mentions a listed user."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelog.functions.messages import COHORT_KEYS_CTE_SQL
from voyagelog.operators.cohort_join import guid_tokens
from voyagelog.session import load_table
from voyagelog.sources.archive import MESSAGES_TABLE, cohort_lines
from voyagelog.sources.cohort import cohort_keys, rejected_cohort_lines
from voyagelog.sources.sinks import sink_text

ROW_ID = ["file_path", "line_no"]


def erased_rows(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """``file_path, line_no`` of the lines that hold a requested ``guid`` anywhere, in any case.

    Lines are searched as text, so truncated ones and those that aren't JSON are found too.
    """
    wanted = requests.select(F.lower("guid").alias("token"))
    tokens = lines.select(*ROW_ID, F.explode(guid_tokens("line")).alias("token")).withColumn("token", F.lower("token"))
    return tokens.join(wanted, "token", "left_semi").select(*ROW_ID).distinct()


def without_users(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """The rows of ``lines`` that stay, unchanged. Doing it again erases nothing more."""
    return lines.join(erased_rows(lines, requests), ROW_ID, "left_anti").select(*lines.columns)


def erase_users(spark: SparkSession, root: str) -> DataFrame:
    """The archive lines that remain after the erasure of every user on the uploaded lists."""
    lines = load_table(spark, root, MESSAGES_TABLE).select(*ROW_ID, "received_at", "line")
    return without_users(lines, cohort_keys(cohort_lines(spark, root)))


ERASE_USERS_SQL = f"""
WITH {COHORT_KEYS_CTE_SQL}
SELECT file_path, line_no, received_at, line FROM ui_messages m
WHERE NOT EXISTS (SELECT 1 FROM cohort_keys c WHERE contains(lower(m.line), lower(c.guid)))
"""


def run_erase_users(spark: SparkSession, root: str, output: str, mode: str = "errorifexists") -> None:
    """Write the remaining archive as a table that every job can read, and two reports beside it.

    ``erased_per_file`` counts the erased lines of each file, without their text;
    ``requests_without_guid`` holds the request lines that name nobody.
    """
    lines = load_table(spark, root, MESSAGES_TABLE)
    requests = cohort_lines(spark, root)
    keys = cohort_keys(requests)
    without_users(lines, keys).write.mode(mode).parquet(os.path.join(output, f"{MESSAGES_TABLE}.parquet"))
    counts = (lines.select(*ROW_ID).join(erased_rows(lines, keys), ROW_ID, "left_semi")
              .groupBy("file_path").agg(F.count(F.lit(1)).alias("erased_lines")))
    counts.write.mode(mode).parquet(os.path.join(output, "erased_per_file"))
    sink_text(rejected_cohort_lines(requests), os.path.join(output, "requests_without_guid"), "line", mode)
