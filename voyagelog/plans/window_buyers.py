"""Scheduled export: who booked in the latest archive days, and those users' messages in time order."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelog.functions.messages import MESSAGES_CTE_SQL, parse_messages
from voyagelog.operators.ordering import positions
from voyagelog.plans.journeys import converted_users_of, mention_rows, timed_messages
from voyagelog.session import is_missing_path, materialize
from voyagelog.sources.archive import scan_text_date_window, table_date_window
from voyagelog.sources.sinks import sink_per_key, sink_text


def buyers_of(lines: DataFrame) -> DataFrame:
    """Distinct GUIDs of the booking confirmations among ``lines``, written once: every later step needs them."""
    msgs = parse_messages(lines, ["guid", "page_name"], keep_corrupt=False)
    return materialize(converted_users_of(msgs).select("guid").distinct(), "buyers")


def buyer_messages_of(lines: DataFrame, buyers: DataFrame) -> DataFrame:
    """``guid, step, ts_ms, line`` of every timed message that mentions a buyer, under its own user.

    Rows of ``lines`` must differ in some column, or they count as one.
    """
    msgs = timed_messages(mention_rows(lines, buyers))
    return positions(msgs, "guid", name="step").select("guid", "step", "ts_ms", "line")


def window_buyer_export(spark: SparkSession, root: str, end: str | dt.date = "2024-01-01", days_back: int = 1) -> DataFrame:
    """Buyers' messages of the archive days ``end - days_back`` to ``end``, numbered per user in time order."""
    lines = (table_date_window(spark, root, end, days_back)
             .select("archive_date", "archive_hour", "received_at", "file_path", "line_no", "line"))
    return buyer_messages_of(lines, buyers_of(lines))


WINDOW_BUYER_EXPORT_SQL = f"""
WITH {MESSAGES_CTE_SQL},
w AS (SELECT * FROM msgs WHERE archive_date BETWEEN DATE '2023-12-31' AND DATE '2024-01-01'),
buyers AS (
  SELECT DISTINCT guid FROM w WHERE is_object AND contains(page_name, 'Confirmation') AND guid IS NOT NULL AND guid <> ''
)
SELECT guid, row_number() OVER (PARTITION BY guid ORDER BY ts_ms, line) AS step, ts_ms, line FROM w
WHERE is_object AND guid IS NOT NULL AND ts_ms IS NOT NULL
  AND EXISTS (SELECT 1 FROM buyers b WHERE contains(w.line, b.guid))
"""


def run_window_buyer_export(spark: SparkSession, base: str, end: dt.date, output: str, days_back: int = 1,
                            mode: str = "errorifexists") -> None:
    """The same over raw text files under ``base/yyyy/MM/dd/HH``, of which only the window's days are read.

    Writes the buyers' GUIDs as text to ``buyers``, and one file for each user with its
    lines in step order to ``messages``. Missing days are no error.
    """
    try:
        lines = scan_text_date_window(spark, base, end, days_back)
    except AnalysisException as e:
        if not is_missing_path(e):
            raise
        lines = spark.createDataFrame([], "file_path string, line string")
    lines = lines.withColumn("line_no", F.monotonically_increasing_id())
    buyers = buyers_of(lines)
    sink_text(buyers, os.path.join(output, "buyers"), "guid", mode)
    sink_per_key(buyer_messages_of(lines, buyers), os.path.join(output, "messages"), "guid", "line", ("step",), mode)
