"""Reading the message archive: typed tables, raw text trees and date windows.

The archive is either the ``ui_messages`` table (one row per archived line,
with ``file_path``/``line_no`` identity and arrival columns) or a raw text tree
``<base>/yyyy/MM/dd/HH/<file>``. Both readers keep Spark in charge of file
listing, splitting and pruning.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelog.functions.messages import CORE_FIELDS, parse_messages
from voyagelog.session import load_table

MESSAGES_TABLE = "ui_messages"
COHORT_TABLE = "cohort_lines"


def archive_lines(spark: SparkSession, root: str, columns: Iterable[str] = ("file_path", "line_no", "line"),
                  table: str = MESSAGES_TABLE) -> DataFrame:
    """The archive table with only the needed columns (pruned at the scan)."""
    return load_table(spark, root, table).select(*columns)


def messages(spark: SparkSession, root: str, fields: Iterable[str] = CORE_FIELDS,
             columns: Iterable[str] = ("file_path", "line_no", "line"), keep_corrupt: bool = False,
             distinct_lines: bool = False) -> DataFrame:
    """Parsed messages of the archive.

    ``distinct_lines`` keeps one row per identical line text, told by its digest:
    identical lines parse identically, so this only removes redeliveries. The text
    itself is shuffled only for jobs that go on to use it.
    """
    cols = list(dict.fromkeys([*columns, "line"]))
    msgs = parse_messages(archive_lines(spark, root, cols), fields, keep_corrupt=keep_corrupt)
    if distinct_lines:
        msgs = msgs.withColumn("__digest", F.sha2("line", 256)).dropDuplicates(["__digest"]).drop("__digest")
    return msgs


def cohort_lines(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, COHORT_TABLE).select("list_name", "line")


# ---------------------------------------------------------------- raw text trees

def scan_text_lines(spark: SparkSession, paths: str | list[str], with_path: bool = False) -> DataFrame:
    """One row per text line (``line``); optionally the source ``file_path``."""
    df = spark.read.text(paths)
    if with_path:
        df = df.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))
    else:
        df = df.select(F.col("value").alias("line"))
    return df


def split_glob_list(spec: str) -> list[str]:
    """Split a comma-joined glob list, leaving commas inside ``{...}`` alone."""
    parts, depth, cur = [], 0, []
    for ch in spec:
        if ch == "{":
            depth += 1
        elif ch == "}":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur).strip())
            cur = []
        else:
            cur.append(ch)
    parts.append("".join(cur).strip())
    return [p for p in parts if p]


def scan_nested_glob(spark: SparkSession, spec: str, with_path: bool = False) -> DataFrame:
    """Read every hour folder of one or more archive roots as one dataset.

    ``spec`` is a comma-joined list of roots or globs; a bare root reads all of
    its ``*/*`` hour files recursively.
    """
    paths = []
    for part in split_glob_list(spec):
        part = re.sub(r"/\*\*(/\*)?$", "", part)
        paths.append(part)
    reader = spark.read.option("recursiveFileLookup", "true")
    df = reader.text(paths)
    if with_path:
        return df.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))
    return df.select(F.col("value").alias("line"))


def window_days(end: dt.date, days_back: int = 1) -> list[dt.date]:
    """The calendar days from ``end - days_back`` to ``end``, inclusive."""
    if days_back < 0:
        raise ValueError("days_back must not be negative")
    return [end - dt.timedelta(days=d) for d in range(days_back, -1, -1)]


def date_window_glob(base: str, end: dt.date, days_back: int = 1) -> str:
    """One brace glob over the day folders of a ``yyyy/MM/dd/HH`` archive.

    A brace glob tolerates a missing day, whereas a list of paths fails on the
    first one that does not exist.
    """
    days = ",".join(d.strftime("%Y/%m/%d") for d in window_days(end, days_back))
    return f"{base.strip().rstrip('/')}/{{{days}}}/*/*"


def scan_text_date_window(spark: SparkSession, base: str, end: dt.date, days_back: int = 1) -> DataFrame:
    """Lines of the text archive filed under the requested days only."""
    glob = date_window_glob(base, end, days_back)
    return (spark.read.text(glob)
            .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line")))


def table_date_window(spark: SparkSession, root: str, end: dt.date | str, days_back: int = 1) -> DataFrame:
    """All columns of the archive rows filed under the days ``end - days_back`` .. ``end``.

    The range predicate on ``archive_date`` reaches the Parquet scan (row-group
    statistics; directory pruning when the table is partitioned by date).
    """
    if isinstance(end, str):
        end = dt.date.fromisoformat(end)
    days = window_days(end, days_back)
    return load_table(spark, root, MESSAGES_TABLE).where(F.col("archive_date").between(F.lit(days[0]), F.lit(days[-1])))


def scan_date_window(spark: SparkSession, root: str, end: dt.date | str | None = None,
                     days_back: int = 1) -> DataFrame:
    """Archive rows filed under the days ``end - days_back`` .. ``end`` (arrival dates).

    With no ``end`` the latest archive date present is used.
    """
    if days_back < 0:
        raise ValueError("days_back must not be negative")
    columns = ["archive_date", "archive_hour", "file_path", "line_no", "line"]
    if end is None:
        table = load_table(spark, root, MESSAGES_TABLE)
        end = table.agg(F.max("archive_date")).first()[0]
        if end is None:
            return table.select(*columns).limit(0)
    return table_date_window(spark, root, end, days_back).select(*columns)
