"""Raw-log profiling jobs: duplicates, tallies, substring counts, samples.

They read the archive as text lines; only ``log_profile`` parses, and it does
so after grouping, so each distinct line is parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelog.functions.keys import md5_fraction, seeded_md5
from voyagelog.functions.messages import MESSAGES_CTE_SQL, parse_messages
from voyagelog.operators import lines as ops
from voyagelog.sources.archive import archive_lines
from voyagelog.sources.sinks import sink_append_lines

# ------------------------------------------------------------------ log profile


def log_profile_of(lines: DataFrame, literal: str = "b") -> DataFrame:
    """Each distinct line with copy count, tally, client IP and whether it holds ``literal``."""
    counted = ops.tally_duplicate_lines(lines.select("line"))
    parsed = parse_messages(counted, ["ip"])
    return parsed.select("line", "n", "tally", "ip",
                         F.col("line").contains(F.lit(literal)).alias("has_b"))


def log_profile(spark: SparkSession, root: str, literal: str = "b") -> DataFrame:
    """Each distinct archive line with copy count, tally, client IP and whether it holds ``literal``."""
    return log_profile_of(archive_lines(spark, root, ["line"]), literal)


def write_log_profile(profile: DataFrame, append_to: str) -> int:
    """Append a profile's distinct lines to ``append_to``; return the rows holding the literal.

    The profile is persisted once and feeds both side outputs.
    """
    profile = profile.persist()
    try:
        sink_append_lines(profile, append_to, "line")
        total = profile.where("has_b").agg(F.sum("n")).first()[0]
    finally:
        profile.unpersist()
    return int(total or 0)


def run_log_profile(spark: SparkSession, root: str, append_to: str, literal: str = "b") -> int:
    """Append this run's distinct lines to ``append_to`` and return the rows holding ``literal``."""
    return write_log_profile(log_profile(spark, root, literal), append_to)


LOG_PROFILE_SQL = f"""
WITH {MESSAGES_CTE_SQL}
SELECT line, count(*) AS n, string_agg('1', ' : ') AS tally, any_value(ip) AS ip,
       contains(line, 'b') AS has_b
FROM msgs GROUP BY line
"""


def count_matching(spark: SparkSession, root: str, literal: str = "b") -> DataFrame:
    """Number of archive lines containing ``literal`` (case-sensitive), copies included."""
    return ops.count_matching(archive_lines(spark, root, ["line"]), literal)


COUNT_MATCHING_SQL = """
SELECT count(*) FILTER (WHERE contains(line, 'b')) AS n FROM ui_messages
"""


# ------------------------------------------------------------------ duplicates

def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines delivered more than once: copies, files, first and last receipt."""
    lines = archive_lines(spark, root, ["line", "file_path", "received_at"])
    return (lines.groupBy("line")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.countDistinct("file_path").alias("n_files"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"))
            .where(F.col("n") >= 2))


DUPLICATE_LINES_SQL = """
SELECT line, count(*) AS n, count(DISTINCT file_path) AS n_files,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM ui_messages GROUP BY line HAVING count(*) >= 2
"""


def dedup_messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct line, from its earliest copy (receipt, then file, then line number).

    ``min_by`` over a struct key is a plain aggregate, so copies are reduced
    map-side before the shuffle; no window sort is needed.
    """
    lines = archive_lines(spark, root, ["file_path", "line_no", "archive_date", "received_at", "line"])
    first = F.min_by(F.struct("file_path", "line_no", "archive_date", "received_at"),
                     F.struct("received_at", "file_path", "line_no"))
    return (lines.groupBy("line").agg(first.alias("c"))
            .select("c.file_path", "c.line_no", "c.archive_date", "c.received_at", "line"))


DEDUP_MESSAGES_SQL = """
SELECT file_path, line_no, archive_date, received_at, line FROM (
  SELECT *, row_number() OVER (PARTITION BY line ORDER BY received_at, file_path, line_no) AS rn
  FROM ui_messages) WHERE rn = 1
"""


# ------------------------------------------------------------------ classification

def classified_lines(spark: SparkSession, root: str, literal: str = "Spark",
                     prefixes: tuple[str, ...] = ("Spark", "b")) -> DataFrame:
    lines = ops.filter_contains(archive_lines(spark, root, ["line"]), literal)
    return ops.classify_by_prefix(lines, prefixes)


def classify_by_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Lines containing the literal labelled by their first matching prefix."""
    return classified_lines(spark, root)


CLASSIFY_BY_PREFIX_SQL = """
SELECT CASE WHEN starts_with(line, 'Spark') THEN 'Spark' WHEN starts_with(line, 'b') THEN 'b' ELSE '' END AS label,
       CASE WHEN starts_with(line, 'Spark') OR starts_with(line, 'b') THEN line ELSE '' END AS value
FROM ui_messages WHERE contains(line, 'Spark')
"""


def concat_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Per label, its classified values joined by ``' : '`` in binary order."""
    return ops.concat_by_key(classified_lines(spark, root), "label", "value", " : ")


CONCAT_BY_CLASS_SQL = f"""
WITH c AS ({CLASSIFY_BY_PREFIX_SQL})
SELECT label, string_agg(value, ' : ' ORDER BY value) AS joined FROM c GROUP BY label
"""


# ------------------------------------------------------------------ sampling

def sample_lines(lines: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Rows whose seeded MD5 of ``seed:file_path:line_no`` falls under ``fraction``.

    A pure function of the row identity: the same rows on every run and any
    partitioning, with no shuffle.
    """
    digest = seeded_md5(seed, "file_path", F.col("line_no").cast("string"))
    return lines.where(md5_fraction(digest) < F.lit(fraction))


def sample_messages(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """A reproducible fraction of archive lines."""
    return sample_lines(archive_lines(spark, root), fraction, seed).select("file_path", "line_no", "line")


SAMPLE_MESSAGES_SQL = """
SELECT file_path, line_no, line FROM ui_messages
WHERE ('0x' || left(md5('0:' || file_path || ':' || CAST(line_no AS VARCHAR)), 8))::UBIGINT / 4294967296.0 < 0.01
"""
