"""Line-level operators over raw text: substring filters, tallies, classification.

These treat a line as opaque text (exact, case- and white-space-sensitive).
Grouping by line text relies on Spark's partial aggregation, so repeated
lines are combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_contains(df: DataFrame, literal: str, col: str = "line") -> DataFrame:
    """Rows whose text contains ``literal`` (case-sensitive; ``""`` keeps all)."""
    return df.where(F.col(col).contains(F.lit(literal)))


def count_matching(df: DataFrame, literal: str = "b", col: str = "line") -> DataFrame:
    """One row ``n``: rows containing ``literal``, copies included."""
    return df.agg(F.count_if(F.col(col).contains(F.lit(literal))).cast("bigint").alias("n"))


def tally(n):
    """The string ``'1'`` repeated ``n`` times joined by ``' : '``."""
    return F.array_join(F.array_repeat(F.lit("1"), n.cast("int")), " : ")


def line_counts(df: DataFrame, col: str = "line") -> DataFrame:
    """``line, n``: each distinct text with its number of rows."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def tally_duplicate_lines(df: DataFrame, col: str = "line") -> DataFrame:
    """``line, n, tally``: each distinct text, its copy count and the ``1 : 1 ...`` tally."""
    return line_counts(df, col).withColumn("tally", tally(F.col("n")))


def distinct_lines(df: DataFrame, col: str = "line") -> DataFrame:
    """Each distinct text once."""
    return df.select(col).distinct()


def classify_by_prefix(df: DataFrame, prefixes: Sequence[str] = ("Spark", "b"), col: str = "line") -> DataFrame:
    """``label, value``: the first prefix a line starts with and the line, else ``"", ""``."""
    label = F.lit("")
    for prefix in reversed(list(prefixes)):
        label = F.when(F.col(col).startswith(F.lit(prefix)), F.lit(prefix)).otherwise(label)
    return df.select(label.alias("label"),
                     F.when(label != "", F.col(col)).otherwise(F.lit("")).alias("value"))


def concat_by_key(df: DataFrame, key: str, value: str, sep: str, name: str = "joined") -> DataFrame:
    """Per key, all values (repeats kept) in ascending binary order joined by ``sep``."""
    return df.groupBy(key).agg(F.array_join(F.sort_array(F.collect_list(value)), sep).alias(name))
