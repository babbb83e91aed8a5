"""The jobs' written outputs read back to exactly what the queries return."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from voyagelog.plans import lines
from voyagelog.sources.archive import archive_lines


def _part_lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part) as fh:
            out += fh.read().split("\n")[:-1]
    return out


def test_log_profile_appends_and_counts(spark, sf0001, tmp_path):
    out = str(tmp_path / "distinct_lines")
    n_b = lines.run_log_profile(spark, sf0001, out)
    table = archive_lines(spark, sf0001, ["line"])
    assert n_b == table.where(F.col("line").contains("b")).count()
    distinct = table.distinct().count()
    assert spark.read.text(out).count() == distinct
    lines.run_log_profile(spark, sf0001, out)
    assert spark.read.text(out).count() == 2 * distinct
