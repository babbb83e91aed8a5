"""Readers and writers: date windows over text archives, glob lists, sink round trips."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from voyagelog.sources import archive


def _write_day(base, day: dt.date, hour: int, lines):
    folder = os.path.join(base, day.strftime("%Y/%m/%d"), f"{hour:02d}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part.log"), "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_window_days_cross_year_end_and_leap_day():
    assert archive.window_days(dt.date(2024, 1, 1), 1) == [dt.date(2023, 12, 31), dt.date(2024, 1, 1)]
    assert archive.window_days(dt.date(2024, 3, 1), 1) == [dt.date(2024, 2, 29), dt.date(2024, 3, 1)]
    assert archive.window_days(dt.date(2024, 1, 5), 0) == [dt.date(2024, 1, 5)]
    with pytest.raises(ValueError):
        archive.window_days(dt.date(2024, 1, 5), -1)


def test_text_date_window_reads_only_requested_days_and_tolerates_a_missing_one(spark, tmp_path):
    base = str(tmp_path / "raw")
    _write_day(base, dt.date(2023, 12, 30), 5, ["old"])
    _write_day(base, dt.date(2023, 12, 31), 23, ["a", "b"])
    _write_day(base, dt.date(2024, 1, 2), 0, ["c"])
    df = archive.scan_text_date_window(spark, " " + base, dt.date(2024, 1, 2), days_back=2)
    assert sorted(r.line for r in df.collect()) == ["a", "b", "c"]
    assert all("2023/12/30" not in f for f in df.inputFiles())


def test_split_glob_list_keeps_brace_commas():
    assert archive.split_glob_list("a/**/*, b/{01,02}/*") == ["a/**/*", "b/{01,02}/*"]


def test_nested_glob_reads_several_roots(spark, tmp_path):
    _write_day(str(tmp_path / "r1"), dt.date(2024, 1, 1), 1, ["x"])
    _write_day(str(tmp_path / "r2"), dt.date(2024, 1, 1), 2, ["y", "z"])
    df = archive.scan_nested_glob(spark, f"{tmp_path}/r1/**/*,{tmp_path}/r2/**/*", with_path=True)
    assert sorted(r.line for r in df.collect()) == ["x", "y", "z"]


def test_table_date_window_matches_a_direct_filter(spark, sf001):
    got = archive.scan_date_window(spark, sf001, "2024-01-01", 1)
    table = spark.read.parquet(f"{sf001}/ui_messages.parquet")
    want = table.where(F.col("archive_date").between(dt.date(2023, 12, 31), dt.date(2024, 1, 1)))
    assert got.count() == want.count() > 0
    assert archive.scan_date_window(spark, sf001, "2030-01-01", 3).count() == 0


def test_scan_text_lines_keeps_every_line_and_its_file(spark, tmp_path):
    _write_day(str(tmp_path / "raw"), dt.date(2024, 2, 29), 7, ["first", "", "third"])
    path = str(tmp_path / "raw" / "2024" / "02" / "29" / "07")
    plain = archive.scan_text_lines(spark, path)
    assert plain.columns == ["line"] and sorted(r.line for r in plain.collect()) == ["", "first", "third"]
    with_path = archive.scan_text_lines(spark, path, with_path=True).collect()
    assert all(r.file_path.endswith("part.log") for r in with_path)
