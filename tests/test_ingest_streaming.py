"""Table-building and streaming jobs: resume, re-run and restart leave exact results."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from voyagelog.plans import ingest
from voyagelog.sources.archive import archive_lines, cohort_lines

ARCHIVE_COLS = ["file_path", "line_no", "archive_date", "archive_hour", "received_at", "line"]


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_ingest_resumes_and_reruns_without_duplicates(spark, sf001, tmp_path):
    lines = archive_lines(spark, sf001, ["file_path", "line_no", "archive_date", "received_at", "line"])
    days = sorted(r[0] for r in lines.select("archive_date").distinct().collect())
    table, quarantine = str(tmp_path / "t"), str(tmp_path / "q")
    ingest.run_archive_ingest(spark, lines, table, quarantine, days=days[:5], days_per_job=2)
    ingest.run_archive_ingest(spark, lines, table, quarantine)          # resume: only the rest
    ingest.run_archive_ingest(spark, lines, table, quarantine, days=days[:2], redo=True)  # re-run two days
    got = ingest.read_typed_table(spark, table)
    want = ingest.typed_messages(lines).where(~F.col("is_corrupt"))
    assert got.count() == want.count()
    assert rows(got, "file_path", "line_no") == rows(want, "file_path", "line_no")
    q = spark.read.parquet(quarantine)
    assert q.count() == ingest.typed_messages(lines).where("is_corrupt").count() > 0


def test_profile_upsert_day_by_day_equals_one_batch(spark, sf001, tmp_path):
    lines = archive_lines(spark, sf001, ["archive_date", "line"])
    days = sorted(r[0] for r in lines.select("archive_date").distinct().collect())[:6]
    one = ingest.VersionedTable(spark, str(tmp_path / "one"), ingest.PROFILE_STATE, "date")
    ingest.upsert_profile_days(spark, lines, one, days)
    many = ingest.VersionedTable(spark, str(tmp_path / "many"), ingest.PROFILE_STATE, "date")
    for d in reversed(days):
        ingest.upsert_profile_days(spark, lines, many, [d])
    version = many.current_version()
    assert not ingest.upsert_profile_days(spark, lines, many, [days[0]])
    assert many.current_version() == version
    cols = ["guid", "first_ts", "last_ts", "n_messages", "n_confirmations", "last_ip"]
    assert rows(ingest.profile_view(one.read()), *cols) == rows(ingest.profile_view(many.read()), *cols)


def test_cohort_upsert_is_order_free_and_idempotent(spark, sf001, tmp_path):
    lines = cohort_lines(spark, sf001)
    names = sorted(r[0] for r in lines.select("list_name").distinct().collect())
    a = ingest.VersionedTable(spark, str(tmp_path / "a"), ingest.COHORT_STATE)
    b = ingest.VersionedTable(spark, str(tmp_path / "b"), ingest.COHORT_STATE)
    for n in names:
        ingest.upsert_cohort_list(spark, lines, a, n)
    for n in reversed(names):
        ingest.upsert_cohort_list(spark, lines, b, n, str(tmp_path / "rejects"))
    assert not ingest.upsert_cohort_list(spark, lines, b, names[0])
    key = ["guid", F.array_join("lists", ",").alias("l"), "n_rows"]
    assert rows(a.read(), *key) == rows(b.read(), *key)
    assert spark.read.parquet(str(tmp_path / "rejects")).count() > 0


def _land(spark, root, landing, first_half):
    table = spark.read.parquet(f"{root}/ui_messages.parquet").select(*ARCHIVE_COLS)
    days = sorted(r[0] for r in table.select("archive_date").distinct().collect())
    cut = days[len(days) // 2]
    part = table.where(F.col("archive_date") < cut) if first_half else table.where(F.col("archive_date") >= cut)
    part.withColumn("d", F.col("archive_date")).write.mode("append").partitionBy("d").parquet(landing)


def _message(session, ts, page, note=""):
    return json.dumps({"context": {"sessionId": session}, "utcTimestamp": ts, "pageInfo": {"pageName": page}, "note": note})
