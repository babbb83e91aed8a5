"""Lines, keys and clocks at the edge of what a message may hold. All texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from voyagelog.functions.messages import parse_messages
from voyagelog.plans import ingest
from voyagelog.session import scratch_path

GOOD = '{"context":{"user":{"guid":"g"}},"utcTimestamp":1}'


def test_only_one_whole_object_is_a_message(spark):
    bad = [GOOD + GOOD, f"{GOOD},{GOOD}", GOOD + " junk }", GOOD + "}", GOOD + "]}", '{"x":NaN}', "null", "1", "", " ", "[{}]", None,
           GOOD[:-1], GOOD + '],"x":[{"b":2}', GOOD + '],"all":[{"b":2}', GOOD + '],"closed":true} junk', GOOD + ',{"seal":"1"}]} junk']
    rows = [(x, False) for x in (GOOD, f"  {GOOD}\r", "{}")] + [(x, True) for x in bad]
    got = parse_messages(spark.createDataFrame(rows, "line string, want boolean"))
    assert got.where("is_corrupt IS DISTINCT FROM want").collect() == []


def test_a_repaired_day_leaves_no_old_quarantine(spark, sf0001):
    day = spark.read.parquet(f"{sf0001}/ui_messages.parquet").limit(1).select("file_path", "archive_date", "received_at")
    line = lambda number, text: day.withColumn("line_no", F.lit(number).cast("long")).withColumn("line", F.lit(text))
    base = scratch_path(spark, "repair")
    good, bad = f"{base}/messages", f"{base}/quarantine"
    ingest.run_archive_ingest(spark, line(1, GOOD).unionByName(line(2, "broken")), good, bad)
    assert spark.read.parquet(bad).count() == 1
    ingest.run_archive_ingest(spark, line(1, GOOD).unionByName(line(2, GOOD)), good, bad, redo=True)
    assert spark.read.schema("line string, archive_date date").parquet(bad).count() == 0
    assert ingest.read_typed_table(spark, good).count() == 2
