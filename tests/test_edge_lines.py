"""Parsing, filtering, joining and path building on a dozen hand-made log lines.

The lines below are made up for the test: tiny messages covering repeated
lines, missing containers, JSON-null and empty GUIDs, numeric-text
timestamps, a lower-case page name and a truncated line.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from voyagelog.functions.messages import may_hold, parse_messages
from voyagelog.operators import lines as line_ops

EDGE_LINES = [
    '{"context":{"user":{"guid":"u-a"},"clientInfo":{"ipAddress":"192.0.2.1"}},"utcTimestamp":1000,"pageInfo":{"pageName":"page.Confirmation"}}',
    '{"context":{"user":{"guid":"u-a"}},"utcTimestamp":999,"pageInfo":{"pageName":"page.Search"}}',
    '{"context":{"user":{"guid":"u-a"},"clientInfo":{"ipAddress":"192.0.2.1"}},"utcTimestamp":1000,"pageInfo":{"pageName":"page.Confirmation"}}',
    '{"context":{"user":{"guid":"u-b"}},"utcTimestamp":1001,"pageInfo":{"pageName":"page.Search"},"channelTracking":{"conversionId":"u-a"}}',
    '{"context":{"user":{"guid":"u-b"}},"utcTimestamp":1002,"pageInfo":{"pageName":"page.confirmation"}}',
    '{"context":{"user":{}},"utcTimestamp":1003,"pageInfo":{"pageName":"page.Confirmation"}}',
    '{"utcTimestamp":1004,"pageInfo":{},"channelTracking":{"conversionId":"u-a"}}',
    '{"context":{"user":{"guid":""}},"utcTimestamp":1005,"pageInfo":{"pageName":"page.Confirmation"}}',
    '{"context":{"user":{"guid":null}},"utcTimestamp":1006,"pageInfo":{"pageName":"page.Confirmation"}}',
    '{"context":{"user":{"guid":"u-a"}},"utcTimestamp":"999","pageInfo":{"pageName":"page.Detail"}}',
    '{"context":{"user":{"guid":"u-a"',
    '{"context":{"user":{"guid":"u-a"}}}',
]

# More made-up shapes: blank, non-JSON, single quotes, arrays, scalars, wrong container types.
ODD_LINES = ["", "   ", "-", "null", "[1,2]", '"text"', "{'context':{'user':{'guid':'x'}}}",
             '{"context":"flat"}', '{"pageInfo":"flat"}', '{"context":{"user":"flat"}}',
             '{"context":{"clientInfo":[1]}}', '{"entity":"flat","context":{"user":{"guid":"ok"}}}',
             '{"context":{"user":{"guid":42}},"utcTimestamp":"17"}', '{"a":1} trailing']


@pytest.fixture(scope="module")
def edge(spark):
    rows = [(f"f{i // 5}", i + 1, line) for i, line in enumerate(EDGE_LINES)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


def numbers(df):
    return sorted(r.line_no for r in df.select("line_no").collect())


def test_only_the_truncated_line_is_corrupt(edge):
    parsed = parse_messages(edge)
    assert numbers(parsed.where("is_corrupt")) == [11]
    nulls = parsed.where("is_corrupt").select("guid", "ts_ms", "page_name", "ip").first()
    assert all(v is None for v in nulls)


def test_odd_shapes(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(ODD_LINES)], "line_no bigint, line string")
    parsed = {r.line_no: r for r in parse_messages(df, ["guid", "ts_ms"]).collect()}
    corrupt = {i for i, r in parsed.items() if r.is_corrupt}
    # a non-object entity is not one of the checked containers, so that line parses
    assert corrupt == {0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 13}
    assert parsed[11].guid == "ok"
    assert parsed[12].guid == "42" and parsed[12].ts_ms == 17


def test_lines_that_may_hold_a_word_are_told_without_parsing(spark):
    # Made-up lines: the word as it is, written with an escape, in other case, and not at all.
    lines = ['{"p":"a.Confirmation"}', '{"p":"a.\\u0043onfirmation"}', '{"p":"a.confirmation"}', "{}"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert [r.line for r in df.where(may_hold("Confirmation", "Checkout")).collect()] == lines[:2]


def test_tally_of_repeated_lines(edge):
    counted = line_ops.line_counts(edge.select("line"))
    tallies = {r.line: r.t for r in counted.select("line", line_ops.tally(F.col("n")).alias("t")).collect()}
    assert len(tallies) == 11
    assert tallies[EDGE_LINES[0]] == "1 : 1"
    assert tallies[EDGE_LINES[1]] == "1"


def test_classify_and_concat(spark):
    # made-up text lines
    df = spark.createDataFrame([("Spark one",), ("b Spark two",), ("x Spark three",), ("no match",)], "line string")
    labelled = line_ops.classify_by_prefix(line_ops.filter_contains(df, "Spark"))
    got = sorted(tuple(r) for r in labelled.collect())
    assert got == [("", ""), ("Spark", "Spark one"), ("b", "b Spark two")]
    joined = {r.label: r.joined for r in line_ops.concat_by_key(
        labelled.unionByName(labelled.where("label = ''")), "label", "value", " : ").collect()}
    assert joined[""] == " : "
    assert line_ops.count_matching(df, "").first().n == 4
