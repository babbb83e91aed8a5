"""Hotel bookings credited to the searches of the day before, live."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voyagelog.functions.messages import CONFIRMATION, is_confirmation, may_hold, parse_messages, sub_parse
from voyagelog.plans.hotels import RANKED_ENTITY, RESENT
from voyagelog.session import read_or_empty
from voyagelog.streaming.jobs import _file_sink, archive_stream

DAY_MS = 86_400_000
#: How far a message's own time and its arrival may lie apart, either way.
CLOCK_MS = 2 * DAY_MS
#: One message may be early by that much and the next one late.
LATENESS = f"{2 * CLOCK_MS} milliseconds"

BOOKINGS_SCHEMA = "session_id string, guid string, hotel_id bigint, booked_ts bigint"
CREDITS_SCHEMA = f"{BOOKINGS_SCHEMA}, search_ts bigint, digest binary"


def hotel_messages(rows: DataFrame) -> DataFrame:
    """Messages of known users with believable times, and the hotels they list in order."""
    msgs = parse_messages(rows, ["guid", "ts_ms", "session_id", "page_name", "domain", "action", "entity_raw"], keep_corrupt=False)
    received = F.unix_millis("received_at")
    hotels = F.transform(sub_parse(F.col("entity_raw"), RANKED_ENTITY).getField("hotels").getField("listOfHotels"),
                         lambda h: h.getField("hotelId").try_cast("bigint"))
    return (msgs.where(F.col("guid").isNotNull() & F.col("ts_ms").between(received - CLOCK_MS, received + CLOCK_MS))
            .withColumn("hotels", hotels).withColumn("digest", F.unhex(F.sha2("line", 256))))


def booked_hotels(msgs: DataFrame) -> DataFrame:
    """The hotel of every booking confirmation; reloads and redeliveries repeat it."""
    page = F.col("page_name")
    return (msgs.where((F.col("domain") == "HOTEL") & F.col("session_id").isNotNull() & is_confirmation(page) & ~is_confirmation(page, RESENT))
            .select("session_id", "guid", F.get("hotels", F.lit(0)).alias("hotel_id"), F.col("ts_ms").alias("booked_ts")).where("hotel_id IS NOT NULL"))


def stream_booking_searches(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                            trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep bookings, and searches of their user within the day before that showed the booked hotel, as two growing tables.

    A search is held until no booking of the next day can arrive any more, and a booking until no earlier
    search can. Read the result with :func:`booking_searches`.
    """
    rows = archive_stream(spark, source_dir)
    confirmations = hotel_messages(rows.where(may_hold(CONFIRMATION)))
    booked = (booked_hotels(confirmations).withColumn("booked_at", F.timestamp_millis("booked_ts")).withWatermark("booked_at", LATENESS)
              .dropDuplicates(["session_id", "guid", "hotel_id", "booked_ts", "booked_at"]))
    shown = (hotel_messages(rows.where(may_hold("SEARCH"))).where(F.col("action") == "SEARCH")
             .select(F.col("guid").alias("searcher"), F.explode(F.array_distinct("hotels")).alias("shown_id"), F.col("ts_ms").alias("search_ts"),
                     F.timestamp_millis("ts_ms").alias("searched_at"), "digest").withWatermark("searched_at", LATENESS))
    day_before = (F.col("searched_at") < F.col("booked_at")) & (F.col("searched_at") >= F.col("booked_at") - F.expr("INTERVAL 1 DAY"))
    credits = (booked.join(shown, (F.col("guid") == F.col("searcher")) & (F.col("hotel_id") == F.col("shown_id")) & day_before)
               .select("session_id", "guid", "hotel_id", "booked_ts", "search_ts", "digest"))
    bookings = booked_hotels(confirmations)
    return [_file_sink(bookings, os.path.join(sink_dir, "bookings"), os.path.join(checkpoint_dir, "bookings"), trigger),
            _file_sink(credits, os.path.join(sink_dir, "credits"), os.path.join(checkpoint_dir, "credits"), trigger)]


def booking_searches(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Every booked hotel of a session from its first confirmation: the number of searches before it, and the last one's time."""
    booking = ["session_id", "guid", "hotel_id"]
    bookings = read_or_empty(spark, os.path.join(sink_dir, "bookings"), BOOKINGS_SCHEMA).groupBy(*booking).agg(F.min("booked_ts").alias("booked_ts"))
    credits = (read_or_empty(spark, os.path.join(sink_dir, "credits"), CREDITS_SCHEMA).groupBy(*booking, "booked_ts")
               .agg(F.countDistinct("digest").alias("searches"), F.max("search_ts").alias("last_search_ts")))
    return (bookings.join(credits, [*booking, "booked_ts"], "left")
            .select(*booking, "booked_ts", F.coalesce("searches", F.lit(0)).alias("searches"), "last_search_ts"))
