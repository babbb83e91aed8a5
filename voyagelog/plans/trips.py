"""Trips of users, put together from flights and hotel stays that were booked one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voyagelog.functions.messages import MESSAGES_CTE_SQL, is_confirmation, sub_parse
from voyagelog.plans.hotels import HOTEL_BOOKINGS_SQL, RESENT, hotel_bookings
from voyagelog.plans.travel import DUCK_CHECKIN, parse_checkin
from voyagelog.sources import archive as src

FLOWN_ENTITY = "flightSearch struct<searchParameters:struct<departureAirport:string,arrivalAirport:string,departureDate:string,returnDate:string>>"
#: Longer stays are mistakes.
MOST_NIGHTS = 365


def booked_flights(spark: SparkSession, root: str) -> DataFrame:
    """``guid, departure, arrival, begin, end`` of every booked flight, once; without a usable return date it ends as it begins."""
    msgs = src.messages(spark, root, ["guid", "page_name", "domain", "entity_raw"], columns=[])
    page = F.col("page_name")
    flown = sub_parse(F.col("entity_raw"), FLOWN_ENTITY).getField("flightSearch").getField("searchParameters")
    dated = (msgs.where(F.col("guid").isNotNull() & (F.col("domain") == "AIR") & is_confirmation(page) & ~is_confirmation(page, RESENT))
             .select("guid", flown.alias("flown"))
             .select("guid", F.col("flown.departureAirport").alias("departure"), F.col("flown.arrivalAirport").alias("arrival"),
                     parse_checkin(F.col("flown.departureDate")).alias("begin"), parse_checkin(F.col("flown.returnDate")).alias("back")))
    return (dated.where("begin IS NOT NULL")
            .select("guid", "departure", "arrival", "begin", F.when(F.col("back") >= F.col("begin"), F.col("back")).otherwise(F.col("begin")).alias("end"))
            .distinct())


def join_up(bookings: DataFrame) -> DataFrame:
    """Trips from ``guid, begin, end, stays, flights``: bookings that share a day, also by way of others, are one.

    Bookings of a user that begin on one day are added up first, so a user has a row for each day at most.
    """
    days = bookings.groupBy("guid", "begin").agg(F.max("end").alias("end"), F.sum("stays").alias("stays"), F.sum("flights").alias("flights"))
    in_order = Window.partitionBy("guid").orderBy("begin")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begun = days.withColumn("apart", F.coalesce(F.col("begin") > before, F.lit(True)).cast("int"))
    return (begun.withColumn("trip", F.sum("apart").over(in_order)).groupBy("guid", "trip")
            .agg(F.min("begin").alias("trip_start"), F.max("end").alias("trip_end"), F.sum("stays").alias("stays"), F.sum("flights").alias("flights"))
            .drop("trip"))


def user_trips(spark: SparkSession, root: str) -> DataFrame:
    """Each user's trips: first and last day, and how many hotel stays and flights they are made of."""
    stays = (hotel_bookings(spark, root).where(F.col("guid").isNotNull() & F.col("check_in").isNotNull() & F.col("nights").between(1, MOST_NIGHTS))
             .select("guid", F.col("check_in").alias("begin"), F.date_add("check_in", F.col("nights").cast("int")).alias("end"),
                     F.lit(1).alias("stays"), F.lit(0).alias("flights")))
    flights = booked_flights(spark, root).select("guid", "begin", "end", F.lit(0).alias("stays"), F.lit(1).alias("flights"))
    return join_up(stays.unionByName(flights))


_FLOWN = "json_extract_string(line, '$.entity.flightSearch.searchParameters.{}')"
USER_TRIPS_SQL = f"""
WITH {MESSAGES_CTE_SQL},
hotel AS ({HOTEL_BOOKINGS_SQL}),
f AS (
  SELECT DISTINCT guid, {_FLOWN.format("departureAirport")} AS a, {_FLOWN.format("arrivalAirport")} AS b,
    CAST({DUCK_CHECKIN.format(x=_FLOWN.format("departureDate"))} AS DATE) AS d1, CAST({DUCK_CHECKIN.format(x=_FLOWN.format("returnDate"))} AS DATE) AS d2
  FROM msgs WHERE is_object AND guid IS NOT NULL AND json_extract_string(line, '$.domain') = 'AIR' AND contains(page_name, 'Confirmation')
    AND NOT contains(page_name, 'ConfirmationResend')
),
g AS (SELECT DISTINCT guid, a, b, d1, CASE WHEN d2 >= d1 THEN d2 ELSE d1 END AS d2 FROM f WHERE d1 IS NOT NULL),
k AS (
  SELECT guid, check_in AS d1, check_in + CAST(nights AS INTEGER) AS d2, 1 AS stay FROM hotel WHERE guid IS NOT NULL AND check_in IS NOT NULL AND nights BETWEEN 1 AND 365
  UNION ALL SELECT guid, d1, d2, 0 FROM g
),
-- A trip begins with a booking that no earlier one reaches.
s AS (SELECT DISTINCT guid, d1 FROM k WHERE NOT EXISTS (SELECT 1 FROM k e WHERE e.guid = k.guid AND e.d1 < k.d1 AND e.d2 >= k.d1))
SELECT k.guid, s.d1 AS trip_start, max(k.d2) AS trip_end, CAST(sum(stay) AS BIGINT) AS stays, CAST(sum(1 - stay) AS BIGINT) AS flights
FROM k ASOF JOIN s ON k.guid = s.guid AND k.d1 >= s.d1 GROUP BY k.guid, s.d1
"""
