"""Hotel jobs for analysts: the bookings table, search ranking performance and demand forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelog.functions.messages import MESSAGES_CTE_SQL, is_confirmation, site_id, sub_parse, utc_day
from voyagelog.operators.asof import latest_before
from voyagelog.operators.membership import keep_possible
from voyagelog.plans.travel import DISTINCT_MSGS_CTE_SQL, DUCK_CHECKIN, parse_checkin, search_region
from voyagelog.session import load_table, materialize
from voyagelog.sources import archive as src

BOOKED_ENTITY = (
    "hotels struct<listOfHotels:array<struct<hotelId:string,checkInDate:string,lengthOfStay:string,"
    "mostEconomicalRoomAvailable:struct<totalPrice:struct<currency:string,amount:string>>>>>")
OFFERED_ENTITY = (
    "hotels struct<listOfHotels:array<struct<hotelId:string,checkInDate:string,lengthOfStay:string,"
    "mostEconomicalRoomAvailable:struct<averagePrice:struct<currency:string,amount:string>>>>>")
RANKED_ENTITY = "hotels struct<search:struct<pageIndex:string>,listOfHotels:array<struct<hotelId:string>>>"

# Page of a confirmation that is only sent again.
RESENT = "ConfirmationResend"


# ------------------------------------------------------------------ bookings

def hotel_bookings(spark: SparkSession, root: str) -> DataFrame:
    """One row per booked (session, hotel), from its earliest confirmation, with site, hotel, stay and price.

    Reloads of the page and redelivered lines add nothing. Values that are absent,
    unreadable or not in the reference tables are null; the booking stays.
    """
    msgs = src.messages(spark, root, ["session_id", "ts_ms", "guid", "site_raw", "page_name", "domain", "entity_raw",
                                      "marketing_channel"], columns=[])
    page = F.col("page_name")
    confirmed = msgs.where((F.col("domain") == "HOTEL") & is_confirmation(page) & ~is_confirmation(page, RESENT)
                           & F.col("session_id").isNotNull() & F.col("ts_ms").isNotNull())
    stay = F.get(sub_parse(F.col("entity_raw"), BOOKED_ENTITY).getField("hotels").getField("listOfHotels"), F.lit(0))
    price = F.col("stay.mostEconomicalRoomAvailable.totalPrice")
    first = F.struct(
        F.col("ts_ms").alias("booked_ts"), "line", "guid", site_id(F.col("site_raw")).alias("site_id"),
        parse_checkin(F.col("stay.checkInDate")).alias("check_in"),
        F.col("stay.lengthOfStay").try_cast("bigint").alias("nights"), price.getField("currency").alias("currency"),
        price.getField("amount").try_cast("double").alias("amount"), F.col("marketing_channel").alias("channel"))
    bookings = (confirmed.withColumn("stay", stay)
                .groupBy("session_id", F.col("stay.hotelId").try_cast("bigint").alias("hotel_id"))
                .agg(F.min(first).alias("first")).select("session_id", "hotel_id", "first.*").drop("line"))
    sites = load_table(spark, root, "sites").select("site_id", "brand")
    hotels = load_table(spark, root, "hotels").select("hotel_id", "hotel_name", "city_region_id")
    cities = load_table(spark, root, "regions").select(F.col("region_id").alias("city_region_id"),
                                                       F.col("region_name").alias("city_name"))
    return (bookings.join(sites, "site_id", "left").join(hotels, "hotel_id", "left").join(cities, "city_region_id", "left")
            .select("session_id", "hotel_id", "booked_ts", "guid", "site_id", "brand", "hotel_name", "city_name",
                    "check_in", "nights", "currency", "amount", "channel"))


HOTEL_BOOKINGS_SQL = f"""
WITH {MESSAGES_CTE_SQL},
c AS (
  SELECT json_extract_string(line, '$.context.sessionId') AS session_id, ts_ms, line, guid,
    TRY_CAST(json_extract_string(line, '$.context.site.siteId') AS BIGINT) AS site_id,
    json_extract_string(line, '$.context.marketingChannelType') AS channel,
    json_extract(line, '$.entity.hotels.listOfHotels[0]') AS stay
  FROM msgs WHERE is_object AND json_extract_string(line, '$.domain') = 'HOTEL' AND contains(page_name, 'Confirmation')
    AND NOT contains(page_name, 'ConfirmationResend') AND ts_ms IS NOT NULL
),
s AS (SELECT *, TRY_CAST(json_extract_string(stay, '$.hotelId') AS BIGINT) AS hotel_id FROM c WHERE session_id IS NOT NULL),
b AS (SELECT *, row_number() OVER (PARTITION BY session_id, hotel_id ORDER BY ts_ms, line) AS rn FROM s)
SELECT session_id, b.hotel_id, ts_ms AS booked_ts, guid, b.site_id, brand, hotel_name, r.region_name AS city_name,
  CAST({DUCK_CHECKIN.format(x="json_extract_string(stay, '$.checkInDate')")} AS DATE) AS check_in,
  TRY_CAST(json_extract_string(stay, '$.lengthOfStay') AS BIGINT) AS nights,
  json_extract_string(stay, '$.mostEconomicalRoomAvailable.totalPrice.currency') AS currency,
  TRY_CAST(json_extract_string(stay, '$.mostEconomicalRoomAvailable.totalPrice.amount') AS DOUBLE) AS amount, channel
FROM b LEFT JOIN sites ON b.site_id = sites.site_id LEFT JOIN hotels h ON b.hotel_id = h.hotel_id
  LEFT JOIN regions r ON h.city_region_id = r.region_id
WHERE rn = 1
"""


# ------------------------------------------------------------------ price changes

def price_offers(spark: SparkSession, root: str) -> DataFrame:
    """Every hotel with a nightly price in a user's message, with its ``place`` on the page from 0."""
    msgs = src.messages(spark, root, ["session_id", "ts_ms", "guid", "page_name", "domain", "action", "entity_raw"], columns=[])
    listed = sub_parse(F.col("entity_raw"), OFFERED_ENTITY).getField("hotels").getField("listOfHotels")
    price = F.col("hotel.mostEconomicalRoomAvailable.averagePrice")
    return (msgs.where(F.col("guid").isNotNull() & F.col("ts_ms").isNotNull())
            .select("session_id", "ts_ms", "guid", "page_name", "domain", "action", "line", F.posexplode(listed).alias("place", "hotel"))
            .select("session_id", "ts_ms", "guid", "page_name", "domain", "action", "line", "place",
                    F.col("hotel.hotelId").try_cast("bigint").alias("hotel_id"), price.getField("currency").alias("currency"),
                    price.getField("amount").try_cast("double").alias("price"),
                    F.struct("hotel.checkInDate", "hotel.lengthOfStay").alias("stay"))
            .where(F.col("hotel_id").isNotNull() & F.col("currency").isNotNull() & F.col("price").isNotNull()))


def booking_price_change(spark: SparkSession, root: str) -> DataFrame:
    """The nightly price of every booked hotel next to the last price that its user was shown for it before.

    A quote counts if it is for the same user, hotel and currency, from a search or the hotel's page. Of
    several at one moment, one for the same stay goes first, then the cheapest. Without a quote its columns are null.
    """
    offers = price_offers(spark, root)
    keys, booking = ["guid", "hotel_id", "currency"], ["session_id", "guid", "hotel_id"]
    page = F.col("page_name")
    first = F.struct(F.col("ts_ms").alias("booked_ts"), "line", "currency", F.col("price").alias("booked_price"), F.col("stay").alias("booked_stay"))
    booked = materialize(offers.where((F.col("place") == 0) & (F.col("domain") == "HOTEL") & F.col("session_id").isNotNull()
                                      & is_confirmation(page) & ~is_confirmation(page, RESENT))
                         .groupBy(*booking).agg(F.min(first).alias("first")).select(*booking, "first.*").drop("line"), "hotel-bookings")
    shown = offers.where(F.col("action").isin("SEARCH", "VIEW_DETAIL")).select(*keys, "ts_ms", "price", "stay")
    # Most hotels shown were never booked by that user.
    quotes = materialize(keep_possible(shown, F.struct("guid", "hotel_id"), booked, F.struct("guid", "hotel_id")).distinct(), "hotel-quotes")
    latest = latest_before(booked, quotes, keys, "booked_ts", "ts_ms", "quoted_ts")
    same_stay = F.coalesce((F.col("booked_stay.checkInDate") == F.col("stay.checkInDate"))
                           & (F.col("booked_stay.lengthOfStay") == F.col("stay.lengthOfStay")), F.lit(False))
    best = (latest.join(quotes.withColumnRenamed("ts_ms", "quoted_ts"), [*keys, "quoted_ts"])
            .groupBy(*booking).agg(F.min(F.struct((~same_stay).alias("other_stay"), F.col("price").alias("quoted_price"))).alias("best")))
    return (latest.join(best, booking, "left")
            .select(*booking, "booked_ts", "currency", "booked_price", "quoted_ts", "best.quoted_price", (~F.col("best.other_stay")).alias("same_stay"),
                    F.try_divide("booked_price", "best.quoted_price").alias("ratio"))
            .select(*booking, "booked_ts", "currency", "booked_price", "quoted_ts", "quoted_price", "same_stay", (F.col("ratio") - 1).alias("change")))


BOOKING_PRICE_CHANGE_SQL = f"""
WITH {MESSAGES_CTE_SQL},
o AS (
  SELECT line, guid, ts_ms, page_name, json_extract_string(line, '$.context.sessionId') AS session_id,
    json_extract_string(line, '$.domain') AS domain, json_extract_string(line, '$.action') AS action, CAST(h.key AS INTEGER) AS place,
    TRY_CAST(json_extract_string(h.value, '$.hotelId') AS BIGINT) AS hotel_id,
    json_extract_string(h.value, '$.mostEconomicalRoomAvailable.averagePrice.currency') AS currency,
    TRY_CAST(json_extract_string(h.value, '$.mostEconomicalRoomAvailable.averagePrice.amount') AS DOUBLE) AS price,
    json_extract_string(h.value, '$.checkInDate') AS check_in, json_extract_string(h.value, '$.lengthOfStay') AS nights
  FROM msgs, json_each(msgs.line, '$.entity.hotels.listOfHotels') h WHERE is_object AND guid IS NOT NULL AND ts_ms IS NOT NULL
),
offers AS (SELECT * FROM o WHERE hotel_id IS NOT NULL AND currency IS NOT NULL AND price IS NOT NULL),
b AS (
  SELECT *, row_number() OVER (PARTITION BY session_id, guid, hotel_id ORDER BY ts_ms, line) AS n FROM offers
  WHERE place = 0 AND domain = 'HOTEL' AND session_id IS NOT NULL AND contains(page_name, 'Confirmation') AND NOT contains(page_name, 'ConfirmationResend')
),
q AS (
  SELECT b.session_id, b.guid, b.hotel_id, b.ts_ms AS booked_ts, b.currency, b.price AS booked_price, s.ts_ms AS quoted_ts, s.price AS quoted_price,
    CASE WHEN s.ts_ms IS NOT NULL THEN coalesce(b.check_in = s.check_in AND b.nights = s.nights, false) END AS same_stay
  FROM b LEFT JOIN offers s ON b.guid = s.guid AND b.hotel_id = s.hotel_id AND b.currency = s.currency AND s.ts_ms < b.ts_ms
    AND s.action IN ('SEARCH', 'VIEW_DETAIL')
  WHERE b.n = 1
  QUALIFY row_number() OVER (PARTITION BY b.session_id, b.guid, b.hotel_id ORDER BY s.ts_ms DESC NULLS LAST, same_stay DESC, s.price) = 1
)
SELECT *, CASE WHEN quoted_price <> 0 THEN booked_price / quoted_price - 1 END AS change FROM q
"""


# ------------------------------------------------------------------ search ranking

def search_position_performance(spark: SparkSession, root: str) -> DataFrame:
    """How often hotels shown at each place of the search results are later opened and booked in the same session.

    Whether a later message exists depends only on the time of the last one, so each
    (session, hotel) is reduced to two times before it meets its impressions.
    """
    msgs = src.messages(spark, root, ["session_id", "ts_ms", "action", "page_name", "entity_raw"], columns=[])
    hotels = sub_parse(F.col("entity_raw"), RANKED_ENTITY).getField("hotels")
    shown = (msgs.where(F.col("session_id").isNotNull() & F.col("ts_ms").isNotNull())
             .select(F.sha2("line", 256).alias("digest"), "session_id", "ts_ms", "action",
                     is_confirmation(F.col("page_name")).alias("confirms"),
                     hotels.getField("search").getField("pageIndex").try_cast("bigint").alias("page_index"),
                     hotels.getField("listOfHotels").getField("hotelId").alias("hotels"))
             .where((F.size("hotels") > 0) & (F.col("action").isin("SEARCH", "VIEW_DETAIL") | F.col("confirms")))
             .dropDuplicates(["digest"])
             .select("session_id", "ts_ms", "action", "confirms", "page_index", F.posexplode("hotels").alias("place", "hotel_id"))
             .where(F.col("hotel_id").isNotNull()))
    shown = materialize(shown, "shown-hotels")
    last = (shown.where((F.col("action") == "VIEW_DETAIL") | F.col("confirms")).groupBy("session_id", "hotel_id")
            .agg(F.max(F.when(F.col("action") == "VIEW_DETAIL", F.col("ts_ms"))).alias("last_opened"),
                 F.max(F.when(F.col("confirms"), F.col("ts_ms"))).alias("last_booked")))
    counts = (shown.where(F.col("action") == "SEARCH").join(last, ["session_id", "hotel_id"], "left")
              .groupBy("page_index", (F.col("place") + 1).cast("int").alias("position"))
              .agg(F.count(F.lit(1)).alias("impressions"),
                   F.count_if(F.col("last_opened") > F.col("ts_ms")).cast("bigint").alias("opened"),
                   F.count_if(F.col("last_booked") > F.col("ts_ms")).cast("bigint").alias("booked")))
    return counts.select("*", (F.col("opened") / F.col("impressions")).alias("open_rate"),
                         (F.col("booked") / F.col("impressions")).alias("book_rate"))


SEARCH_POSITION_PERFORMANCE_SQL = f"""
WITH {MESSAGES_CTE_SQL}, {DISTINCT_MSGS_CTE_SQL},
l AS (
  SELECT json_extract_string(line, '$.context.sessionId') AS session_id, ts_ms, json_extract_string(line, '$.action') AS action,
    coalesce(contains(page_name, 'Confirmation'), false) AS confirms,
    TRY_CAST(json_extract_string(line, '$.entity.hotels.search.pageIndex') AS BIGINT) AS page_index,
    CAST(h.key AS INTEGER) + 1 AS position, json_extract_string(h.value, '$.hotelId') AS hotel_id
  FROM dmsgs, json_each(dmsgs.line, '$.entity.hotels.listOfHotels') h WHERE ts_ms IS NOT NULL
),
i AS (
  SELECT page_index, position,
    EXISTS (SELECT 1 FROM l d WHERE d.session_id = s.session_id AND d.hotel_id = s.hotel_id AND d.ts_ms > s.ts_ms
            AND d.action = 'VIEW_DETAIL') AS opened,
    EXISTS (SELECT 1 FROM l d WHERE d.session_id = s.session_id AND d.hotel_id = s.hotel_id AND d.ts_ms > s.ts_ms
            AND d.confirms) AS booked
  FROM l s WHERE action = 'SEARCH' AND session_id IS NOT NULL AND hotel_id IS NOT NULL
)
SELECT page_index, position, count(*) AS impressions, count(*) FILTER (WHERE opened) AS opened,
  count(*) FILTER (WHERE booked) AS booked, count(*) FILTER (WHERE opened) / count(*) AS open_rate,
  count(*) FILTER (WHERE booked) / count(*) AS book_rate
FROM i GROUP BY page_index, position
"""


# ------------------------------------------------------------------ demand forecast

#: Searches that the shared weekly rhythm must outweigh before it shows in a forecast.
EVEN_SEARCHES = 1000


def region_demand_forecast(spark: SparkSession, root: str, start: str | dt.date = "2024-02-26", days: int = 7,
                           history: int = 28) -> DataFrame:
    """Expected hotel searches of each region on the ``days`` days from ``start`` on.

    A region's level is its mean over the last ``history`` days. Single regions have too
    few searches to show a weekly rhythm, so all of them share one.
    """
    first = dt.date.fromisoformat(start) if isinstance(start, str) else start
    recent = F.col("day") >= F.lit(first - dt.timedelta(days=history))
    msgs = src.messages(spark, root, ["action", "ts_ms", "entity_raw"], columns=[])
    daily = (msgs.where(F.col("action") == "SEARCH")
             .select(F.sha2("line", 256).alias("digest"), search_region(F.col("entity_raw")).alias("region_id"),
                     utc_day(F.col("ts_ms")).alias("day"))
             .where(F.col("region_id").isNotNull() & (F.col("day") < F.lit(first))).dropDuplicates(["digest"])
             .groupBy("region_id", "day").agg(F.count(F.lit(1)).alias("searches")))
    daily = materialize(daily, "daily-searches")
    weekly = {r.weekday: r.n for r in daily.where(recent).groupBy(F.weekday("day").alias("weekday"))
              .agg(F.sum("searches").alias("n")).collect()}
    even = sum(weekly.values()) / 7 + EVEN_SEARCHES
    coming = [first + dt.timedelta(days=i) for i in range(days)]
    rhythm = F.array(*(F.struct(F.lit(d).alias("day"), F.lit((weekly.get(d.weekday(), 0) + EVEN_SEARCHES) / even).alias("share"))
                       for d in coming))
    level = daily.groupBy("region_id").agg((F.sum(F.when(recent, F.col("searches")).otherwise(0)) / history).alias("level"))
    return (level.select("region_id", "level", F.explode(rhythm).alias("d"))
            .select("region_id", "d.day", (F.col("level") * F.col("d.share")).alias("searches_est")))
