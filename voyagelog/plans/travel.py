"""Travel-product jobs: hotel listings and views, region demand, flight routes, prices.

``entity`` is kept as raw JSON text by the message parser and parsed here
with a small declared schema holding only what these jobs read, so a message
whose ``entity`` is malformed still counts where it should and simply has no
listings. Reference tables (hotels, regions, sites) are small and fixed in
size; Spark broadcasts them when their measured size is under the broadcast
threshold and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelog.functions.messages import (MESSAGES_CTE_SQL, is_confirmation, site_id, sub_parse,
                                          utc_day, utc_month)
from voyagelog.session import load_table, materialize
from voyagelog.sources import archive as src

PRICE = "struct<currency:string,amount:string>"
HOTEL_ENTITY = (
    "hotels struct<search:struct<regionId:string>,"
    f"listOfHotels:array<struct<hotelId:string,checkInDate:string,"
    f"mostEconomicalRoomAvailable:struct<averagePrice:{PRICE}>>>>")
FLIGHT_ENTITY = (
    "flightSearch struct<searchParameters:struct<departureAirport:string,arrivalAirport:string>,"
    f"searchResults:struct<cheapest:struct<price:{PRICE}>>>")

# Date text formats of check-in dates, chosen per site.
CHECKIN_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "MMM dd, yyyy")


def _hotels(entity_raw: Column) -> Column:
    return sub_parse(entity_raw, HOTEL_ENTITY).getField("hotels")


def listings(entity_raw: Column) -> Column:
    """``entity.hotels.listOfHotels`` as ``array<struct<hotel_id, check_in, currency, amount>>``."""
    arr = _hotels(entity_raw).getField("listOfHotels")
    return F.transform(arr, lambda h: F.struct(
        h.getField("hotelId").try_cast("bigint").alias("hotel_id"),
        h.getField("checkInDate").alias("check_in"),
        h.getField("mostEconomicalRoomAvailable").getField("averagePrice").getField("currency").alias("currency"),
        h.getField("mostEconomicalRoomAvailable").getField("averagePrice").getField("amount")
        .try_cast("double").alias("amount")))


def search_region(entity_raw: Column) -> Column:
    """``entity.hotels.search.regionId`` as bigint."""
    return _hotels(entity_raw).getField("search").getField("regionId").try_cast("bigint")


def parse_checkin(text: Column) -> Column:
    """A check-in date written in any of the supported formats; null when unreadable."""
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in CHECKIN_FORMATS])


def _listing_rows(spark: SparkSession, root: str, fields) -> DataFrame:
    msgs = src.messages(spark, root, ["entity_raw", *fields], columns=[], distinct_lines=True)
    return msgs.select(*fields, F.explode(listings(F.col("entity_raw"))).alias("h"))


# ------------------------------------------------------------------ hotels

def hotel_views(spark: SparkSession, root: str) -> DataFrame:
    """Per hotel: search listings, detail views, users and bookings, with catalogue name and city."""
    rows = _listing_rows(spark, root, ["guid", "action", "page_name"]).where(F.col("guid").isNotNull())
    rows = rows.where(F.col("h.hotel_id").isNotNull())
    per_hotel = (rows.groupBy(F.col("h.hotel_id").alias("hotel_id"))
                 .agg(F.count_if(F.col("action") == "SEARCH").cast("bigint").alias("search_listings"),
                      F.count_if(F.col("action") == "VIEW_DETAIL").cast("bigint").alias("detail_views"),
                      F.countDistinct("guid").alias("users"),
                      F.count_if(is_confirmation(F.col("page_name"))).cast("bigint").alias("bookings")))
    hotels = load_table(spark, root, "hotels").select("hotel_id", "hotel_name", "city_region_id")
    regions = load_table(spark, root, "regions").select(F.col("region_id").alias("city_region_id"),
                                                        F.col("region_name").alias("city_name"))
    catalogue = hotels.join(regions, "city_region_id", "left")
    return (per_hotel.join(catalogue, "hotel_id", "left")
            .select("hotel_id", "hotel_name", "city_name", "search_listings", "detail_views", "users", "bookings"))


DISTINCT_MSGS_CTE_SQL = """
dmsgs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line ORDER BY file_path, line_no) AS rn
                         FROM msgs WHERE is_object) WHERE rn = 1)"""

HOTEL_VIEWS_SQL = f"""
WITH {MESSAGES_CTE_SQL}, {DISTINCT_MSGS_CTE_SQL},
l AS (
  SELECT guid, json_extract_string(line, '$.action') AS action, page_name,
         TRY_CAST(json_extract_string(h.value, '$.hotelId') AS BIGINT) AS hotel_id
  FROM dmsgs, json_each(dmsgs.line, '$.entity.hotels.listOfHotels') h WHERE guid IS NOT NULL
),
a AS (
  SELECT hotel_id, count(*) FILTER (WHERE action = 'SEARCH') AS search_listings,
    count(*) FILTER (WHERE action = 'VIEW_DETAIL') AS detail_views, count(DISTINCT guid) AS users,
    count(*) FILTER (WHERE contains(page_name, 'Confirmation')) AS bookings
  FROM l WHERE hotel_id IS NOT NULL GROUP BY hotel_id
)
SELECT a.hotel_id, h.hotel_name, r.region_name AS city_name, search_listings, detail_views, users, bookings
FROM a LEFT JOIN hotels h ON a.hotel_id = h.hotel_id LEFT JOIN regions r ON h.city_region_id = r.region_id
"""


def hotel_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quoted nightly prices per hotel and currency: count, min, mean, max (never converted)."""
    rows = _listing_rows(spark, root, [])
    quotes = rows.select(F.col("h.hotel_id").alias("hotel_id"), F.col("h.currency").alias("currency"),
                         F.col("h.amount").alias("amount")) \
        .where(F.col("amount").isNotNull() & F.col("currency").isNotNull())
    return (quotes.groupBy("hotel_id", "currency")
            .agg(F.count(F.lit(1)).alias("quotes"), F.min("amount").alias("min_price"),
                 F.avg("amount").alias("mean_price"), F.max("amount").alias("max_price")))


HOTEL_PRICE_STATS_SQL = f"""
WITH {MESSAGES_CTE_SQL}, {DISTINCT_MSGS_CTE_SQL},
q AS (
  SELECT TRY_CAST(json_extract_string(h.value, '$.hotelId') AS BIGINT) AS hotel_id,
    json_extract_string(h.value, '$.mostEconomicalRoomAvailable.averagePrice.currency') AS currency,
    TRY_CAST(json_extract_string(h.value, '$.mostEconomicalRoomAvailable.averagePrice.amount') AS DOUBLE) AS amount
  FROM dmsgs, json_each(dmsgs.line, '$.entity.hotels.listOfHotels') h
)
SELECT hotel_id, currency, count(*) AS quotes, min(amount) AS min_price, avg(amount) AS mean_price,
  max(amount) AS max_price
FROM q WHERE amount IS NOT NULL AND currency IS NOT NULL GROUP BY hotel_id, currency
"""


def co_view_pairs(views: DataFrame, min_sessions: int = 3) -> DataFrame:
    """``hotel_a, hotel_b, sessions`` for hotel pairs sharing at least ``min_sessions`` sessions.

    ``views`` holds distinct ``(session_id, hotel_id)``. Hotels in fewer sessions than that
    can't be in a result pair and go first. The rest is written once and joined to itself by
    session; pairs are counted before they are shuffled, so what moves is bounded by the
    square of the hotel catalogue, however many sessions there are.
    """
    support = views.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("s")).where(F.col("s") >= min_sessions)
    known = materialize(views.join(support.select("hotel_id"), "hotel_id", "left_semi"), "hotel-views")
    a = known.select("session_id", F.col("hotel_id").alias("hotel_a"))
    b = known.select("session_id", F.col("hotel_id").alias("hotel_b"))
    return (a.join(b, "session_id").where(F.col("hotel_a") < F.col("hotel_b"))
            .groupBy("hotel_a", "hotel_b").agg(F.count(F.lit(1)).alias("sessions"))
            .where(F.col("sessions") >= min_sessions))


def co_viewed_hotels(spark: SparkSession, root: str, min_sessions: int = 3) -> DataFrame:
    """Hotel pairs viewed in detail within the same session, in at least ``min_sessions`` sessions."""
    msgs = src.messages(spark, root, ["entity_raw", "session_id", "action"], columns=[])
    views = (msgs.where((F.col("action") == "VIEW_DETAIL") & F.col("session_id").isNotNull())
             .select("session_id", F.explode(listings(F.col("entity_raw"))).alias("h"))
             .select("session_id", F.col("h.hotel_id").alias("hotel_id"))
             .where(F.col("hotel_id").isNotNull()).distinct())
    return co_view_pairs(materialize(views, "session-hotels"), min_sessions)


CO_VIEWED_HOTELS_SQL = f"""
WITH {MESSAGES_CTE_SQL},
v AS (
  SELECT DISTINCT json_extract_string(line, '$.context.sessionId') AS session_id,
    TRY_CAST(json_extract_string(h.value, '$.hotelId') AS BIGINT) AS hotel_id
  FROM msgs, json_each(msgs.line, '$.entity.hotels.listOfHotels') h
  WHERE is_object AND json_extract_string(line, '$.action') = 'VIEW_DETAIL'
    AND json_extract_string(line, '$.context.sessionId') IS NOT NULL
),
v2 AS (SELECT * FROM v WHERE hotel_id IS NOT NULL)
SELECT a.hotel_id AS hotel_a, b.hotel_id AS hotel_b, count(*) AS sessions
FROM v2 a JOIN v2 b ON a.session_id = b.session_id AND a.hotel_id < b.hotel_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""


def hotel_conversion_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Detail views and bookings of catalogue hotels per city region and event month, with the rate.

    A listing in a ``VIEW_DETAIL`` message is a view, a listing in a message
    whose page is a booking confirmation is a booking (identical lines once).
    """
    msgs = src.messages(spark, root, ["entity_raw", "action", "page_name", "ts_ms"], columns=[],
                        distinct_lines=True)
    rows = (msgs.where(F.col("ts_ms").isNotNull())
            .select(utc_month(F.col("ts_ms")).alias("month"), (F.col("action") == "VIEW_DETAIL").alias("view"),
                    is_confirmation(F.col("page_name")).alias("booking"),
                    F.explode(listings(F.col("entity_raw"))).alias("h"))
            .select("month", "view", "booking", F.col("h.hotel_id").alias("hotel_id")))
    hotels = load_table(spark, root, "hotels").select("hotel_id", "city_region_id")
    per = (rows.join(hotels, "hotel_id")
           .groupBy("city_region_id", "month")
           .agg(F.count_if(F.coalesce("view", F.lit(False))).cast("bigint").alias("views"),
                F.count_if("booking").cast("bigint").alias("bookings")))
    regions = load_table(spark, root, "regions").select(F.col("region_id").alias("city_region_id"),
                                                        F.col("region_name").alias("city_name"))
    return (per.join(regions, "city_region_id", "left")
            .select("city_region_id", "city_name", "month", "views", "bookings",
                    F.when(F.col("views") > 0, F.col("bookings") / F.col("views")).alias("rate")))


HOTEL_CONVERSION_BY_REGION_SQL = f"""
WITH {MESSAGES_CTE_SQL}, {DISTINCT_MSGS_CTE_SQL},
l AS (
  SELECT CAST(date_trunc('month', to_timestamp(ts_ms // 1000) AT TIME ZONE 'UTC') AS DATE) AS month,
    coalesce(json_extract_string(line, '$.action') = 'VIEW_DETAIL', false) AS view,
    coalesce(contains(page_name, 'Confirmation'), false) AS booking,
    TRY_CAST(json_extract_string(h.value, '$.hotelId') AS BIGINT) AS hotel_id
  FROM dmsgs, json_each(dmsgs.line, '$.entity.hotels.listOfHotels') h WHERE ts_ms IS NOT NULL
),
p AS (
  SELECT ho.city_region_id, month, count(*) FILTER (WHERE view) AS views, count(*) FILTER (WHERE booking) AS bookings
  FROM l JOIN hotels ho ON l.hotel_id = ho.hotel_id GROUP BY 1, 2
)
SELECT p.city_region_id, r.region_name AS city_name, month, views, bookings,
  CASE WHEN views > 0 THEN bookings / views END AS rate
FROM p LEFT JOIN regions r ON p.city_region_id = r.region_id
"""


# ------------------------------------------------------------------ regions

def region_search_demand(spark: SparkSession, root: str) -> DataFrame:
    """Hotel searches per searched region and check-in month, with distinct users."""
    msgs = src.messages(spark, root, ["entity_raw", "action", "guid"], columns=[], distinct_lines=True)
    searches = msgs.where(F.col("action") == "SEARCH").select(
        "guid", search_region(F.col("entity_raw")).alias("region_id"),
        F.trunc(parse_checkin(F.get(listings(F.col("entity_raw")), 0).getField("check_in")), "month")
        .alias("checkin_month")).where(F.col("region_id").isNotNull())
    per = (searches.groupBy("region_id", "checkin_month")
           .agg(F.count(F.lit(1)).alias("searches"), F.countDistinct("guid").alias("users")))
    regions = load_table(spark, root, "regions").select("region_id", "region_name")
    return (per.join(regions, "region_id", "left")
            .select("region_id", "checkin_month", "region_name", "searches", "users"))


DUCK_CHECKIN = """coalesce(try_strptime({x}, '%Y-%m-%d'), try_strptime({x}, '%d/%m/%Y'),
                           try_strptime({x}, '%b %d, %Y'))"""

REGION_SEARCH_DEMAND_SQL = f"""
WITH {MESSAGES_CTE_SQL}, {DISTINCT_MSGS_CTE_SQL},
s AS (
  SELECT guid, TRY_CAST(json_extract_string(line, '$.entity.hotels.search.regionId') AS BIGINT) AS region_id,
    CAST(date_trunc('month', {DUCK_CHECKIN.format(x="json_extract_string(line, '$.entity.hotels.listOfHotels[0].checkInDate')")}) AS DATE) AS checkin_month
  FROM dmsgs WHERE json_extract_string(line, '$.action') = 'SEARCH'
)
SELECT s.region_id, checkin_month, r.region_name, count(*) AS searches, count(DISTINCT guid) AS users
FROM s LEFT JOIN regions r ON s.region_id = r.region_id
WHERE s.region_id IS NOT NULL GROUP BY s.region_id, checkin_month, r.region_name
"""

REGION_ANCESTRY_SQL = """
WITH RECURSIVE anc(region_id, ancestor_id, steps) AS (
  SELECT region_id, region_id, 0 FROM {regions}
  UNION ALL
  SELECT a.region_id, r.parent_region_id, a.steps + 1
  FROM anc a JOIN {regions} r ON a.ancestor_id = r.region_id
  WHERE r.parent_region_id IS NOT NULL
)
SELECT region_id, ancestor_id, steps FROM anc
"""


def region_ancestry(spark: SparkSession, regions: DataFrame) -> DataFrame:
    """``region_id, ancestor_id, steps``: every region with itself and each ancestor up to the root.

    A recursive CTE over the (fixed-size) region tree; its depth bounds the
    recursion.
    """
    view = f"voyagelog_regions_{uuid.uuid4().hex}"
    regions.select("region_id", "parent_region_id").createOrReplaceTempView(view)
    try:
        return spark.sql(REGION_ANCESTRY_SQL.format(regions=view))  # analysed now; view no longer needed
    finally:
        spark.catalog.dropTempView(view)


def region_rollup_demand(spark: SparkSession, root: str) -> DataFrame:
    """Listings of catalogue hotels rolled up to every ancestor region, with region depth."""
    rows = _listing_rows(spark, root, []).select(F.col("h.hotel_id").alias("hotel_id"))
    hotels = load_table(spark, root, "hotels").select("hotel_id", "region_id")
    per_hotel = (rows.join(hotels.select("hotel_id"), "hotel_id", "left_semi")
                 .groupBy("hotel_id").agg(F.count(F.lit(1)).alias("n")))
    regions = load_table(spark, root, "regions")
    anc = region_ancestry(spark, regions)
    depth = anc.groupBy("region_id").agg(F.max("steps").cast("int").alias("depth"))
    placed = per_hotel.join(hotels, "hotel_id").join(anc, "region_id")
    rolled = (placed.groupBy(F.col("ancestor_id").alias("region_id"))
              .agg(F.sum("n").cast("bigint").alias("listings"), F.countDistinct("hotel_id").alias("hotels")))
    info = regions.select("region_id", "region_name", "region_type").join(depth, "region_id")
    return (rolled.join(info, "region_id", "left")
            .select("region_id", "region_name", "region_type", "depth", "listings", "hotels"))


REGION_ROLLUP_DEMAND_SQL = f"""
WITH RECURSIVE {MESSAGES_CTE_SQL}, {DISTINCT_MSGS_CTE_SQL},
anc(region_id, ancestor_id, steps) AS (
  SELECT region_id, region_id, 0 FROM regions
  UNION ALL
  SELECT a.region_id, r.parent_region_id, a.steps + 1 FROM anc a JOIN regions r ON a.ancestor_id = r.region_id
  WHERE r.parent_region_id IS NOT NULL
),
l AS (
  SELECT TRY_CAST(json_extract_string(h.value, '$.hotelId') AS BIGINT) AS hotel_id
  FROM dmsgs, json_each(dmsgs.line, '$.entity.hotels.listOfHotels') h
),
lh AS (SELECT l.hotel_id, ho.region_id FROM l JOIN hotels ho ON l.hotel_id = ho.hotel_id),
d AS (SELECT region_id, max(steps) AS depth FROM anc GROUP BY region_id),
agg AS (
  SELECT anc.ancestor_id AS region_id, count(*) AS listings, count(DISTINCT lh.hotel_id) AS hotels
  FROM lh JOIN anc ON lh.region_id = anc.region_id GROUP BY anc.ancestor_id
)
SELECT agg.region_id, r.region_name, r.region_type, CAST(d.depth AS INTEGER) AS depth, listings, hotels
FROM agg LEFT JOIN regions r ON agg.region_id = r.region_id LEFT JOIN d ON agg.region_id = d.region_id
"""


# ------------------------------------------------------------------ flights and bookings

def flight_route_searches(spark: SparkSession, root: str) -> DataFrame:
    """Flight searches per route and fare currency: searches, users, cheapest fare."""
    msgs = src.messages(spark, root, ["entity_raw", "guid"], columns=[], distinct_lines=True)
    fs = sub_parse(F.col("entity_raw"), FLIGHT_ENTITY).getField("flightSearch")
    params = fs.getField("searchParameters")
    price = fs.getField("searchResults").getField("cheapest").getField("price")
    rows = msgs.select("guid", params.getField("departureAirport").alias("departure"),
                       params.getField("arrivalAirport").alias("arrival"),
                       price.getField("currency").alias("currency"),
                       price.getField("amount").try_cast("double").alias("fare"))
    rows = rows.where(F.col("departure").isNotNull() & F.col("arrival").isNotNull())
    return (rows.groupBy("departure", "arrival", "currency")
            .agg(F.count(F.lit(1)).alias("searches"), F.countDistinct("guid").alias("users"),
                 F.min("fare").alias("min_fare")))


FLIGHT_ROUTE_SEARCHES_SQL = f"""
WITH {MESSAGES_CTE_SQL}, {DISTINCT_MSGS_CTE_SQL},
f AS (
  SELECT guid,
    json_extract_string(line, '$.entity.flightSearch.searchParameters.departureAirport') AS departure,
    json_extract_string(line, '$.entity.flightSearch.searchParameters.arrivalAirport') AS arrival,
    json_extract_string(line, '$.entity.flightSearch.searchResults.cheapest.price.currency') AS currency,
    TRY_CAST(json_extract_string(line, '$.entity.flightSearch.searchResults.cheapest.price.amount') AS DOUBLE) AS fare
  FROM dmsgs
)
SELECT departure, arrival, currency, count(*) AS searches, count(DISTINCT guid) AS users, min(fare) AS min_fare
FROM f WHERE departure IS NOT NULL AND arrival IS NOT NULL GROUP BY departure, arrival, currency
"""

LEAD_BUCKETS = ((None, 0, "<0"), (0, 7, "0-6"), (7, 30, "7-29"), (30, 90, "30-89"), (90, None, "90+"))


def lead_bucket(days: Column) -> Column:
    """Bucket label of a booking lead time in days."""
    expr = None
    for lo, hi, label in LEAD_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (days >= lo)
        if hi is not None:
            cond = cond & (days < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def booking_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Hotel bookings per site country and lead-time bucket (days from booking to check-in)."""
    msgs = src.messages(spark, root, ["entity_raw", "page_name", "domain", "ts_ms", "site_raw"],
                        columns=[], distinct_lines=True)
    bookings = msgs.where(is_confirmation(F.col("page_name")) & (F.col("domain") == "HOTEL")
                          & F.col("ts_ms").isNotNull())
    checkin = parse_checkin(F.get(listings(F.col("entity_raw")), 0).getField("check_in"))
    rows = bookings.select(site_id(F.col("site_raw")).alias("site_id"),
                           F.datediff(checkin, utc_day(F.col("ts_ms"))).alias("lead_days"))
    rows = rows.where(F.col("lead_days").isNotNull())
    sites = load_table(spark, root, "sites").select("site_id", "country_code")
    return (rows.join(sites, "site_id", "left")
            .select(F.coalesce("country_code", F.lit("unknown")).alias("country"),
                    lead_bucket(F.col("lead_days")).alias("lead_bucket"))
            .groupBy("country", "lead_bucket").agg(F.count(F.lit(1)).alias("bookings")))


BOOKING_LEAD_TIME_SQL = f"""
WITH {MESSAGES_CTE_SQL}, {DISTINCT_MSGS_CTE_SQL},
b AS (
  SELECT TRY_CAST(json_extract_string(line, '$.context.site.siteId') AS BIGINT) AS site_id,
    CAST({DUCK_CHECKIN.format(x="json_extract_string(line, '$.entity.hotels.listOfHotels[0].checkInDate')")} AS DATE)
      - CAST(to_timestamp(ts_ms // 1000) AT TIME ZONE 'UTC' AS DATE) AS lead_days
  FROM dmsgs WHERE contains(page_name, 'Confirmation') AND json_extract_string(line, '$.domain') = 'HOTEL'
    AND ts_ms IS NOT NULL
)
SELECT coalesce(s.country_code, 'unknown') AS country,
  CASE WHEN lead_days < 0 THEN '<0' WHEN lead_days < 7 THEN '0-6' WHEN lead_days < 30 THEN '7-29'
       WHEN lead_days < 90 THEN '30-89' ELSE '90+' END AS lead_bucket,
  count(*) AS bookings
FROM b LEFT JOIN sites s ON b.site_id = s.site_id WHERE lead_days IS NOT NULL GROUP BY 1, 2
"""
