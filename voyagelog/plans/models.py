"""Learned jobs with Spark ML: booking propensity, bot flagging, user segments,
sequential page patterns before bookings, and hotel recommendations.

Feature building stays in DataFrame operators (bounded per-key views use
``row_number`` filters that Spark limits before the shuffle; per-user
profiles are aggregated before they are collected); models are Spark ML
estimators trained and applied on the cluster. Held-out rows are chosen by a
seeded hash of their identity, so the split is the same on every run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.fpm import PrefixSpan
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voyagelog.functions.keys import seeded_md5
from voyagelog.functions.messages import is_bot, is_confirmation, site_id
from voyagelog.operators.ordering import dense_ids
from voyagelog.operators.paths import number_steps
from voyagelog.plans.navigation import session_messages
from voyagelog.plans.travel import listings
from voyagelog.session import ensure_checkpoint_dir, load_table, materialize
from voyagelog.sources import archive as src

HELD_OUT_PREFIXES = ("0", "1", "2")
HASH_FEATURES = 1 << 14


def held_out(digest: Column) -> Column:
    """Rows whose seeded MD5 starts with 0, 1 or 2 are held out (about 3/16)."""
    return F.substring(digest, 1, 1).isin(*HELD_OUT_PREFIXES)


def _token(prefix: str, col: Column) -> Column:
    return F.concat(F.lit(prefix + "="), F.coalesce(col.cast("string"), F.lit("")))


def page_area(page: Column) -> Column:
    """The ``<Area>`` part of ``page.<Area>[.<Step>]`` ('' when absent)."""
    return F.coalesce(F.get(F.split(page, r"\."), 1), F.lit(""))


def _classifier(numeric: list[str]) -> Pipeline:
    """Hashed tokens plus numeric columns into a logistic regression."""
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=HASH_FEATURES)
    assemble = VectorAssembler(inputCols=["tf", *numeric], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=60, regParam=0.01,
                            elasticNetParam=0.0)
    return Pipeline(stages=[tf, assemble, lr])


# ------------------------------------------------------------------ booking propensity

def session_features(spark: SparkSession, root: str) -> DataFrame:
    """Per client session: label (booked), tokens and numbers from its first three messages.

    Messages from a confirmation page are removed from the features.
    """
    msgs = session_messages(spark, root, ["domain", "action", "channel_type", "marketing_channel", "site_raw",
                                          "registered", "bot_raw"])
    msgs = msgs.withColumn("conf", is_confirmation(F.col("page_name")))
    labels = msgs.groupBy("session_id").agg(F.max("conf").cast("double").alias("label"))
    first = number_steps(msgs, "session_id", ("ts_ms", "line"), "pos").where(F.col("pos") <= 3)
    usable = first.where(~F.col("conf"))
    tokens = F.array(
        _token("pos_page", F.concat(F.col("pos").cast("string"), F.lit(":"), F.coalesce("page_name", F.lit("")))),
        _token("page", F.col("page_name")), _token("area", page_area(F.col("page_name"))),
        _token("domain", F.col("domain")), _token("action", F.col("action")),
        _token("channel", F.col("channel_type")), _token("mkt", F.col("marketing_channel")),
        _token("site", site_id(F.col("site_raw"))), _token("reg", F.col("registered")),
        _token("bot", is_bot(F.col("bot_raw"))))
    feats = (usable.groupBy("session_id")
             .agg(F.flatten(F.collect_list(tokens)).alias("tokens"), F.count(F.lit(1)).cast("double").alias("n_first"),
                  F.log1p((F.max("ts_ms") - F.min("ts_ms")) / F.lit(1000.0)).alias("span")))
    return (labels.join(feats, "session_id", "left")
            .select("session_id", "label", F.coalesce("tokens", F.array().cast("array<string>")).alias("tokens"),
                    F.coalesce("n_first", F.lit(0.0)).alias("n_first"), F.coalesce("span", F.lit(0.0)).alias("span"),
                    held_out(seeded_md5(0, "session_id")).alias("held_out")))


def conversion_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Score held-out sessions with the probability that the visit ends in a booking."""
    data = materialize(session_features(spark, root), "session-features")
    model = _classifier(["n_first", "span"]).fit(data.where(~F.col("held_out")))
    scored = model.transform(data.where(F.col("held_out")))
    return scored.select("session_id", vector_to_array("probability")[1].alias("score"))


# ------------------------------------------------------------------ bot detection

def bot_features(spark: SparkSession, root: str) -> DataFrame:
    """Per labelled row: client, user and traffic features that never read the bot flag."""
    fields = ["bot_raw", "ua", "user_agent", "os", "channel_type", "guid", "ip", "page_name", "action", "domain",
              "registered", "user_type", "session_id"]
    msgs = src.messages(spark, root, fields, columns=["file_path", "line_no"])
    per_ip = msgs.where(F.col("ip").isNotNull()).groupBy("ip").agg(
        F.count(F.lit(1)).alias("ip_rows"), F.countDistinct("guid").alias("ip_users"))
    per_guid = msgs.where(F.col("guid").isNotNull()).groupBy("guid").agg(
        F.count(F.lit(1)).alias("guid_rows"), F.countDistinct("ip").alias("guid_ips"))
    rows = (msgs.where(is_bot(F.col("bot_raw")).isNotNull())
            .join(per_ip, "ip", "left").join(per_guid, "guid", "left"))
    ua_words = F.transform(F.filter(F.split(F.lower(F.coalesce("ua", F.lit(""))), "[^a-z0-9]+"), lambda w: w != ""),
                           lambda w: F.concat(F.lit("ua="), w))
    tokens = F.concat(ua_words, F.array(
        _token("agent", F.col("user_agent")), _token("os", F.col("os")), _token("channel", F.col("channel_type")),
        _token("has_user", F.col("guid").isNotNull()), _token("reg", F.col("registered")),
        _token("utype", F.col("user_type")), _token("action", F.col("action")), _token("domain", F.col("domain")),
        _token("area", page_area(F.col("page_name"))), _token("has_session", F.col("session_id").isNotNull())))
    return rows.select(
        "file_path", "line_no", is_bot(F.col("bot_raw")).cast("double").alias("label"), tokens.alias("tokens"),
        F.log1p(F.coalesce("ip_rows", F.lit(0))).alias("ip_rows"),
        F.log1p(F.coalesce("ip_users", F.lit(0))).alias("ip_users"),
        F.log1p(F.coalesce("guid_rows", F.lit(0))).alias("guid_rows"),
        F.log1p(F.coalesce("guid_ips", F.lit(0))).alias("guid_ips"),
        held_out(seeded_md5(0, "file_path", F.col("line_no").cast("string"))).alias("held_out"))


def bot_detection(spark: SparkSession, root: str) -> DataFrame:
    """Score held-out labelled rows with the probability that the request is automated."""
    data = bot_features(spark, root)
    numeric = ["ip_rows", "ip_users", "guid_rows", "guid_ips"]
    model = _classifier(numeric).fit(data.where(~F.col("held_out")))
    scored = model.transform(data.where(F.col("held_out")))
    return scored.select("file_path", "line_no", vector_to_array("probability")[1].alias("score"))


# ------------------------------------------------------------------ user segments

def user_path_clusters(spark: SparkSession, root: str, k: int = 6, seed: int = 7) -> DataFrame:
    """Segment users by the share of their page views in each site area (k-means).

    Per-user area counts are aggregated first (one row per user and area), so
    a very active user contributes a handful of rows, not its whole history.
    """
    msgs = src.messages(spark, root, ["guid", "page_name"], columns=[])
    msgs = msgs.where(F.col("guid").isNotNull() & F.col("page_name").isNotNull())
    counts = msgs.groupBy("guid", page_area(F.col("page_name")).alias("area")).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("guid").agg(F.sum("n").alias("messages"),
                                        F.max_by("area", F.struct("n", F.col("area"))).alias("top_area"))
    areas = sorted(r[0] for r in counts.select("area").distinct().collect())  # site areas: a small vocabulary
    # Pivot on the area's position: area names may differ only in case, which column names cannot.
    index = F.array_position(F.array(*[F.lit(a) for a in areas]), F.col("area"))
    shares = (counts.join(totals.select("guid", "messages"), "guid").withColumn("area_no", index.cast("int"))
              .groupBy("guid").pivot("area_no", list(range(1, len(areas) + 1)))
              .agg(F.first(F.col("n") / F.col("messages"))).fillna(0.0))
    cols = [c for c in shares.columns if c != "guid"]
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(shares)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(vec)
    segs = model.transform(vec).select("guid", "segment")
    return segs.join(totals, "guid").select("guid", F.col("segment").cast("int"), "messages", "top_area")


# ------------------------------------------------------------------ patterns before booking

def sequential_page_patterns(spark: SparkSession, root: str, min_support: float = 0.2,
                             max_length: int = 4) -> DataFrame:
    """Frequent, not necessarily contiguous, page sequences seen before a booking (PrefixSpan).

    Sequences are the pages of each booking session in time order, up to its
    first confirmation page.
    """
    msgs = session_messages(spark, root, need_page=True)
    key = F.struct("ts_ms", "line")
    first_conf = (msgs.where(is_confirmation(F.col("page_name")))
                  .groupBy("session_id").agg(F.min(key).alias("fc")))
    before = msgs.join(first_conf, "session_id").where(key < F.col("fc"))
    seqs = (before.groupBy("session_id")
            .agg(F.sort_array(F.collect_list(F.struct("ts_ms", "line", "page_name"))).alias("s"))
            .select(F.transform("s", lambda x: F.array(x.getField("page_name"))).alias("sequence")))
    n = seqs.select(F.count(F.lit(1)))
    ps = PrefixSpan(minSupport=min_support, maxPatternLength=max_length, sequenceCol="sequence")
    found = ps.findFrequentSequentialPatterns(seqs)
    flat = F.transform("sequence", lambda s: F.array_join(s, ","))
    return found.select(F.array_join(flat, " > ").alias("pattern"), F.size("sequence").alias("length"),
                        F.col("freq").alias("sessions"), (F.col("freq") / n.scalar()).alias("support"))


# ------------------------------------------------------------------ hotel recommendations

def hotel_recommendations(spark: SparkSession, root: str, k: int = 10, rank: int = 12, seed: int = 0) -> DataFrame:
    """Top ``k`` hotels per user that the user has not viewed, from implicit-feedback ALS.

    The factor model learns co-viewing across all users. To keep exactly
    ``k`` unviewed hotels after removing viewed ones, a user who viewed ``v``
    hotels needs the top ``k + v``. Users are asked for together if their ``v`` has
    the same number of binary digits, so nobody's list is more than about twice as
    long as needed, and the catalogue bounds the number of such groups.
    """
    ensure_checkpoint_dir(spark)
    msgs = src.messages(spark, root, ["guid", "action", "entity_raw"], columns=[])
    views = (msgs.where((F.col("action") == "VIEW_DETAIL") & F.col("guid").isNotNull())
             .select("guid", F.explode(listings(F.col("entity_raw"))).alias("h"))
             .select("guid", F.col("h.hotel_id").alias("hotel_id")).where(F.col("hotel_id").isNotNull())
             .groupBy("guid", "hotel_id").agg(F.count(F.lit(1)).cast("float").alias("n"))).checkpoint()
    users = views.groupBy("guid").agg(F.length(F.bin(F.count(F.lit(1)))).alias("digits"))
    ids = (users.join(dense_ids(users, "guid", "uid"), "guid")
           .select("guid", "digits", F.col("uid").cast("int").alias("uid")).checkpoint())
    items = dense_ids(views, "hotel_id", "item").select("hotel_id", F.col("item").cast("int")).checkpoint()
    ratings = views.join(ids.select("guid", "uid"), "guid").join(items, "hotel_id").select("uid", "item", "n")
    als = ALS(userCol="uid", itemCol="item", ratingCol="n", implicitPrefs=True, rank=rank, maxIter=10,
              regParam=0.1, alpha=2.0, seed=seed, coldStartStrategy="drop", checkpointInterval=5)
    model = als.fit(ratings)
    groups = sorted(r.digits for r in ids.select("digits").distinct().collect())
    recs = reduce(DataFrame.unionByName, (
        model.recommendForUserSubset(ids.where(F.col("digits") == n).select("uid"), k + 2**n - 1) for n in groups))
    scored = (recs.select("uid", F.explode("recommendations").alias("r"))
              .select("uid", F.col("r.item").alias("item"), F.col("r.rating").alias("score")))
    unseen = scored.join(ratings.select("uid", "item"), ["uid", "item"], "left_anti").join(items, "item")
    top = (unseen.withColumn("rank", F.row_number().over(Window.partitionBy("uid").orderBy(F.col("score").desc(),
                                                                                           "hotel_id")))
           .where(F.col("rank") <= k))
    hotels = load_table(spark, root, "hotels").select("hotel_id", "hotel_name")
    return (top.join(ids.select("guid", "uid"), "uid").join(hotels, "hotel_id", "left")
            .select("guid", F.col("rank").cast("int"), "hotel_id", "hotel_name",
                    F.col("score").cast("double")))
