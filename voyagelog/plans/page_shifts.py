"""Pages whose daily traffic moved to a new level: broken tracking, redesigns, campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voyagelog.functions.messages import MESSAGES_CTE_SQL
from voyagelog.session import load_table
from voyagelog.sources import archive as src


def page_traffic_shifts(spark: SparkSession, root: str) -> DataFrame:
    """For each page with uneven traffic: the day that parts its daily views most clearly, and their mean before and after.

    This is the greatest gap between the views so far and an even share of all views (a CUSUM test). Between two days
    with views the gap changes at an even rate, so only these days and the ones that follow them can be the greatest.
    """
    msgs = src.messages(spark, root, ["page_name"], columns=["archive_date"]).where(F.col("page_name").isNotNull())
    views = msgs.groupBy("page_name", F.sha2("line", 256).alias("digest")).agg(F.min("archive_date").alias("day"))
    first, last = load_table(spark, root, "ui_messages").agg(F.min("archive_date"), F.max("archive_date")).first()
    days = (last - first).days + 1 if first else 0
    daily = views.groupBy("page_name", F.datediff("day", F.lit(first).cast("date")).alias("at")).agg(F.count(F.lit(1)).alias("views"))
    page = Window.partitionBy("page_name")                       # a row for each day at most
    so_far = F.sum("views").over(page.orderBy("at"))
    exact = F.col("views").cast("decimal(19,0)")
    sums = daily.select("page_name", "at", "views", so_far.alias("so_far"), F.sum("views").over(page).alias("total"),
                        F.sum(exact * exact).over(page).alias("squares"))
    cuts = F.array(F.struct("at", (F.col("so_far") - F.col("views")).alias("before")), F.struct((F.col("at") + 1).alias("at"), F.col("so_far").alias("before")))
    gap = F.abs(days * F.col("cut.before") - F.col("cut.at") * F.col("total"))
    best = (sums.select("page_name", "total", "squares", F.explode(cuts).alias("cut")).where(F.col("cut.at").between(1, days - 1))
            .groupBy("page_name", "total", "squares").agg(F.max(F.struct(gap.alias("gap"), (-F.col("cut.at")).alias("back"), "cut.before")).alias("best")))
    spread = days * F.col("squares") - F.col("total").cast("decimal(19,0)") * F.col("total").cast("decimal(19,0)")
    at = -F.col("best.back")
    return (best.withColumn("spread", spread.cast("double")).where("spread > 0")
            .select("page_name", F.date_add(F.lit(first).cast("date"), at).alias("shift_day"), (F.col("best.before") / at).alias("mean_before"),
                    ((F.col("total") - F.col("best.before")) / (days - at)).alias("mean_after"),
                    (F.col("best.gap") / F.sqrt("spread") / F.sqrt(F.lit(float(days)))).alias("strength")))


PAGE_TRAFFIC_SHIFTS_SQL = f"""
WITH {MESSAGES_CTE_SQL},
v AS (SELECT line, any_value(page_name) AS page_name, min(archive_date) AS day FROM msgs WHERE is_object AND page_name IS NOT NULL GROUP BY line),
days AS (SELECT CAST(unnest(generate_series(min(archive_date), max(archive_date), INTERVAL 1 DAY)) AS DATE) AS day FROM ui_messages),
p AS (SELECT page_name, d.day, count(v.day) AS n FROM (SELECT DISTINCT page_name FROM v) CROSS JOIN days d LEFT JOIN v USING (page_name, day) GROUP BY ALL),
w AS (
  SELECT *, row_number() OVER o - 1 AS k, sum(n) OVER o - n AS before, sum(n) OVER a AS total, count(*) OVER a AS days, stddev_pop(n) OVER a AS sd,
    max(n) OVER a > min(n) OVER a AS uneven
  FROM p WINDOW o AS (PARTITION BY page_name ORDER BY day), a AS (PARTITION BY page_name)
),
r AS (SELECT *, abs(days * before - k * total) AS gap FROM w WHERE k > 0 AND uneven)
SELECT page_name, day AS shift_day, CAST(before / k AS DOUBLE) AS mean_before, CAST((total - before) / (days - k) AS DOUBLE) AS mean_after,
  gap / (days * sd * sqrt(days)) AS strength
FROM r QUALIFY row_number() OVER (PARTITION BY page_name ORDER BY gap DESC, day) = 1
"""
