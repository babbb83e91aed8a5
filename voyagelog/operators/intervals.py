"""Joining stretches of time to moments that lie in them.

Stretches are cut into bins of about their own length, so that each takes part two
times at most, a minute as well as a century. A moment looks up its bin for every length there is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bins of the shortest stretches, in the unit of the times.
LEAST_BIN = 3_600_000


def moments_within(stretches: DataFrame, moments: DataFrame, keys: list[str], begin: str, end: str, moment: str) -> DataFrame:
    """Every pair of a row of ``stretches`` and one of ``moments`` with equal ``keys`` and ``begin <= moment <= end``, once.

    Besides ``keys``, the two have no column name in common. A null key or time matches nothing.
    """
    length = (F.col(end) - F.col(begin)).cast("double")
    level = F.greatest(F.lit(0), F.ceil(F.log2(F.greatest(length, F.lit(1.0)) / LEAST_BIN))).cast("int")
    bin_at = lambda time: F.floor(F.col(time) / (F.lit(float(LEAST_BIN)) * F.pow(F.lit(2.0), F.col("_level"))))
    leveled = stretches.where(F.col(begin) <= F.col(end)).withColumn("_level", level)
    levels = sorted(r[0] for r in leveled.select("_level").distinct().collect())       # 64 at most, as times are longs
    binned = leveled.withColumn("_bin", F.explode(F.sequence(bin_at(begin), bin_at(end))))
    looked_up = moments.withColumn("_level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>"))).withColumn("_bin", bin_at(moment))
    return (binned.join(looked_up, [*keys, "_level", "_bin"]).where(F.col(moment).between(F.col(begin), F.col(end)))
            .drop("_level", "_bin"))
