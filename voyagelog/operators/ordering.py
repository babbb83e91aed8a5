"""Skew-tolerant ordering within keys: positions and next rows.

A plain window partitioned by user or session sends all rows of a very
active key (a monitoring client can hold a tenth of the archive) to one task.
Here every key is also split by the hour of its timestamp: rows are numbered
inside ``(key, hour)`` by a window, each ``(key, hour)`` gets the number of
the key's rows in earlier hours as an offset (computed on a table with one
row per key and hour), and the sum is the exact position within the key.
Because the hour is monotonic in the timestamp, ordering by
``(hour, ts, tiebreak)`` equals ordering by ``(ts, tiebreak)``.

Following rows (``<c>_next``, ``<c>_next2``) come from ``lead`` inside
``(key, hour)``; the last two rows of an hour take the first two rows of the
key's next non-empty hours from the same per-part table. Running totals are
offset like positions. :func:`with_next` is the plain alternative: an
equi-join on ``(key, position + ahead)``, hash-partitioned on the position.

The windowed rows feed both the small per-part table and the final join, so
they are checkpointed to the shared checkpoint folder once instead of being
computed twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voyagelog.session import ensure_checkpoint_dir

HOUR_MS = 3_600_000


def positions(df: DataFrame, key: str, ts: str = "ts_ms", tiebreak: Sequence[str] = ("line",),
              name: str = "step", split_ms: int = HOUR_MS, running: dict[str, str] | None = None,
              following: Sequence[str] = (), forget: Sequence[str] = ()) -> DataFrame:
    """Add the 1-based position of each row within its key, ordered by ``ts`` then ``tiebreak``.

    Rows need non-null ``key`` and ``ts``. Fully identical rows get distinct,
    interchangeable positions. ``running`` maps output names to numeric
    columns whose running total (up to and including the row) is added the
    same way: a total inside the hour plus the totals of earlier hours.
    ``following`` columns also get ``<c>_next`` and ``<c>_next2`` as in
    :func:`with_following`, from the same single pass. ``forget`` names columns that
    the order needs but not the caller: they are never written.
    """
    running = running or {}
    part = F.floor(F.col(ts) / F.lit(split_ms)).cast("bigint")
    local_w = Window.partitionBy(key, "__part").orderBy(F.col(ts), *[F.col(c) for c in tiebreak])
    upto = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn("__part", part).withColumn("__local", F.row_number().over(local_w))
    for out, col in running.items():
        local = local.withColumn(f"__run_{out}", F.sum(col).over(upto))
    if following:
        local = _add_leads(local, local_w, following)
    ensure_checkpoint_dir(df.sparkSession)
    local = local.drop(*forget).checkpoint()
    sizes = local.groupBy(key, "__part").agg(F.count(F.lit(1)).alias("__n"),
                                             *[F.sum(col).alias(f"__tot_{out}") for out, col in running.items()])
    earlier = Window.partitionBy(key).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(key, "__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"),
                           *[F.coalesce(F.sum(f"__tot_{out}").over(earlier), F.lit(0)).alias(f"__off_{out}")
                             for out in running])
    out_df = (local.join(offsets, [key, "__part"])
              .withColumn(name, (F.col("__local") + F.col("__offset")).cast("bigint")))
    for out in running:
        out_df = out_df.withColumn(out, F.col(f"__run_{out}") + F.col(f"__off_{out}"))
    out_df = out_df.drop("__offset", *[f"__run_{o}" for o in running], *[f"__off_{o}" for o in running])
    if following:
        out_df = _resolve_leads(out_df, key, following)
    return out_df.drop("__part", "__local")


def with_next(df: DataFrame, key: str, pos: str, columns: Sequence[str], ahead: int = 1,
              suffix: str | None = None) -> DataFrame:
    """Add the ``columns`` of the row ``ahead`` positions later within the same key (null if none)."""
    suffix = suffix or f"_next{ahead if ahead > 1 else ''}"
    later = df.select(F.col(key).alias("__k"), (F.col(pos) - F.lit(ahead)).alias("__p"),
                      *[F.col(c).alias(c + suffix) for c in columns])
    cond = (F.col(key) == F.col("__k")) & (F.col(pos) == F.col("__p"))
    return df.join(later, cond, "left").drop("__k", "__p")


def _add_leads(local: DataFrame, w, columns: Sequence[str]) -> DataFrame:
    payload = F.struct(*[F.col(c).alias(c) for c in columns])
    return (local.withColumn("__payload", payload)
            .withColumn("__n1", F.lead("__payload", 1).over(w))
            .withColumn("__n2", F.lead("__payload", 2).over(w)))


def _resolve_leads(local: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Fill the followers of each hour's last two rows from the key's later hours."""
    heads = (local.where(F.col("__local") <= 2)
             .groupBy(key, "__part")
             .agg(F.transform(F.sort_array(F.collect_list(F.struct(F.col("__local"), F.col("__payload").alias("p")))),
                              lambda x: x.getField("p")).alias("__heads")))
    empty = F.array().cast(heads.schema["__heads"].dataType)
    by_part = Window.partitionBy(key).orderBy("__part")
    after = heads.select(key, "__part", F.slice(F.concat(
        F.coalesce(F.lead("__heads", 1).over(by_part), empty),
        F.coalesce(F.lead("__heads", 2).over(by_part), empty)), 1, 2).alias("__after"))
    joined = local.join(after, [key, "__part"])
    nxt = F.coalesce(F.col("__n1"), F.get(F.col("__after"), 0))
    nxt2 = (F.when(F.col("__n2").isNotNull(), F.col("__n2"))
            .when(F.col("__n1").isNotNull(), F.get(F.col("__after"), 0))
            .otherwise(F.get(F.col("__after"), 1)))
    for c in columns:
        joined = joined.withColumn(f"{c}_next", nxt.getField(c)).withColumn(f"{c}_next2", nxt2.getField(c))
    return joined.drop("__payload", "__n1", "__n2", "__after")


def with_following(df: DataFrame, key: str, columns: Sequence[str], ts: str = "ts_ms",
                   tiebreak: Sequence[str] = ("line",), split_ms: int = HOUR_MS,
                   forget: Sequence[str] = ()) -> DataFrame:
    """Add ``<c>_next`` and ``<c>_next2``: the ``columns`` of the next and second-next row within the key.

    ``lead`` runs inside ``(key, hour)``; the last two rows of an hour take
    their followers from the first two rows of the key's later hours, read
    from a table with one row per key and hour. Only that small table is
    ordered per key, so a very active key is never held by one task. ``forget``
    is as in :func:`positions`.
    """
    part = F.floor(F.col(ts) / F.lit(split_ms)).cast("bigint")
    w = Window.partitionBy(key, "__part").orderBy(F.col(ts), *[F.col(c) for c in tiebreak])
    local = df.withColumn("__part", part).withColumn("__local", F.row_number().over(w))
    local = _add_leads(local, w, columns)
    ensure_checkpoint_dir(df.sparkSession)
    local = local.drop(*forget).checkpoint()
    return _resolve_leads(local, key, columns).drop("__part", "__local")


def dense_ids(df: DataFrame, key: str, name: str = "id", buckets: int = 1024) -> DataFrame:
    """Number the distinct values of ``key`` densely from 0, without one task seeing them all.

    Values are spread over ``buckets`` by hash (distinct values, so no bucket
    is hot), numbered inside their bucket by a window, and shifted by the
    sizes of the earlier buckets (a table with one row per bucket).
    """
    values = df.select(key).distinct().withColumn("__b", F.pmod(F.xxhash64(key), F.lit(buckets)))
    local = values.withColumn("__i", F.row_number().over(Window.partitionBy("__b").orderBy(key)) - 1)
    sizes = values.groupBy("__b").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__b", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__off"))
    return (local.join(F.broadcast(offsets), "__b")
            .select(key, (F.col("__i") + F.col("__off")).cast("bigint").alias(name)))
