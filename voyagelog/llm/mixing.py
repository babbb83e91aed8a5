"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. A document first gets the whole copies
that its expected number of copies holds for certain. For the fraction left, the
documents of a source are ranked by random odds divided by their inclusion odds,
and taken from the front until the source's target is met; this gives samples of
a fixed size whose members are included with unequal, chosen probabilities.

No source is ever sorted as a whole: sums over slices of the ranking, and over
slices of the one slice in which the target falls, give the place to stop at.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voyagelog.llm.text import WORD_PATTERN, packed_columns
from voyagelog.session import load_table, materialize

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_COPIES = 2
SEED = 17
#: Slices of a ranking at each of two levels.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Words of a text column; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources in code-point order, null last, take the weights in turn. They share
    ``share`` times all words by weight. No target exceeds ``max_copies`` times its
    source; what is over goes to the others by weight. In order of size by weight,
    the level to which the sources fill up is the highest that any of them finds
    for itself and those behind it. One row per source is all that is ordered here.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(place - 1, F.lit(len(weights))) + 1).cast("int"))
    most = F.col("source_size") * F.lit(max_copies)
    by_fill = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(most).over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    behind = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * F.lit(share) - before) / behind
    return (sources.withColumn("weight", turn).withColumn("level", level)
            .select("source", "source_size",
                    F.least(most.cast("double"), F.col("weight") * F.max("level").over(everything)).alias("target")))


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def _stop(ranking: DataFrame, slice_of: Column) -> DataFrame:
    """``of, stop, left``: per source the first slice that goes beyond ``left``, and what is left before that slice."""
    sums = ranking.groupBy("source", "left", slice_of.alias("slice")).agg(F.sum("size").alias("size"))
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("slice"))
    beyond = F.col("so_far") > F.col("left")
    return (sums.withColumn("so_far", so_far).groupBy(F.col("source").alias("of"), "left")
            .agg(F.coalesce(F.min(F.when(beyond, F.col("slice"))), F.lit(SLICES)).alias("stop"),
                 F.coalesce(F.max(F.when(~beyond, F.col("so_far"))), F.lit(0)).alias("used"))
            .select("of", "stop", (F.col("left") - F.col("used")).alias("left")))


def mix_sources(docs: DataFrame, keys: Sequence[str] = ("doc_id", "text"), source_col: str = "source",
                size: Column | None = None, preference: Column | None = None, weights: Sequence[float] = WEIGHTS,
                share: float = SHARE, max_copies: int = MAX_COPIES, output: str = "mix") -> DataFrame:
    """``docs`` with a struct column ``output``, which replaces one of that name: ``size, source_size, target, copies``.

    ``keys`` are the columns that tell documents apart; the same rows give the same
    draw on every run, in whatever order they come. Rows equal in all of them share
    one draw. ``size`` defaults to the words of ``text``. ``preference`` (default 1)
    multiplies the expected copies of a document. A null source is a source, a
    null text has no words. One document per source closes the gap that is left
    where the next in rank would not fit.
    """
    size = word_count(F.col("text")) if size is None else size
    preference = F.lit(1.0) if preference is None else F.coalesce(preference.cast("double"), F.lit(0.0))
    packed = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("source"), size.alias("size"),
                         F.greatest(preference, F.lit(0.0)).alias("preference"),
                         F.xxhash64(F.lit(SEED), *keys).alias("key"))
    sized = materialize(packed.drop("doc"), "sized")
    targets = materialize(source_targets(sized, weights, share, max_copies).withColumnRenamed("source", "of"), "targets")

    expected = F.least(F.coalesce(F.try_divide(F.col("preference") * F.col("target"), "source_size"), F.lit(0.0)),
                       F.lit(float(max_copies)))
    chance = (F.shiftrightunsigned(F.xxhash64("key"), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    part = F.col("expected") - F.floor("expected")
    odds = F.try_divide(chance / (1 - chance), part / (1 - part))
    place = F.floor(odds / (1 + odds) * SLICES * SLICES)        # null: this document gets no more than its whole copies

    def ranked(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("expected", expected)
                .withColumns({"whole": F.floor("expected"), "place": place}))

    drawn = materialize(ranked(sized.join(targets, _same("source", "of")))
                        .select("source", "size", "key", "whole", "place", "target"), "drawn")
    left = (drawn.groupBy(F.col("source").alias("of"), "target").agg(F.sum(F.col("whole") * F.col("size")).alias("sure"))
            .select("of", (F.col("target") - F.col("sure")).alias("left")))
    ranking = drawn.where("place IS NOT NULL").join(left, _same("source", "of")).select("source", "size", "place", "left")
    coarse = materialize(_stop(ranking, F.floor(F.col("place") / SLICES)), "coarse")
    inside = (ranking.drop("left").join(coarse, _same("source", "of"))
              .where(F.floor(F.col("place") / SLICES) == F.col("stop")).select("source", "size", "place", "left"))
    fine = _stop(inside, F.col("place") % SLICES).select(
        F.col("of").alias("fine_of"), F.col("stop").alias("fine"), F.col("left").alias("fine_left"))
    stops = materialize(
        coarse.join(fine, _same("of", "fine_of"), "left")
        .select("of", (F.col("stop") * SLICES + F.coalesce("fine", F.lit(0))).alias("stop"),
                F.coalesce("fine_left", "left").alias("left")), "stops")

    gap = F.abs(F.col("size") - F.col("left"))
    closing = (drawn.join(stops, _same("source", "of")).where((F.col("place") >= F.col("stop")) & (gap < F.col("left")))
               .groupBy(F.col("of").alias("closing_of")).agg(F.min_by("key", F.struct(gap, "key")).alias("closing")))
    plan = materialize(targets.join(stops.select(F.col("of").alias("stop_of"), "stop"), _same("of", "stop_of"), "left")
                       .join(closing, _same("of", "closing_of"), "left")
                       .select("of", "source_size", "target", "stop", "closing"), "mix-plan")
    extra = F.coalesce(F.col("place").isNotNull() & ((F.col("place") < F.col("stop")) | (F.col("key") == F.col("closing"))),
                       F.lit(False))
    return (ranked(packed.join(plan, _same("source", "of")))
            .select(*packed_columns(docs, output), F.struct("size", "source_size", "target",
                                      (F.col("whole") + extra.cast("long")).alias("copies")).alias(output)))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """What the mix takes of every document, in words."""
    docs = load_table(spark, root, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target",
                                    (F.col("mix.copies") * F.col("mix.size")).alias("taken"))
