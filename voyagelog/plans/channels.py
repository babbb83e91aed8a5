"""Credit for marketing channels, from the journeys that lead to bookings and those that don't."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelog.functions.messages import is_confirmation
from voyagelog.operators.ordering import positions
from voyagelog.plans.navigation import timed_user_messages

START, NEXT, BOOKED, LOST = "start", "next", "booked", "lost"
#: More channels than any marketing list has. Their moves are solved as one dense system of this size at most.
MOST_CHANNELS = 5_000


def person() -> Column:
    """Who a message is from: the signed-in account, on any device, or else the device's GUID."""
    tuid = F.col("tuid")
    return F.when(tuid.isNotNull() & ~tuid.isin("", "-1"), F.concat(F.lit("account "), tuid)).otherwise(F.concat(F.lit("device "), F.col("guid")))


def channel_moves(spark: SparkSession, root: str) -> DataFrame:
    """``kind, source, target, moves``: how often people went from one channel to the next, up to their first booking.

    A move of kind ``start`` has no source, and one of kind ``booked`` or ``lost`` no target; the others are of kind ``next``.
    """
    msgs = timed_user_messages(spark, root, ["tuid", "page_name", "marketing_channel"], distinct_lines=True)
    steps = msgs.select(person().alias("person"), "ts_ms", "line", F.coalesce("marketing_channel", F.lit("none")).alias("channel"),
                        is_confirmation(F.col("page_name")).cast("int").alias("confirmed"))
    steps = positions(steps, "person", running={"bookings": "confirmed"}, following=["channel"], forget=["line"])
    journeys = steps.where(F.col("bookings") == F.col("confirmed"))
    none = F.lit(None).cast("string")
    move = lambda kind, source, target: F.struct(F.lit(kind).alias("kind"), source.alias("source"), target.alias("target"))
    channel = F.col("channel")
    onward = (F.when(F.col("confirmed") == 1, move(BOOKED, channel, none)).when(F.col("channel_next").isNull(), move(LOST, channel, none))
              .otherwise(move(NEXT, channel, F.col("channel_next"))))
    begun = F.when(F.col("step") == 1, move(START, none, channel))
    return (journeys.select(F.explode(F.array_compact(F.array(onward, begun))).alias("move"))
            .groupBy("move.kind", "move.source", "move.target").agg(F.count(F.lit(1)).alias("moves")))


def removal_effects(moves: list[tuple[str, str | None, str | None, int]]) -> list[tuple[str, float, float]]:
    """``channel, removal effect, bookings`` from rows of :func:`channel_moves`; none without bookings.

    The moves form a Markov chain that ends in a booking or without one. Without a channel, exactly those
    journeys are lost that pass it and would book: the chance to ever reach it times the chance to book from there.
    """
    channels = sorted({c for _, source, target, _ in moves for c in (source, target) if c is not None})
    at = {c: i for i, c in enumerate(channels)}
    first, booked, left, onward = (np.zeros(len(at)), np.zeros(len(at)), np.zeros(len(at)), np.zeros((len(at), len(at))))
    for kind, source, target, n in moves:
        if kind == START:
            first[at[target]] += n
            continue
        left[at[source]] += n
        if kind == BOOKED:
            booked[at[source]] += n
        elif kind == NEXT:
            onward[at[source], at[target]] += n
    if not booked.any():
        return []
    visits = np.linalg.inv(np.eye(len(at)) - onward / left[:, None])    # expected visits of each channel from each
    books = visits @ (booked / left)
    start = first / first.sum()
    effects = (start @ visits) / np.diag(visits) * books / (start @ books)
    shares = booked.sum() * effects / effects.sum()
    return [(c, float(e), float(b)) for c, e, b in zip(channels, effects, shares, strict=True)]


def channel_removal_effect(spark: SparkSession, root: str) -> DataFrame:
    """Per marketing channel: the share of bookings that would be lost without it, and its bookings by these shares.

    Journeys are followed across devices up to a person's first booking. More than ``MOST_CHANNELS``
    channels are an error, since then the field holds something else.
    """
    moves = channel_moves(spark, root).checkpoint()
    channels = moves.select(F.explode(F.array_compact(F.array("source", "target")))).distinct().count()
    if channels > MOST_CHANNELS:
        raise ValueError(f"{channels} marketing channels; {MOST_CHANNELS} at most can be compared")
    return spark.createDataFrame(removal_effects([tuple(r) for r in moves.collect()]), "channel string, removal_effect double, bookings double")
