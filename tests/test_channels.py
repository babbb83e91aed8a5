"""Removal effects of marketing channels against a plain simulation, on made-up journeys."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from voyagelog.plans.channels import channel_removal_effect, removal_effects


def booking_chance(moves, removed=None):
    """Share of journeys that book, by following them step by step; those into the removed channel are lost."""
    leaving = Counter()
    for _, source, _, n in moves:
        leaving[source] += n
    share, booked = {None: 1.0}, 0.0
    for _ in range(2000):
        after = Counter()
        for kind, source, target, n in moves:
            flow = share.get(source, 0.0) * n / leaving[source]
            if kind == "booked":
                booked += flow
            elif kind in ("start", "next") and target != removed:
                after[target] += flow
        share = after
    return booked


def test_effects_match_a_simulation():
    moves = [("start", None, "mail", 6), ("start", None, "search", 3), ("start", None, "ad", 1), ("next", "mail", "mail", 9), ("next", "mail", "search", 4),
             ("next", "search", "mail", 2), ("next", "search", "ad", 2), ("booked", "search", None, 3), ("booked", "ad", None, 1), ("lost", "ad", None, 2),
             ("lost", "mail", None, 4)]
    effects = removal_effects(moves)
    chance = booking_chance(moves)
    expected = {c: 1 - booking_chance(moves, c) / chance for c in ("ad", "mail", "search")}
    assert {c: e for c, e, _ in effects} == pytest.approx(expected)
    assert {c: b for c, _, b in effects} == pytest.approx({c: 4 * e / sum(expected.values()) for c, e in expected.items()})
    assert removal_effects([m for m in moves if m[0] != "booked"]) == [] == removal_effects([])
