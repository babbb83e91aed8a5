"""Whitening and hard negatives, compared with plain versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from voyagelog.llm import hard_negatives as N
from voyagelog.llm import whitening as W

SCHEMA = "vec_id long, embedding array<float>, label int, id string, row int, rank int"
ODD = [None, [], [float("nan")] * 8, [1.0] * 7 + [None], [float("inf")] * 8]


def table(spark, vectors, labels=None, first=0):
    """Made-up vectors with columns whose names the operations use themselves, and rows that take no part."""
    rows = [(first + i, [float(x) for x in v], int(labels[i]) if labels is not None else 0) for i, v in enumerate(vectors)]
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows + [(10_000 + i, v, 0) for i, v in enumerate(ODD)]], SCHEMA)


def whitened(spark, vectors):
    learnt = W.fit_whitening(vectors)
    rows = W.whiten(vectors, learnt).orderBy("vec_id", "component").collect()
    return learnt, rows


def test_whitening_equals_an_eigen_decomposition(spark):
    rng = np.random.default_rng(1)
    mixed = rng.normal(size=(300, 8)) * 2.0 ** -np.arange(8) @ rng.normal(size=(8, 8)) * 20
    learnt, rows = whitened(spark, table(spark, np.float32(mixed)))
    x = np.floor(64 * np.float32(mixed).astype(float)).astype(int) + W.OFFSET
    away = x - x.mean(axis=0)
    value, vector = np.linalg.eigh(np.cov(x.T, bias=True))
    wanted = (away @ vector / np.sqrt(value))[:, ::-1]
    got = np.array([r.whitened for r in rows]).reshape(300, 8)
    assert np.allclose(got * np.sign((got * wanted).sum(axis=0)), wanted, atol=1e-7)
    assert np.allclose(learnt.explained, value[::-1] / value.sum(), rtol=1e-9) and learnt.identity_error < 1e-10
    assert [r.deviation for r in rows[::8]] == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_whitening_leaves_out_directions_without_deviation(spark):
    rng = np.random.default_rng(2)
    flat = rng.normal(size=(100, 3)).round(2) @ np.eye(3, 8)
    flat[:, 5] = 2 * np.floor(64 * flat[:, 0]) / 64          # depends on another dimension
    learnt, rows = whitened(spark, table(spark, flat))
    assert len(learnt.explained) == 3 and learnt.identity_error < 1e-9 and len(rows) == 300
    for few in ([[1.0] * 8], [[1.0] * 8] * 5, []):           # one vector, equal ones, none
        assert whitened(spark, table(spark, few))[1] == []


def test_vectors_of_unlike_length_are_an_error(spark):
    with pytest.raises(ValueError, match="from 2 to 8 entries"):
        W.fit_whitening(table(spark, [[1.0] * 8, [1.0] * 2]))


def brute_force(vectors, labels, every):
    x, ids = np.floor(N.SCALE * vectors.astype(float)).astype(int), np.arange(len(vectors))
    for i in ids[ids % every == 0]:
        score = x @ x[i]
        order = np.lexsort((ids, -score))
        order = order[order != i]
        for p in order[labels[order] == labels[i]][:N.POSITIVES]:
            other = order[labels[order] != labels[i]]
            fits = other[(50 * score[p] <= 100 * score[other]) & (100 * score[other] <= 95 * score[p])]
            yield from ((i, p, k + 1, q, score[p], score[q]) for k, q in enumerate(fits[:N.NEGATIVES]))


@pytest.mark.parametrize("kind", ["random", "copies", "spread", "large"])
def test_hard_negatives_equal_brute_force(spark, kind, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    vectors = centres[rng.integers(0, 12, 600)] + rng.normal(size=(600, 8)) * 0.4
    if kind == "copies":                                     # over half are the same vector
        vectors[rng.random(600) < 0.6] = centres[0]
    if kind == "spread":
        vectors *= rng.lognormal(0, 1, (600, 1))
    if kind == "large":                                      # beyond what doubles add up exactly
        vectors *= 2.0 ** 16
    vectors = vectors.astype(np.float32)
    labels = rng.integers(0, 4, 600)
    for name, value in {"ANCHORS": 16, "ROWS": 100, "ANCHORS_AT_ONCE": 7, "ROWS_AT_ONCE": 32}.items():
        monkeypatch.setattr(N, name, value)
    rows = table(spark, vectors, labels)
    got = N.hard_negatives(rows.unionByName(rows.limit(50)), F.col("vec_id") % 20 == 0).collect()
    assert sorted(tuple(r) for r in got) == sorted(tuple(int(v) for v in r) for r in brute_force(vectors, labels, 20))


def test_summaries_bound_scores():
    rng = np.random.default_rng(4)
    for size in (1, 3, 16, 50):
        q, x = rng.normal(size=(2, 200, size))
        (qm, qd), (xm, xd) = N.summaries(q), N.summaries(x)
        edges = np.cumsum((0, *N.SEGMENTS))
        for i, j in zip(edges, edges[1:], strict=False):
            middle, away = (qm * xm)[:, i:j].sum(axis=1), (qd * xd)[:, i:j].sum(axis=1)
            assert (np.abs((q * x).sum(axis=1) - middle) <= away + 1e-9).all()


def test_hard_negatives_of_odd_tables(spark):
    assert N.hard_negatives(table(spark, []), F.lit(True)).count() == 0
    one = N.hard_negatives(table(spark, [[1.0] * 8, [1.0] * 8]), F.lit(True))
    assert one.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"] and one.count() == 0
