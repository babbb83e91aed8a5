"""Hard negatives for contrastive training: rows of another label that score nearly as high as an anchor's positives.

Scores are inner products. Every vector is stored with summaries: of one, four and sixteen
segments, the mean and the deviation from it. For two vectors, the product of a segment's
means plus or minus the product of its deviations bounds what the segment adds to their
score. So most pairs are settled by few numbers; those left are bounded again by finer segments,
and only what still may be among the best is scored exactly.

Anchors and rows are dealt into fragments of bounded size, and every fragment of anchors
meets every fragment of rows in a task of its own. Each task returns only its best few for
each anchor, so a label or vector shared by many rows makes no large group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voyagelog.llm.vectors import dimension, is_finite, matrix
from voyagelog.session import materialize

SEGMENTS = (1, 4, 16)
SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: Least and greatest score of a negative, in hundredths of its positive's.
LEAST_SHARE, MOST_SHARE = 50, 95
#: At most so many anchors and rows meet in a task, and so many at a time.
ANCHORS, ROWS = 1 << 14, 1 << 17
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 1 << 10, 1 << 11
#: Bounds are widened by this share of the vectors' lengths, so that rounding never drops a pair.
SLACK = 1e-9
_FAR = 1 << 62


def summaries(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of every segment, for all of ``SEGMENTS`` side by side, both times the root of the segment's length."""
    means, deviations = [], []
    for count in SEGMENTS:
        for part in np.array_split(numbers, count, axis=1):
            root = max(1, part.shape[1]) ** 0.5
            mean = part.sum(axis=1) / root
            means.append(mean)
            deviations.append(np.sqrt(np.square(part - mean[:, None] / root).sum(axis=1)))
    return np.column_stack(means), np.column_stack(deviations)


def with_summaries(vectors: DataFrame, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """``id, label, numbers, means, deviations`` of usable rows: each id once, without nulls and infinite entries.

    Of rows with the same id the smallest counts. ``numbers`` are floor(``SCALE`` * x).
    """
    key_type, label_type = (vectors.schema[c].dataType.simpleString() for c in (id_col, label_col))
    usable = (vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & is_finite(vector_col))
              .groupBy(F.col(id_col).alias("id")).agg(F.min(F.struct(F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))).alias("row"))
              .select("id", "row.label", "row.vector"))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                numbers = matrix(batch.column(2), SCALE)
                lists = [pa.array(list(x)) for x in (numbers.astype(np.int64), *summaries(numbers))]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *lists], ["id", "label", "numbers", "means", "deviations"])

    return usable.mapInArrow(summarise, f"id {key_type}, label {label_type}, numbers array<long>, means array<double>, deviations array<double>")


def _rows(column: pa.ChunkedArray) -> np.ndarray:
    """A column of lists of one length as a matrix."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _scores(q: np.ndarray, x: np.ndarray, alive: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exact scores of the pairs that are ``alive``, as places in ``q`` and ``x`` and score."""
    a, b = np.nonzero(alive)
    if 8 * len(a) < alive.size:
        return a, b, np.einsum("ij,ij->i", q[a], x[b])
    if np.abs(q).max() * float(np.abs(x).max()) * q.shape[1] < 2**53:      # sums of whole numbers that doubles hold exactly
        return a, b, (q.astype(float) @ x.T.astype(float))[a, b].astype(np.int64)
    return a, b, (q @ x.T)[a, b]


class _Side:
    """One fragment: ids, labels, numbers and summaries."""

    def __init__(self, table: pa.Table):
        self.ids = table["id"].to_numpy()
        self.labels = table["label"].to_numpy()
        self.numbers, self.means, self.deviations = (_rows(table[c]) for c in ("numbers", "means", "deviations"))
        self.length = np.hypot(self.means[:, 0], self.deviations[:, 0])


def best_rows(anchors: _Side, rows: _Side, low: np.ndarray, high: np.ndarray, same_label: bool, count: int) -> Iterator[tuple]:
    """Per column of ``low`` and ``high``: anchor's place, row's place and score of the best ``count`` rows with a score between them.

    Rows have the anchor's label, or all another; an anchor never meets itself. Equal scores go by id.
    """
    edges = np.cumsum((0, *SEGMENTS))
    for first in range(0, len(anchors.ids), ANCHORS_AT_ONCE):
        a_at = slice(first, first + ANCHORS_AT_ONCE)
        lows, highs = low[a_at], high[a_at]
        needed = lows.copy()                    # rises to the last of the best found
        best = [(np.zeros(0, np.int64),) * 3] * low.shape[1]
        start, step = 0, ROWS_AT_ONCE // 16     # small at first, as the first rows teach what is needed
        while start < len(rows.ids):
            r_at = slice(start, start + step)
            alive = ((anchors.labels[a_at, None] == rows.labels[None, r_at]) == same_label) & (anchors.ids[a_at, None] != rows.ids[None, r_at])
            slack = SLACK * anchors.length[a_at, None] * rows.length[None, r_at]
            for i, j in zip(edges, edges[1:], strict=False):
                middle = anchors.means[a_at, i:j] @ rows.means[r_at, i:j].T
                away = anchors.deviations[a_at, i:j] @ rows.deviations[r_at, i:j].T + slack
                alive &= (middle + away >= needed.min(axis=1)[:, None]) & (middle - away <= highs.max(axis=1)[:, None])
            a, b, score = _scores(anchors.numbers[a_at], rows.numbers[r_at], alive)
            for w, found in enumerate(best):
                fits = (score >= needed[a, w]) & (score <= highs[a, w])
                all_a, all_b, all_score = (np.concatenate(x) for x in zip(found, (a[fits], b[fits] + start, score[fits]), strict=True))
                order = np.lexsort((rows.ids[all_b], -all_score, all_a))
                all_a, all_b, all_score = all_a[order], all_b[order], all_score[order]
                rank = np.arange(len(all_a)) - np.searchsorted(all_a, all_a)
                needed[all_a[rank == count - 1], w] = all_score[rank == count - 1]
                best[w] = tuple(x[rank < count] for x in (all_a, all_b, all_score))
            start, step = start + step, min(2 * step, ROWS_AT_ONCE)
        for w, (a, b, score) in enumerate(best):
            yield w, a + first, b, score


def search(anchors: DataFrame, rows: DataFrame, same_label: bool, count: int) -> DataFrame:
    """``anchor, window, other, score, rank``: the best ``count`` rows for each anchor and window.

    ``anchors`` has ``low`` and ``high``, lists of the least and greatest score of each window.
    """
    spark = rows.sparkSession
    n_anchors, n_rows = anchors.count(), rows.count()
    across = max(1, -(-n_anchors // ANCHORS))
    down = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // ROWS))
    number = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = anchors.withColumn("across", number(across)).withColumn("down", every(down))
    right = rows.withColumn("down", number(down)).withColumn("across", every(across))
    key_type = rows.schema["id"].dataType.simpleString()

    def meet(a: pa.Table, b: pa.Table) -> pa.Table:
        names = ["anchor", "window", "other", "score"]
        if not len(a) or not len(b):
            return pa.table([pa.array([], t) for t in (a["id"].type, pa.int32(), a["id"].type, pa.int64())], names)
        mine, theirs = _Side(a), _Side(b)
        found = list(best_rows(mine, theirs, _rows(a["low"]), _rows(a["high"]), same_label, count))
        windows = np.concatenate([np.full(len(x), w, np.int32) for w, x, _, _ in found])
        at, other, score = (np.concatenate(x) for x in list(zip(*found, strict=True))[1:])
        return pa.table([pa.array(mine.ids[at], a["id"].type), windows, pa.array(theirs.ids[other], a["id"].type), score], names)

    met = (left.groupBy("across", "down").cogroup(right.groupBy("across", "down"))
           .applyInArrow(meet, f"anchor {key_type}, window int, other {key_type}, score long"))
    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "other")
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def _floor_share(percent: int, score: Column) -> Column:
    """``percent`` hundredths of a whole number, rounded down."""
    share = percent * score
    return ((share - F.pmod(share, F.lit(100))) / 100).cast("long")


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
                   positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``, up to ``negatives`` rows for each pair.

    ``is_anchor`` says which rows are anchors. Their positives are the best ``positives`` other
    rows of their label. Negatives have another label and score from ``LEAST_SHARE`` to ``MOST_SHARE``
    hundredths of the positive. Higher scores come first, then smaller ids.

    Rows without an id or label, and vectors that are null, empty or hold null or infinite entries, take no part.
    Repeated ids count once. A pair without such negatives gives no row.
    """
    anchors = vectors.where(is_anchor).select(F.col(id_col).alias("id")).distinct()
    rows = materialize(with_summaries(vectors, id_col, label_col, vector_col), "vector-summaries")
    dimension(rows, "numbers")
    chosen = materialize(rows.join(anchors, "id", "left_semi"), "anchors")
    whole = chosen.withColumns({"low": F.array(F.lit(-_FAR)), "high": F.array(F.lit(_FAR))})
    found = search(whole, rows, same_label=True, count=positives)
    pairs = F.sort_array(F.collect_list(F.struct("rank", "other", "score")))      # at most ``positives`` of them
    # Every anchor gets the same number of windows; a missing positive has one that nothing fits.
    window = lambda share, missing: F.transform(F.sequence(F.lit(0), F.lit(positives - 1)),
                                                lambda i: F.coalesce(F.get(share, i), F.lit(missing)))
    matched = materialize(found.groupBy("anchor").agg(pairs.alias("pairs"))
                          .withColumn("low", F.transform("pairs", lambda x: -_floor_share(-LEAST_SHARE, x.score)))
                          .withColumn("high", F.transform("pairs", lambda x: _floor_share(MOST_SHARE, x.score)))
                          .select(F.col("anchor").alias("id"), "pairs", window("low", _FAR).alias("low"), window("high", -_FAR).alias("high")),
                          "positives")
    mined = search(chosen.join(matched.drop("pairs"), "id"), rows, same_label=False, count=negatives)
    pair = F.get("pairs", F.col("window"))
    return (mined.join(matched.select(F.col("id").alias("anchor"), "pairs"), "anchor")
            .select(F.col("anchor").alias("anchor_id"), pair.other.alias("positive_id"), "rank", F.col("other").alias("negative_id"),
                    pair.score.alias("positive_score"), F.col("score").alias("negative_score")))
