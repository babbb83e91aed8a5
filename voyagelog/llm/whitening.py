"""Whitening of embeddings by shifted CholeskyQR.

Whitened vectors have components without correlation and of variance one. For the centred
rows A of all vectors, passes over the data turn A into orthonormal columns Q:

1. Every task adds up the products Q'Q of its rows, which is one small square matrix.
2. Its Cholesky factor R, of Q'Q plus a tiny shift, is solved against the rows of the next pass.
3. After ``PASSES`` passes the product of all factors gives A = QR.

The singular values and vectors of R are those of A, so they yield the variances and
directions without ever squaring the condition of the data. Directions in which all
vectors agree keep a value near zero, and are left out. Only square matrices as
large as the dimension reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelog.llm.vectors import dimension, is_finite, matrix
from voyagelog.session import load_table

#: Passes of orthogonalisation. The second is exact to rounding for usual data, the third for nearly dependent dimensions.
PASSES = 3
#: Entries become whole numbers of this fraction, so that sums are exact.
SCALE = 64
#: Added to each whole number; it cancels out in all results but the numbers themselves.
OFFSET = 1_000_000
COMPONENTS = 32
#: Directions with a smaller share of the largest deviation are rounding, not data.
LEAST_SHARE = 1e-9


@dataclass
class Whitening:
    """``n`` vectors with the exact ``sums`` of each dimension, and for each component a column of ``project`` and its share ``explained``."""

    n: int
    sums: list[int]
    project: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0


def centred(numbers: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Whole numbers less their mean. The whole part of the mean goes first, which rounds nothing."""
    whole = np.array([s // n for s in sums], np.float64)
    rest = np.array([s % n / n for s in sums])
    return (numbers - whole) - rest


def sum_of_products(vectors: DataFrame, size: int, rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of w'w over ``rows`` of all vectors, each with a one behind it, so that the last column holds the sums of rows."""
    above = np.triu_indices(size + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            if batch.num_rows:
                w = rows(matrix(batch.column(0), SCALE) + OFFSET)
                w = np.column_stack((w, np.ones(len(w))))
                total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(above[0]))), pa.array(total[above])], ["cell", "value"])

    cells = vectors.mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros((size + 1, size + 1))
    order = cells["cell"].to_numpy()
    total[above[0][order], above[1][order]] = cells["value"]
    return np.triu(total) + np.triu(total, 1).T


def exact_sums(vectors: DataFrame, size: int) -> tuple[int, list[int]]:
    """The number of vectors and the sum of each dimension's whole numbers, as whole numbers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sums = (matrix(batch.column(0), SCALE).astype(np.int64) + OFFSET).sum(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, size)), pa.array(np.append(len(batch), sums).astype(np.int64))],
                                                 ["place", "value"])

    sums = vectors.mapInArrow(add, "place long, value long").groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    n, *rest = (int(x.value) for x in sums.orderBy("place").collect())
    return n, rest


def shifted_cholesky(gram: np.ndarray) -> np.ndarray:
    """The upper factor of ``gram`` plus the least shift by which rounding leaves it definite. The next pass removes the shift's effect."""
    shift = len(gram) * np.finfo(float).eps * (np.linalg.norm(gram, 2) or 1.0)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift *= 10


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn from all vectors; nothing if there are none. Null vectors and ones with null or infinite entries don't count."""
    vectors = vectors.where(is_finite(vector_col)).select(vector_col)
    size = dimension(vectors, vector_col)
    if not size:
        return None
    n, sums = exact_sums(vectors, size)
    factor, passed, spread = np.eye(size), np.eye(size), None      # A = Q factor, Q = A passed
    for _ in range(PASSES):
        gram = sum_of_products(vectors, size, lambda x, by=passed: centred(x, n, sums) @ by)[:-1, :-1]
        spread = np.trace(gram) ** 0.5 if spread is None else spread
        upper = shifted_cholesky(gram)
        factor, passed = upper @ factor, np.linalg.solve(upper.T, passed.T).T
    _, deviation, directions = np.linalg.svd(factor)
    found = int((deviation[:components] > LEAST_SHARE * spread).sum()) if spread else 0
    variance = deviation**2 / n
    project = directions[:found].T / np.sqrt(variance[:found])
    learnt = Whitening(n, sums, project, variance[:found] / max(variance.sum(), np.finfo(float).tiny))
    if found:
        total = sum_of_products(vectors, found, lambda x: centred(x, n, sums) @ project) / n
        covariance = total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1])
        learnt.identity_error = float(np.abs(covariance - np.eye(found)).max())
    return learnt


def whiten(vectors: DataFrame, learnt: Whitening | None, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col, component, deviation, whitened, explained`` of every vector, a row for each component from 1.

    ``deviation`` is the exact sum of (n x - S)^2 over all dimensions, of whole numbers x with
    sum S over n vectors. Vectors that are null or hold null or infinite entries
    give no rows; repeated ones give theirs as often as they occur.
    """
    key_type = vectors.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {key_type}, component int, deviation long, whitened double, explained double"
    vectors = vectors.where(is_finite(vector_col)).select(id_col, vector_col)
    if learnt is None:
        return vectors.sparkSession.createDataFrame([], schema)
    found = len(learnt.explained)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = matrix(batch.column(1), SCALE) + OFFSET if batch.num_rows else np.zeros((0, len(learnt.sums)))
            away = numbers.astype(np.int64).astype(object) * learnt.n - np.array(learnt.sums, object)
            deviation = np.array([int(x) for x in (away * away).sum(axis=1)], np.int64)     # too large a number is an error
            whitened = centred(numbers, learnt.n, learnt.sums) @ learnt.project
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(len(numbers)), found))),
                 pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(numbers))),
                 pa.array(np.repeat(deviation, found)), pa.array(whitened.ravel()), pa.array(np.tile(learnt.explained, len(numbers)))],
                [id_col, "component", "deviation", "whitened", "explained"])

    return vectors.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding in whitened components, with the share of variance that each explains and the error left in all."""
    vectors = load_table(spark, root, "embeddings")
    learnt = fit_whitening(vectors)
    n, error = (learnt.n, learnt.identity_error) if learnt else (0, 0.0)
    return whiten(vectors, learnt).select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
                                          F.lit(error).alias("identity_error"))
