"""What the operations on embeddings share: reading lists of numbers as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector is there, has entries, and all of them are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def dimension(vectors: DataFrame, vector_col: str) -> int:
    """The number of entries of all vectors; 0 without any. Vectors of unlike length can't be compared, which is an error."""
    n = F.size(vector_col)
    least, most = vectors.agg(F.min(n), F.max(n)).first()
    if least != most:
        raise ValueError(f"vectors have from {least} to {most} entries")
    return most or 0


def matrix(column: pa.Array, scale: int) -> np.ndarray:
    """A column of vectors of one length as the whole numbers floor(``scale`` * x), a row each."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * values).reshape(len(column), -1)
