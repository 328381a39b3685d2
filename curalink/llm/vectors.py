"""Vector columns as whole matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, vector_col: str) -> tuple[DataFrame, int]:
    """The rows whose vector can be computed with, and the vectors' length.

    Left out are null vectors, those that hold a null or a number that is not finite,
    and, where lengths differ, those without the most common length."""
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = df.filter(finite)
    length = kept.agg(F.mode(F.size(vector), True)).first()[0] or 0
    return kept.filter(F.size(vector) == length), length


def matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """One row of doubles per vector."""
    return np.asarray(vectors.flatten(), dtype="float64").reshape(len(vectors), length)


def scaled_floor(vectors: np.ndarray, scale: int, limit: int) -> np.ndarray:
    """floor(scale * x) as whole numbers, held within -limit and limit."""
    return np.clip(np.floor(vectors * scale), -limit, limit).astype("int64")

