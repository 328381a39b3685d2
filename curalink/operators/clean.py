"""Table clean-up operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_columns(df: DataFrame, keep: list[str] = ()) -> list[str]:
    """Names of columns that hold no value. One aggregate over the table
    returns a single row of counts, so only that row reaches the driver."""
    candidates = [c for c in df.columns if c not in keep]
    if not candidates:
        return []
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in candidates]).first()
    return [c for c in candidates if counts[c] == 0]


def drop_null_columns(df: DataFrame, keep: list[str] = ()) -> DataFrame:
    """The table without its all-null columns (columns in keep always stay)."""
    return df.drop(*null_columns(df, keep))
