"""Pieces shared by the text operators: whole-text word lists, a way to name an
intermediate value inside one expression, and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Most bytes that a join side may hold to be copied to every executor.
BROADCAST_BYTES = 16 << 20


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with value computed once per row, however often body uses it."""
    return F.transform(F.array(value), body).getItem(0)


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z and nothing else."""
    only_ascii = F.char_length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def all_matches(text: Column, pattern: str) -> Column:
    """Every match of a pattern, in order; a null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def broadcast_within(df: DataFrame, row_bytes: Column, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Marks a join side for broadcast if its measured size allows; otherwise
    the join shuffles. df is read for the measurement, so it should be small or
    checkpointed."""
    total = df.agg(F.sum(row_bytes + F.lit(32))).first()[0] or 0
    return F.broadcast(df) if total <= limit else df


def replace_columns(row: str, df: DataFrame, added: dict[str, Column]) -> list[Column]:
    """The fields of the struct column ``row`` followed by the added columns; an
    input column with the name of an added one, in any letter case, gives way."""
    taken = {name.lower() for name in added}
    kept = [F.col(row).getField(f.name).alias(f.name) for f in df.schema[row].dataType.fields if f.name.lower() not in taken]
    return kept + [column.alias(name) for name, column in added.items()]
