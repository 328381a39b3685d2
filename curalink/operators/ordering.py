"""Order-dependent operators written to stay distributed: ordered string
aggregation in two levels, dense positions over a sorted table, top rows and
pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curalink.session import checkpoint_dir

# Rows of one (group, file) slice gathered by one task in the first level of an
# ordered aggregation; bounds the memory a hot group needs below its output.
SLICE_LINES = 1 << 16


def sorted_slices(
    df: DataFrame, keys: list[str], file_col: str, line_col: str, order_cols: list[str], value_col: str, sep: str = ", "
) -> DataFrame:
    """(*keys, file, _slice, _part): per key and slice of a file (SLICE_LINES lines), the
    non-null values joined by sep in (line, *order_cols) order."""
    values = df.filter(F.col(value_col).isNotNull()).withColumn("_slice", F.floor(F.col(line_col) / F.lit(SLICE_LINES)))
    ordered = F.array_sort(F.collect_list(F.struct(line_col, *order_cols, value_col)))
    return values.groupBy(*keys, file_col, "_slice").agg(F.array_join(F.transform(ordered, lambda x: x[value_col]), sep).alias("_part"))


def join_slices(slices: DataFrame, keys: list[str], file_col: str, sep: str = ", ", out: str = "joined") -> DataFrame:
    """Per key, the texts of its slices joined in the order of file and slice."""
    ordered = F.array_sort(F.collect_list(F.struct(file_col, "_slice", "_part")))
    return slices.groupBy(*keys).agg(F.array_join(F.transform(ordered, lambda x: x["_part"]), sep).alias(out))


def ordered_join(
    df: DataFrame,
    keys: list[str],
    file_col: str,
    line_col: str,
    order_cols: list[str],
    value_col: str,
    sep: str = ", ",
    out: str = "joined",
) -> DataFrame:
    """Per key, the non-null values joined by sep in (file, line, *order_cols) order.

    Slices are sorted and joined first, then their texts. A group listed in a third of
    all lines is thus sorted in many tasks, and only its final text is assembled in one.
    """
    return join_slices(sorted_slices(df, keys, file_col, line_col, order_cols, value_col, sep), keys, file_col, sep, out)


def dense_positions(df: DataFrame, order: list[Column], out: str = "rank") -> DataFrame:
    """Adds the 1-based position of each row in a total order.

    The rows are range-partitioned and sorted, saved with a reliable checkpoint
    so that the partition layout is fixed, then each partition's offset (one
    small row per partition) turns the within-partition index into a global
    position. No step gathers the table into one task. The order must be total
    (break ties with a unique key) for positions to be unique.
    """
    checkpoint_dir(df.sparkSession)
    sorted_rows = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_part_first"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_part", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"), "_part_first")
    return (
        sorted_rows.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_offset") + (F.col("_mid") - F.col("_part_first")) + 1)
        .drop("_part", "_mid", "_offset", "_part_first")
    )


def first_rows(df: DataFrame, order: list[Column], n: int, offset: int = 0, pos: str = "pos") -> DataFrame:
    """Rows at sorted positions offset..offset+n-1 as a top-k (each task keeps
    only offset+n rows), with pos = 0..n-1."""
    top = df.orderBy(*order).offset(offset).limit(n) if offset else df.orderBy(*order).limit(n)
    return top.withColumn(pos, (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))
