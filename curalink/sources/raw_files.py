"""Raw text files as numbered lines, whatever their size.

Spark reads a large file in several splits at once, so no task knows how many lines
come before its own. A first pass, which reads no text into the result, counts the
lines of every split; the running total over a file's splits then gives each line its
number in the whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, line_no, line, modified_at): every physical line of the files in a folder.

    Only LF ends a line; all other bytes stay as they are, CRs, tabs and invalid
    characters included. A final LF starts no further line, and a file that holds only
    a byte order mark has none. Names that start with a dot
    or an underscore are skipped, as Spark does everywhere."""
    meta = F.col("_metadata")
    name = F.url_decode(F.replace(meta["file_name"], F.lit("+"), F.lit("%2B")))  # Spark gives it as part of a URL
    rows = spark.read.text(path, lineSep="\n").select(
        meta["file_path"].alias("_path"), name.alias("file"), meta["file_block_start"].alias("_block"),
        meta["file_size"].alias("_size"), meta["file_modification_time"].alias("modified_at"),
        F.col("value").cast("binary").alias("line"), F.monotonically_increasing_id().alias("_id"),
    )
    # Ids run on without gaps inside a split, as one task reads it from start to end.
    splits = rows.groupBy("_path", "_block").agg(
        F.min("_id").alias("_first"), F.count("*").alias("_lines"), F.sum(F.octet_length("line") + 1).alias("_bytes"), F.max("_size").alias("_size")
    )
    file = Window.partitionBy("_path")
    before = F.sum("_lines").over(file.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    # The reader drops a byte order mark before the first line; a file that is three bytes short had one.
    short = F.col("_size") - F.sum("_bytes").over(file) >= len(BYTE_ORDER_MARK) - 1
    starts = splits.select("_path", "_block", "_first", F.coalesce(before, F.lit(0)).alias("_before"), short.alias("_marked"))
    line_no = F.col("_before") + F.col("_id") - F.col("_first") + 1
    line = F.when(F.col("_marked") & (line_no == 1), F.concat(F.lit(BYTE_ORDER_MARK), "line")).otherwise(F.col("line"))
    return rows.join(starts, ["_path", "_block"]).select("file", line_no.alias("line_no"), line.alias("line"), "modified_at")
