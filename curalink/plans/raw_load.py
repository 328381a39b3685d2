"""Starts a refresh from real files: a folder of downloads becomes the line tables that
all other jobs read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curalink import tables
from curalink.operators.states import exists
from curalink.sources.raw_files import raw_lines

#: Subfolders of a folder of downloads, with the table that each one fills and the
#: table's name for the file.
SOURCES = {
    "registry": (tables.TRIAL_FEED_LINES, "feed_file"),
    "catalog": (tables.CATALOG_LINES, "export_file"),
    "ignore_list": (tables.IGNORE_LINES, "list_file"),
    "code_list": (tables.CODE_LIST_LINES, "list_file"),
}
#: A snapshot's date in the name of its files.
DATE_IN_NAME = r"\d{4}-\d{2}-\d{2}"


def raw_file_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """(source, file, line_no, line): the lines of all raw files below a folder with the
    subfolders registry, catalog, ignore_list and code_list; missing ones are skipped."""
    found = [raw_lines(spark, f"{raw_dir}/{s}").withColumn("source", F.lit(s)) for s in SOURCES if exists(spark, f"{raw_dir}/{s}")]
    if not found:
        raise FileNotFoundError(f"{raw_dir} has none of the folders {', '.join(SOURCES)}")
    return reduce(DataFrame.unionByName, found).select("source", "file", "line_no", "line")


def load_tables(spark: SparkSession, raw_dir: str, data_dir: str) -> list[str]:
    """Writes the raw files below a folder as new tables of a data folder; returns their
    names. Registry lines stay bytes, the others are UTF-8 text. A registry file belongs
    to the snapshot dated in its name, or else to the day of its last change, which also
    stands for the time of its download."""
    written = []
    for source, (table, file_col) in SOURCES.items():
        if not exists(spark, f"{raw_dir}/{source}"):
            continue
        lines = raw_lines(spark, f"{raw_dir}/{source}").withColumnRenamed("file", file_col)
        if source == "registry":
            dated = F.try_to_date(F.regexp_extract(file_col, f"({DATE_IN_NAME})", 1), "yyyy-MM-dd")
            lines = lines.select(file_col, "line_no", "line", F.coalesce(dated, F.to_date("modified_at")).alias("snapshot_date"), F.col("modified_at").alias("fetched_at"))
        else:
            lines = lines.select(file_col, "line_no", F.make_valid_utf8(F.col("line").cast("string")).alias("line"))
        lines.write.parquet(tables.table_path(data_dir, table))
        written.append(table)
    return written
