"""Writers for the outputs the curation publishes: tab-separated tables,
headerless CSV, plain text lines and parquet. Outputs are directories of part
files written in parallel; sorted outputs are range-partitioned, so reading
the parts in name order gives the sorted table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keep text exactly: no trimming, doubled quotes, nulls and '' both as empty fields.
_TEXT_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_tsv(df: DataFrame, path: str, header_names: dict[str, str] | None = None, mode: str = "errorifexists") -> None:
    """Tab-separated table with a header; columns renamed by header_names.
    A path that exists is an error unless another mode is given."""
    if header_names:
        df = df.withColumnsRenamed({c: header_names[c] for c in df.columns if c in header_names})
    df.write.mode(mode).options(sep="\t", header="true", **_TEXT_OPTIONS).csv(path)


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists") -> None:
    df.write.mode(mode).options(sep=",", header=str(header).lower(), **_TEXT_OPTIONS).csv(path)


def write_lines(df: DataFrame, col: str, path: str, mode: str = "errorifexists") -> None:
    """One text line per row of a string column."""
    df.select(F.col(col).alias("value")).write.mode(mode).text(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
