"""Small hand-kept lists: the ignore list (ragged TSV) and the trial-code list
(headerless CSV), both delivered as lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curalink.functions.csv import csv_fields
from curalink.functions.text import contains_any, null_if_missing


def ignore_list_ingest(lines: DataFrame) -> DataFrame:
    """One row per ignored name (Drugs, Reason); the first occurrence in
    (list_file, line_no) order wins, names compared case-sensitively."""
    fields = F.split(F.col("line"), "\t", -1)
    rows = (
        lines.filter((F.col("line_no") != 1) & (F.col("line") != ""))
        .withColumn("fields", fields)
        .withColumn("Drugs", null_if_missing(F.get(F.col("fields"), 0)))
        .withColumn("Reason", null_if_missing(F.get(F.col("fields"), 1)))
        .filter(F.col("Drugs").isNotNull())
    )
    first = F.min(F.struct("list_file", "line_no", "Reason"))
    return rows.groupBy("Drugs").agg(first["Reason"].alias("Reason"))


# Substring marking codes of the US registry.
US_REGISTRY_MARK = "NCT0"


def code_list_ingest(lines: DataFrame, needles: list[str] | None = None) -> DataFrame:
    """One row per non-empty code-list line whose first CSV field (untrimmed)
    contains a needle, case-sensitively; repeated lines stay."""
    needles = [US_REGISTRY_MARK] if needles is None else needles
    return (
        lines.filter(F.col("line") != "")
        .withColumn("trial_code", F.get(csv_fields("line"), 0))
        .filter(contains_any("trial_code", needles))
        .select("list_file", "line_no", "trial_code")
    )
