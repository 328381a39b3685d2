"""The compound catalog, exported from a spreadsheet as CSV lines.

Each export starts with preamble lines and carries junk lines (section titles
without a comma, rows without a name); the first line left after those are
dropped is the header. Columns are found by header name per file, so exports
with reordered columns parse alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curalink.functions.csv import csv_fields, naive_field
from curalink.functions.text import delete_cr, null_if_missing, snake_name, split_list

# Header cells of the catalog export, in export order.
CATALOG_HEADER = [
    "Page",
    "Compound Name",
    "Clinical name",
    "Other names",
    "Drug Status",
    "Pubchem",
    "Drugbank",
    "Notes",
    "Affinity",
    "Promising",
    "Affinity Type",
    "Affinity (nM)",
    "Clinical provider",
    "Human Target",
    "Viral Bait",
    "Mechanism",
    "References",
    "Biochemical provider",
]

PREAMBLE_LINES = 3
LIST_COLUMNS = ["clinical_name", "other_names"]


def column_name(header_cell: str) -> str:
    """Python twin of snake_name, for naming columns from header cells."""
    import re

    return re.sub(r"^_+|_+$", "", re.sub(r"[^0-9a-z]+", "_", header_cell.lower()))


CATALOG_COLUMNS = [column_name(h) for h in CATALOG_HEADER]
HEADER_OF = dict(zip(CATALOG_COLUMNS, CATALOG_HEADER))


def kept_lines(lines: DataFrame) -> DataFrame:
    """CR-free lines that survive the junk filters (line_no is 1-based)."""
    text = delete_cr("line")
    return (
        lines.withColumn("text", text)
        .filter(F.col("line_no") > PREAMBLE_LINES)
        .filter(F.col("text").contains(","))
        .filter(naive_field("text", 1) != "")
    )


def catalog_records(lines: DataFrame) -> DataFrame:
    """Data rows with their CSV fields and the file's header names; adds
    field_count and header_count for validation."""
    kept = kept_lines(lines)
    headers = kept.groupBy("export_file").agg(
        F.min_by("text", "line_no").alias("header_text"), F.min("line_no").alias("header_line")
    )
    return (
        kept.join(headers, "export_file")
        .filter(F.col("line_no") > F.col("header_line"))
        .withColumn("fields", csv_fields("text"))
        .withColumn("names", F.transform(csv_fields("header_text"), snake_name))
        .withColumn("field_count", F.size("fields"))
        .withColumn("header_count", F.size("names"))
    )


def _cell(name: str) -> F.Column:
    return F.get(F.col("fields"), F.array_position(F.col("names"), F.lit(name)).cast("int") - 1)


def catalog_typed(records: DataFrame) -> DataFrame:
    cols = {}
    for name in CATALOG_COLUMNS:
        cols[name] = split_list(_cell(name)) if name in LIST_COLUMNS else null_if_missing(_cell(name))
    return records.withColumns(cols)


def catalog_ingest(lines: DataFrame) -> DataFrame:
    """One row per catalog row, keyed by its physical line."""
    return catalog_typed(catalog_records(lines)).select("export_file", "line_no", *CATALOG_COLUMNS)
