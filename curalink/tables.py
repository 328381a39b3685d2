"""Access to the input tables of a data folder: one parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw feeds of the curation workload.
TRIAL_FEED_LINES = "trial_feed_lines"
CATALOG_LINES = "catalog_lines"
IGNORE_LINES = "ignore_lines"
SPELLING_FIXES = "spelling_fixes"
CODE_LIST_LINES = "code_list_lines"
STUDY_DOCS = "study_docs"
CID_REPLIES = "cid_replies"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))
