"""Shared stages of the jobs, each a lazy DataFrame over a data folder.

Jobs compose these stages; Catalyst sees the whole plan, so columns a job does
not use are pruned back to the parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curalink import tables
from curalink.operators.linking import compound_synonyms, resolve_mentions, trial_mentions
from curalink.sources.catalog import catalog_ingest
from curalink.sources.lists import code_list_ingest, ignore_list_ingest
from curalink.sources.registry import INGEST_COLUMNS, LISTING_COLUMNS, current_lines, registry_ingest
from curalink.sources.responses import cid_lookup_table


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.TRIAL_FEED_LINES)


def fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.SPELLING_FIXES)


def registry(spark: SparkSession, data_dir: str, columns: list[str] = INGEST_COLUMNS) -> DataFrame:
    """Parsed rows of every snapshot."""
    return registry_ingest(feed_lines(spark, data_dir), columns)


def current(spark: SparkSession, data_dir: str, columns: list[str] = INGEST_COLUMNS) -> DataFrame:
    """Parsed rows of the newest snapshot (the current registry)."""
    return registry_ingest(current_lines(feed_lines(spark, data_dir)), columns)


def mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return trial_mentions(current(spark, data_dir, LISTING_COLUMNS), fixes(spark, data_dir))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_ingest(tables.read_table(spark, data_dir, tables.CATALOG_LINES))


def synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    return compound_synonyms(catalog(spark, data_dir))


def resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_mentions(mentions(spark, data_dir), synonyms(spark, data_dir))


def ignored(spark: SparkSession, data_dir: str) -> DataFrame:
    return ignore_list_ingest(tables.read_table(spark, data_dir, tables.IGNORE_LINES))


def cid_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return cid_lookup_table(tables.read_table(spark, data_dir, tables.CID_REPLIES))


def codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return code_list_ingest(tables.read_table(spark, data_dir, tables.CODE_LIST_LINES))


def study_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.STUDY_DOCS)
