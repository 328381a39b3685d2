"""The candidate table: the catalog enriched with each compound's trial list
and a status tagged when trials exist, plus its synonym-matched variant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curalink.functions.display import tag_status
from curalink.functions.text import join_list
from curalink.operators.linking import compound_synonyms, resolve_mentions
from curalink.operators.ordering import join_slices, ordered_join, sorted_slices
from curalink.plans import inputs
from curalink.sources.catalog import CATALOG_COLUMNS, HEADER_OF
from curalink.sources.sinks import write_tsv

CANDIDATE_COLUMNS = ["export_file", "line_no", *[c for c in CATALOG_COLUMNS if c != "page"], "trials_html"]


def shape_candidates(catalog: DataFrame, trials: DataFrame) -> DataFrame:
    """Left joins (key, trials_html) to every catalog row by compound_name,
    joins the alias lists and tags the status."""
    joined = catalog.join(trials, catalog["compound_name"] == trials["_key"], "left")
    return joined.select(
        "export_file",
        "line_no",
        "compound_name",
        join_list("clinical_name").alias("clinical_name"),
        join_list("other_names").alias("other_names"),
        tag_status("drug_status", "trials_html").alias("drug_status"),
        *[c for c in CATALOG_COLUMNS if c not in ("page", "compound_name", "clinical_name", "other_names", "drug_status")],
        "trials_html",
    ).select(*CANDIDATE_COLUMNS)


def exact_trial_slices(resolved: DataFrame, catalog: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Slices (see sorted_slices) of the trial lists per raw drug spelling that equals a
    compound name exactly. Spellings that no catalog row can take are dropped before
    aggregating."""
    names = catalog.select(F.col("compound_name").alias("drug")).filter(F.col("drug").isNotNull()).distinct()
    rows = resolved.join(names, "drug", "left_semi")
    return sorted_slices(rows, ["drug", *keep], "feed_file", "line_no", ["pos", "compound_name"], "ID")


def exact_trials(resolved: DataFrame, catalog: DataFrame) -> DataFrame:
    """(_key, trials_html) per exact spelling: the IDs of its resolved rows, repeats
    kept, in registry order."""
    grouped = join_slices(exact_trial_slices(resolved, catalog), ["drug"], "feed_file", out="trials_html")
    return grouped.withColumnRenamed("drug", "_key")


def synonym_trials(resolved: DataFrame) -> DataFrame:
    """(_key, trials_html) per resolved compound: each distinct ID once, ordered
    by its first mention."""
    firsts = (
        resolved.filter(F.col("compound_name").isNotNull() & F.col("ID").isNotNull())
        .groupBy("compound_name", "ID")
        .agg(F.min(F.struct("feed_file", "line_no", "pos")).alias("_first"))
        .select("compound_name", "ID", "_first.*")
    )
    grouped = ordered_join(firsts, ["compound_name"], "feed_file", "line_no", ["pos"], "ID", out="trials_html")
    return grouped.withColumnRenamed("compound_name", "_key")


def _resolved_against(spark: SparkSession, data_dir: str, catalog: DataFrame) -> DataFrame:
    """Current mentions resolved against this catalog DataFrame, so one parse
    of the catalog serves the synonyms and the final join."""
    return resolve_mentions(inputs.mentions(spark, data_dir), compound_synonyms(catalog))


def candidate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: one row per catalog row with the trials listing the compound
    by its exact name."""
    catalog = inputs.catalog(spark, data_dir)
    return shape_candidates(catalog, exact_trials(_resolved_against(spark, data_dir, catalog), catalog))


def candidate_table_by_synonym(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candidate table with trials attached through any synonym, each trial once."""
    catalog = inputs.catalog(spark, data_dir)
    return shape_candidates(catalog, synonym_trials(_resolved_against(spark, data_dir, catalog)))


def write_candidate_table(candidates: DataFrame, path: str) -> None:
    """Tab-separated candidate table headed by the catalog's header names and
    trials_html, sorted by source line."""
    out = candidates.orderBy("export_file", "line_no").drop("export_file", "line_no")
    write_tsv(out, path, header_names=HEADER_OF)
