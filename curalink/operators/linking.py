"""Entity resolution of registry drug mentions against the catalog.

trial_mentions explodes drug lists, fixes known misspellings and drops
non-drug entries; compound_synonyms lists every name and alias of each
compound; resolve_mentions joins the two case-insensitively. Joins are left
to Catalyst and AQE: small sides (fixes, synonyms) are broadcast once their
measured size is under the threshold, and skewed drug keys of a sort-merge
join are split by AQE's skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curalink.functions.text import split_mentions

NON_DRUG_PREFIX = "ND:"

MENTION_COLUMNS = ["feed_file", "line_no", "pos", "trial_id", "ID", "Type", "drug"]
RESOLVED_COLUMNS = [*MENTION_COLUMNS, "compound_name"]


def explode_tokens(registry: DataFrame, col: str = "Drugs", out: str = "token") -> DataFrame:
    """One row per token of the drug list with its zero-based pos; a null list gives no row."""
    return registry.select("*", F.posexplode(split_mentions(col)).alias("pos", out))


def apply_fixes(df: DataFrame, fixes: DataFrame, col: str, out: str) -> DataFrame:
    """Whole-value, case-sensitive replacement by a (wrong, right) table; one lookup, no chaining."""
    fixes = fixes.select(F.col("wrong").alias("_wrong"), F.col("right").alias("_right"))
    return (
        df.join(fixes, F.col(col) == F.col("_wrong"), "left")
        .withColumn(out, F.coalesce(F.col("_right"), F.col(col)))
        .drop("_wrong", "_right")
    )


def is_non_drug(c: F.Column, prefix: str = NON_DRUG_PREFIX) -> F.Column:
    return c.startswith(prefix)


def fixed_tokens(registry: DataFrame, fixes: DataFrame) -> DataFrame:
    """Tokens before the non-drug filter, with `token` as written and `drug` fixed."""
    return apply_fixes(explode_tokens(registry), fixes, "token", "drug")


def trial_mentions(registry: DataFrame, fixes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per listed drug: split, fixed, non-drugs (ND: prefix) dropped,
    empty tokens kept. `keep` names extra registry columns to carry along."""
    mentions = fixed_tokens(registry, fixes).filter(~is_non_drug(F.col("drug")))
    return mentions.select(*MENTION_COLUMNS, *keep)


def compound_synonyms(catalog: DataFrame) -> DataFrame:
    """(compound_name, synonym): the case-sensitive set of the name and both
    alias lists, lower-cased after de-duplication, so case twins give two
    equal rows."""
    names = F.array_distinct(
        F.array_compact(F.concat(F.array("compound_name"), F.col("clinical_name"), F.col("other_names")))
    )
    return catalog.select("compound_name", F.explode(names).alias("_name")).select(
        "compound_name", F.lower("_name").alias("synonym")
    )


def resolve_mentions(mentions: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Left join of mentions to synonyms on lower(drug); k matching synonym rows
    give k rows. Extra mention columns are carried after the standard ones."""
    syn = synonyms.select(F.col("synonym").alias("_synonym"), "compound_name")
    extra = [c for c in mentions.columns if c not in RESOLVED_COLUMNS]
    return mentions.join(syn, F.lower("drug") == F.col("_synonym"), "left").select(*RESOLVED_COLUMNS, *extra)


def exclude_names(df: DataFrame, names: DataFrame, col: str, names_col: str) -> DataFrame:
    """Rows whose value is not among the names, compared exactly."""
    names = names.select(F.col(names_col).alias("_name")).filter(F.col("_name").isNotNull())
    return df.join(names, F.col(col) == F.col("_name"), "left_anti")


def lookup_cids(names: DataFrame, lookup: DataFrame, col: str) -> DataFrame:
    """Adds `cids` from the lookup table by lower(name); [] when unknown."""
    lk = lookup.select(F.col("name_key").alias("_key"), F.col("cids").alias("_cids"))
    return (
        names.join(lk, F.lower(F.col(col)) == F.col("_key"), "left")
        .withColumn("cids", F.coalesce(F.col("_cids"), F.array().cast("array<string>")))
        .drop("_key", "_cids")
    )
