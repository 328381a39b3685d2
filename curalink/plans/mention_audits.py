"""Audits of registry drug mentions and their resolution: unresolved
spellings, counts and ranks, case variants, spelling variants per compound,
per-snapshot counts, co-occurrence, outcome of every token, fix usage and
synonym conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curalink.operators.graph import connected_components, star_edges
from curalink.operators.linking import (
    explode_tokens,
    fixed_tokens,
    is_non_drug,
    resolve_mentions,
    trial_mentions as mentions_of,
)
from curalink.operators.ordering import dense_positions
from curalink.plans import inputs
from curalink.sources.registry import LISTING_COLUMNS


def trial_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed drug of the current registry."""
    return inputs.mentions(spark, data_dir)


def compound_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct name and alias of each catalog compound, lower-cased."""
    return inputs.synonyms(spark, data_dir)


def resolved_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions resolved to catalog compounds by case-insensitive synonym match."""
    return inputs.resolved(spark, data_dir)


def unresolved_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct spellings that matched no compound, with mention and trial counts."""
    return (
        inputs.resolved(spark, data_dir)
        .filter(F.col("compound_name").isNull())
        .groupBy("drug")
        .agg(F.count(F.lit(1)).alias("mentions"), F.count_distinct("trial_id").alias("trials"))
    )


def registry_drug_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved rows per spelling, ranked largest first (ties by spelling)."""
    counts = inputs.resolved(spark, data_dir).groupBy("drug").agg(F.count(F.lit(1)).alias("n"))
    return dense_positions(counts, [F.desc("n"), F.asc("drug")]).select("drug", "n", "rank")


def registry_trial_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trial types of resolved mentions in order of first appearance."""
    firsts = (
        inputs.resolved(spark, data_dir)
        .filter(F.col("Type").isNotNull())
        .groupBy("Type")
        .agg(F.min(F.struct("feed_file", "line_no", "pos")).alias("_first"))
    )
    return dense_positions(firsts, [F.asc("_first"), F.asc("Type")], out="ord").select("Type", "ord")


def case_collisions(mentions: DataFrame) -> DataFrame:
    return (
        mentions.groupBy(F.lower("drug").alias("lower_name"))
        .agg(F.count_distinct("drug").alias("spellings"))
        .filter(F.col("spellings") > 1)
    )


def drug_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names written in more than one letter case, most spellings first."""
    collisions = case_collisions(inputs.mentions(spark, data_dir))
    return dense_positions(collisions, [F.desc("spellings"), F.asc("lower_name")]).select(
        "lower_name", "spellings", "rank"
    )


FIELD_COUNTS = ["ID", "Title", "Type", "Ctl", "MA", "trial_url"]


def top_case_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the name with the most case variants, per spelling: mention rows and
    non-null registry fields."""
    registry = inputs.current(spark, data_dir)
    tokens = fixed_tokens(registry, inputs.fixes(spark, data_dir)).filter(~is_non_drug(F.col("drug")))
    top = (
        case_collisions(tokens.select("drug"))
        .orderBy(F.desc("spellings"), F.asc("lower_name"))
        .limit(1)
        .select(F.col("lower_name").alias("_top"))
    )
    group = tokens.join(top, F.lower("drug") == F.col("_top"), "left_semi")
    return group.groupBy("drug").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(c) for c in FIELD_COUNTS]
    )


def drug_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per compound, the raw spellings resolving to it, with counts, and whether
    the spelling is the compound's exact name."""
    return (
        inputs.resolved(spark, data_dir)
        .filter(F.col("compound_name").isNotNull())
        .groupBy("compound_name", "drug")
        .agg(
            F.count_distinct("feed_file", "line_no", "pos").alias("mentions"),
            F.count_distinct("trial_id").alias("trials"),
        )
        .withColumn("exact_name", F.col("drug") == F.col("compound_name"))
    )


def compound_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per compound and trial type: distinct trials and mention rows."""
    return (
        inputs.resolved(spark, data_dir)
        .filter(F.col("compound_name").isNotNull())
        .groupBy("compound_name", "Type")
        .agg(F.count_distinct("trial_id").alias("trials"), F.count(F.lit(1)).alias("mentions"))
    )


def compound_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials listing two compounds in one registry row, per unordered pair.
    Pairs are formed within a row's own small compound set, never across rows."""
    per_row = (
        inputs.resolved(spark, data_dir)
        .filter(F.col("compound_name").isNotNull() & F.col("trial_id").isNotNull())
        .groupBy("feed_file", "line_no", "trial_id")
        .agg(F.array_sort(F.collect_set("compound_name")).alias("names"))
    )
    pairs = per_row.select(
        "trial_id",
        F.explode(
            F.flatten(
                F.transform(
                    "names",
                    lambda a, i: F.transform(
                        F.slice("names", i + 2, F.greatest(F.size("names") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("compound_a"), b.alias("compound_b")),
                    ),
                )
            )
        ).alias("p"),
    )
    return (
        pairs.select("p.compound_a", "p.compound_b", "trial_id")
        .groupBy("compound_a", "compound_b")
        .agg(F.count_distinct("trial_id").alias("trials"))
    )


def all_snapshot_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved mentions of every snapshot, with snapshot_date."""
    mentions = mentions_of(inputs.registry(spark, data_dir, LISTING_COLUMNS), inputs.fixes(spark, data_dir), keep=("snapshot_date",))
    return resolve_mentions(mentions, inputs.synonyms(spark, data_dir))


def compound_trial_counts_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot and compound, the distinct trials listing it under any synonym."""
    return (
        all_snapshot_resolved(spark, data_dir)
        .filter(F.col("compound_name").isNotNull())
        .groupBy("snapshot_date", "compound_name")
        .agg(F.count_distinct("trial_id").alias("trials"))
    )


def compound_first_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog compound, the first snapshot listing it and that snapshot's least trial."""
    per_snapshot = (
        all_snapshot_resolved(spark, data_dir)
        .filter(F.col("compound_name").isNotNull())
        .groupBy("compound_name", "snapshot_date")
        .agg(F.min("trial_id").alias("trial"))
    )
    first = per_snapshot.groupBy("compound_name").agg(F.min(F.struct("snapshot_date", "trial")).alias("f"))
    names = inputs.catalog(spark, data_dir).select("compound_name").filter(F.col("compound_name").isNotNull()).distinct()
    return names.join(first, "compound_name", "left").select(
        "compound_name", F.col("f.snapshot_date").alias("first_seen"), F.col("f.trial").alias("first_trial")
    )


def mention_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current drug token as non_drug, resolved, ignored or missing; the
    first rule that applies wins."""
    tokens = fixed_tokens(inputs.current(spark, data_dir, LISTING_COLUMNS), inputs.fixes(spark, data_dir))
    synonyms = inputs.synonyms(spark, data_dir).select(F.col("synonym").alias("_syn")).distinct()
    ignored = inputs.ignored(spark, data_dir).select(F.col("Drugs").alias("_ign"))
    flagged = (
        tokens.join(synonyms, F.lower("drug") == F.col("_syn"), "left")
        .join(ignored, F.col("drug") == F.col("_ign"), "left")
    )
    outcome = (
        F.when(is_non_drug(F.col("drug")), F.lit("non_drug"))
        .when(F.col("_syn").isNotNull(), F.lit("resolved"))
        .when(F.col("_ign").isNotNull(), F.lit("ignored"))
        .otherwise(F.lit("missing"))
    )
    return flagged.select("feed_file", "line_no", "pos", "drug", outcome.alias("outcome"))


def correction_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per spelling fix, how often it fires on the current registry and in how many trials."""
    fixes = inputs.fixes(spark, data_dir)
    tokens = explode_tokens(inputs.current(spark, data_dir, LISTING_COLUMNS))
    hits = (
        tokens.join(fixes.select(F.col("wrong").alias("token")), "token")
        .groupBy(F.col("token").alias("wrong"))
        .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("trial_id").alias("trials"))
    )
    return fixes.join(hits, "wrong", "left").select(
        "wrong", "right", F.coalesce("hits", F.lit(0)).alias("hits"), F.coalesce("trials", F.lit(0)).alias("trials")
    )


def shared_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synonyms claimed by two or more distinct compounds."""
    return (
        inputs.synonyms(spark, data_dir)
        .groupBy("synonym")
        .agg(F.array_sort(F.collect_set("compound_name")).alias("compounds"))
        .withColumn("n", F.size("compounds").cast("bigint"))
        .filter(F.col("n") >= 2)
    )


def alias_conflict_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each synonym claimed by several compounds, the claimant with the most
    trials (ties: the least name) and the greatest number among the others. The
    name is null if no claimant has a trial."""
    found = inputs.resolved(spark, data_dir).filter(F.col("compound_name").isNotNull() & F.col("trial_id").isNotNull())
    trials = found.select("compound_name", "trial_id").distinct().groupBy("compound_name").agg(F.count("*").alias("n"))
    claims = (
        inputs.synonyms(spark, data_dir)
        .filter(F.col("compound_name").isNotNull())
        .select("synonym", "compound_name").distinct()
        .join(trials, "compound_name", "left")
        .select("synonym", "compound_name", F.coalesce("n", F.lit(0)).alias("n"))
    )
    first = claims.groupBy("synonym").agg(F.min(F.struct((-F.col("n")).alias("order"), F.col("compound_name").alias("name"))).alias("first"))
    # A synonym with a single claimant has no other and drops out.
    others = claims.join(first, "synonym").filter(F.col("compound_name") != F.col("first.name"))
    return others.groupBy("synonym").agg(F.first("first").alias("first"), F.max("n").alias("runner_up_trials")).select(
        "synonym",
        F.when(F.col("first.order") < 0, F.col("first.name")).alias("compound_name"),
        (-F.col("first.order")).alias("trials"),
        "runner_up_trials",
    )


def alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compounds linked, directly or through a chain, by shared synonyms: each
    with its group's least name and the group size."""
    synonyms = inputs.synonyms(spark, data_dir).filter(F.col("compound_name").isNotNull())
    nodes = synonyms.select(F.col("compound_name").alias("node")).distinct()
    labels = connected_components(nodes, star_edges(synonyms, "synonym", "compound_name"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("compound_name"), F.col("component").alias("group_id"), "size"
    )

