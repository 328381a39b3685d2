"""The catalog as others use it: a bibliography, one entry per compound, nested profiles
and the trial activity per target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curalink.functions.display import affinity_items, affinity_type_at, reference_list
from curalink.functions.text import strip_whitespace
from curalink.operators.graph import connected_components, star_edges
from curalink.operators.name_search import WORD_CHARACTER
from curalink.operators.ordering import dense_positions
from curalink.plans import inputs
from curalink.plans.studies import compound_trial_evidence
from curalink.session import state_dir
from curalink.sources.responses import usable_latest

ROW_KEY = ["export_file", "line_no"]


def measurements() -> Column:
    """array<struct<affinity_type, value_text>> of a catalog row, in the order of its values."""
    types = affinity_items("affinity_type")
    return F.transform(
        affinity_items("affinity_nm"), lambda value, i: F.struct(affinity_type_at(types, i).alias("affinity_type"), value.alias("value_text"))
    )


def cited_works() -> Column:
    """The references of a catalog row whose key is not blank."""
    return F.filter(reference_list("references"), lambda work: strip_whitespace(work["key"]) != "")


def all_names() -> Column:
    """The distinct names of a catalog row."""
    return F.array_distinct(F.array_compact(F.concat(F.array("compound_name"), "clinical_name", "other_names")))


def candidate_bibliography(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per work that the catalog cites, numbered in the order of first citation,
    with the compounds that it supports."""
    cited = inputs.catalog(spark, data_dir).select(*ROW_KEY, "compound_name", F.posexplode(cited_works()).alias("pos", "work"))
    first = F.min(F.struct(*ROW_KEY, "pos", "work.label"))
    works = cited.groupBy("work.key").agg(first.alias("first"), F.array_sort(F.collect_set("compound_name")).alias("compounds"))
    numbered = dense_positions(works, [F.asc("first"), F.asc("key")], "number")
    return numbered.select("key", "number", F.col("first.label").alias("label"), "compounds")


#: Columns of which a merged entry keeps the first value.
SINGLE_COLUMNS = [
    "drug_status", "pubchem", "drugbank", "notes", "affinity", "promising", "clinical_provider", "human_target", "viral_bait", "mechanism",
    "biochemical_provider",
]


def catalog_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entry per compound: catalog rows with a common id or name, directly or through
    others, merged in the order of the catalog. Columns in which they disagree are listed
    as conflicts."""
    rows = dense_positions(inputs.catalog(spark, data_dir), [F.asc(c) for c in ROW_KEY], "row")
    ids = F.transform(F.array_compact(F.array("pubchem")), lambda i: F.struct(F.lit("id").alias("kind"), i.alias("value")))
    linking = F.filter(all_names(), lambda name: name.rlike(WORD_CHARACTER))
    names = F.transform(linking, lambda name: F.struct(F.lit("name").alias("kind"), F.lower(name).alias("value")))
    edges = star_edges(rows.select("row", F.explode(F.concat(ids, names)).alias("shared")), "shared", "row")
    groups = connected_components(rows.select("row"), edges, "row")

    in_order = lambda c: F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("row", c.alias("items")))), lambda r: r["items"]))
    first = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col("row")))
    distinct = lambda items: F.array_sort(F.array_distinct(items))
    merged = rows.join(groups, "row").groupBy("component").agg(
        F.min(F.struct(*ROW_KEY)).alias("key"),
        F.count("*").alias("members"),
        first("compound_name").alias("compound_name"),
        F.collect_set("compound_name").alias("_names"),
        distinct(F.flatten(F.collect_list("clinical_name"))).alias("clinical_name"),
        F.flatten(F.collect_list("other_names")).alias("_other"),
        *[first(c).alias(c) for c in SINGLE_COLUMNS],
        distinct(in_order(F.transform(cited_works(), lambda work: work["key"]))).alias("references"),
        in_order(measurements()).alias("measurements"),
        F.array_sort(F.array_compact(F.array(*[F.when(F.min(c) != F.max(c), F.lit(c)) for c in SINGLE_COLUMNS]))).alias("conflicts"),
    )
    others = distinct(F.concat("_other", F.filter("_names", lambda name: name != F.col("compound_name"))))
    return merged.select(
        "key.*", "members", "compound_name", "clinical_name", others.alias("other_names"), *SINGLE_COLUMNS, "references", "measurements", "conflicts"
    )


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested profile per catalog row, with all trials that name the compound."""
    evidence = compound_trial_evidence(spark, data_dir)
    latest = usable_latest(inputs.study_docs(spark, data_dir), ["OverallStatus"])
    states = latest.select("trial_id", F.get("OverallStatus", F.lit(0)).alias("status"))
    trial = F.struct("trial_id", "in_registry", "in_record", "status", "descriptions")
    trials = evidence.join(states, "trial_id", "left").groupBy("compound_name").agg(F.collect_list(trial).alias("trials"))
    by_id = lambda a, b: F.when(a["trial_id"] < b["trial_id"], -1).otherwise(1)  # no trial stands twice
    none = F.array().cast(trials.schema["trials"].dataType)
    rows = inputs.catalog(spark, data_dir).select(
        *ROW_KEY, "compound_name", "drug_status", "pubchem", F.array_sort(all_names()).alias("names"),
        measurements().alias("measurements"), reference_list("references").alias("references"),
    )
    return rows.join(trials, "compound_name", "left").select(*rows.columns, F.coalesce(F.array_sort("trials", by_id), none).alias("trials"))


def compound_profiles(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Writes the profiles as JSON, one document per line, to a new folder and returns
    them as written."""
    path = path or state_dir(spark, "profiles")
    found = profiles(spark, data_dir)
    found.write.json(path)
    return spark.read.schema(found.schema).json(path)


def target_trial_landscape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compounds, tested compounds and trials per viral bait and human target, per viral
    bait, and in all. A compound with several targets counts once in each subtotal."""
    compounds = inputs.catalog(spark, data_dir).select("viral_bait", "human_target", "compound_name").distinct()
    trials = inputs.resolved(spark, data_dir).select("compound_name", "trial_id").dropna().distinct()
    none = F.lit(None).cast("string")
    level = lambda name, bait, target: F.struct(F.lit(name).alias("level"), bait.alias("viral_bait"), target.alias("human_target"))
    bait, target = F.col("viral_bait"), F.col("human_target")
    levels = F.array(level("target", bait, target), level("bait", bait, none), level("all", none, none))
    counted = compounds.join(trials, "compound_name", "left").select(F.explode(levels).alias("group"), "compound_name", "trial_id")
    return counted.groupBy("group").agg(
        F.count_distinct("compound_name").alias("compounds"),
        F.count_distinct(F.when(F.col("trial_id").isNotNull(), F.col("compound_name"))).alias("tested"),
        F.count_distinct("trial_id").alias("trials"),
    ).select("group.*", "compounds", "tested", "trials")
