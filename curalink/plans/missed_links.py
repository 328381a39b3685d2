"""Links that the registry's drug lists leave out but other texts give."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curalink.functions.text import strip_whitespace
from curalink.operators.name_search import find_names
from curalink.plans import inputs
from curalink.plans.curation import current_missing_names
from curalink.sources.responses import latest_other_names, latest_record_strings


def trial_texts(registry: DataFrame, docs: DataFrame) -> DataFrame:
    """(trial_id, in_record, texts): the lower-cased titles of each registry trial and
    the strings of its stored record."""
    lowered = lambda texts: F.array_distinct(F.transform(texts, F.lower))
    rows = registry.filter(F.col("trial_id").isNotNull())
    titles = rows.groupBy("trial_id").agg(F.collect_set("Title").alias("texts"))
    records = latest_record_strings(docs.join(rows.select("trial_id").distinct(), "trial_id", "left_semi"))
    return titles.select("trial_id", F.lit(False).alias("in_record"), lowered("texts").alias("texts")).unionByName(
        records.select("trial_id", F.lit(True).alias("in_record"), lowered("strings").alias("texts"))
    )


def unlisted_compound_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials of the current registry whose title or stored record names a catalog
    compound that their drug list leaves out."""
    synonyms = inputs.synonyms(spark, data_dir).filter(F.col("compound_name").isNotNull()).distinct()
    texts = trial_texts(inputs.current(spark, data_dir), inputs.study_docs(spark, data_dir))
    named = find_names(texts, ["trial_id", "in_record"], "texts", synonyms, "synonym").join(synonyms, "synonym")
    listed = inputs.resolved(spark, data_dir).select("trial_id", "compound_name").distinct()
    unlisted = named.join(listed, ["trial_id", "compound_name"], "left_anti")
    return unlisted.groupBy("trial_id", "compound_name").agg(
        F.bool_or(~F.col("in_record")).alias("in_title"), F.bool_or("in_record").alias("in_record")
    )


def record_alias_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Other names that stored trial records give for a catalog compound and the catalog
    lacks, with the compounds that already claim them and the queue names that they would
    resolve."""
    synonyms = inputs.synonyms(spark, data_dir).filter(F.col("compound_name").isNotNull()).distinct()
    given = latest_other_names(inputs.study_docs(spark, data_dir)).filter(strip_whitespace("other_name") != "")
    meant = given.join(synonyms, F.lower("name") == F.col("synonym")).select("compound_name", F.lower("other_name").alias("alias"), "trial_id")
    known = synonyms.withColumnRenamed("synonym", "alias")
    new = meant.join(known, ["compound_name", "alias"], "left_anti").groupBy("compound_name", "alias").agg(F.count_distinct("trial_id").alias("trials"))
    claims = known.groupBy("alias").agg(F.array_sort(F.collect_set("compound_name")).alias("claimed_by"))
    missing = current_missing_names(spark, data_dir).groupBy(F.lower("Drugs").alias("alias")).agg(F.array_sort(F.collect_set("Drugs")).alias("missing_names"))
    none = F.array().cast("array<string>")
    return new.join(claims, "alias", "left").join(missing, "alias", "left").select(
        "compound_name", "alias", "trials", F.coalesce("claimed_by", none).alias("claimed_by"), F.coalesce("missing_names", none).alias("missing_names")
    )
