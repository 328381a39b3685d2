"""Trial-record documents: drug interventions per trial, key values per
response, latest response per trial, fetch errors, code-list coverage and a
cross-check of registry drug lists against the records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curalink.plans import inputs
from curalink.sources.registry import current_lines, registry_ingest
from curalink.sources.responses import (
    INTERVENTION_NAME,
    INTERVENTION_TYPE,
    interventions,
    usable_latest,
    with_key_values,
)
from curalink.sources.sinks import write_csv


def code_list_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-list lines whose trial code is a US registry code."""
    return inputs.codes(spark, data_dir)


def listed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.codes(spark, data_dir).select(F.col("trial_code").alias("trial_id")).distinct()


def trial_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug (name, description) pairs of the latest usable record of each listed trial.
    Responses of unlisted trials are dropped before any document is parsed."""
    docs = inputs.study_docs(spark, data_dir).join(listed_codes(spark, data_dir), "trial_id", "left_semi")
    return interventions(usable_latest(docs))


def all_trial_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug pairs of the latest usable record of every stored trial."""
    return interventions(usable_latest(inputs.study_docs(spark, data_dir)))


def compound_trial_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per compound and trial, whether the current registry, the trial's stored
    record or both name the compound, with the record's descriptions of its use."""
    listed = inputs.resolved(spark, data_dir).select(
        "compound_name", "trial_id", F.lit(True).alias("in_registry"), F.lit(False).alias("in_record"),
        F.lit(None).cast("string").alias("description"),
    )
    used = all_trial_interventions(spark, data_dir).select("trial_id", F.inline("interventions"))
    synonyms = inputs.synonyms(spark, data_dir).select("compound_name", "synonym").distinct()
    recorded = used.join(synonyms, F.lower("name") == F.col("synonym")).select(
        "compound_name", "trial_id", F.lit(False).alias("in_registry"), F.lit(True).alias("in_record"), "description"
    )
    both = listed.unionByName(recorded).filter(F.col("compound_name").isNotNull() & F.col("trial_id").isNotNull())
    return both.groupBy("compound_name", "trial_id").agg(
        F.bool_or("in_registry").alias("in_registry"),
        F.bool_or("in_record").alias("in_record"),
        F.array_sort(F.collect_set("description")).alias("descriptions"),
    )


def write_interventions(pairs: DataFrame, path: str) -> None:
    """Headerless CSV of trial code and its pairs as JSON text."""
    write_csv(pairs.select("trial_id", F.to_json("interventions").alias("interventions")), path)


def study_key_values(spark: SparkSession, data_dir: str, key: str = INTERVENTION_NAME) -> DataFrame:
    """Per stored response, every value under the key at any depth in document
    order; null for bodies that are not JSON."""
    parsed = with_key_values(inputs.study_docs(spark, data_dir), [key])
    return parsed.select("response_id", "trial_id", F.col(f"parsed.{key}").alias("values"))


def latest_study_per_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trial, the last response (latest fetch, then greatest id), the first
    fetch time and the number of responses."""
    docs = inputs.study_docs(spark, data_dir)
    last = F.max_by(F.struct("response_id", "http_status"), F.struct("fetched_at", "response_id"))
    return docs.groupBy("trial_id").agg(
        last.alias("_last"), F.min("fetched_at").alias("first_fetched_at"), F.count(F.lit(1)).alias("responses")
    ).select("trial_id", "_last.response_id", "_last.http_status", "first_fetched_at", "responses")


def study_fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable responses with the first reason that applies: http_error,
    bad_json or no_interventions. Error responses are not parsed."""
    docs = inputs.study_docs(spark, data_dir)
    errors = docs.filter(F.col("http_status") != 200).select("response_id", "trial_id", F.lit("http_error").alias("reason"))
    ok = with_key_values(docs.filter(F.col("http_status") == 200), [], presence=[INTERVENTION_TYPE])
    reason = F.when(~F.col("parsed.valid"), F.lit("bad_json")).when(
        ~F.col(f"parsed.has_{INTERVENTION_TYPE}"), F.lit("no_interventions")
    )
    parsed = ok.select("response_id", "trial_id", reason.alias("reason")).filter(F.col("reason").isNotNull())
    return errors.unionByName(parsed)


def write_fetch_errors(errors: DataFrame, path: str) -> None:
    errors.write.parquet(path)


def code_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed code: stored responses, whether one is usable, and whether
    the current registry knows the trial."""
    codes = inputs.codes(spark, data_dir).select("trial_code").distinct()
    docs = inputs.study_docs(spark, data_dir).join(
        codes.select(F.col("trial_code").alias("trial_id")), "trial_id", "left_semi"
    )
    parsed = with_key_values(docs.filter(F.col("http_status") == 200), [])
    usable = parsed.filter(F.col("parsed.valid")).select("trial_id").distinct().withColumn("_usable", F.lit(True))
    counts = docs.groupBy("trial_id").agg(F.count(F.lit(1)).alias("responses"))
    registry = (
        registry_ingest(current_lines(inputs.feed_lines(spark, data_dir)), ["feed_file", "line_no", "trial_id"])
        .select("trial_id")
        .filter(F.col("trial_id").isNotNull())
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    return (
        codes.join(counts, codes["trial_code"] == counts["trial_id"], "left")
        .drop("trial_id")
        .join(usable, codes["trial_code"] == usable["trial_id"], "left")
        .drop("trial_id")
        .join(registry, codes["trial_code"] == registry["trial_id"], "left")
        .select(
            "trial_code",
            F.coalesce("responses", F.lit(0)).alias("responses"),
            F.coalesce("_usable", F.lit(False)).alias("usable"),
            F.coalesce("_known", F.lit(False)).alias("in_registry"),
        )
    )


def trial_intervention_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trial in both the records and the registry mentions: names only in
    the registry, only in the record, and the number in both (case ignored)."""
    study = trial_interventions(spark, data_dir).select(
        "trial_id",
        F.array_distinct(
            F.filter(F.transform("interventions", lambda p: F.lower(p["name"])), lambda n: n.isNotNull())
        ).alias("T"),
    )
    registry = (
        inputs.mentions(spark, data_dir)
        .filter(F.col("trial_id").isNotNull())
        .select("trial_id", F.lower("drug").alias("d"))
        .distinct()
        .groupBy("trial_id")
        .agg(F.collect_list("d").alias("R"))
    )
    both = registry.join(study, "trial_id")
    return both.select(
        "trial_id",
        F.array_sort(F.array_except("R", "T")).alias("only_registry"),
        F.array_sort(F.array_except("T", "R")).alias("only_study"),
        F.size(F.array_intersect("R", "T")).cast("bigint").alias("both"),
    )

