"""Approximate and similarity jobs over registry mentions and titles:
distinct drug names per snapshot (HyperLogLog++), heavy-hitter drug names,
and near-duplicate trial titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curalink.operators.linking import trial_mentions
from curalink.plans import inputs
from curalink.session import checkpoint_dir
from curalink.sources.registry import LISTING_COLUMNS

# Relative standard deviation of the distinct-count sketch; 3 standard
# deviations stay within a 3% error.
DISTINCT_RSD = 0.005


def approx_distinct_drugs_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, an estimate of the distinct drug names listed (case ignored)."""
    mentions = trial_mentions(inputs.registry(spark, data_dir, LISTING_COLUMNS), inputs.fixes(spark, data_dir), keep=("snapshot_date",))
    return mentions.groupBy("snapshot_date").agg(
        F.approx_count_distinct(F.lower("drug"), rsd=DISTINCT_RSD).cast("double").alias("distinct_drugs")
    )


def approx_top_drugs(spark: SparkSession, data_dir: str, phi: float = 0.01) -> DataFrame:
    """Drug names (lower-cased) listed in at least a phi share of current
    mentions. Counts are combined map-side before the shuffle, so each task
    sends one partial count per name; the reported counts are exact, which
    meets any error bound."""
    mentions = inputs.mentions(spark, data_dir).select(F.lower("drug").alias("drug_key"))
    total = mentions.agg(F.count(F.lit(1))).scalar()
    counts = mentions.groupBy("drug_key").agg(F.count(F.lit(1)).cast("double").alias("mentions"))
    return counts.filter(F.col("mentions") >= F.lit(phi) * total)


# Share of three-word runs that near-duplicate titles have in common.
SIMILARITY = 0.9


def title_words(title: F.Column) -> F.Column:
    """Words of the lower-cased title, split on Unicode whitespace."""
    return F.filter(F.split(F.lower(title), r"(?U)\s+", -1), lambda w: w != "")


def title_shingles(words: F.Column) -> F.Column:
    """Distinct runs of 3 consecutive words; a title of 1-2 words is one
    shingle; null when there are no words. Runs come from zipping the word
    array with itself shifted by one and two, so each element is touched a
    constant number of times."""
    n = F.size(words)
    zipped = F.arrays_zip(
        words.alias("a"),
        F.slice(words, 2, F.greatest(n - 1, F.lit(0))).alias("b"),
        F.slice(words, 3, F.greatest(n - 2, F.lit(0))).alias("c"),
    )
    full = F.filter(zipped, lambda x: x["c"].isNotNull())
    runs = F.transform(full, lambda x: F.concat_ws(" ", x["a"], x["b"], x["c"]))
    shingles = F.when(n >= 3, runs).otherwise(F.array(F.array_join(words, " ")))
    return F.when(n > 0, F.array_distinct(shingles))


def near_duplicate_pairs(docs: DataFrame, key: str, text: str, threshold: float = SIMILARITY) -> DataFrame:
    """(a, b, jaccard) for different keys whose title shingle sets have Jaccard >= threshold.
    The result holds all pairs, so it grows with the square of the number of equal titles."""
    checkpoint_dir(docs.sparkSession)
    # Shingles are read several times below, and cutting a text into them takes longest.
    # Passing the words through an array splits each text once, however often they are used.
    cut = F.transform(F.array(title_words(F.col(text))), lambda words: F.array_sort(title_shingles(words)))
    shingled = docs.select(F.col(key).alias("k"), cut[0].alias("sh")).checkpoint().filter(F.col("sh").isNotNull())
    # Keys with equal sets are compared once, through the least of them.
    firsts = shingled.groupBy("sh").agg(F.min("k").alias("k")).checkpoint()
    members = shingled.join(firsts.withColumnRenamed("k", "first"), "sh").select("k", "first").distinct()
    pairs = matching_pairs(firsts, firsts, threshold).filter(F.col("a") < F.col("b"))
    between = pairs.join(members.select(F.col("first").alias("a"), F.col("k").alias("ka")), "a").join(
        members.select(F.col("first").alias("b"), F.col("k").alias("kb")), "b"
    )
    same = members.select("first", F.col("k").alias("ka")).join(members.select("first", F.col("k").alias("kb")), "first")
    return between.select(F.least("ka", "kb").alias("a"), F.greatest("ka", "kb").alias("b"), "jaccard").union(
        same.filter(F.col("ka") < F.col("kb")).select("ka", "kb", F.lit(1.0))
    )


def matching_pairs(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """(a, b, jaccard): every key of left with every key of right whose (k, sh) sets
    share an item and have Jaccard >= threshold.

    Such sets share one of their first items when items are ordered from rare to
    frequent, so only these are joined on."""
    checkpoint_dir(left.sparkSession)
    alike = left is right  # one side then serves as both
    both = left.withColumn("side", F.lit("a")) if alike else left.withColumn("side", F.lit("a")).unionByName(right.withColumn("side", F.lit("b")))
    # Hashes stand for items until pairs are scored; equal ones only add pairs to score.
    items = both.select("side", "k", F.size("sh").alias("n"), F.explode(F.transform("sh", lambda item: F.xxhash64(item))).alias("item"))
    ordered = (
        items.join(items.groupBy("item").agg(F.count("*").alias("often")), "item")
        .groupBy("side", "k", "n")
        .agg(F.array_sort(F.collect_list(F.struct("often", "item"))).alias("items"))
    )
    # The small term keeps rounding from shortening a prefix.
    first = F.least(F.col("n"), F.col("n") - F.ceil(F.col("n") * threshold - 1e-9) + 1).cast("int")
    keys = ordered.select("side", "k", "n", F.explode(F.slice("items", 1, first)).alias("i")).select("side", "k", "n", "i.item").checkpoint()
    end = lambda s: keys.filter(F.col("side") == ("a" if alike else s)).select("item", F.col("k").alias(s), F.col("n").alias(f"n_{s}"))
    fits = F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * threshold - 1e-9
    pairs = end("a").join(end("b"), "item").filter(fits).select("a", "b").distinct()
    scored = pairs.join(left.select(F.col("k").alias("a"), F.col("sh").alias("sa")), "a").join(
        right.select(F.col("k").alias("b"), F.col("sh").alias("sb")), "b"
    )
    jaccard = F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))
    return scored.select("a", "b", jaccard.alias("jaccard")).filter(F.col("jaccard") >= threshold)


def near_duplicate_trials(spark: SparkSession, data_dir: str, threshold: float = SIMILARITY) -> DataFrame:
    """Pairs of different current trials whose titles are near duplicates."""
    latest = (
        inputs.current(spark, data_dir)
        .filter(F.col("trial_id").isNotNull())
        .groupBy("trial_id")
        .agg(F.max_by("Title", F.struct("feed_file", "line_no")).alias("Title"))
    )
    pairs = near_duplicate_pairs(latest, "trial_id", "Title", threshold)
    return pairs.select(F.col("a").alias("trial_a"), F.col("b").alias("trial_b"), "jaccard")
