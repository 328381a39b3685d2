"""Learned triage of the curation queue, with Spark ML pipelines.

non_drug_token_classifier learns, from labelled registry tokens, whether a
name is a non-drug intervention (procedures, devices, behaviours) rather than
a compound. ignore_reason_predictor suggests an ignore reason for queue names
from their characters and the trials that mention them. compound_name_matcher
proposes catalog compounds for queue names beyond exact synonyms: misspellings,
brand names and combinations, ranked by a model learned from names already known.

Features are hashed character n-grams and hashed context counts, built with
built-in expressions; training and scoring are distributed Spark ML jobs.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IndexToString, NGram, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curalink.functions.text import strip_whitespace
from curalink.operators.close_names import close_compounds, pair_similarity, similarity_counts
from curalink.operators.linking import fixed_tokens, lookup_cids
from curalink.operators.ordering import dense_positions
from curalink.plans import inputs
from curalink.plans.curation import current_missing_names
from curalink.session import checkpoint_dir
from curalink.sources.registry import LISTING_COLUMNS

NGRAM_FEATURES = 1 << 14
CONTEXT_FEATURES = 1 << 10
HOLDOUT_EVERY = 10


def with_chars(df: DataFrame, text: str) -> DataFrame:
    """Adds `chars`: the lower-cased text's characters between boundary marks."""
    return df.withColumn("chars", F.split(F.concat(F.lit("^"), F.lower(F.col(text)), F.lit("$")), ""))


def ngram_stages(prefix: str = "") -> list:
    return [
        NGram(n=2, inputCol="chars", outputCol=f"{prefix}g2"),
        NGram(n=3, inputCol="chars", outputCol=f"{prefix}g3"),
        HashingTF(inputCol=f"{prefix}g2", outputCol=f"{prefix}h2", numFeatures=NGRAM_FEATURES),
        HashingTF(inputCol=f"{prefix}g3", outputCol=f"{prefix}h3", numFeatures=NGRAM_FEATURES),
    ]


# Non-drug tokens ------------------------------------------------------------

NON_DRUG_MARKS = ["ND:", "nd:"]


def labelled_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(text, label, holdout): distinct lower-cased texts of current tokens;
    label 1 for non-drug entries (mark and outer whitespace removed), 0 for
    tokens resolved to a compound. Every tenth text in code-point order is
    held out."""
    tokens = fixed_tokens(inputs.current(spark, data_dir, LISTING_COLUMNS), inputs.fixes(spark, data_dir))
    marked = F.col("drug").startswith(NON_DRUG_MARKS[0]) | F.col("drug").startswith(NON_DRUG_MARKS[1])
    non_drug = tokens.filter(marked).select(
        F.lower(strip_whitespace(F.substring("drug", len(NON_DRUG_MARKS[0]) + 1, 1 << 30))).alias("text"),
        F.lit(1.0).alias("label"),
    )
    synonyms = inputs.synonyms(spark, data_dir).select(F.col("synonym").alias("_s")).distinct()
    drugs = tokens.filter(~marked).join(synonyms, F.lower("drug") == F.col("_s"), "left_semi").select(
        F.lower("drug").alias("text"), F.lit(0.0).alias("label")
    )
    labelled = non_drug.unionByName(drugs).distinct()
    ranks = dense_positions(labelled.select("text").distinct(), [F.asc("text")])
    return labelled.join(ranks, "text").withColumn("holdout", F.col("rank") % HOLDOUT_EVERY == 0).drop("rank").filter(F.col("text") != "")


def non_drug_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            *ngram_stages(),
            VectorAssembler(inputCols=["h2", "h3"], outputCol="features"),
            LogisticRegression(regParam=0.01, maxIter=30),
        ]
    )


def saved_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled tokens with their characters, saved once: fitting, evaluation and
    scoring then read them instead of parsing the registry again."""
    checkpoint_dir(spark)
    return with_chars(labelled_tokens(spark, data_dir), "text").checkpoint(eager=True)


def fit_non_drug(labelled: DataFrame):
    return non_drug_pipeline().fit(labelled.filter(~F.col("holdout")))


def non_drug_holdout_auc(spark: SparkSession, data_dir: str) -> float:
    """Area under the ROC curve of the classifier on the held-out texts."""
    labelled = saved_labels(spark, data_dir)
    scored = fit_non_drug(labelled).transform(labelled.filter("holdout"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)


def non_drug_token_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per queue name, the probability that it is a non-drug intervention. Where the
    registry has labelled tokens of one kind only, that kind is all there is to
    predict; without any, the probability is a half."""
    queue = with_chars(current_missing_names(spark, data_dir), "Drugs")
    labelled = saved_labels(spark, data_dir)
    kinds = [r["label"] for r in labelled.filter(~F.col("holdout")).select("label").distinct().collect()]  # at most two
    if len(kinds) < 2:
        return queue.select("Drugs", F.lit(kinds[0] if kinds else 0.5).alias("p_non_drug"))
    model = fit_non_drug(labelled)
    scored = model.transform(queue)
    return scored.select("Drugs", vector_to_array("probability")[1].alias("p_non_drug"))


# Ignore reasons ---------------------------------------------------------------

def mention_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """(name_key, context): hashed counts of the trial types and title words of
    every current mention of a name. Counts are summed per (name, bucket)
    first, so a name listed in a large share of lines is combined map-side and
    its vector never exceeds CONTEXT_FEATURES entries."""
    registry = inputs.current(spark, data_dir)
    tokens = fixed_tokens(registry, inputs.fixes(spark, data_dir))
    words = F.filter(F.split(F.lower("Title"), r"(?U)\s+", -1), lambda w: w != "")
    terms = tokens.select(
        F.lower("drug").alias("name_key"),
        F.explode(F.concat(F.array(F.concat(F.lit("type="), F.coalesce("Type", F.lit("")))), F.coalesce(words, F.array()))).alias("term"),
    )
    buckets = terms.groupBy("name_key", F.pmod(F.xxhash64("term"), F.lit(CONTEXT_FEATURES)).alias("b")).agg(
        F.count(F.lit(1)).cast("double").alias("n")
    )
    dense = buckets.groupBy("name_key").agg(F.map_from_entries(F.collect_list(F.struct("b", "n"))).alias("m"))
    vector = F.transform(F.sequence(F.lit(0), F.lit(CONTEXT_FEATURES - 1)), lambda i: F.coalesce(F.col("m")[i], F.lit(0.0)))
    # log scaling keeps a name with thousands of mentions comparable to a rare one
    return dense.select("name_key", array_to_vector(F.transform(vector, lambda x: F.log1p(x))).alias("context"))


def _with_context(names: DataFrame, context: DataFrame) -> DataFrame:
    empty = array_to_vector(F.array_repeat(F.lit(0.0), CONTEXT_FEATURES))
    joined = names.join(context, F.lower("Drugs") == F.col("name_key"), "left")
    return with_chars(joined.withColumn("context", F.coalesce("context", empty)), "Drugs")


def ignore_reason_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per queue name, the most likely ignore reason learned from the ignore list.
    Reasons that give a substance id (sid:...) count as one reason, sid. The prediction
    is null where the ignore list gives no reasons to learn from."""
    checkpoint_dir(spark)
    context = mention_context(spark, data_dir).checkpoint(eager=True)
    reason = F.when(F.col("Reason").startswith("sid:"), "sid").otherwise(F.col("Reason"))
    reasons = inputs.ignored(spark, data_dir).filter(F.col("Reason").isNotNull()).withColumn("Reason", reason)
    train = _with_context(reasons, context).checkpoint(eager=True)
    if train.isEmpty():
        unknown = [F.lit(None).cast("string").alias("predicted_reason"), F.lit(None).cast("double").alias("confidence")]
        return current_missing_names(spark, data_dir).select("Drugs", *unknown)
    indexer = StringIndexer(inputCol="Reason", outputCol="label", handleInvalid="skip").fit(train)
    pipeline = Pipeline(
        stages=[
            *ngram_stages(),
            VectorAssembler(inputCols=["h2", "h3", "context"], outputCol="features"),
            LogisticRegression(family="multinomial", regParam=0.05, maxIter=30),
        ]
    )
    model = pipeline.fit(indexer.transform(train))
    queue = _with_context(current_missing_names(spark, data_dir), context)
    scored = IndexToString(inputCol="prediction", outputCol="predicted_reason", labels=indexer.labels).transform(
        model.transform(queue)
    )
    return scored.select("Drugs", "predicted_reason", F.array_max(vector_to_array("probability")).alias("confidence"))


# Name matching ---------------------------------------------------------------

#: What speaks for a proposal.
EVIDENCE = ["similarity", "same_id", "combined"]
#: Names with fewer trigrams in common are not compared, and less likely proposals not made.
LEAST_SIMILARITY = 0.3
LEAST_SCORE = 0.2
COMBINATION_SEPARATORS = r"\s*(/|\+| and | with )\s*"


def same_id_compounds(names: DataFrame, catalog: DataFrame, lookup: DataFrame) -> DataFrame:
    """(Drugs, compound_name, same_id): compounds recorded under an id that a lookup of the
    name gave. Brand names have nothing else in common with a compound's name."""
    ids = lookup_cids(names, lookup, "Drugs").select("Drugs", F.explode("cids").alias("pubchem"))
    recorded = catalog.select("compound_name", "pubchem").dropna()
    return ids.join(recorded, "pubchem").select("Drugs", "compound_name", F.lit(1.0).alias("same_id")).distinct()


def combined_compounds(names: DataFrame, synonyms: DataFrame) -> DataFrame:
    """(Drugs, compound_name, combined): the compounds of names such as A/B, A + B, A and B
    or A with B, where every part is a synonym."""
    parts = names.select("Drugs", F.posexplode(F.split(F.lower("Drugs"), COMBINATION_SEPARATORS)).alias("i", "part")).filter(F.col("part") != "")
    found = parts.join(synonyms, F.col("part") == F.col("synonym"), "left")
    whole = found.groupBy("Drugs").agg(F.count_distinct("i").alias("parts"), F.bool_and(F.col("synonym").isNotNull()).alias("all_known"))
    return found.join(whole.filter("parts > 1 AND all_known").select("Drugs"), "Drugs", "left_semi").select(
        "Drugs", "compound_name", F.lit(1.0).alias("combined")
    ).distinct()


def pair_evidence(names: DataFrame, catalog: DataFrame, synonyms: DataFrame, lookup: DataFrame) -> DataFrame:
    """(Drugs, compound_name, same_id, combined) for compounds that more than a similar name
    speaks for; 0 where a kind of evidence is missing."""
    same_id, combined = same_id_compounds(names, catalog, lookup), combined_compounds(names, synonyms)
    return same_id.join(combined, ["Drugs", "compound_name"], "full_outer").fillna(0.0, ["same_id", "combined"])


def known_meanings(synonyms: DataFrame, fixes: DataFrame) -> DataFrame:
    """(Drugs, compound_name): names whose compound is known: the catalog's own synonyms,
    and misspellings with a correction."""
    misspelt = fixes.join(synonyms, F.lower("right") == F.col("synonym")).select(F.col("wrong").alias("Drugs"), "compound_name")
    return synonyms.select(F.col("synonym").alias("Drugs"), "compound_name").union(misspelt).distinct()


def weighted_examples(known: DataFrame, catalog: DataFrame, synonyms: DataFrame, lookup: DataFrame) -> DataFrame:
    """(similarity, same_id, combined, label, n): how often known names and the compounds
    that they may stand for have this evidence, and whether the compound is right.

    Nearly all of these pairs are just similar and wrong. They are counted by similarity,
    without a row for each."""
    key = ["Drugs", "compound_name"]
    names = known.select("Drugs").distinct()
    marked = pair_evidence(names, catalog, synonyms, lookup).join(known.withColumn("label", F.lit(1.0)), key, "full_outer").checkpoint()
    near = pair_similarity(marked, synonyms, LEAST_SIMILARITY)
    marked = marked.join(near, key, "left").fillna(0.0, [*EVIDENCE, "label"]).filter(F.greatest(*EVIDENCE) > 0)
    marked = marked.groupBy(*EVIDENCE, "label").agg(F.count("*").alias("n")).checkpoint()
    counted = marked.filter("similarity > 0").select("similarity", -F.col("n"))
    plain = similarity_counts(names, synonyms, LEAST_SIMILARITY).union(counted).groupBy("similarity").agg(F.sum("n").alias("n"))
    zero = F.lit(0.0)
    return marked.unionByName(
        plain.filter("n > 0").select("similarity", zero.alias("same_id"), zero.alias("combined"), zero.alias("label"), "n")
    )


def fit_evidence(examples: DataFrame) -> PipelineModel:
    """The probability that a compound is right, learned from weighted examples."""
    # Spark takes the spread of features, by which it scales the penalty, for larger than it
    # is when few rows stand for many examples.
    total, squares = examples.select(F.sum("n"), F.sum(F.col("n").cast("double") * F.col("n"))).first()
    penalty = 0.001 * (total - squares / total) / max(total - 1, 1)
    regression = LogisticRegression(regParam=penalty, maxIter=50, weightCol="n")
    return Pipeline(stages=[VectorAssembler(inputCols=EVIDENCE, outputCol="features"), regression]).fit(examples)


def least_similarity(model: PipelineModel) -> float:
    """Names less similar than this reach LEAST_SCORE only with other evidence."""
    slope, start = model.stages[-1].coefficients[0], model.stages[-1].intercept
    if slope <= 0:
        return LEAST_SIMILARITY
    # The small term leaves the decision at the limit to the score itself.
    return max(LEAST_SIMILARITY, (math.log(LEAST_SCORE / (1 - LEAST_SCORE)) - start) / slope - 1e-6)


def compound_name_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """(Drugs, compound_name, method, score): catalog compounds that queue names may stand
    for, as misspellings, brand names or combinations.

    The score is the probability that the proposal is right, learned from names whose
    compound is known; the method is the kind of evidence, the strongest one first.
    Proposals less likely than LEAST_SCORE are left out. Without known names to learn from,
    the strongest evidence is the score."""
    checkpoint_dir(spark)
    catalog, lookup = inputs.catalog(spark, data_dir), inputs.cid_lookup(spark, data_dir)
    synonyms = inputs.synonyms(spark, data_dir).filter(F.col("compound_name").isNotNull()).distinct().checkpoint()
    known = known_meanings(synonyms, inputs.fixes(spark, data_dir)).checkpoint()
    examples = weighted_examples(known, catalog, synonyms, lookup).checkpoint()
    model = fit_evidence(examples) if examples.select("label").distinct().count() == 2 else None
    queue = current_missing_names(spark, data_dir).filter(F.col("Drugs") != "").checkpoint()

    key = ["Drugs", "compound_name"]
    marked = pair_evidence(queue, catalog, synonyms, lookup).checkpoint()
    marked = marked.join(pair_similarity(marked, synonyms, LEAST_SIMILARITY), key, "left").fillna(0.0, ["similarity"])
    similar = close_compounds(queue, synonyms, least_similarity(model) if model else LEAST_SIMILARITY)
    plain = similar.join(marked.select(*key), key, "left_anti").withColumns({"same_id": F.lit(0.0), "combined": F.lit(0.0)})
    proposed = marked.unionByName(plain)
    if model:
        scored = model.transform(proposed).withColumn("score", vector_to_array("probability")[1])
    else:
        scored = proposed.withColumn("score", F.greatest(*EVIDENCE))
    method = F.when(F.col("same_id") > 0, "same_id").when(F.col("combined") > 0, "combination").otherwise("similar")
    return scored.filter(F.col("score") >= LEAST_SCORE).select("Drugs", "compound_name", method.alias("method"), "score")
