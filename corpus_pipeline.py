"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with
the columns it got; the last returns packed sequences. run() applies them to the
documents of a data folder and saves each result before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curalink.llm import decontamination, jaccard_join, packing, quality, secrets
from curalink.llm.common import broadcast_within
from curalink.session import state_dir
from curalink.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose quality score is too low."""
    scored = quality.with_quality(docs, quality.fit_on_labels(spark, docs, data_dir))
    return scored.filter(F.col("score") >= quality.ACCEPTED).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word
    shingles, whatever the ids. Rows are told apart by their place in the saved table
    that the stage reads."""
    placed = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    groups = jaccard_join.similar_groups(placed.select("row", "doc.text"), words=5, percent=80, id_col="row")
    extra = groups.filter(F.col("row") != F.col("component_id")).select("row").checkpoint()
    return placed.join(broadcast_within(extra, F.lit(8)), "row", "left_anti").select("doc.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents of which at least a twentieth lies in benchmark passages."""
    found = decontamination.find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return found.filter(~decontamination.is_contaminated(F.col("contamination"))).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets inside texts by a mask and counts the characters anew."""
    text = secrets.masked(F.col("text"), F.col("secrets"))
    found = secrets.find_secrets(docs).withColumn("text", text)
    changed = F.when(F.size("secrets") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs what is left into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_copies", drop_near_copies),
    ("benchmarks", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    folder = state_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
