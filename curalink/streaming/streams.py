"""Structured Streaming jobs over arriving feed rows.

Each job reads a table folder as a file stream and handles every micro-batch with
foreachBatch: the batch becomes mergeable states per key, which are appended to
plain Parquet (curalink.operators.states) and combined when the table is read. All
combinations ignore repeats, so a query restarted from its checkpoint replays at most
the last batch without loss or double counting. Order of arrival never decides a
value: the states keep the ordering keys (snapshot date, fetch time, ids).

Registry lines may arrive before the rest of their file, whose encoding depends on all
of its lines. States of lines that the encodings read differently are kept for both,
and reading takes those that fit the file as it is known by then.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curalink import tables
from curalink.operators.linking import compound_synonyms, resolve_mentions, trial_mentions
from curalink.operators.states import append, stored
from curalink.plans import inputs
from curalink.plans.incremental import latin1_file_names, rows_either_way, settled, stored_trials, trial_states, way_keys
from curalink.session import state_dir
from curalink.sources.responses import INTERVENTION_KEYS, cid_tokens, drug_pairs, with_key_values


def table_stream(
    spark: SparkSession, folder: str, pattern: str, schema, max_files: int | None = None
) -> DataFrame:
    """A file stream of the parquet files in folder whose names match pattern."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Processes everything available now, batch by batch, then stops."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _source(spark: SparkSession, data_dir: str, name: str, source: str | None, pattern: str | None, max_files):
    """A stream over `source` (files matching pattern), or else over the table
    itself: the files of its folder, or the single file it is."""
    schema = tables.read_table(spark, data_dir, name).schema
    if source is not None:
        return table_stream(spark, source, pattern or "*.parquet", schema, max_files)
    path = tables.table_path(data_dir, name)
    if _is_dir(spark, path):
        return table_stream(spark, path, "*.parquet", schema, max_files)
    return table_stream(spark, data_dir, f"{name}.parquet", schema, max_files)


# Compound-id lookups ---------------------------------------------------------

def reply_states(replies: DataFrame) -> DataFrame:
    """Per name, the reply that decides among those given."""
    decide = F.struct(F.col("http_status").isin(200, 404).alias("definite"), "fetched_at", "reply_id", "http_status", "body")
    return replies.groupBy(F.lower("query_name").alias("name_key")).agg(F.max(decide).alias("d"))


def cid_reply_stream(
    spark: SparkSession, data_dir: str, table: str | None = None, source: str | None = None,
    pattern: str | None = None, max_files: int | None = None,
) -> DataFrame:
    """Lookup cache kept from lookup replies as they arrive; returns the cache."""
    table = table or state_dir(spark, "cid_lookup")
    stream = _source(spark, data_dir, tables.CID_REPLIES, source, pattern, max_files)
    run_until_caught_up(stream, lambda batch, epoch: append(reply_states(batch), f"{table}/replies"), f"{table}/_stream")
    schema = reply_states(tables.read_table(spark, data_dir, tables.CID_REPLIES)).schema
    found = stored(spark, f"{table}/replies", schema).groupBy("name_key").agg(F.max("d").alias("d"))
    cids = F.when(F.col("d.http_status") == 200, cid_tokens(F.col("d.body"))).otherwise(F.array().cast("array<string>"))
    return found.select("name_key", cids.alias("cids"), "d.http_status", "d.fetched_at")


# Trial-record documents -----------------------------------------------------

def usable_interventions(docs: DataFrame) -> DataFrame:
    """The intervention lists of every usable response."""
    parsed = with_key_values(docs.filter(F.col("http_status") == 200), INTERVENTION_KEYS)
    return parsed.filter("parsed.valid").select("trial_id", "fetched_at", "response_id", *[F.col(f"parsed.{k}").alias(k) for k in INTERVENTION_KEYS])


def study_states(docs: DataFrame) -> DataFrame:
    """Per trial, the intervention lists of the latest usable response among those given."""
    order = F.struct("fetched_at", "response_id")
    return usable_interventions(docs).groupBy("trial_id").agg(F.max_by(F.struct(*INTERVENTION_KEYS), order).alias("v"), F.max(order).alias("o"))


def study_docs_stream(
    spark: SparkSession, data_dir: str, table: str | None = None, source: str | None = None,
    pattern: str | None = None, max_files: int | None = None,
) -> DataFrame:
    """Drug interventions kept per trial as responses arrive; the newest usable
    response wins even when it arrives before an older one."""
    table = table or state_dir(spark, "interventions")
    stream = _source(spark, data_dir, tables.STUDY_DOCS, source, pattern, max_files)
    run_until_caught_up(stream, lambda batch, epoch: append(study_states(batch), f"{table}/studies"), f"{table}/_stream")
    schema = study_states(tables.read_table(spark, data_dir, tables.STUDY_DOCS)).schema
    latest = stored(spark, f"{table}/studies", schema).groupBy("trial_id").agg(F.max_by("v", "o").alias("v")).select("trial_id", "v.*")
    return latest.select("trial_id", drug_pairs(*INTERVENTION_KEYS).alias("interventions")).filter(F.size("interventions") > 0)


# Registry lines --------------------------------------------------------------

def follow_registry(
    spark: SparkSession, data_dir: str, root: str, name: str, states: Callable[[DataFrame], DataFrame],
    source: str | None, pattern: str | None, max_files: int | None,
) -> None:
    """Appends the states of arriving registry lines to root/name, and the names of
    files that turn out to be ISO-8859-1 to root/latin1."""

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        append(latin1_file_names(batch), f"{root}/latin1")
        append(states(rows_either_way(batch)), f"{root}/{name}")
        batch.unpersist()

    run_until_caught_up(_source(spark, data_dir, tables.TRIAL_FEED_LINES, source, pattern, max_files), handle, f"{root}/_{name}_stream")


def registry_feed_stream(
    spark: SparkSession, data_dir: str, table: str | None = None, source: str | None = None,
    pattern: str | None = None, max_files: int | None = None,
) -> DataFrame:
    """The trial table kept from registry lines as they arrive; newest snapshot values
    win whatever the arrival order."""
    root = table or state_dir(spark, "trial_stream")
    follow_registry(spark, data_dir, root, "trials", trial_states, source, pattern, max_files)
    return stored_trials(spark, root, trial_states(rows_either_way(inputs.feed_lines(spark, data_dir))).schema)


def compound_mentions(rows: DataFrame, fixes: DataFrame, synonyms: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Mentions of catalog compounds, with what settled() needs."""
    resolved = resolve_mentions(trial_mentions(rows, fixes, keep=("latin1", *keep)), synonyms)
    return resolved.filter(F.col("compound_name").isNotNull())


def mention_count_stream(
    spark: SparkSession, data_dir: str, table: str | None = None, source: str | None = None,
    pattern: str | None = None, max_files: int | None = None,
) -> DataFrame:
    """Per snapshot and compound, distinct trials listing it, kept current as registry
    lines arrive; late files update their own snapshot. The stored states are the
    distinct (snapshot, compound, trial) of each batch, counted when they are read."""
    root = table or state_dir(spark, "mention_counts")
    fixes, synonyms = inputs.fixes(spark, data_dir), compound_synonyms(inputs.catalog(spark, data_dir))
    group = ["snapshot_date", "compound_name"]
    states = lambda rows: compound_mentions(rows, fixes, synonyms, ("snapshot_date",)).select(*group, "trial_id", *way_keys()).distinct()
    follow_registry(spark, data_dir, root, "mentions", states, source, pattern, max_files)
    seen = stored(spark, f"{root}/mentions", states(rows_either_way(inputs.feed_lines(spark, data_dir))).schema)
    return settled(seen, stored(spark, f"{root}/latin1", "of_file string")).groupBy(*group).agg(F.count_distinct("trial_id").alias("trials"))


# Both sources ----------------------------------------------------------------

def trial_evidence_stream(
    spark: SparkSession, data_dir: str, table: str | None = None, sources: dict[str, str] | None = None,
    pattern: str | None = None, max_files: int | None = None,
) -> DataFrame:
    """Per catalog compound and trial, when a registry file and when a stored trial
    record first named the compound, kept from both as they arrive. ``sources`` may name
    other folders to watch, by table."""
    root, sources = table or state_dir(spark, "trial_evidence"), sources or {}
    fixes, synonyms = inputs.fixes(spark, data_dir), compound_synonyms(inputs.catalog(spark, data_dir))
    pair = ["compound_name", "trial_id"]

    def listed(rows: DataFrame) -> DataFrame:
        found = compound_mentions(rows, fixes, synonyms, ("fetched_at",)).filter(F.col("trial_id").isNotNull())
        return found.groupBy(*pair, *way_keys()).agg(F.min("fetched_at").alias("registry_at"))

    def recorded(docs: DataFrame) -> DataFrame:
        used = usable_interventions(docs).select("trial_id", "fetched_at", F.inline(drug_pairs(*INTERVENTION_KEYS)))
        found = used.join(synonyms, F.lower("name") == F.col("synonym")).filter(F.col("compound_name").isNotNull() & F.col("trial_id").isNotNull())
        return found.groupBy(*pair).agg(F.min("fetched_at").alias("record_at"))

    follow_registry(spark, data_dir, root, "listed", listed, sources.get(tables.TRIAL_FEED_LINES), pattern, max_files)
    docs = _source(spark, data_dir, tables.STUDY_DOCS, sources.get(tables.STUDY_DOCS), pattern, max_files)
    run_until_caught_up(docs, lambda batch, epoch: append(recorded(batch), f"{root}/recorded"), f"{root}/_recorded_stream")

    registry = stored(spark, f"{root}/listed", listed(rows_either_way(inputs.feed_lines(spark, data_dir))).schema)
    registry = settled(registry, stored(spark, f"{root}/latin1", "of_file string"))
    records = stored(spark, f"{root}/recorded", recorded(inputs.study_docs(spark, data_dir)).schema)
    both = registry.unionByName(records, allowMissingColumns=True)
    return both.groupBy(*pair).agg(F.min("registry_at").alias("registry_at"), F.min("record_at").alias("record_at"))
