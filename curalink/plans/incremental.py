"""Tables kept current as registry files arrive.

registry_snapshot_merge keeps a trial table keyed by trial code: the newest
snapshot's values win, ordered by snapshot date (never by arrival), so a late file of
an older snapshot cannot overwrite newer data.

candidate_table_merge keeps the candidate table of the newest snapshot seen so far.
Only new files are parsed; each leaves its part of every compound's trial list, and
the lists of a snapshot are put together from the parts of its files, whichever run
brought them. candidate_table_merge_log tells how many rows each file changed.

A run stopped at any point can be repeated: files count as applied only once all
that they bring is stored, and parts stored twice count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curalink.functions.encoding import decode_feed, has_cp1252_undefined, reads_differently
from curalink.functions.text import delete_cr
from curalink.operators.linking import compound_synonyms, resolve_mentions, trial_mentions
from curalink.operators.ordering import dense_positions, join_slices
from curalink.operators.states import append, stored
from curalink.plans import inputs
from curalink.plans.candidates import CANDIDATE_COLUMNS, exact_trial_slices, shape_candidates
from curalink.session import checkpoint_dir, state_dir
from curalink.sources.registry import LISTING_COLUMNS, is_data_line, parse_fields, registry_ingest, typed_rows

TRIAL_VALUES = ["ID", "Title", "Drugs", "Type", "Ctl", "MA", "trial_url"]
TRIAL_COLUMNS = ["trial_id", *TRIAL_VALUES, "first_seen", "last_seen", "active"]


# Registry lines whose file may not be complete yet -------------------------------

def rows_either_way(lines: DataFrame) -> DataFrame:
    """Parsed rows of lines that arrive before the rest of their file.

    How a file is decoded depends on all of its lines. A line that the two encodings
    read differently is parsed in both ways, with ``latin1`` false and true; other
    lines give one row, with null. See settled()."""
    ways = F.when(reads_differently("line"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(None).cast("boolean")))
    text = delete_cr(decode_feed("line", F.coalesce("latin1", F.lit(False))))
    return typed_rows(parse_fields(lines.withColumn("latin1", F.explode(ways)).withColumn("text", text).filter(is_data_line())))


def way_keys() -> list:
    """Group keys that keep apart what settled() may have to drop."""
    return [F.when(F.col("latin1").isNotNull(), F.col("feed_file")).alias("of_file"), F.col("latin1")]


def latin1_file_names(lines: DataFrame) -> DataFrame:
    """(of_file): files that hold a byte undefined in windows-1252."""
    return lines.filter(has_cp1252_undefined("line")).select(F.col("feed_file").alias("of_file")).distinct()


def settled(states: DataFrame, latin1_names: DataFrame) -> DataFrame:
    """The states that come from the way in which their file is decoded as a whole."""
    names = latin1_names.distinct().withColumn("_fallback", F.lit(True))
    fallback = F.coalesce("_fallback", F.lit(False))
    return states.join(names, "of_file", "left").filter(F.col("latin1").isNull() | (F.col("latin1") == fallback)).drop("_fallback", "of_file", "latin1")


# Trial table ---------------------------------------------------------------------

def trial_states(rows: DataFrame) -> DataFrame:
    """Per trial, the mergeable state of some parsed rows."""
    order = F.struct("snapshot_date", "feed_file", "line_no")
    return (
        rows.filter(F.col("trial_id").isNotNull())
        .groupBy("trial_id", *way_keys())
        .agg(
            F.max_by(F.struct(*TRIAL_VALUES), order).alias("v"),
            F.max(order).alias("o"),
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
        )
    )


def trial_table(states: DataFrame) -> DataFrame:
    """One row per trial from any number of states; active marks trials of the newest snapshot."""
    trials = states.groupBy("trial_id").agg(
        F.max_by("v", "o").alias("v"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
    newest = states.agg(F.max("last_seen")).scalar()
    return trials.select(
        "trial_id", *[F.col(f"v.{c}").alias(c) for c in TRIAL_VALUES], "first_seen", "last_seen",
        (F.col("last_seen") == newest).alias("active"),
    )


def stored_trials(spark: SparkSession, table: str, schema) -> DataFrame:
    return trial_table(settled(stored(spark, f"{table}/trials", schema), stored(spark, f"{table}/latin1", "of_file string")))


def new_files(spark: SparkSession, lines: DataFrame, log: DataFrame) -> DataFrame:
    """(feed_file, fetched_at, snapshot_date) of the files that a log does not name."""
    checkpoint_dir(spark)
    files = lines.groupBy("feed_file").agg(F.max("fetched_at").alias("fetched_at"), F.max("snapshot_date").alias("snapshot_date"))
    return files.join(log, "feed_file", "left_anti").checkpoint()


def merge_registry_files(spark: SparkSession, lines: DataFrame, table: str) -> int:
    """Adds every file of ``lines`` that the table does not know yet; returns their number."""
    files = new_files(spark, lines, stored(spark, f"{table}/files", "feed_file string")).select("feed_file")
    count = files.count()
    if count:
        arrived = lines.join(files, "feed_file", "left_semi")
        append(latin1_file_names(arrived), f"{table}/latin1")
        append(trial_states(rows_either_way(arrived)), f"{table}/trials")
        append(files, f"{table}/files")
    return count


def registry_snapshot_merge(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Adds every registry file to a persistent trial table and returns it."""
    table = table or state_dir(spark, "trial_table")
    lines = inputs.feed_lines(spark, data_dir)
    merge_registry_files(spark, lines, table)
    return stored_trials(spark, table, trial_states(rows_either_way(lines)).schema)


# Candidate table and its log -------------------------------------------------------

SLICES = "drug string, feed_file string, _slice bigint, _part string, snapshot_date date"
LOG = "feed_file string, applied_order bigint, snapshot_date date, rows_changed bigint"
ROW_KEY = ["export_file", "line_no"]
ROW_VALUES = [c for c in CANDIDATE_COLUMNS if c not in ROW_KEY]
ROWS = "export_file string, line_no bigint, r struct<" + ",".join(f"{c}:string" for c in ROW_VALUES) + ">, version bigint"


def current_spans(files: DataFrame) -> DataFrame:
    """(snapshot_date, since, until, next_date): from which applied file on, and up to
    which, a snapshot was the newest; snapshots that never were are left out. One row
    per snapshot date, so the window is small."""
    dates = files.groupBy("snapshot_date").agg(F.min("applied_order").alias("since"))
    later = Window.orderBy(F.desc("snapshot_date")).rowsBetween(Window.unboundedPreceding, -1)
    spans = dates.withColumn("until", F.min("since").over(later)).filter(F.col("until").isNull() | (F.col("since") < F.col("until")))
    return spans.withColumn("next_date", F.lead("snapshot_date").over(Window.orderBy("snapshot_date")))


def changed_names(files: DataFrame, slices: DataFrame, applied_before: int) -> DataFrame:
    """(feed_file, drug): the names whose trial list each new file changed.

    A file of the current snapshot lengthens the lists of the names that it holds, and
    changes no other. The first file of a newer snapshot replaces all lists, so there
    the last lists of the snapshot before are compared with those of this file."""
    spans = current_spans(files)
    counted = files.join(spans, "snapshot_date").filter(F.col("until").isNull() | (F.col("applied_order") < F.col("until")))
    new_span = F.col("since") > applied_before
    parts = slices.join(counted.select("feed_file", "applied_order", "since", "until", "next_date"), "feed_file")
    added = parts.filter((F.col("applied_order") > F.col("since")) & (F.col("applied_order") > applied_before)).select("feed_file", "drug").distinct()
    first = join_slices(parts.filter(new_span & (F.col("applied_order") == F.col("since"))), ["snapshot_date", "drug"], "feed_file", out="after")
    ending = parts.filter(F.col("until") > applied_before).drop("snapshot_date").withColumnRenamed("next_date", "snapshot_date")
    last = join_slices(ending, ["snapshot_date", "drug"], "feed_file", out="before")
    replaced = first.join(last, ["snapshot_date", "drug"], "full_outer").filter(~F.col("before").eqNullSafe(F.col("after")))
    openers = counted.filter(F.col("applied_order") == F.col("since")).select("snapshot_date", "feed_file")
    return added.unionByName(replaced.join(openers, "snapshot_date").select("feed_file", "drug"))


def apply_files(spark: SparkSession, data_dir: str, table: str) -> None:
    """Brings the stored candidate table and its log up to date with the registry files
    of a data folder."""
    lines, catalog = inputs.feed_lines(spark, data_dir), inputs.catalog(spark, data_dir)
    log = stored(spark, f"{table}/log", LOG)
    before = log.agg(F.max("applied_order")).first()[0] or 0
    arrived = dense_positions(new_files(spark, lines, log), [F.asc("fetched_at"), F.asc("feed_file")], "_n")
    arrived = arrived.select("feed_file", (F.col("_n") + before).alias("applied_order"), "snapshot_date").checkpoint()
    any_new = not arrived.isEmpty()
    if any_new:
        registry = registry_ingest(lines.join(arrived, "feed_file", "left_semi"), LISTING_COLUMNS)
        mentions = trial_mentions(registry, inputs.fixes(spark, data_dir), keep=("snapshot_date",))
        resolved = resolve_mentions(mentions, compound_synonyms(catalog))
        append(exact_trial_slices(resolved, catalog, ["snapshot_date"]), f"{table}/slices", "snapshot_date")
    files = log.select(*arrived.columns).unionByName(arrived)
    slices = stored(spark, f"{table}/slices", SLICES).distinct()

    newest = files.agg(F.max("snapshot_date")).first()[0]
    trials = join_slices(slices.filter(F.col("snapshot_date") == F.lit(newest)), ["drug"], "feed_file", out="trials_html")
    fresh = shape_candidates(catalog, trials.withColumnRenamed("drug", "_key")).select(*ROW_KEY, F.struct(*ROW_VALUES).alias("r"))
    rows = stored(spark, f"{table}/rows", ROWS)
    version = (rows.agg(F.max("version")).first()[0] or 0) + 1
    changed = fresh.join(latest_rows(rows).withColumnRenamed("r", "_old"), ROW_KEY, "full_outer").filter(~F.col("r").eqNullSafe(F.col("_old")))
    append(changed.select(*ROW_KEY, "r", F.lit(version).cast("bigint").alias("version")), f"{table}/rows")

    if any_new:
        names = catalog.select(F.col("compound_name").alias("drug"))
        counts = changed_names(files, slices, before).join(names, "drug").groupBy("feed_file").agg(F.count("*").alias("rows_changed"))
        logged = arrived.join(counts, "feed_file", "left").withColumn("rows_changed", F.coalesce("rows_changed", F.lit(0)))
        append(logged.select("feed_file", "applied_order", "snapshot_date", "rows_changed"), f"{table}/log")


def latest_rows(rows: DataFrame) -> DataFrame:
    """The newest version of every row; null where its catalog line is gone."""
    return rows.groupBy(*ROW_KEY).agg(F.max_by("r", "version").alias("r"))


def candidate_table_merge(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Keeps a stored candidate table equal to the candidate table of the newest
    snapshot seen so far, and returns it. Only changed rows are written."""
    table = table or state_dir(spark, "candidate_table")
    apply_files(spark, data_dir, table)
    rows = latest_rows(stored(spark, f"{table}/rows", ROWS))
    return rows.filter(F.col("r").isNotNull()).select(*ROW_KEY, "r.*").select(*CANDIDATE_COLUMNS)


def candidate_table_merge_log(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Per registry file in the order of arrival, how many rows of the stored candidate
    table it changed. The log is kept beside the table and grows with it."""
    table = table or state_dir(spark, "candidate_table")
    apply_files(spark, data_dir, table)
    return stored(spark, f"{table}/log", LOG)
