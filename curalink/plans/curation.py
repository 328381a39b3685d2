"""The curation queue: registry names that match no catalog compound and are
not ignored, with candidate compound ids from stored lookups; the retry queue
of lookups without a definite answer; ignore-list proposals; catalog id
checks; queue changes between snapshots; edit-distance suggestions; and the
whole refresh run that writes the candidate table and the queue together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curalink import tables
from curalink.operators.linking import exclude_names, lookup_cids, resolve_mentions, trial_mentions
from curalink.operators.ordering import dense_positions
from curalink.plans import inputs
from curalink.plans.candidates import write_candidate_table
from curalink.sources.registry import LISTING_COLUMNS, registry_ingest, snapshot_lines
from curalink.sources.responses import DEFINITE_STATUSES
from curalink.sources.sinks import write_tsv

# Trial type whose names are never proposed for the ignore list.
REPURPOSING_TYPE = "Drug Repurposing"


def ignore_list_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ignored name; the first occurrence wins."""
    return inputs.ignored(spark, data_dir)


def cid_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name-to-ids row per case-insensitive looked-up name."""
    return inputs.cid_lookup(spark, data_dir)


def missing_names(resolved: DataFrame, ignored: DataFrame) -> DataFrame:
    """(Drugs): distinct unresolved spellings not on the ignore list."""
    names = resolved.filter(F.col("compound_name").isNull()).select(F.col("drug").alias("Drugs")).distinct()
    return exclude_names(names, ignored, "Drugs", "Drugs")


def current_missing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The names of the curation queue, without ids or ranks."""
    return missing_names(inputs.resolved(spark, data_dir), inputs.ignored(spark, data_dir))


def with_pubchem(names: DataFrame, lookup: DataFrame) -> DataFrame:
    """Adds Pubchem: the candidate ids joined by a bare comma, '' when none."""
    return lookup_cids(names, lookup, "Drugs").withColumn("Pubchem", F.array_join("cids", ",")).drop("cids")


def missing_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curation queue, ranked by name in code-point order."""
    names = with_pubchem(
        missing_names(inputs.resolved(spark, data_dir), inputs.ignored(spark, data_dir)),
        inputs.cid_lookup(spark, data_dir),
    )
    return dense_positions(names, [F.asc("Drugs")]).select("Drugs", "Pubchem", "rank")


def write_missing_report(missing: DataFrame, path: str) -> None:
    """Tab-separated queue with header Drugs, Pubchem in rank order."""
    write_tsv(missing.orderBy("rank").select("Drugs", "Pubchem"), path)


def lookup_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue names whose lookups never got a definite answer (200 or 404)."""
    missing = missing_names(inputs.resolved(spark, data_dir), inputs.ignored(spark, data_dir))
    replies = (
        tables.read_table(spark, data_dir, tables.CID_REPLIES)
        .groupBy(F.lower("query_name").alias("_key"))
        .agg(
            F.count_if(F.col("http_status").isin(DEFINITE_STATUSES)).alias("_definite"),
            F.max("fetched_at").alias("_last"),
        )
    )
    joined = missing.join(replies, F.lower("Drugs") == F.col("_key"), "left")
    return joined.filter(F.col("_key").isNull() | (F.col("_definite") == 0)).select(
        "Drugs",
        F.when(F.col("_key").isNull(), F.lit("no_reply")).otherwise(F.lit("outage_only")).alias("reason"),
        F.col("_last").alias("last_attempt"),
    )


def ignore_list_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ignore list extended by queue names without ids whose trials are not
    typed Drug Repurposing; existing rows win, then the earliest mention."""
    queue = with_pubchem(current_missing_names(spark, data_dir), inputs.cid_lookup(spark, data_dir))
    missing = queue.filter(F.col("Pubchem") == "").select("Drugs")
    mentions = inputs.mentions(spark, data_dir)
    proposed = (
        mentions.join(missing, F.col("drug") == F.col("Drugs"))
        .filter(~F.col("Type").eqNullSafe(REPURPOSING_TYPE))
        .select(
            "Drugs",
            F.struct(
                F.lit(1).alias("src"), "feed_file", "line_no", "pos", F.col("Type").alias("Reason"),
                F.lit("proposed").alias("source"),
            ).alias("o"),
        )
    )
    existing = inputs.ignored(spark, data_dir).select(
        "Drugs",
        F.struct(
            F.lit(0).alias("src"), F.lit(None).cast("string").alias("feed_file"), F.lit(None).cast("bigint").alias("line_no"),
            F.lit(None).cast("int").alias("pos"), "Reason", F.lit("existing").alias("source"),
        ).alias("o"),
    )
    chosen = existing.unionByName(proposed).groupBy("Drugs").agg(F.min("o").alias("o"))
    return chosen.select("Drugs", F.col("o.Reason").alias("Reason"), F.col("o.source").alias("source"))


def write_ignore_list(proposals: DataFrame, path: str) -> None:
    """The new ignore list as a tab-separated file with header Drugs, Reason."""
    write_tsv(proposals.orderBy("Drugs").select("Drugs", "Reason"), path)


def catalog_cid_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog compound's recorded id against the stored lookup for its name."""
    catalog = inputs.catalog(spark, data_dir).filter(F.col("pubchem").isNotNull())
    lookup = inputs.cid_lookup(spark, data_dir).select(F.col("name_key").alias("_key"), F.col("cids").alias("_cids"))
    joined = catalog.join(lookup, F.lower("compound_name") == F.col("_key"), "left")
    cids = F.coalesce(F.col("_cids"), F.array().cast("array<string>"))
    status = (
        F.when(F.size(cids) == 0, F.lit("unknown"))
        .when(F.array_contains(cids, F.col("pubchem")), F.lit("agrees"))
        .otherwise(F.lit("differs"))
    )
    return joined.select("export_file", "line_no", "compound_name", "pubchem", cids.alias("lookup_cids"), status.alias("status"))


def catalog_update_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per compound id found for queue names: the names, the catalog compounds
    recorded under that id, whether to add aliases or a compound, and the number
    of trials that mention the names."""
    queue = with_pubchem(current_missing_names(spark, data_dir), inputs.cid_lookup(spark, data_dir)).filter(F.col("Pubchem") != "")
    ids = queue.select("Drugs", F.explode(F.split("Pubchem", ",")).alias("cid")).distinct()
    names = ids.groupBy("cid").agg(F.array_sort(F.collect_set("Drugs")).alias("names"))
    recorded = (
        inputs.catalog(spark, data_dir)
        .filter(F.col("pubchem").isNotNull())
        .groupBy(F.col("pubchem").alias("cid"))
        .agg(F.array_sort(F.collect_set("compound_name")).alias("catalog_names"))
    )
    mentions = inputs.mentions(spark, data_dir).filter(F.col("trial_id").isNotNull()).select(F.col("drug").alias("Drugs"), "trial_id")
    trials = ids.join(mentions.distinct(), "Drugs").select("cid", "trial_id").distinct().groupBy("cid").agg(F.count("*").alias("trials"))
    catalog_names = F.coalesce("catalog_names", F.array().cast("array<string>"))
    return names.join(recorded, "cid", "left").join(trials, "cid", "left").select(
        "cid", "names", catalog_names.alias("catalog_names"),
        F.when(F.size(catalog_names) > 0, "add_alias").otherwise("add_compound").alias("edit"),
        F.coalesce("trials", F.lit(0)).alias("trials"),
    )


def missing_for_snapshot(spark: SparkSession, data_dir: str, rank: int) -> DataFrame:
    """Queue names with the rank-th newest snapshot as the current registry."""
    registry = registry_ingest(snapshot_lines(inputs.feed_lines(spark, data_dir), rank), LISTING_COLUMNS)
    resolved = resolve_mentions(trial_mentions(registry, inputs.fixes(spark, data_dir)), inputs.synonyms(spark, data_dir))
    return missing_names(resolved, inputs.ignored(spark, data_dir))


def missing_queue_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that entered (new) or left (gone) the queue between the two newest snapshots."""
    newest = missing_for_snapshot(spark, data_dir, 1).withColumn("_new", F.lit(True))
    older = missing_for_snapshot(spark, data_dir, 2).withColumn("_old", F.lit(True))
    both = newest.join(older, "Drugs", "full_outer")
    return both.filter(F.col("_new").isNull() | F.col("_old").isNull()).select(
        "Drugs", F.when(F.col("_new").isNotNull(), F.lit("new")).otherwise(F.lit("gone")).alias("change")
    )


# Largest edit distance for which a catalog synonym is suggested.
MAX_EDITS = 2


def _piece(n: F.Column, i: F.Column) -> tuple[F.Column, F.Column]:
    """Zero-based start and length of the i-th of MAX_EDITS + 1 pieces of a text of length n."""
    start = lambda i: F.floor(n * i / (MAX_EDITS + 1)).cast("int")
    return start(i), start(i + 1) - start(i)


def text_pieces(text: F.Column) -> F.Column:
    """The text's pieces as (length of the text, number of the piece, piece)."""
    n = F.length(text)

    def piece(i: F.Column) -> F.Column:
        start, size = _piece(n, i)
        return F.struct(n.alias("n"), i.alias("i"), F.substring(text, start + 1, size).alias("piece"))

    return F.transform(F.sequence(F.lit(0), F.lit(MAX_EDITS)), piece)


def possible_pieces(text: F.Column) -> F.Column:
    """Pieces that a text within MAX_EDITS edits of this one may have. Each edit
    touches one piece, so one survives, moved by at most MAX_EDITS places."""
    shifts = F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS))

    def piece(n: F.Column, i: F.Column, shift: F.Column) -> F.Column:
        start, size = _piece(n, i)
        start = start + shift
        inside = (n >= 0) & (start >= 0) & (start + size <= F.length(text))
        return F.when(inside, F.struct(n.alias("n"), i.alias("i"), F.substring(text, start + 1, size).alias("piece")))

    numbers = F.sequence(F.lit(0), F.lit(MAX_EDITS))
    moved = lambda n, i: F.transform(shifts, lambda shift: piece(n, i, shift))
    of_length = lambda n: F.flatten(F.transform(numbers, lambda i: moved(n, i)))
    found = F.flatten(F.transform(shifts, lambda longer: of_length(F.length(text) + longer)))
    return F.array_distinct(F.array_compact(found))


def correction_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog synonyms within edit distance 1-2 of a queue name (lower-cased).

    Candidates share a piece at nearly the same place, which finds every pair
    within the distance with a fixed number of join keys for a name of any
    length; the exact distance is then computed for each candidate."""
    missing = current_missing_names(spark, data_dir).filter(F.col("Drugs") != "")
    synonyms = inputs.synonyms(spark, data_dir).select("compound_name", "synonym").distinct()
    left = missing.select("Drugs", F.explode(possible_pieces(F.lower("Drugs"))).alias("_p"))
    right = synonyms.select("synonym").distinct().select("synonym", F.explode(text_pieces(F.col("synonym"))).alias("_p"))
    distance = F.levenshtein(F.lower("Drugs"), F.col("synonym"), MAX_EDITS)
    pairs = left.join(right, "_p").select("Drugs", "synonym").distinct().withColumn("distance", distance.cast("int"))
    near = pairs.filter(F.col("distance").between(1, MAX_EDITS))
    return near.join(synonyms, "synonym").select("Drugs", "compound_name", "synonym", "distance")


def curation_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The refresh run: resolves the current registry once (saved with a
    reliable checkpoint), builds the candidate table and the missing-compound
    report from those same rows and writes both; returns one row per written
    output with its row count, read back from the files."""
    from curalink.plans.candidates import exact_trials, shape_candidates
    from curalink.session import checkpoint_dir, state_dir

    out_dir = out_dir or state_dir(spark, "curation_refresh")
    checkpoint_dir(spark)
    resolved = inputs.resolved(spark, data_dir).checkpoint(eager=True)
    catalog = inputs.catalog(spark, data_dir)
    write_candidate_table(shape_candidates(catalog, exact_trials(resolved, catalog)), f"{out_dir}/candidates")
    queue = with_pubchem(missing_names(resolved, inputs.ignored(spark, data_dir)), inputs.cid_lookup(spark, data_dir))
    write_missing_report(dense_positions(queue, [F.asc("Drugs")]).select("Drugs", "Pubchem", "rank"), f"{out_dir}/missing")
    reader = spark.read.options(sep="\t", header="true")
    candidates = reader.csv(f"{out_dir}/candidates").select(F.lit("candidates").alias("output"))
    missing = reader.csv(f"{out_dir}/missing").select(F.lit("missing").alias("output"))
    return (
        candidates.unionByName(missing)
        .groupBy("output")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("path", F.concat(F.lit(out_dir + "/"), F.col("output")))
    )
