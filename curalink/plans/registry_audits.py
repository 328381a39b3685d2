"""Registry loading and data-quality audits: parsed rows, previews, encoding
audits, per-file column fill, quarantine of faulty lines and change data
between snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curalink.functions.encoding import has_cp1252_undefined, has_non_ascii, is_valid_utf8, utf8_hex
from curalink.functions.text import contains_any, map_flag
from curalink.operators.clean import drop_null_columns
from curalink.operators.ordering import first_rows
from curalink.plans import inputs
from curalink.sources.raw_tsv import byte_cells, byte_fields
from curalink.sources.registry import (
    FEED_COLUMNS,
    INGEST_COLUMNS,
    decoded_lines,
    distinct_lines,
    fallback_report,
    is_data_line,
    parse_fields,
    registry_rows,
)
from curalink.sources.sinks import write_parquet


def registry_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per data line of every registry snapshot file."""
    return inputs.registry(spark, data_dir)


def write_registry(spark: SparkSession, data_dir: str, out_dir: str, drop_empty: bool = True) -> DataFrame:
    """Writes the parsed registry (without columns that hold no value, unless
    drop_empty is off) and the list of files read as ISO-8859-1; returns the
    fallback report."""
    lines = inputs.feed_lines(spark, data_dir)
    registry = inputs.registry(spark, data_dir)
    if drop_empty:
        registry = drop_null_columns(registry, keep=["feed_file", "line_no", "snapshot_date"])
    write_parquet(registry, f"{out_dir}/registry", partition_by=["snapshot_date"])
    report = fallback_report(lines)
    write_parquet(report, f"{out_dir}/latin1_files")
    return spark.read.parquet(f"{out_dir}/latin1_files")


def trials_with_text(spark: SparkSession, data_dir: str, needles: list[str] | None = None) -> DataFrame:
    """Current rows whose ID contains any needle (default: US registry codes)."""
    needles = ["NCT0"] if needles is None else needles
    return (
        inputs.current(spark, data_dir)
        .filter(contains_any("ID", needles))
        .select("feed_file", "line_no", "trial_id", "ID")
    )


def trials_without_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether any current row lacks a trial URL, with counts."""
    return inputs.current(spark, data_dir).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("trial_url").isNull()).alias("missing_url")
    ).withColumn("any_missing", F.col("missing_url") > 0)


def registry_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First n current rows by file and line, with the parsed trial id."""
    top = first_rows(inputs.current(spark, data_dir), [F.col("feed_file"), F.col("line_no")], n)
    return top.select("pos", "feed_file", "line_no", "ID", "trial_id", "trial_url")


def title_bytes_hex(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTF-8 bytes, as hex, of current titles holding characters above U+007F."""
    return (
        inputs.current(spark, data_dir)
        .filter(F.col("Title").rlike("[^\\x00-\\x7F]"))
        .select("feed_file", "line_no", "Title", utf8_hex("Title").alias("title_hex"))
    )


def empty_registry_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and registry column, the count of parsed non-null values; a
    column with none is dropped by the load."""
    parsed = parse_fields(decoded_lines(inputs.feed_lines(spark, data_dir)))
    data = is_data_line()

    def value(name: str) -> F.Column:
        return map_flag(name) if name in ("Ctl", "MA") else F.col(name)

    filled = parsed.select("feed_file", "line_no", *[(data & value(name).isNotNull()).alias(name) for name in FEED_COLUMNS]).distinct()
    counts = filled.groupBy("feed_file").agg(*[F.count_if(name).alias(name) for name in FEED_COLUMNS])
    stacked = counts.select(
        "feed_file",
        F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("non_null")) for n in FEED_COLUMNS])).alias("c"),
    )
    return stacked.select("feed_file", "c.column_name", "c.non_null").withColumn("dropped", F.col("non_null") == 0)


def feed_encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, non-ASCII lines, lines invalid as UTF-8, lines holding
    bytes undefined in windows-1252, and the encoding the load uses."""
    marks = {"non_ascii_lines": has_non_ascii("line"), "invalid_utf8_lines": ~is_valid_utf8("line"), "undefined_lines": has_cp1252_undefined("line")}
    marked = inputs.feed_lines(spark, data_dir).select("feed_file", "line_no", *[mark.alias(name) for name, mark in marks.items()]).distinct()
    return marked.groupBy("feed_file").agg(F.count("*").alias("lines"), *[F.count_if(name).alias(name) for name in marks]).withColumn("encoding", F.when(F.col("undefined_lines") > 0, "ISO-8859-1").otherwise("windows-1252"))


def registry_column_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and column name, whether every raw cell is valid UTF-8. Columns of the
    same name count together, and so do all cells past the header, under a null name.

    Cells are counted per file and position before names are attached."""
    lines = distinct_lines(inputs.feed_lines(spark, data_dir))
    kept = byte_cells(lines, "feed_file", "line_no", "line")
    headers = kept.groupBy("feed_file").agg(F.min("line_no").alias("header_line"), F.min_by("cells", "line_no").alias("names"))
    cells = kept.join(headers.select("feed_file", "header_line"), "feed_file").filter(F.col("line_no") > F.col("header_line"))
    counted = cells.select("feed_file", F.posexplode("cells").alias("pos", "cell")).groupBy("feed_file", "pos").agg(
        F.count("*").alias("cells"), F.count_if(~is_valid_utf8("cell")).alias("invalid_cells")
    )
    named = headers.select("feed_file", F.posexplode("names").alias("pos", "name"))
    columns = named.select("feed_file", "pos", F.make_valid_utf8(F.col("name").cast("string")).alias("column_name"))
    per_name = columns.join(counted, ["feed_file", "pos"], "full_outer").groupBy("feed_file", "column_name").agg(
        F.coalesce(F.sum("cells"), F.lit(0)).alias("cells"), F.coalesce(F.sum("invalid_cells"), F.lit(0)).alias("invalid_cells")
    )
    return per_name.withColumn("utf8", F.col("invalid_cells") == 0)


def quarantine_reasons(rows: DataFrame) -> DataFrame:
    """(feed_file, line_no, reason) for every reason that applies to a parsed line."""
    firsts = rows.groupBy("feed_file", "text").agg(F.min("line_no").alias("_first_line"))
    flagged = rows.join(firsts, ["feed_file", "text"])

    def bad(raw: str) -> F.Column:
        return F.col(raw).isNotNull() & ~F.col(raw).isin("Y", "N")

    reasons = F.array_compact(
        F.array(
            F.when(F.size("fields") < len(FEED_COLUMNS), F.lit("short_line")),
            F.when(F.col("ID").isNull(), F.lit("no_trial_id")),
            F.when(F.col("ID").isNotNull() & F.col("trial_url").isNull(), F.lit("no_url")),
            F.when(bad("raw_Ctl") | bad("raw_MA"), F.lit("bad_flag")),
            F.when(F.col("Drugs").isNull(), F.lit("no_drugs")),
            F.when(F.col("line_no") > F.col("_first_line"), F.lit("repeated_line")),
        )
    )
    return flagged.select("feed_file", "line_no", F.explode(reasons).alias("reason"))


def registry_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faulty data lines of all snapshots, one row per line and reason."""
    return quarantine_reasons(registry_rows(distinct_lines(inputs.feed_lines(spark, data_dir))))


def write_quarantined_load(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Writes the quarantine table and loads the lines that have no reason."""
    rows = registry_rows(distinct_lines(inputs.feed_lines(spark, data_dir)))
    reasons = quarantine_reasons(rows)
    write_parquet(reasons, f"{out_dir}/quarantine")
    bad = spark.read.parquet(f"{out_dir}/quarantine").select("feed_file", "line_no").distinct()
    clean = rows.join(bad, ["feed_file", "line_no"], "left_anti")
    write_parquet(clean.select(*INGEST_COLUMNS), f"{out_dir}/registry")


TRACKED_COLUMNS = ["ID", "Title", "Drugs", "Type", "Ctl", "MA"]


def snapshot_values(registry: DataFrame) -> DataFrame:
    """Per (snapshot_date, trial_id), the trial's row with the greatest file and line."""
    pick = F.max_by(F.struct(*TRACKED_COLUMNS), F.struct("feed_file", "line_no"))
    return (
        registry.filter(F.col("trial_id").isNotNull())
        .groupBy("snapshot_date", "trial_id")
        .agg(pick.alias("v"))
    )


def registry_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials added, removed or changed between consecutive snapshots, with
    the changed fields in column order."""
    values = snapshot_values(inputs.registry(spark, data_dir))
    # One row per snapshot date: the list of dates is tiny next to the data.
    dates = values.select("snapshot_date").distinct()
    steps = dates.select(
        F.col("snapshot_date").alias("from_date"),
        F.lead("snapshot_date").over(Window.orderBy("snapshot_date")).alias("to_date"),
    ).filter(F.col("to_date").isNotNull())
    older = values.join(steps, values["snapshot_date"] == steps["from_date"]).select(
        "from_date", "to_date", "trial_id", F.col("v").alias("old")
    )
    newer = values.join(steps, values["snapshot_date"] == steps["to_date"]).select(
        "from_date", "to_date", "trial_id", F.col("v").alias("new")
    )
    both = older.join(newer, ["from_date", "to_date", "trial_id"], "full_outer")
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in TRACKED_COLUMNS])
    )
    change = (
        F.when(F.col("old").isNull(), F.lit("added"))
        .when(F.col("new").isNull(), F.lit("removed"))
        .when(F.size(changed) > 0, F.lit("changed"))
    )
    empty = F.array().cast("array<string>")
    return (
        both.withColumn("change", change)
        .filter(F.col("change").isNotNull())
        .select(
            "from_date",
            "to_date",
            "trial_id",
            "change",
            F.when(F.col("change") == "changed", changed).otherwise(empty).alias("changed_columns"),
        )
    )


def registry_trial_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trial, one row per run of snapshots with unchanged values (ID,
    Title, Drugs, Type, Ctl, MA): valid_from is the first snapshot of the run,
    valid_to the first later snapshot with other values or without the trial
    (null while current). The window is partitioned by trial, so each task
    holds one trial's snapshots only."""
    values = snapshot_values(inputs.registry(spark, data_dir))
    dates = values.select("snapshot_date").distinct()
    # One row per snapshot date: the list of dates is tiny next to the data.
    next_date = dates.select(
        "snapshot_date", F.lead("snapshot_date").over(Window.orderBy("snapshot_date")).alias("_next_date")
    )
    by_trial = Window.partitionBy("trial_id").orderBy("snapshot_date")
    marked = (
        values.join(next_date, "snapshot_date")
        .withColumn("_prev_v", F.lag("v").over(by_trial))
        .withColumn("_prev_next", F.lag("_next_date").over(by_trial))
        .withColumn(
            "_starts",
            F.col("_prev_v").isNull()
            | ~F.col("_prev_v").eqNullSafe(F.col("v"))
            | ~F.col("_prev_next").eqNullSafe(F.col("snapshot_date")),
        )
        .withColumn("_run", F.sum(F.col("_starts").cast("int")).over(by_trial))
    )
    runs = marked.groupBy("trial_id", "_run").agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max("snapshot_date").alias("_last"),
        F.max_by("_next_date", "snapshot_date").alias("valid_to"),
        F.first("v").alias("v"),
    )
    return runs.select("trial_id", "valid_from", "valid_to", *[F.col(f"v.{c}").alias(c) for c in TRACKED_COLUMNS])


def registry_byte_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the registry files under its header name, as text where the
    whole column is valid UTF-8 and as bytes elsewhere."""
    return byte_fields(inputs.feed_lines(spark, data_dir))
