"""Registry snapshot files, delivered as raw lines, parsed into typed rows.

Each file is decoded as a whole: windows-1252, unless one of its lines holds a
byte that windows-1252 leaves undefined, in which case the entire file is read
as ISO-8859-1. These files are few, so they are found first and their names are part
of the parsing expression. Lines delivered twice are removed after parsing, when only
the columns that a job needs are left to shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curalink.functions.encoding import decode_feed, has_cp1252_undefined
from curalink.functions.text import delete_cr, map_flag, null_if_missing, parse_anchor

# Registry columns, by position in a line.
FEED_COLUMNS = ["ID", "Title", "Drugs", "Type", "Ctl", "MA", "Notes"]
FLAG_COLUMNS = ["Ctl", "MA"]

INGEST_COLUMNS = [
    "feed_file",
    "line_no",
    "snapshot_date",
    "ID",
    "Title",
    "Drugs",
    "Type",
    "Ctl",
    "MA",
    "trial_id",
    "trial_url",
]


#: What linking needs of a registry row.
LISTING_COLUMNS = ["feed_file", "line_no", "snapshot_date", "ID", "Drugs", "Type", "trial_id"]

#: Names of ISO-8859-1 files that go into an expression; more are joined.
NAMED_FILES = 1000

LINE_COLUMNS = ["feed_file", "line_no", "line", "snapshot_date"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (feed_file, line_no). Rows with equal keys are re-delivered
    copies, equal in every column, so a hash distinct over the line columns
    removes them without sorting the binary lines."""
    return lines.select(*LINE_COLUMNS).distinct()


def latin1_files(lines: DataFrame) -> DataFrame:
    """(feed_file): the files that fall back to ISO-8859-1."""
    return lines.filter(has_cp1252_undefined("line")).select("feed_file").distinct()


def decoded_lines(lines: DataFrame) -> DataFrame:
    """Lines with their file's encoding decision (latin1) and their CR-free text."""
    fallback = latin1_files(lines)
    names = [r["feed_file"] for r in fallback.limit(NAMED_FILES + 1).collect()]
    if len(names) <= NAMED_FILES:
        flagged = lines.withColumn("latin1", F.col("feed_file").isin(names))
    else:
        flagged = lines.join(fallback.withColumn("latin1", F.lit(True)), "feed_file", "left").withColumn("latin1", F.coalesce("latin1", F.lit(False)))
    return flagged.withColumn("text", delete_cr(decode_feed("line", "latin1")))


def is_data_line(text: str = "text") -> F.Column:
    """Line 1 is the header; lines empty after CR removal carry nothing."""
    return (F.col("line_no") != 1) & (F.col(text) != "")


def parse_fields(decoded: DataFrame) -> DataFrame:
    """Adds the tab-split fields and the raw cells of every registry column
    (missing markers made null, nothing trimmed)."""
    fields = F.split(F.col("text"), "\t", -1)
    return decoded.withColumn("fields", fields).withColumns(
        {name: null_if_missing(F.get(F.col("fields"), i)) for i, name in enumerate(FEED_COLUMNS)}
    )


def typed_rows(parsed: DataFrame) -> DataFrame:
    """Maps flags to booleans and splits the trial code out of its anchor."""
    anchor = parse_anchor("ID")
    return parsed.withColumns(
        {
            "raw_Ctl": F.col("Ctl"),
            "raw_MA": F.col("MA"),
            "Ctl": map_flag("Ctl"),
            "MA": map_flag("MA"),
            "trial_id": anchor["trial_id"],
            "trial_url": anchor["trial_url"],
        }
    )


def registry_rows(lines: DataFrame) -> DataFrame:
    """Every parsed data line with helper columns (fields, text, latin1, raw flags)."""
    return typed_rows(parse_fields(decoded_lines(lines).filter(is_data_line())))


def registry_ingest(lines: DataFrame, columns: list[str] = INGEST_COLUMNS) -> DataFrame:
    """One typed row per data line of the registry snapshot files, with the given
    columns; they must include the file and the line number."""
    return registry_rows(lines).select(*columns).distinct()


def newest_dates(lines: DataFrame, n: int) -> list:
    """The n newest snapshot dates, newest first. Reads one column and returns
    at most n rows: the distinct dates are combined map-side and only the top
    n reach the driver."""
    dates = lines.select("snapshot_date").distinct().orderBy(F.desc("snapshot_date")).limit(n)
    return [r["snapshot_date"] for r in dates.collect()]


def snapshot_lines(lines: DataFrame, rank: int) -> DataFrame:
    """Lines of the snapshot that is rank-th newest (1 = newest); empty if absent.
    The date becomes a literal filter, which the Parquet scan pushes down to
    skip row groups of other snapshots."""
    dates = newest_dates(lines, rank)
    if len(dates) < rank:
        return lines.filter(F.lit(False))
    return lines.filter(F.col("snapshot_date") == F.lit(dates[rank - 1]))


def current_lines(lines: DataFrame) -> DataFrame:
    """Lines of the newest snapshot. Decoding depends only on a file's own
    lines and a file belongs to one snapshot, so restricting before decoding
    gives the same rows as filtering afterwards."""
    return snapshot_lines(lines, 1)


def current_registry(lines: DataFrame) -> DataFrame:
    """Parsed rows of the newest snapshot."""
    return registry_ingest(current_lines(lines))


def fallback_report(lines: DataFrame) -> DataFrame:
    """Files decoded as ISO-8859-1 because they hold bytes undefined in windows-1252."""
    return latin1_files(lines)
