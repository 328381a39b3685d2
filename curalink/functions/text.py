"""Column expressions for dirty delimited text: missing markers, list cells,
trial-code anchors, flags and HTML escaping. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell values read as missing, besides the empty field (the default
# missing markers of the spreadsheet tools the feeds come from).
MISSING_MARKERS = ["NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>", "#N/A", "#NA"]

# A comma followed by any run of Unicode whitespace; Java's \s is ASCII-only
# unless (?U) is set.
MENTION_SEPARATOR = r"(?U),\s*"

# Outer Unicode whitespace.
OUTER_WHITESPACE = r"(?U)^\s+|\s+$"

# A value that starts with an anchor <a href="URL">TEXT</a>; trailing text is ignored.
ANCHOR_PATTERN = r'^<a href="([^"]*)">([^<]*)</a>'


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def marker_set(markers: list[str]) -> Column:
    """The empty string and the markers as one array literal (a single
    expression, cheap to build and reuse)."""
    return F.expr("array(" + ", ".join(_sql_string(m) for m in ["", *markers]) + ")")


def null_if_missing(c: Column | str, markers: list[str] | None = None) -> Column:
    """Null for the empty field and for whole-value missing markers."""
    c = col_of(c)
    found = F.array_contains(marker_set(MISSING_MARKERS if markers is None else markers), c)
    return F.when(found, F.lit(None).cast("string")).otherwise(c)


def delete_cr(c: Column | str) -> Column:
    """Removes every carriage return, including those inside values."""
    return F.translate(col_of(c), "\r", "")


def split_mentions(c: Column | str) -> Column:
    """Registry drug lists: split at each comma plus optional whitespace,
    keeping empty tokens and any other whitespace. Null stays null."""
    return F.split(col_of(c), MENTION_SEPARATOR, -1)


def strip_whitespace(c: Column | str) -> Column:
    return F.regexp_replace(col_of(c), OUTER_WHITESPACE, "")


def split_list(c: Column | str) -> Column:
    """Catalog alias cells: strip the ends, split at comma plus whitespace and
    drop empty items. A null or blank cell gives an empty list."""
    stripped = strip_whitespace(c)
    items = F.array_remove(F.split(stripped, MENTION_SEPARATOR, -1), "")
    return F.when(stripped.isNull(), F.array().cast("array<string>")).otherwise(items)


def join_list(c: Column | str, sep: str = ", ") -> Column:
    """List to text; an empty list gives ''."""
    return F.array_join(col_of(c), sep)


def split_dropping_trailing(c: Column | str, sep: str) -> Column:
    """Splits on a literal separator and drops trailing empty items, keeping
    inner ones; null or all-empty text gives an empty list."""
    c = col_of(c)
    quoted = "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in sep)
    trimmed = F.regexp_replace(c, f"({quoted})+\\z", "")
    return F.when(trimmed.isNull() | (trimmed == ""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, quoted, -1)
    )


def parse_anchor(c: Column | str) -> Column:
    """struct(trial_id, trial_url): the anchor text and URL when the value starts
    with an anchor, else the value itself and null."""
    c = col_of(c)
    hit = c.rlike(ANCHOR_PATTERN)
    return F.struct(
        F.when(hit, F.regexp_extract(c, ANCHOR_PATTERN, 2)).otherwise(c).alias("trial_id"),
        F.when(hit, F.regexp_extract(c, ANCHOR_PATTERN, 1)).alias("trial_url"),
    )


def map_flag(c: Column | str) -> Column:
    """Y gives true, N false, anything else null; case-sensitive."""
    c = col_of(c)
    return F.when(c == "Y", F.lit(True)).when(c == "N", F.lit(False))


def html_escape(c: Column | str) -> Column:
    """Escapes & < > " ' for HTML text; & first so entities are not doubled."""
    c = col_of(c)
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c


def contains_any(c: Column | str, needles: list[str]) -> Column:
    """True when the value contains at least one needle; false for no needles."""
    c = col_of(c)
    cond = F.lit(False)
    for needle in needles:
        cond = cond | c.contains(needle)
    return F.coalesce(cond, F.lit(False))


def snake_name(c: Column | str) -> Column:
    """Header cell to column name: lower-cased, each run of characters other
    than letters and digits made '_', outer '_' trimmed."""
    lowered = F.lower(col_of(c))
    return F.regexp_replace(F.regexp_replace(lowered, r"[^\p{L}\p{N}]+", "_"), r"^_+|_+$", "")
