"""Tab-separated files read at the byte level, as a fallback for feeds of
unknown encoding: no quoting, lines of one field dropped, and each column
typed by its content, text when every cell is valid UTF-8, else bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curalink.functions.encoding import is_valid_utf8, latin1_text


def byte_cells(lines: DataFrame, file_col: str, line_col: str, raw_col: str) -> DataFrame:
    """(file, line_no, cells): each line's cells as bytes, split on tab bytes
    after CR bytes at both ends are stripped; lines with fewer than two fields dropped."""
    text = F.btrim(latin1_text(raw_col), F.lit("\r"))
    cells = F.transform(F.split(text, "\t", -1), lambda c: F.encode(c, "ISO-8859-1"))
    return lines.select(file_col, line_col, cells.alias("cells")).filter(F.size("cells") >= 2)


def typed_byte_table(lines: DataFrame, file_col: str = "feed_file", line_col: str = "line_no", raw_col: str = "line") -> DataFrame:
    """The file and line number, one column per header cell, and extra_cells, the
    cells beyond the header's as bytes.

    The first line of each file with two or more fields is its header; all files
    share one layout, and the first file names the columns. A column is decoded as
    UTF-8 text when all its present cells are valid UTF-8, and stays binary
    otherwise. One aggregate (a single row) decides the types."""
    cells = byte_cells(lines, file_col, line_col, raw_col)
    headers = cells.groupBy(file_col).agg(F.min(line_col).alias(line_col))
    header = cells.agg(F.min_by("cells", F.struct(file_col, line_col))).first()[0] or []
    rows = cells.join(headers, [file_col, line_col], "left_anti")
    cell = [F.get("cells", F.lit(i)) for i in range(len(header))]
    valid = [F.coalesce(F.bool_and(F.when(c.isNotNull(), is_valid_utf8(c))), F.lit(True)) for c in cell]
    texts = rows.agg(F.array(*valid)).first()[0]
    return rows.select(
        file_col, line_col,
        *[(F.decode(c, "UTF-8") if text else c).alias(bytes(name).decode(errors="replace")) for c, text, name in zip(cell, texts, header)],
        F.slice("cells", len(header) + 1, F.greatest(F.size("cells") - len(header), F.lit(0))).alias("extra_cells"),
    )


def byte_fields(lines: DataFrame, file_col: str = "feed_file", line_col: str = "line_no", raw_col: str = "line") -> DataFrame:
    """(file, line_no, pos, column_name, text, raw): one row per field, for files
    with headers of their own.

    A column of a file is given as text if all its fields are valid UTF-8, else as
    raw bytes; the other value is null. Fields past the header have no name. Lines
    delivered twice count once."""
    cells = byte_cells(lines.select(file_col, line_col, raw_col).distinct(), file_col, line_col, raw_col)
    headers = cells.groupBy(file_col).agg(F.min(line_col).alias("_first"), F.min_by("cells", line_col).alias("_header"))
    rows = cells.join(headers.select(file_col, "_first"), file_col).filter(F.col(line_col) > F.col("_first"))
    odd = rows.select(file_col, F.posexplode("cells").alias("pos", "cell")).filter(~is_valid_utf8(F.col("cell")))
    binary = odd.groupBy(file_col).agg(F.collect_set("pos").alias("_binary"))
    files = headers.join(binary, file_col, "left")
    named = cells.join(files, file_col).filter(F.col(line_col) > F.col("_first"))
    fields = named.select(file_col, line_col, "_header", "_binary", F.posexplode("cells").alias("pos", "cell"))
    is_text = ~F.coalesce(F.array_contains("_binary", F.col("pos")), F.lit(False))
    return fields.select(
        file_col, line_col, "pos",
        F.make_valid_utf8(F.get("_header", F.col("pos")).cast("string")).alias("column_name"),
        F.when(is_text, F.col("cell").cast("string")).alias("text"),
        F.when(~is_text, F.col("cell")).alias("raw"),
    )
