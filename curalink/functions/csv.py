"""Quote-aware splitting of one CSV line into its fields, as a column
expression. Spark's CSV reader needs a fixed schema and cannot report how many
fields a record had; this keeps every field, in order, so header positions and
field counts can be checked per file."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curalink.functions.text import col_of

# After a leading comma is prepended, each field is a comma followed by either
# a double-quoted value (doubled quotes inside) or an unquoted run.
# The possessive repeats keep long cells from using up the stack.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def csv_fields(line: Column | str) -> Column:
    """array<string> of the fields of a CSV line, unquoted; an empty line gives
    one empty field."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), col_of(line)), F.lit(_FIELD), 1)
    return F.transform(
        raw,
        lambda x: F.when(
            x.startswith('"') & x.endswith('"') & (F.length(x) >= 2),
            F.replace(F.substring(x, 2, F.length(x) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(x),
    )


def naive_field(line: Column | str, index: int) -> Column:
    """Field at a zero-based position splitting on every comma, ignoring quotes."""
    return F.get(F.split(col_of(line), ",", -1), index)
