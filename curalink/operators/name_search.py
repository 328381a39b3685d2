"""Finds which names of a dictionary occur in texts as whole words.

Names are not tried on every text. A name's longest word must stand in the text as
a whole word too, since names end where words end, so an equi-join of words gives
each text the few names that it may hold; only these are then looked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curalink.functions.text import col_of
from curalink.session import checkpoint_dir

#: A Unicode letter or digit, and a whole run of them.
WORD_CHARACTER = r"[\p{L}\p{Nd}]"
WORD = WORD_CHARACTER + "+"


def words(text: Column | str) -> Column:
    """Distinct runs of letters and digits, in order."""
    return F.array_distinct(F.regexp_extract_all(col_of(text), F.lit(WORD), F.lit(0)))


def longest_word(name: Column | str) -> Column:
    """The longest run of letters and digits, the first one of equal length; null if there is none."""
    ranked = F.transform(words(name), lambda w, i: F.struct(F.length(w).alias("n"), (-i).alias("i"), w.alias("w")))
    return F.array_max(ranked)["w"]


def holds_name(text: Column, name: Column) -> Column:
    """True when the name occurs with no letter or digit directly before or after it."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(name, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return text.contains(name) & F.rlike(text, F.concat(F.lit(f"(?<!{WORD_CHARACTER})"), quoted, F.lit(f"(?!{WORD_CHARACTER})")))


def find_names(groups: DataFrame, keys: list[str], texts_col: str, names: DataFrame, name_col: str) -> DataFrame:
    """(*keys, name): the names that occur in some text of each group.

    ``groups`` has one row per key with an array of texts, which is saved once, as it
    is read for the words and again for the comparison. Case counts. Names without a
    letter or digit are never found."""
    checkpoint_dir(groups.sparkSession)
    saved = groups.select(*keys, texts_col).checkpoint()
    keyed = names.select(F.col(name_col).alias("_name"), longest_word(name_col).alias("_word")).filter(F.col("_word").isNotNull()).distinct()
    held = saved.select(*keys, F.explode(F.array_distinct(F.flatten(F.transform(texts_col, words)))).alias("_word"))
    possible = held.join(keyed, "_word").groupBy(*keys).agg(F.collect_set("_name").alias("_names"))
    found = F.filter("_names", lambda name: F.exists(texts_col, lambda text: holds_name(text, name)))
    return saved.join(possible, keys).select(*keys, F.explode(found).alias(name_col))
