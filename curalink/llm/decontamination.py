"""Finds benchmark passages in training documents.

Benchmark items and documents are fingerprinted by winnowing, the fingerprints
are joined, and each hit is extended word by word. A passage counts where a
window of ``window`` consecutive item words (or the whole of a shorter item)
occurs in a document; winnowing with k + w - 1 = window guarantees that every
such occurrence has a common fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curalink.llm.common import all_matches, ascii_lower, broadcast_within, let, replace_columns
from curalink.llm.winnowing import winnow
from curalink.session import checkpoint_dir
from curalink.tables import read_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 13
GRAM = 5


def item_words(text: Column) -> Column:
    """Letters, digits and non-ASCII characters form words; A-Z is lower-cased."""
    return all_matches(ascii_lower(text), WORD)


def _levels(window: int) -> list[tuple[int, int, int, int]]:
    """(fewest words, most words, k, w): how documents are fingerprinted to find
    items of a length. Items shorter than the window need every run of words."""
    gram = min(GRAM, window)
    full = [(window, (1 << 31) - 1, gram, window - gram + 1)]
    short = [(gram, window - 1, gram, 1)] if gram < window else []
    return full + short + ([(1, gram - 1, 1, 1)] if gram > 1 else [])


def _anchors(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """(id, anchors): the places where an item may lie in a document, each with
    the item's words and the document position of its first word."""
    lengths = items.agg(*[F.count(F.when(F.size("words").between(lo, hi), 1)) for lo, hi, _, _ in _levels(window)]).first()
    found = None
    for (lo, hi, k, w), count in zip(_levels(window), lengths, strict=True):
        if not count:
            continue
        # Where documents keep every run, one run of the item is enough.
        prints = winnow(F.col("words"), k, w if w > 1 else window)
        keys = (
            items.filter(F.size("words").between(lo, hi))
            .select("item", "words", F.explode(prints).alias("p"))
            .select("item", "words", F.col("p.hash").alias("hash"), F.col("p.pos").alias("item_pos"))
        )
        keys = broadcast_within(keys, F.octet_length(F.concat_ws(" ", "words")) * 2)
        seen = docs.select("id", F.explode(winnow(item_words(F.col("text")), k, w)).alias("p")).select(
            "id", F.col("p.hash").alias("hash"), F.col("p.pos").alias("pos")
        )
        hits = seen.join(keys, "hash").select("id", "item", "words", (F.col("pos") - F.col("item_pos")).alias("at"))
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = docs.join(items, F.lit(False)).select("id", "item", "words", F.lit(0).alias("at"))
    return found.groupBy("id").agg(F.collect_set(F.struct("item", "at", "words")).alias("anchors"))


def _extend(words: Column, anchor: Column, window: int) -> Column:
    """Document positions covered by the item's windows that match at this place."""
    need = F.least(F.lit(window), F.size(anchor["words"]))
    same = F.transform(
        anchor["words"], lambda w, j: F.coalesce(F.get(words, F.greatest(anchor["at"] + j, F.lit(-1))) == w, F.lit(False))
    )
    starts = let(
        same,
        lambda s: F.filter(
            F.sequence(F.lit(0), F.size(s) - need), lambda i: ~F.array_contains(F.slice(s, i + 1, need), F.lit(False))
        ),
    )
    return F.flatten(F.transform(starts, lambda i: F.sequence(anchor["at"] + i, anchor["at"] + i + need - 1)))


def find_contamination(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
) -> DataFrame:
    """Adds column ``contamination``, a struct of n_words, n_hit (words inside an
    occurrence of a window) and items (ids, as sorted distinct strings).

    Every row is judged by its own text; rows may repeat or share an id, and the
    id may be null. Null, empty and word-free texts have no words and no hits;
    items without words never match. An input column named ``contamination`` is
    replaced, all others are kept."""
    checkpoint_dir(docs.sparkSession)
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    bank = items.select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), item_words(F.col(item_text_col)).alias("words")
    ).filter(F.size("words") > 0)
    anchors = _anchors(slim, bank, window).checkpoint()
    anchors = broadcast_within(anchors, F.octet_length(F.to_json("anchors")))
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(anchors, F.col("row").getField(id_col).eqNullSafe(F.col("id")), "left")

    def judged(words: Column) -> Column:
        hits = F.filter(
            F.transform(
                F.coalesce(F.col("anchors"), F.array().cast(anchors.schema["anchors"].dataType)),
                lambda a: F.struct(a["item"].alias("item"), _extend(words, a, window).alias("at")),
            ),
            lambda h: F.size(h["at"]) > 0,
        )
        return let(
            hits,
            lambda h: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.size(F.array_distinct(F.flatten(F.transform(h, lambda x: x["at"])))).cast("long").alias("n_hit"),
                F.array_sort(F.array_distinct(F.transform(h, lambda x: x["item"]))).alias("items"),
            ),
        )

    return joined.select(
        replace_columns("row", joined, {"contamination": let(item_words(F.col("row").getField(text_col)), judged)})
    )


def is_contaminated(contamination: Column) -> Column:
    """At least one word in twenty lies inside a benchmark passage."""
    return (contamination["n_hit"] > 0) & (contamination["n_hit"] * 20 >= contamination["n_words"])


def benchmark_contamination(spark, data_dir: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, the number of
    items found, a digest of their ids, and whether the document is contaminated."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = F.col("contamination")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        found["n_words"].alias("n_words"),
        found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        is_contaminated(found).alias("contaminated"),
    )
