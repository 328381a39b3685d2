"""The candidate view, stored for readers who ask for pages and words.

Rows are numbered once in page order and stored in ranges of equal size, so a page lies
in a known range, however far back it is. An index names the rows that hold each run of
three characters; a search reads the entries of its words' runs and compares only the
rows that have them all. A later view goes to a new folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curalink.operators.ordering import dense_positions
from curalink.plans.reports import PAGE_SIZE, candidate_view, page_order, search_text, search_words
from curalink.session import state_dir

#: Rows in a range.
RANGE_ROWS = 50_000
GRAM = 3
#: Texts are indexed in pieces of so many characters.
PIECE_CHARS = 256
#: Folders over which the index is spread.
INDEX_PARTS = 64


def grams(text: Column) -> Column:
    """The distinct runs of GRAM characters; none in a shorter text."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (GRAM - 1), F.lit(1)))
    runs = F.transform(starts, lambda i: F.substring(text, i, F.lit(GRAM)))
    return F.array_distinct(F.filter(runs, lambda run: F.length(run) == GRAM))


def pieces(text: Column) -> Column:
    """The text cut into short pieces, each with the first characters of the next one, so
    that every run lies within a piece. A compound in many trials has a text of many
    megabytes, in which finding the character at a position takes long."""
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))
    following = F.concat(F.slice(cut, 2, F.greatest(F.size(cut), F.lit(1))), F.array(F.lit("")))
    return F.zip_with(cut, following, lambda piece, after: F.concat(piece, F.substring(after, 1, GRAM - 1)))


def index_part(gram: Column) -> Column:
    return F.pmod(F.xxhash64(gram), F.lit(INDEX_PARTS)).cast("int")


def store_view(view: DataFrame, folder: str) -> None:
    """Writes the numbered rows and the index of a view to a new folder."""
    numbered = dense_positions(view.withColumn("search_text", search_text(view)), page_order(), "number").withColumn("number", F.col("number") - 1)
    in_ranges = numbered.withColumn("range", F.floor(F.col("number") / RANGE_ROWS))
    in_ranges.write.partitionBy("range").parquet(f"{folder}/rows")
    stored = view.sparkSession.read.parquet(f"{folder}/rows")
    in_pieces = stored.select("number", F.explode(pieces(F.col("search_text"))).alias("piece"))
    entries = in_pieces.select(F.explode(grams(F.col("piece"))).alias("gram"), "number").distinct().withColumn("part", index_part(F.col("gram")))
    entries.repartition("part", F.floor(F.col("number") / RANGE_ROWS)).sortWithinPartitions("part", "gram").write.partitionBy("part").parquet(f"{folder}/index")


def stored_page(spark: SparkSession, folder: str, page: int = 0, size: int = PAGE_SIZE) -> DataFrame:
    """One page of a stored view; reads the ranges that the page touches and no others."""
    first, end = page * size, (page + 1) * size
    touched = range(first // RANGE_ROWS, (end - 1) // RANGE_ROWS + 1)
    rows = spark.read.parquet(f"{folder}/rows").filter(F.col("range").isin(*touched) & (F.col("number") >= first) & (F.col("number") < end))
    return rows.select((F.col("number") - first).cast("int").alias("pos"), "export_file", "line_no", "chemical_name", "drug_status")


def stored_search(spark: SparkSession, folder: str, query: str) -> DataFrame:
    """The rows of a stored view in which every word of the query occurs, ignoring case.
    Words of one or two characters have no entries; where a query has no others, all
    rows are compared."""
    words = search_words(query)
    wanted = sorted({w[i : i + GRAM] for w in words for i in range(len(w) - GRAM + 1)})
    rows = spark.read.parquet(f"{folder}/rows")
    if wanted:
        parts = [r[0] for r in spark.createDataFrame([(g,) for g in wanted], "gram string").select(index_part(F.col("gram"))).distinct().collect()]
        entries = spark.read.parquet(f"{folder}/index").filter(F.col("part").isin(parts) & F.col("gram").isin(wanted))
        having_all = entries.groupBy("number").agg(F.count("*").alias("grams")).filter(F.col("grams") == len(wanted)).select("number")
        rows = rows.join(having_all, "number", "left_semi")
    for word in words:
        rows = rows.filter(F.col("search_text").contains(word))
    return rows.select("export_file", "line_no", "chemical_name")


def stored_candidate_page(spark: SparkSession, data_dir: str, page: int = 0, size: int = PAGE_SIZE, folder: str | None = None) -> DataFrame:
    """Stores the candidate view and serves a page of it."""
    folder = folder or state_dir(spark, "candidate_view")
    store_view(candidate_view(spark, data_dir), folder)
    return stored_page(spark, folder, page, size)


def stored_candidate_search(spark: SparkSession, data_dir: str, query: str = "covid approved", folder: str | None = None) -> DataFrame:
    """Stores the candidate view and searches it."""
    folder = folder or state_dir(spark, "candidate_view")
    store_view(candidate_view(spark, data_dir), folder)
    return stored_search(spark, folder, query)
