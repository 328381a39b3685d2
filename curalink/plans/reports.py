"""Catalog parsing, validation and the display reports built on the candidate
table: the 13-column view, a sorted page, word search, HTML rows, citation
labels, vendor links and affinity measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curalink import tables
from curalink.functions.display import (
    COMPOUND_PAGE_URL,
    STRUCTURE_IMAGE_URL,
    affinity_html,
    affinity_items,
    affinity_type_at,
    citation_label,
    display_name,
    prefixed_link,
    provider_link,
    reference_items,
    reference_key,
    reference_list,
)
from curalink.functions.text import html_escape
from curalink.operators.ordering import first_rows
from curalink.plans import inputs
from curalink.plans.candidates import CANDIDATE_COLUMNS, candidate_table
from curalink.sources.catalog import catalog_records, catalog_typed
from curalink.sources.sinks import write_lines, write_parquet

PAGE_SIZE = 25

VIEW_COLUMNS = [
    "export_file",
    "line_no",
    "chemical_name",
    "structure_url",
    "clinical_name",
    "clinical_provider",
    "drug_status",
    "identifier",
    "identifier_url",
    "other_clinical_names",
    "affinity",
    "human_target",
    "viral_bait",
    "mechanism",
    "covid_trials",
    "references",
]


def catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per catalog row."""
    return inputs.catalog(spark, data_dir)


def write_catalog(spark: SparkSession, data_dir: str, path: str) -> None:
    write_parquet(inputs.catalog(spark, data_dir), path)


def catalog_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows that would break linking, one row per row and reason:
    no_name, duplicate_name, field_count, bad_pubchem."""
    rows = catalog_typed(catalog_records(tables.read_table(spark, data_dir, tables.CATALOG_LINES)))
    keyed = rows.withColumn("_name_key", F.lower("compound_name"))
    dupes = (
        keyed.filter(F.col("_name_key").isNotNull())
        .groupBy("_name_key")
        .agg(F.count(F.lit(1)).alias("_same"))
        .filter(F.col("_same") > 1)
    )
    flagged = keyed.join(dupes, "_name_key", "left")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("compound_name").isNull(), F.lit("no_name")),
            F.when(F.col("_same").isNotNull(), F.lit("duplicate_name")),
            F.when(F.col("field_count") != F.col("header_count"), F.lit("field_count")),
            F.when(F.col("pubchem").isNotNull() & ~F.col("pubchem").rlike(r"^[0-9]+\z"), F.lit("bad_pubchem")),
        )
    )
    return flagged.select("export_file", "line_no", F.explode(reasons).alias("reason"))


def write_catalog_quarantine(spark: SparkSession, data_dir: str, path: str) -> None:
    write_parquet(catalog_row_quarantine(spark, data_dir), path)


def view_of(candidates: DataFrame, image_url: str = STRUCTURE_IMAGE_URL, page_url: str = COMPOUND_PAGE_URL) -> DataFrame:
    """The 13 display columns of candidate rows (plus their key)."""
    return candidates.select(
        "export_file",
        "line_no",
        F.col("compound_name").alias("chemical_name"),
        prefixed_link(image_url, "pubchem").alias("structure_url"),
        display_name("clinical_name", "compound_name").alias("clinical_name"),
        "clinical_provider",
        "drug_status",
        F.col("pubchem").alias("identifier"),
        prefixed_link(page_url, "pubchem").alias("identifier_url"),
        F.col("other_names").alias("other_clinical_names"),
        affinity_html("affinity_type", "affinity_nm").alias("affinity"),
        "human_target",
        "viral_bait",
        "mechanism",
        F.col("trials_html").alias("covid_trials"),
        reference_list("references").alias("references"),
    )


def candidate_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candidate table shaped into display columns."""
    return view_of(candidate_table(spark, data_dir))


def page_order() -> list[F.Column]:
    """lower(drug_status), nulls last, then the row's key."""
    return [F.asc_nulls_last(F.lower("drug_status")), F.asc("export_file"), F.asc("line_no")]


def candidate_page(spark: SparkSession, data_dir: str, page: int = 0, size: int = PAGE_SIZE) -> DataFrame:
    """One page of the view sorted by lower(drug_status), nulls last, then by key.
    A top-k: each task keeps only the rows up to the page's end. Readers of late pages
    are better served by a stored view (curalink.plans.stored_view)."""
    rows = first_rows(candidate_view(spark, data_dir), page_order(), size, offset=page * size)
    return rows.select("pos", "export_file", "line_no", "chemical_name", "drug_status")


SEARCH_TEXT_COLUMNS = [c for c in VIEW_COLUMNS if c not in ("export_file", "line_no", "references")]


def search_text(view: DataFrame) -> F.Column:
    """Lower-cased text of a view row: its text columns joined by single
    spaces, nulls left out."""
    return F.lower(F.concat_ws(" ", *[F.col(c) for c in SEARCH_TEXT_COLUMNS]))


def search_words(query: str) -> list[str]:
    return [word.lower() for word in query.split()]


def search_rows(view: DataFrame, query: str) -> DataFrame:
    """Rows in which every word of the query occurs, ignoring case."""
    text = search_text(view)
    cond = F.lit(True)
    for w in search_words(query):
        cond = cond & text.contains(w)
    return view.filter(cond)


def candidate_search(spark: SparkSession, data_dir: str, query: str = "covid approved") -> DataFrame:
    """View rows matching every query word."""
    return search_rows(candidate_view(spark, data_dir), query).select("export_file", "line_no", "chemical_name")


def html_rows(df: DataFrame, key_cols: list[str], columns: list[str], raw_cols: list[str]) -> DataFrame:
    """A header row (key columns null, line_no 0) and one <tr> per row, cells
    escaped except raw_cols, in column order."""
    header = "<tr>" + "".join(f"<th>{c}</th>" for c in columns) + "</tr>"
    cells = [
        F.concat(F.lit("<td>"), (F.coalesce(F.col(c).cast("string"), F.lit("")) if c in raw_cols
                                 else html_escape(F.coalesce(F.col(c).cast("string"), F.lit("")))), F.lit("</td>"))
        for c in columns
    ]
    body = df.select(*key_cols, F.concat(F.lit("<tr>"), *cells, F.lit("</tr>")).alias("html"))
    spark = df.sparkSession
    head = spark.range(1).select(
        F.lit(None).cast("string").alias(key_cols[0]), F.lit(0).cast("bigint").alias(key_cols[1]), F.lit(header).alias("html")
    )
    return head.unionByName(body)


def candidate_html_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candidate table as HTML rows; trials_html is already markup."""
    return html_rows(candidate_table(spark, data_dir), ["export_file", "line_no"], CANDIDATE_COLUMNS, ["trials_html"])


def write_html_rows(rows: DataFrame, path: str) -> None:
    """A text file of rows, header first (sorted by key, the header's null file first)."""
    write_lines(rows.orderBy(F.asc_nulls_first("export_file"), "line_no"), "html", path)


def citation_labels(spark: SparkSession, data_dir: str, style: str = "alpha") -> DataFrame:
    """Each catalog reference with its positional label and lookup key."""
    catalog = inputs.catalog(spark, data_dir).filter(F.col("references").isNotNull())
    items = catalog.select("export_file", "line_no", F.posexplode(reference_items("references")).alias("pos", "item"))
    return items.select(
        "export_file",
        "line_no",
        "pos",
        citation_label(F.col("item"), F.col("pos"), style).alias("label"),
        reference_key(F.col("item")).alias("key"),
    )


def provider_links(
    spark: SparkSession, data_dir: str, needle: str = "zinc.example.org", page_url: str = COMPOUND_PAGE_URL
) -> DataFrame:
    """The vendor link of each catalog compound."""
    return inputs.catalog(spark, data_dir).select(
        "export_file", "line_no", provider_link("biochemical_provider", "pubchem", needle, page_url).alias("link")
    )


DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def affinity_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """One measurement row per affinity value, with the type at its position
    (or the first type when types run out)."""
    catalog = inputs.catalog(spark, data_dir).select(
        "export_file", "line_no", affinity_items("affinity_type").alias("_types"), affinity_items("affinity_nm").alias("_values")
    )
    items = catalog.select("export_file", "line_no", "_types", F.posexplode("_values").alias("pos", "value_text"))
    return items.select(
        "export_file",
        "line_no",
        "pos",
        affinity_type_at(F.col("_types"), F.col("pos")).alias("affinity_type"),
        "value_text",
        F.when(F.col("value_text").rlike(DECIMAL), F.col("value_text").cast("double")).alias("value_nm"),
    )
