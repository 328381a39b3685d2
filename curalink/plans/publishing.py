"""The three text files that the project's users download: the candidate table, the
missing-compound report and the interventions of the listed trials.

A run writes all three into a release folder of its own, and moves it into place once
they are complete. Readers who take the newest release so see either all new files or
all previous ones. Each file is a folder of parts, written in parallel; joined in the
order of their names they are the file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curalink import tables
from curalink.functions.csv import csv_fields
from curalink.functions.text import snake_name
from curalink.operators.ordering import dense_positions
from curalink.plans import inputs
from curalink.plans.candidates import CANDIDATE_COLUMNS, candidate_table
from curalink.plans.curation import missing_compounds
from curalink.plans.studies import trial_interventions
from curalink.session import state_dir
from curalink.sources.catalog import HEADER_OF, catalog_records

RELEASE = "release-"


def record_text(fields: list[Column], separator: str) -> Column:
    """The fields as one record. A field that holds the separator, a double quote or a
    line break stands in double quotes, with inner ones doubled; null gives an empty field."""

    def field(value: Column) -> Column:
        quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when(value.rlike(f'[{separator}"\n\r]'), quoted).otherwise(value), F.lit(""))

    return F.array_join(F.array(*map(field, fields)), separator)


def with_header(spark: SparkSession, rows: DataFrame, header: list[str], separator: str) -> DataFrame:
    """(record_no, text) with the header as record 1 and the rows, numbered from 1, after it."""
    first = spark.range(1).select(F.lit(1).cast("bigint").alias("record_no"), record_text([F.lit(h) for h in header], separator).alias("text"))
    return first.unionByName(rows.withColumn("record_no", F.col("record_no") + 1))


def catalog_header(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Per column, its name as the first export file writes it."""
    records = catalog_records(tables.read_table(spark, data_dir, tables.CATALOG_LINES))
    cells = F.transform(csv_fields("header_text"), lambda cell: F.struct(snake_name(cell), cell))
    found = records.agg(F.min_by(cells, "export_file")).first()[0] or []
    return HEADER_OF | dict(reversed([(column, cell) for column, cell in found]))


def candidate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = [c for c in CANDIDATE_COLUMNS if c not in ("export_file", "line_no")]
    names = catalog_header(spark, data_dir)
    rows = candidate_table(spark, data_dir).select("export_file", "line_no", record_text([F.col(c) for c in columns], "\t").alias("text"))
    numbered = dense_positions(rows, [F.asc("export_file"), F.asc("line_no")], "record_no").select("record_no", "text")
    return with_header(spark, numbered, [names.get(c, c) for c in columns], "\t")


def missing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["Drugs", "Pubchem"]
    rows = missing_compounds(spark, data_dir).select(F.col("rank").alias("record_no"), record_text([F.col(c) for c in columns], "\t").alias("text"))
    return with_header(spark, rows, columns, "\t")


def intervention_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial codes in the order of the code list, each with its interventions as a JSON
    array of [name,description]."""
    order = inputs.codes(spark, data_dir).groupBy(F.col("trial_code").alias("trial_id")).agg(F.min(F.struct("list_file", "line_no")).alias("at"))
    pairs = F.to_json(F.transform("interventions", lambda x: F.array(x["name"], x["description"])))
    rows = trial_interventions(spark, data_dir).join(order, "trial_id").select("at", record_text([F.col("trial_id"), pairs], ",").alias("text"))
    return dense_positions(rows, [F.asc("at")], "record_no").select("record_no", "text")


FILES = {"drug_candidates.tsv": candidate_records, "missing_compounds.tsv": missing_records, "interventions.csv": intervention_records}


def releases(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the finished releases in a folder, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(n.removeprefix(RELEASE)) for n in names if n.startswith(RELEASE))


def release(spark: SparkSession, files: dict[str, DataFrame], folder: str) -> str:
    """Writes (record_no, text) tables as text files, makes them visible together as the
    newest release in a folder, and returns the release's path."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    staged = f"{folder}/_staged-{uuid.uuid4().hex}"
    for name, records in files.items():
        records.orderBy("record_no").select("text").write.text(f"{staged}/{name}", lineSep="\n")
    fs = hadoop_path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    number = max(releases(spark, folder), default=0) + 1
    path = f"{folder}/{RELEASE}{number:06d}"
    if fs.exists(hadoop_path(path)) or not fs.rename(hadoop_path(staged), hadoop_path(path)):
        raise FileExistsError(f"{path} was made by another run; the new files are in {staged}")
    return path


def publish_data_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publishes the three files as the newest release in a folder; returns their records
    as written."""
    files = {name: records(spark, data_dir) for name, records in FILES.items()}
    release(spark, files, out_dir or state_dir(spark, "published"))
    parts = [records.select(F.lit(name).alias("file"), "record_no", "text") for name, records in files.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
