"""Written outputs read back equal to the tables they were written from."""

from __future__ import annotations

import csv
import glob
import json
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from curalink.plans import candidates, curation, reports, studies
from curalink.sources.catalog import HEADER_OF


def read_parts(folder: str, pattern: str = "part-*") -> list[str]:
    lines = []
    for path in sorted(glob.glob(os.path.join(folder, pattern))):
        with open(path, encoding="utf-8", newline="") as fh:
            lines.append(fh.read())
    return lines


def test_candidate_table_tsv_round_trip(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="curalink-sink-"), "candidates")
    table = candidates.candidate_table(spark, small_dir)
    candidates.write_candidate_table(table, out)
    with pytest.raises(AnalysisException):  # an earlier output is never replaced
        candidates.write_candidate_table(table, out)
    rows = []
    header = None
    for text in read_parts(out):
        reader = csv.reader(text.splitlines(), delimiter="\t", quotechar='"')
        part_header = next(reader, None)
        header = header or part_header
        rows.extend(reader)
    cols = [c for c in candidates.CANDIDATE_COLUMNS if c not in ("export_file", "line_no")]
    assert header == [HEADER_OF.get(c, c) for c in cols]
    expected = sorted(table.collect(), key=lambda r: (r.export_file, r.line_no))
    assert rows == [["" if r[c] is None else r[c] for c in cols] for r in expected]


def test_missing_report_in_rank_order(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="curalink-sink-"), "missing")
    missing = curation.missing_compounds(spark, small_dir)
    curation.write_missing_report(missing, out)
    names = []
    for text in read_parts(out):
        names.extend(row[0] for row in list(csv.reader(text.splitlines(), delimiter="\t"))[1:])
    assert names == [r.Drugs for r in sorted(missing.collect(), key=lambda r: r["rank"])]


def test_interventions_csv_and_html_rows(spark, small_dir):
    base = tempfile.mkdtemp(prefix="curalink-sink-")
    pairs = studies.trial_interventions(spark, small_dir)
    studies.write_interventions(pairs, f"{base}/pairs")
    got = {}
    for text in read_parts(f"{base}/pairs"):
        for code, blob in csv.reader(text.splitlines()):
            got[code] = [(p.get("name"), p.get("description")) for p in json.loads(blob)]
    assert got == {r.trial_id: [(p.name, p.description) for p in r.interventions] for r in pairs.collect()}
    html = reports.candidate_html_rows(spark, small_dir)
    reports.write_html_rows(html, f"{base}/html")
    lines = "".join(read_parts(f"{base}/html")).splitlines()
    assert lines[0].startswith("<tr><th>") and len(lines) == html.count()


def test_registry_load_drops_empty_columns_and_reports_fallback(spark, small_dir):
    from curalink.operators.clean import drop_null_columns
    from curalink.plans import registry_audits

    out = tempfile.mkdtemp(prefix="curalink-load-")
    report = registry_audits.write_registry(spark, small_dir, out)
    audit = registry_audits.feed_encoding_audit(spark, small_dir)
    assert {r.feed_file for r in report.collect()} == {
        r.feed_file for r in audit.collect() if r.encoding == "ISO-8859-1"
    }
    loaded = spark.read.parquet(f"{out}/registry")
    assert loaded.count() == registry_audits.registry_ingest(spark, small_dir).count()
    df = spark.createDataFrame([(1, None, "a"), (2, None, None)], "k int, empty string, some string")
    assert drop_null_columns(df).columns == ["k", "some"]


def test_ignore_list_report(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="curalink-sink-"), "ignored")
    # Made-up names: one without a reason, one with characters that need quotes.
    rows = [("b", "typo"), ("a\"b\tc", None), ("Z", "class of drugs")]
    curation.write_ignore_list(spark.createDataFrame(rows, "Drugs string, Reason string"), out)
    written = [r for text in read_parts(out) for r in csv.reader(text.splitlines(), delimiter="\t")]
    assert [r for r in written if r != ["Drugs", "Reason"]] == [["Z", "class of drugs"], ["a\"b\tc", ""], ["b", "typo"]]


def test_parquet_reports_read_back(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="curalink-sink-")
    reports.write_catalog(spark, small_dir, f"{folder}/catalog")
    reports.write_catalog_quarantine(spark, small_dir, f"{folder}/quarantine")
    studies.write_fetch_errors(studies.study_fetch_errors(spark, small_dir), f"{folder}/errors")
    expected = {
        "catalog": reports.inputs.catalog(spark, small_dir),
        "quarantine": reports.catalog_row_quarantine(spark, small_dir),
        "errors": studies.study_fetch_errors(spark, small_dir),
    }
    for name, table in expected.items():
        stored = spark.read.parquet(f"{folder}/{name}")
        assert stored.columns == table.columns
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, table.collect()))
