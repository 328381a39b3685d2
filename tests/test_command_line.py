"""Results saved from the command line read back in each format."""

from __future__ import annotations

import csv

import pytest

from curalink.__main__ import main
from curalink.plans import curation, reports


def saved(folder) -> str:
    return "".join(p.read_text(encoding="utf-8") for p in sorted(folder.glob("part-*")))


def test_tsv_report(spark, small_dir, tmp_path):
    main(["missing_compounds", small_dir, "--out", str(tmp_path / "out"), "--format", "tsv"])
    rows = [r for r in csv.reader(saved(tmp_path / "out").splitlines(), delimiter="\t") if r != ["Drugs", "Pubchem"]]
    expected = curation.missing_compounds(spark, small_dir).orderBy("rank").collect()
    assert expected and rows == [[r.Drugs, r.Pubchem] for r in expected]


def test_csv_with_header(spark, small_dir, tmp_path):
    main(["ignore_list_ingest", small_dir, "--out", str(tmp_path / "out"), "--format", "csv"])
    table = curation.ignore_list_ingest(spark, small_dir)
    rows = [tuple(r) for r in csv.reader(saved(tmp_path / "out").splitlines()) if r != table.columns]
    assert rows and sorted(rows) == sorted(tuple("" if v is None else str(v) for v in r) for r in table.collect())


def test_html_rows(spark, small_dir, tmp_path):
    main(["candidate_html_rows", small_dir, "--out", str(tmp_path / "out"), "--format", "html"])
    expected = [r.html for r in reports.candidate_html_rows(spark, small_dir).collect()]
    assert sorted(saved(tmp_path / "out").splitlines()) == sorted(line for html in expected for line in html.splitlines())


def test_refusals(spark, small_dir, tmp_path):
    for arguments in (["--out", str(tmp_path)], ["--out", str(tmp_path / "new"), "--format", "html"]):
        with pytest.raises(SystemExit):
            main(["missing_compounds", small_dir, *arguments])
    assert tmp_path.exists()
