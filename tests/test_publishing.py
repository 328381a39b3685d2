"""Published text files, read back by a CSV parser and checked against the jobs. All
rows are made up for the test."""

from __future__ import annotations

import csv
import glob
import json

from curalink.plans import candidates, publishing
from tests.feeds import catalog_rows, day, feed_rows, record, trial, write_folder


def read_parts(path: str) -> str:
    return b"".join(open(p, "rb").read() for p in sorted(glob.glob(f"{path}/part-*"))).decode()


def test_published_files(spark, tmp_path):
    notes = 'a "quoted", text'
    catalog = catalog_rows({"Compound Name": "Foo", "Notes": notes, "Other names": "x, y"}, {"Compound Name": "Zed\tTab"})
    feed = feed_rows("a", 10, 1, [trial("N1", 'Foo, be"ta, Alpha, ab')])
    uses = {"x": [{"InterventionType": "Drug", "InterventionName": 'a"b\\/\té\x01', "InterventionDescription": "two\nlines"}, {"InterventionType": "Drug", "InterventionName": "n"}]}
    docs = [record(i, code, 1, uses) for i, code in enumerate(["NCT01", "NCT02", "NCT03"])]
    replies = [(1, "alpha", day(1), 200, "7\n8")]
    folder = write_folder(spark, str(tmp_path / "in"), feed, catalog, docs, codes=["NCT03", "", "NCT01", "NCT03"], replies=replies)
    out = str(tmp_path / "out")
    found = publishing.publish_data_files(spark, folder, out)
    texts = {name: read_parts(f"{out}/release-000001/{name}") for name in publishing.FILES}
    for name, text in texts.items():
        rows = sorted((r["record_no"], r["text"]) for r in found.filter(found.file == name).collect())
        assert [n for n, _ in rows] == list(range(1, len(rows) + 1))
        assert "".join(t + "\n" for _, t in rows) == text

    table = list(csv.reader(texts["drug_candidates.tsv"].splitlines(), delimiter="\t"))
    want = candidates.candidate_table(spark, folder).orderBy("line_no").drop("export_file", "line_no").collect()
    assert table[0][:2] == ["Compound Name", "Clinical name"] and table[0][-1] == "trials_html"
    assert table[1:] == [[v or "" for v in r] for r in want]
    assert '"a ""quoted"", text"' in texts["drug_candidates.tsv"]
    assert texts["missing_compounds.tsv"] == 'Drugs\tPubchem\nAlpha\t7,8\nab\t\n"be""ta"\t\n'
    pairs = '[["a\\"b\\\\/\\té\\u0001","two\\nlines"],["n",null]]'
    assert texts["interventions.csv"] == "".join(f'{code},"{pairs.replace(chr(34), chr(34) * 2)}"\n' for code in ["NCT03", "NCT01"])
    assert json.loads(pairs)[0] == ['a"b\\/\té\x01', "two\nlines"]


def test_releases_become_visible_as_a_whole(spark, tmp_path, monkeypatch):
    out = str(tmp_path)
    records = lambda text: {"a.csv": spark.createDataFrame([(2, text), (1, "first")], "record_no long, text string")}
    publishing.release(spark, records("old"), out)
    broken = spark.createDataFrame([(1, "x")], "record_no long, text string").selectExpr("record_no", "CAST(raise_error('stop') AS string) AS text")
    try:
        publishing.release(spark, records("new") | {"b.csv": broken}, out)
    except Exception as error:
        assert "stop" in str(error)
    assert publishing.releases(spark, out) == [1]
    assert publishing.release(spark, records("new"), out).endswith("release-000002")
    assert read_parts(f"{out}/release-000001/a.csv") == "first\nold\n"
    assert read_parts(f"{out}/release-000002/a.csv") == "first\nnew\n"
