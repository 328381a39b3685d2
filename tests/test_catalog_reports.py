"""Catalog reports on rows whose results are worked out by hand. All rows are made up for
the test."""

from __future__ import annotations

import glob
import json

import pytest

from curalink.plans import catalog_reports, missed_links
from tests.feeds import catalog_rows, day, feed_rows, record, trial, write_folder

CATALOG = [
    {"Compound Name": "Foo", "Clinical name": "F-1", "Other names": "foolin, Foolin", "Pubchem": "7", "Viral Bait": "b1", "Human Target": "t1",
     "References": "PMID:1, 10.1/X", "Affinity Type": "Ki, KD", "Affinity (nM)": "1, 2, 3", "Drug Status": "Approved"},
    {"Compound Name": "Bar", "Clinical name": "-", "Viral Bait": "b1", "Human Target": "t2", "References": "pmid:1,  , 10.1/x"},
    {"Compound Name": "Baz", "Clinical name": "-", "Viral Bait": "b1", "References": "10.1/X"},
    {"Compound Name": "FOO", "Other names": "Zed", "Viral Bait": "b2", "Drug Status": "Withdrawn", "Affinity (nM)": "9", "Notes": "n"},
    {"Compound Name": "Quux", "Other names": "zed, Other", "Pubchem": "8", "Viral Bait": "b1", "Human Target": "t1", "Drug Status": "Approved"},
    {"Compound Name": "Last", "Pubchem": "8"},
]
USES = {"Protocol": {"OverallStatus": "Done", "Arms": [[{"InterventionType": "Drug", "InterventionName": "foo", "InterventionDescription": "daily",
        "InterventionOtherNameList": {"InterventionOtherName": ["New Name", " ", "F-1", "zed", 5, "New Name"]}}]]}}
PLAIN = {"x": [{"InterventionType": "Drug", "InterventionName": "Foolin", "InterventionOtherNameList": {"InterventionOtherName": ["NEW name"]}}]}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    feed = feed_rows("a", 10, 1, [trial("N1", "Foo, new name, New Name"), trial("N2", "foolin, Bar"), trial("N3", "Nothing")])
    docs = [record(1, "N1", 2, USES), record(2, "N1", 1, PLAIN), record(3, "N2", 1, PLAIN), record(4, "N8", 3, "{"), record(5, "N8", 2, PLAIN)]
    return write_folder(spark, str(tmp_path_factory.mktemp("catalog") / "in"), feed, catalog_rows(*CATALOG), docs)


def test_bibliography_numbers_works_by_first_citation(spark, folder):
    found = [tuple(r) for r in catalog_reports.candidate_bibliography(spark, folder).orderBy("number").collect()]
    assert found == [("pmid:1", 1, "PMID:1", ["Bar", "Foo"]), ("10.1/X", 2, "10.1/X", ["Baz", "Foo"]), ("10.1/x", 3, "10.1/x", ["Bar"])]


def test_consolidation_follows_chains_and_lists_conflicts(spark, folder):
    rows = {r["compound_name"]: r for r in catalog_reports.catalog_consolidation(spark, folder).collect()}
    assert set(rows) == {"Foo", "Bar", "Baz"}  # a dash links nothing
    foo = rows["Foo"]
    assert (foo["line_no"], foo["members"], foo["pubchem"], foo["notes"], foo["drug_status"]) == (5, 4, "7", "n", "Approved")
    assert foo["clinical_name"] == ["F-1"]
    assert foo["other_names"] == ["FOO", "Foolin", "Last", "Other", "Quux", "Zed", "foolin", "zed"]
    assert [tuple(m) for m in foo["measurements"]] == [("Ki", "1"), ("KD", "2"), ("Ki", "3"), (None, "9")]
    assert foo["conflicts"] == ["drug_status", "pubchem", "viral_bait"] and foo["references"] == ["10.1/X", "pmid:1"]
    assert rows["Bar"]["members"] == 1 and rows["Bar"]["conflicts"] == [] and rows["Baz"]["measurements"] == []


def test_profiles_are_written_as_json(spark, folder, tmp_path):
    rows = {r["compound_name"]: r for r in catalog_reports.compound_profiles(spark, folder, str(tmp_path / "json")).collect()}
    foo = rows["Foo"]
    assert foo["names"] == ["F-1", "Foo", "Foolin", "foolin"]
    trials = [(t["trial_id"], t["in_registry"], t["in_record"], t["status"], t["descriptions"]) for t in foo["trials"]]
    # Lists inside lists hold no interventions, so the record of N1 gives its status only.
    assert trials == [("N1", True, False, "Done", []), ("N2", True, True, None, []), ("N8", False, True, None, [])]
    assert rows["Last"]["trials"] == [] and rows["Last"]["references"] == []
    lines = [json.loads(line) for part in glob.glob(f"{tmp_path}/json/part-*") for line in open(part, encoding="utf-8")]
    assert len(lines) == len(CATALOG) and {"compound_name", "trials", "names"} <= set(lines[0])


def test_landscape_counts_once_per_subtotal(spark, folder):
    found = {tuple(r)[:3]: tuple(r)[3:] for r in catalog_reports.target_trial_landscape(spark, folder).collect()}
    assert found == {
        ("target", "b1", "t1"): (2, 1, 2), ("target", "b1", "t2"): (1, 1, 1), ("target", "b1", None): (1, 0, 0), ("target", "b2", None): (1, 1, 1),
        ("target", None, None): (1, 0, 0), ("bait", "b1", None): (4, 2, 2), ("bait", "b2", None): (1, 1, 1), ("bait", None, None): (1, 0, 0),
        ("all", None, None): (6, 3, 2),
    }


def test_aliases_from_records(spark, folder):
    found = {(r["compound_name"], r["alias"]): tuple(r)[2:] for r in missed_links.record_alias_proposals(spark, folder).collect()}
    assert found[("Foo", "new name")] == (3, [], ["New Name", "new name"])
    assert found[("Foo", "zed")] == (1, ["FOO", "Quux"], []) and found[("FOO", "f-1")] == (1, ["Foo"], [])
    assert set(found) == {("Foo", "new name"), ("Foo", "zed"), ("FOO", "new name"), ("FOO", "f-1")}
