"""Jobs over a tiny hand-built data folder whose expected results are worked
out by hand. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from curalink.jobs import JOBS
from curalink.plans import studies
from tests import feeds

HEADER = b"ID\tTitle\tDrugs\tType\tCtl\tMA\tNotes\r"
NEW_A = "trials-2020-02-01-b000.tsv"
NEW_B = "trials-2020-02-01-b001.tsv"
OLD = "trials-2020-01-01-b000.tsv"
CATALOG_HEADER = (
    "Page,Compound Name,Clinical name,Other names,Drug Status,Pubchem,Drugbank,Notes,Affinity,Promising,"
    "Affinity Type,Affinity (nM),Clinical provider,Human Target,Viral Bait,Mechanism,References,Biochemical provider"
)


def ts(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day + "T10:00:00")


@pytest.fixture(scope="module")
def tiny_dir(spark):
    folder = tempfile.mkdtemp(prefix="curalink-tiny-")
    new, old = dt.date(2020, 2, 1), dt.date(2020, 1, 1)
    feed = [
        (NEW_A, 1, HEADER, new, ts("2020-02-02")),
        # This file holds byte 0x81, so the whole file is read as ISO-8859-1.
        (NEW_A, 2, b'<a href="u1">NCT01</a>\tTitle \x93q\x81\tFoo, bar\tDrug Repurposing\tY\tN\t\r', new, ts("2020-02-02")),
        (NEW_A, 2, b'<a href="u1">NCT01</a>\tTitle \x93q\x81\tFoo, bar\tDrug Repurposing\tY\tN\t\r', new, ts("2020-02-02")),
        (NEW_A, 3, b"NCT02\tT2\tFOO, ND: Diet, nd: walk, Abc, ABC, \tOther\ty\tNA\t\r", new, ts("2020-02-02")),
        (NEW_A, 4, b"\r", new, ts("2020-02-02")),
        (NEW_B, 1, HEADER, new, ts("2020-02-03")),
        (NEW_B, 2, b'<a href="u3">NCT03</a>\tTi\rtle \x93\tFoox, Baz\tOther\tN\tY\t\r', new, ts("2020-02-03")),
        (OLD, 1, HEADER, old, ts("2020-02-04")),
        (OLD, 2, b'<a href="u9">NCT09</a>\tOld\tFoo\tOther\tY\tY\t\r', old, ts("2020-02-04")),
    ]
    spark.createDataFrame(
        feed, "feed_file string, line_no bigint, line binary, snapshot_date date, fetched_at timestamp"
    ).write.parquet(f"{folder}/trial_feed_lines.parquet")
    catalog = [
        "Drug sheet,,", "Curated list", ",,,,", CATALOG_HEADER, "Antivirals",
        '1,Foo,"Bar",FOO,Approved,123,,,,,"Ki, KD","1, 2, 3",,,,,"PMID:1, 10.1/AB",',
        "1,Baz,-,,NA,,,,,,,,,,,,,Vendor V",
        "1,,x,,,,,,,,,,,,,,,",
    ]
    spark.createDataFrame(
        [("cat.csv", i + 1, line + "\r") for i, line in enumerate(catalog)], "export_file string, line_no bigint, line string"
    ).write.parquet(f"{folder}/catalog_lines.parquet")
    ignore = ["Drugs\tReason", "Abc\tfirst", "Abc\tsecond", "walk"]
    spark.createDataFrame(
        [("ign.tsv", i + 1, line) for i, line in enumerate(ignore)], "list_file string, line_no bigint, line string"
    ).write.parquet(f"{folder}/ignore_lines.parquet")
    spark.createDataFrame([("Foox", "Foo")], "wrong string, right string").write.parquet(f"{folder}/spelling_fixes.parquet")
    codes = ["NCT01,x", '"NCT03",y', "nct04", "", " NCT05"]
    spark.createDataFrame(
        [("codes.csv", i + 1, line) for i, line in enumerate(codes)], "list_file string, line_no bigint, line string"
    ).write.parquet(f"{folder}/code_list_lines.parquet")
    docs = [
        (1, "NCT01", ts("2020-03-01"), 200,
         '{"S": {"InterventionList": [{"InterventionType": "Drug", "InterventionName": "Foo", '
         '"InterventionDescription": "d1"}, {"InterventionType": "Device", "InterventionName": "Pad"}]}}'),
        (2, "NCT01", ts("2020-02-01"), 200, '{"InterventionType": "Drug", "InterventionName": "Old"}'),
        (3, "NCT03", ts("2020-03-05"), 503, "<html>busy</html>"),
        (4, "NCT03", ts("2020-03-01"), 200, '{"a": [1, '),
    ]
    spark.createDataFrame(
        docs, "response_id bigint, trial_id string, fetched_at timestamp, http_status int, body string"
    ).write.parquet(f"{folder}/study_docs.parquet")
    replies = [
        (1, "abc", ts("2020-03-01"), 200, "7\n8\n"),
        (2, "ABC", ts("2020-03-02"), 503, "busy"),
        (3, "nd: walk", ts("2020-03-01"), 503, "busy"),
        (4, "Foo", ts("2020-03-01"), 200, "124\n"),
    ]
    spark.createDataFrame(
        replies, "reply_id bigint, query_name string, fetched_at timestamp, http_status int, body string"
    ).write.parquet(f"{folder}/cid_replies.parquet")
    return folder


def run(spark, folder, name):
    return JOBS[name](spark, folder).collect()


def test_registry_decoding_per_file(spark, tiny_dir):
    rows = {(r.feed_file, r.line_no): r for r in run(spark, tiny_dir, "registry_ingest")}
    assert set(rows) == {(NEW_A, 2), (NEW_A, 3), (NEW_B, 2), (OLD, 2)}
    assert rows[(NEW_A, 2)].Title == "Title \u0093q\u0081"
    assert rows[(NEW_B, 2)].Title == "Title “"
    assert (rows[(NEW_A, 2)].trial_id, rows[(NEW_A, 2)].trial_url) == ("NCT01", "u1")
    assert (rows[(NEW_A, 3)].trial_id, rows[(NEW_A, 3)].trial_url) == ("NCT02", None)
    assert (rows[(NEW_A, 3)].Ctl, rows[(NEW_A, 3)].MA) == (None, None)


def test_trial_mentions(spark, tiny_dir):
    got = sorted((r.feed_file, r.line_no, r.pos, r.drug) for r in run(spark, tiny_dir, "trial_mentions"))
    assert got == [
        (NEW_A, 2, 0, "Foo"), (NEW_A, 2, 1, "bar"),
        (NEW_A, 3, 0, "FOO"), (NEW_A, 3, 2, "nd: walk"), (NEW_A, 3, 3, "Abc"), (NEW_A, 3, 4, "ABC"), (NEW_A, 3, 5, ""),
        (NEW_B, 2, 0, "Foo"), (NEW_B, 2, 1, "Baz"),
    ]


def test_catalog_and_synonyms(spark, tiny_dir):
    catalog = {r.compound_name: r for r in run(spark, tiny_dir, "catalog_ingest")}
    assert set(catalog) == {"Foo", "Baz"}
    assert catalog["Foo"].clinical_name == ["Bar"] and catalog["Foo"].other_names == ["FOO"]
    assert catalog["Baz"].drug_status is None and catalog["Baz"].clinical_name == ["-"]
    synonyms = sorted(tuple(r) for r in run(spark, tiny_dir, "compound_synonyms"))
    assert synonyms == [("Baz", "-"), ("Baz", "baz"), ("Foo", "bar"), ("Foo", "foo"), ("Foo", "foo")]


def test_candidate_table_exact_names_only(spark, tiny_dir):
    table = {r.compound_name: r for r in run(spark, tiny_dir, "candidate_table")}
    one, three = '<a href="u1">NCT01</a>', '<a href="u3">NCT03</a>'
    # The case twin doubles each row; the alias and case-variant mentions attach nothing.
    assert table["Foo"].trials_html == f"{one}, {one}, {three}, {three}"
    assert table["Foo"].drug_status == "Covid trial, Approved"
    assert table["Baz"].trials_html == three and table["Baz"].drug_status == "Covid trial"
    assert table["Foo"].clinical_name == "Bar" and table["Baz"].other_names == ""


def test_candidate_table_by_synonym(spark, tiny_dir):
    table = {r.compound_name: r for r in run(spark, tiny_dir, "candidate_table_by_synonym")}
    assert table["Foo"].trials_html == '<a href="u1">NCT01</a>, NCT02, <a href="u3">NCT03</a>'


def test_missing_queue_is_case_sensitive_and_ranked(spark, tiny_dir):
    got = sorted(tuple(r) for r in run(spark, tiny_dir, "missing_compounds"))
    assert got == [("", "", 1), ("ABC", "7,8", 2), ("nd: walk", "", 3)]
    retry = sorted((r.Drugs, r.reason) for r in run(spark, tiny_dir, "lookup_retry_queue"))
    assert retry == [("", "no_reply"), ("nd: walk", "outage_only")]


def test_ignore_list_first_occurrence(spark, tiny_dir):
    assert sorted(tuple(r) for r in run(spark, tiny_dir, "ignore_list_ingest")) == [("Abc", "first"), ("walk", None)]


def test_mention_outcomes_law(spark, tiny_dir):
    outcomes = {(r.feed_file, r.line_no, r.pos): r.outcome for r in run(spark, tiny_dir, "mention_outcomes")}
    assert outcomes[(NEW_A, 3, 1)] == "non_drug"
    assert outcomes[(NEW_A, 3, 3)] == "ignored" and outcomes[(NEW_A, 3, 4)] == "missing"
    mentions = {(r.feed_file, r.line_no, r.pos) for r in run(spark, tiny_dir, "trial_mentions")}
    assert {k for k, v in outcomes.items() if v != "non_drug"} == mentions


def test_code_list_and_interventions(spark, tiny_dir):
    codes = sorted(r.trial_code for r in run(spark, tiny_dir, "code_list_ingest"))
    assert codes == [" NCT05", "NCT01", "NCT03"]
    pairs = {r.trial_id: [tuple(p) for p in r.interventions] for r in run(spark, tiny_dir, "trial_interventions")}
    assert pairs == {"NCT01": [("Foo", "d1")]}
    errors = sorted((r.response_id, r.reason) for r in run(spark, tiny_dir, "study_fetch_errors"))
    assert errors == [(3, "http_error"), (4, "bad_json")]


def test_cid_lookup_prefers_definite_replies(spark, tiny_dir):
    lookup = {r.name_key: (r.cids, r.http_status) for r in run(spark, tiny_dir, "cid_lookup_table")}
    assert lookup["abc"] == (["7", "8"], 200)
    assert lookup["nd: walk"] == ([], 503)
    check = [(r.compound_name, r.status) for r in run(spark, tiny_dir, "catalog_cid_check")]
    assert check == [("Foo", "differs")]


def test_view_and_reports(spark, tiny_dir):
    view = {r.chemical_name: r for r in run(spark, tiny_dir, "candidate_view")}
    assert view["Foo"].affinity == "K<sub>i</sub> = 1<br/>K<sub>D</sub> = 2<br/>K<sub>i</sub> = 3"
    assert view["Baz"].clinical_name == "Baz" and view["Baz"].structure_url is None
    assert view["Foo"].identifier_url.endswith("/compound/123")
    labels = sorted((r.pos, r.label, r.key) for r in run(spark, tiny_dir, "citation_labels"))
    assert labels == [(0, "[a]", "pmid:1"), (1, "[b]", "10.1/AB")]
    html = {r.line_no: r.html for r in run(spark, tiny_dir, "candidate_html_rows")}
    assert html[0].startswith("<tr><th>export_file</th><th>line_no</th>") and html[0].endswith("<th>trials_html</th></tr>")
    page = [r.chemical_name for r in sorted(run(spark, tiny_dir, "candidate_page"), key=lambda r: r.pos)]
    # "covid trial" sorts before "covid trial, approved".
    assert page == ["Baz", "Foo"]


def test_snapshot_diff_and_merge(spark, tiny_dir):
    diff = {(r.trial_id, r.change) for r in run(spark, tiny_dir, "registry_snapshot_diff")}
    assert diff == {("NCT09", "removed"), ("NCT01", "added"), ("NCT02", "added"), ("NCT03", "added")}
    merged = {r.trial_id: r for r in run(spark, tiny_dir, "registry_snapshot_merge")}
    assert merged["NCT09"].active is False and merged["NCT01"].active is True
    assert merged["NCT03"].first_seen == dt.date(2020, 2, 1)


def test_catalog_quarantine_reasons(spark):
    # Made-up catalog export with a duplicate name (other case), a short row and a bad id.
    folder = tempfile.mkdtemp(prefix="curalink-cat-")
    lines = [
        "x,,", "y", ",,,", CATALOG_HEADER,
        "1,Foo,,,Approved,123,,,,,,,,,,,,",
        "1,FOO,,,Approved,12a,,,,,,,,,,,,",
        "1,Bar,,,Approved",
    ]
    spark.createDataFrame(
        [("c.csv", i + 1, line) for i, line in enumerate(lines)], "export_file string, line_no bigint, line string"
    ).write.parquet(f"{folder}/catalog_lines.parquet")
    got = sorted((r.line_no, r.reason) for r in JOBS["catalog_row_quarantine"](spark, folder).collect())
    assert got == [(5, "duplicate_name"), (6, "bad_pubchem"), (6, "duplicate_name"), (7, "field_count")]


def test_streams_read_folder_tables(spark, tiny_dir):
    # The tiny tables are folders of part files, as Spark writes them.
    got = {r.trial_id: r.active for r in run(spark, tiny_dir, "registry_feed_stream")}
    assert got == {r.trial_id: r.active for r in run(spark, tiny_dir, "registry_snapshot_merge")}
    assert {r.name_key for r in run(spark, tiny_dir, "cid_reply_stream")} == {"abc", "nd: walk", "foo"}


def test_catalog_update_proposals(spark, tiny_dir):
    got = sorted(tuple(r) for r in run(spark, tiny_dir, "catalog_update_proposals"))
    assert got == [("7", ["ABC"], [], "add_compound", 1), ("8", ["ABC"], [], "add_compound", 1)]


def test_compound_trial_evidence(spark, tiny_dir):
    got = sorted(tuple(r) for r in run(spark, tiny_dir, "compound_trial_evidence"))
    assert got == [
        ("Baz", "NCT03", True, False, []), ("Foo", "NCT01", True, True, ["d1"]),
        ("Foo", "NCT02", True, False, []), ("Foo", "NCT03", True, False, []),
    ]


def test_registry_byte_table(spark, tiny_dir):
    rows = {(r.feed_file, r.line_no, r.pos): r for r in run(spark, tiny_dir, "registry_byte_table")}
    # Lines 2 and 3 of the first file and one line of each other file, of 7 fields each.
    assert len(rows) == 28
    title = rows[(NEW_A, 2, 1)]
    assert (title.column_name, title.text, bytes(title.raw)) == ("Title", None, b"Title \x93q\x81")
    assert bytes(rows[(NEW_A, 3, 1)].raw) == b"T2"
    assert (rows[(OLD, 2, 1)].text, rows[(OLD, 2, 1)].raw) == ("Old", None)
    assert rows[(OLD, 2, 6)].text == ""


def test_alias_conflicts_name_the_compound_with_most_trials(spark, tiny_dir, tmp_path):
    from curalink import tables

    for name in ("trial_feed_lines", "spelling_fixes"):
        tables.read_table(spark, tiny_dir, name).write.parquet(f"{tmp_path}/{name}.parquet")
    # Foo is listed in three trials, Baz in one; Qux and Zed are listed nowhere.
    catalog = [CATALOG_HEADER, "1,Foo,both,", "1,Baz,both,", "1,Zed,none,", "1,Qux,none,"]
    catalog = ["Drug sheet,,", "Curated list", ",,,,", catalog[0], "Antivirals", *[c + "," * 14 for c in catalog[1:]]]
    spark.createDataFrame(
        [("cat.csv", i + 1, line) for i, line in enumerate(catalog)], "export_file string, line_no bigint, line string"
    ).write.parquet(f"{tmp_path}/catalog_lines.parquet")
    got = sorted(tuple(r) for r in run(spark, str(tmp_path), "alias_conflict_resolution"))
    # A mention of the shared name would count for both; none is mentioned here.
    assert got == [("both", "Foo", 3, 1), ("none", None, 0, 0)]


def test_registry_drugs_beside_those_of_the_record(spark, tmp_path):
    # Made-up trials; the record of the second one is no JSON.
    named = {"Intervention": [{"InterventionType": t, "InterventionName": n} for t, n in (("Drug", "ALPHA"), ("Drug", "delta"), ("Device", "beta"))]}
    folder = feeds.write_folder(
        spark, str(tmp_path), feeds.feed_rows("a", 1, 1, [feeds.trial("NCT01", "Alpha, gamma, beta"), feeds.trial("NCT02", "Alpha")]),
        docs=[feeds.record(1, "NCT01", 1, named), feeds.record(2, "NCT02", 1, "<html>")], codes=["NCT01", "NCT02"],
    )
    found = [tuple(r) for r in studies.trial_intervention_crosscheck(spark, folder).collect()]
    assert found == [("NCT01", ["beta", "gamma"], ["delta"], 1)]
