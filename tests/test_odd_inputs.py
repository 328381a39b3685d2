"""Inputs on which a job could easily go wrong. All rows are made up for the test."""

from __future__ import annotations

import itertools
import random

from curalink.functions.display import reference_list
from curalink.plans import learning, registry_audits, sketches
from tests.feeds import HEADER, catalog_rows, day, feed_rows, trial, write_folder


def test_column_encodings_of_odd_headers(spark, tmp_path):
    lines = [
        b"\r\rID\tTitle\tTitle\r", b"alone", b"1\tok\t\xff\r", b"2\t\xe9\tfine\textra\t\xfe", b"3\t\r", b"4\t\xc3\xa9\r\r",
    ]
    rows = [("a", i + 1, line, day(1).date(), day(1)) for i, line in enumerate(lines)]
    rows += [("b", 1, HEADER, day(1).date(), day(1))] * 2
    found = registry_audits.registry_column_encodings(spark, write_folder(spark, str(tmp_path / "in"), rows)).collect()
    a = {r["column_name"]: (r["cells"], r["invalid_cells"], r["utf8"]) for r in found if r["feed_file"] == "a"}
    assert a == {"ID": (4, 0, True), "Title": (6, 2, False), None: (2, 1, False)}
    assert {tuple(r)[1:] for r in found if r["feed_file"] == "b"} == {(n, 0, 0, True) for n in ["ID", "Title", "Drugs", "Type", "Ctl", "MA", "Notes"]}


def test_learning_without_examples(spark, tmp_path):
    none = write_folder(spark, str(tmp_path / "none"), feed_rows("a", 1, 1, [trial("N1", "Xa, Yb")]), catalog_rows({"Compound Name": "Foo"}), ignored=["Drugs\tReason", "Zz"])
    assert {tuple(r) for r in learning.non_drug_token_classifier(spark, none).collect()} == {("Xa", 0.5), ("Yb", 0.5)}
    assert {tuple(r) for r in learning.ignore_reason_predictor(spark, none).collect()} == {("Xa", None, None), ("Yb", None, None)}
    one_kind = write_folder(
        spark, str(tmp_path / "one"), feed_rows("a", 1, 1, [trial("N1", "Xa, ND: walk")]), catalog_rows({"Compound Name": "Foo"}), ignored=["Drugs\tReason", "Zz\tfood"]
    )
    assert [tuple(r) for r in learning.non_drug_token_classifier(spark, one_kind).collect()] == [("Xa", 1.0)]
    assert [r["predicted_reason"] for r in learning.ignore_reason_predictor(spark, one_kind).collect()] == ["food"]


def test_a_line_separator_is_an_item_of_its_own(spark):
    given = spark.createDataFrame([("a,  ",), ("a,,b, , ",), (", ",)], "refs string")
    assert [[x["label"] for x in r[0]] for r in given.select(reference_list("refs")).collect()] == [["a", " "], ["a", "", "b"], []]


def test_near_duplicates_at_any_threshold(spark):
    rng = random.Random(4)
    titles = {i: " ".join(rng.choice("abc") for _ in range(rng.randint(1, 9))) for i in range(80)}
    runs = {i: {tuple(w[j : j + 3]) for j in range(max(1, len(w) - 2))} for i, w in ((i, t.split()) for i, t in titles.items())}
    docs = spark.createDataFrame(list(titles.items()), "id long, title string")
    for threshold in (0.3, 0.5, 0.9):
        found = {(r["a"], r["b"]) for r in sketches.near_duplicate_pairs(docs, "id", "title", threshold).collect()}
        alike = lambda a, b: len(runs[a] & runs[b]) >= threshold * len(runs[a] | runs[b])
        assert found == {(a, b) for a, b in itertools.combinations(titles, 2) if alike(a, b)}


def test_compounds_behind_misspellings_brands_and_combinations(spark, tmp_path):
    rng = random.Random(6)
    make = lambda: "".join(rng.choice("bcdfglmnprstv") + rng.choice("aeiou") for _ in range(6))
    names = [make() for _ in range(60)]
    misspell = lambda n: n[:5] + "x" + n[6:]
    catalog = catalog_rows(*({"Compound Name": n, "Other names": f"{misspell(n)}, {make()}", "Pubchem": str(100 + i)} for i, n in enumerate(names)))
    queue = [names[3][:7] + "z" + names[3][8:], "Brandix", f"{names[5]}/{names[6]}", f"{names[7]} and nothing", "Qqqq"]
    replies = [(i, n, day(1), 200, str(100 + i)) for i, n in enumerate(names)] + [(99, "brandix", day(1), 200, "999\n109")]
    fixes = [(misspell(n)[:-1], n) for n in names[20:40]]
    folder = write_folder(spark, str(tmp_path / "in"), feed_rows("a", 1, 1, [trial("N1", ", ".join(queue))]), catalog, fixes=fixes, replies=replies)
    found = {(r["Drugs"], r["compound_name"]): (r["method"], r["score"]) for r in learning.compound_name_matcher(spark, folder).collect()}
    best = {}
    for (drug, compound), (method, score) in found.items():
        assert 0 <= score <= 1
        best.setdefault(drug, []).append((score, compound, method))
    assert max(best[queue[0]])[1:] == (names[3], "similar")
    assert max(best["Brandix"])[1:] == (names[9], "same_id")
    assert {c for _, c, m in best[queue[2]] if m == "combination"} == {names[5], names[6]}
    assert "Qqqq" not in best
    bare = write_folder(spark, str(tmp_path / "bare"), feed_rows("a", 1, 1, [trial("N1", "Foo/Bar, x")]), catalog_rows({"Compound Name": "Foo"}, {"Compound Name": "Bar"}))
    assert {tuple(r) for r in learning.compound_name_matcher(spark, bare).collect()} == {("Foo/Bar", c, "combination", 1.0) for c in ("Foo", "Bar")}
