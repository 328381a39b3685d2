"""Names are found in texts as whole words only. All texts are made up for the test."""

from __future__ import annotations

import random
import re


from curalink.operators.name_search import find_names
from curalink.plans.missed_links import unlisted_compound_trials
from tests.feeds import catalog_rows, feed_rows, record, trial, write_folder


def test_whole_names_in_titles_and_records(spark, tmp_path):
    catalog = catalog_rows(
        {"Compound Name": "Foo", "Other names": "foo acid B-12, -, (+)-foo"},
        {"Compound Name": "Bar"}, {"Compound Name": "Élan"}, {"Compound Name": "-beta"}, {"Compound Name": "Q\\E.*"},
    )
    feed = feed_rows("a", 10, 1, [
        trial("N1", "Foo", b"foobar BAR-1 bar2"),  # Foo is listed; bar2 is a longer word
        trial("N2", "", b"with FOO acid b-12 and x-beta"),  # a letter stands before -beta
        trial("N3", "", "sélan, élan 3".encode("cp1252")),
        trial("N4", "", b"(+)-foos, +-beta"),
        trial("N5", "bar", b"q\\e.* bar"),
        trial("N6", "", b"xfoo foo1 foo_"),
    ])
    docs = [
        record(1, "N1", 5, {"Foo": ["x", [["see bar."]]], "n": 1}), record(2, "N2", 5, {"bar": "only a member's name"}),
        record(3, "N2", 4, {"older": "Bar"}), record(4, "N2", 6, "{not json: bar"), record(5, "N9", 6, ["Bar"]), record(6, "N4", 1, '"bar"'),
    ]
    folder = write_folder(spark, str(tmp_path / "in"), feed, catalog, docs)
    assert sorted(tuple(r) for r in unlisted_compound_trials(spark, folder).collect()) == [
        ("N1", "Bar", True, True), ("N2", "Foo", True, False), ("N3", "Élan", True, False), ("N4", "-beta", True, False),
        ("N4", "Bar", False, True), ("N5", "Q\\E.*", True, False), ("N6", "Foo", True, False),
    ]


def test_search_equals_trying_every_name(spark):
    rng = random.Random(9)
    make = lambda n: "".join(rng.choice("ab1 -.é") for _ in range(n))
    names = sorted({make(rng.randint(1, 6)) for _ in range(150)})
    texts = [[make(rng.randint(0, 40)) for _ in range(rng.randint(0, 3))] for _ in range(200)]
    groups = spark.createDataFrame(list(enumerate(texts)), "n int, texts array<string>")
    found = find_names(groups, ["n"], "texts", spark.createDataFrame([(n,) for n in names], "name string"), "name")
    whole = {n: re.compile(r"(?<![^\W_])" + re.escape(n) + r"(?![^\W_])") for n in names if re.search(r"[^\W_]", n)}
    assert {tuple(r) for r in found.collect()} == {(i, n) for i, t in enumerate(texts) for n, p in whole.items() if any(p.search(x) for x in t)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
