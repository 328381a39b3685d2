"""Column functions on small hand-built rows, including odd values, checked
against expected values or against Python's own codecs and parsers."""

from __future__ import annotations

import csv
import io
import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curalink.functions import display, encoding, text
from curalink.functions.csv import csv_fields
from curalink.functions.json import find_all, parse_json
from curalink.plans.curation import possible_pieces, text_pieces
from curalink.sources.responses import drug_pairs


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_map_flag(spark):
    df = one_col(spark, ["Y", "N", "y", None, "NA"])
    assert values(df, text.map_flag("v")) == [True, False, None, None, None]


def test_missing_markers(spark):
    df = one_col(spark, ["", "NA", "N/A", "nan", "#N/A", "na", " NA", "x"])
    assert values(df, text.null_if_missing("v")) == [None, None, None, None, None, "na", " NA", "x"]


def test_split_mentions_keeps_empty_tokens_and_other_whitespace(spark):
    df = one_col(spark, ["a, b,", None, "a, b ,c", "2,4-D"])
    assert values(df, text.split_mentions("v")) == [["a", "b", ""], None, ["a", "b ", "c"], ["2", "4-D"]]


def test_split_list_strips_and_drops_empty(spark):
    df = one_col(spark, [" a , b,,c ", None, "   ", "-"])
    assert values(df, text.split_list("v")) == [["a ", "b", "c"], [], [], ["-"]]


def test_parse_anchor_only_at_start(spark):
    df = one_col(spark, ['<a href="u">T</a> x', 'x <a href="u">T</a>', "NCT1", None, '<a href="">E</a>'])
    got = [tuple(r) for r in values(df, text.parse_anchor("v"))]
    assert got == [("T", "u"), ('x <a href="u">T</a>', None), ("NCT1", None), (None, None), ("E", "")]


def test_tag_status(spark):
    df = spark.createDataFrame([("T1", "Approved"), ("T1", None), (None, None), (None, "Phase 2")], "t string, s string")
    assert values(df, display.tag_status("s", "t")) == ["Covid trial, Approved", "Covid trial", "", "Phase 2"]


def test_display_name(spark):
    df = spark.createDataFrame([("-", "Foo"), ("", "Foo"), (None, "Foo"), ("Bar", "Foo")], "c string, n string")
    assert values(df, display.display_name("c", "n")) == ["Foo", "Foo", "Foo", "Bar"]


def test_affinity_html_reuses_first_type(spark):
    df = spark.createDataFrame([("Ki, KD", "1, 2, 3"), ("IC50", None), (None, "5"), ("Kd", "1, ")], "t string, v string")
    got = values(df, display.affinity_html("t", "v", sep=", "))
    assert got == ["K<sub>i</sub> = 1, K<sub>D</sub> = 2, K<sub>i</sub> = 3", "", " = 5", "Kd = 1"]


def test_reference_keys(spark):
    df = one_col(spark, ["PMID:1, 10.1/AB", "a,,b,,", None])
    got = values(df, display.reference_list("v"))
    assert [[tuple(x) for x in refs] for refs in got] == [
        [("PMID:1", "pmid:1"), ("10.1/AB", "10.1/AB")],
        [("a", "a"), ("", ""), ("b", "b")],
        [],
    ]


def test_citation_labels(spark):
    df = spark.createDataFrame([(i, f"r{i}") for i in (0, 25, 26)], "pos int, item string")
    assert values(df, display.citation_label(F.col("item"), F.col("pos"), "alpha")) == ["[a]", "[z]", "[]"]
    assert values(df, display.citation_label(F.col("item"), F.col("pos"), "number")) == ["[1]", "[26]", "[27]"]
    assert values(df, display.citation_label(F.col("item"), F.col("pos"), "ref")) == ["r0", "r25", "r26"]


def test_provider_link(spark):
    df = spark.createDataFrame(
        [("https://zinc.example.org/s/1", "5"), ("Vendor X", "5"), (None, "5"), (None, None)], "p string, c string"
    )
    got = values(df, display.provider_link("p", "c"))
    assert got[0] == '<a href="https://zinc.example.org/s/1">ZINC Vendors</a>'
    assert got[1] == "provider:Vendor X"
    assert got[2].endswith('/compound/5#section=Chemical-Vendors">Pubchem Vendors</a>')
    assert "/compound/#section" in got[3]


def test_html_escape(spark):
    df = one_col(spark, ["a&b <i>\"q\" 'x'", None])
    assert values(df, text.html_escape("v")) == ["a&amp;b &lt;i&gt;&quot;q&quot; &#39;x&#39;", None]


def test_drug_pairs_positional_with_missing_description(spark):
    df = spark.createDataFrame(
        [(["Drug", "Device", "Drug"], ["a", "b", "c"], ["x", "y"])], "t array<string>, n array<string>, d array<string>"
    )
    got = [tuple(p) for p in df.select(drug_pairs("t", "n", "d")).first()[0]]
    assert got == [("a", "x"), ("c", None)]


def test_json_walk_rule():
    doc, ok = parse_json('{"z":{"k":"1"},"k":"2","a":[{"k":"3"},[{"k":"4"}]]}')
    assert ok and find_all(doc, ["k"]) == {"k": ["1", "2", "3"]}
    doc, ok = parse_json('{"k": {"k": 1.50, "x": [true, {"k": null}]}, "k": "caf\\u00e9"}')
    assert find_all(doc, ["k"])["k"] == ['{"k":1.50,"x":[true,{"k":null}]}', "1.50", "null", "café"]
    assert find_all(parse_json('[{"k": "1"}]')[0], ["k"]) == {"k": []}
    # Made-up broken bodies: an HTML error page and truncated JSON.
    assert parse_json("<html>503</html>") == (None, False)
    assert parse_json('{"a": [1, 2') == (None, False)


def test_json_key_values_udf(spark):
    from curalink.functions.json import json_key_values

    df = one_col(spark, ['{"A": "x", "b": {"A": 2}}', "not json", None, "{}"])
    got = [tuple(r) for r in values(df, json_key_values("v", ["A"], presence=["b"]))]
    assert got == [(True, ["x", "2"], True), (False, None, None), (False, None, None), (True, [], False)]


@settings(max_examples=25, deadline=None)
@given(st.binary(max_size=40))
def test_decode_feed_matches_python_codecs(spark, raw):
    latin1 = any(b in encoding.CP1252_UNDEFINED for b in raw)
    expected = raw.decode("latin-1") if latin1 else raw.decode("cp1252")
    df = spark.createDataFrame([(bytearray(raw), latin1)], "b binary, f boolean")
    assert df.select(encoding.decode_feed("b", "f")).first()[0] == expected


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.text(alphabet=st.sampled_from(list('ab ,"x\t')), max_size=6),
        min_size=1,
        max_size=5,
    )
)
def test_csv_fields_matches_python_csv(spark, cells):
    buf = io.StringIO()
    csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(cells)
    line = buf.getvalue()
    expected = next(csv.reader([line])) if line else [""]
    df = one_col(spark, [line])
    assert df.select(csv_fields("v")).first()[0] == expected


def _edit_distance(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_pieces_find_every_pair_within_two_edits(spark):
    rng = random.Random(3)
    text = lambda: "".join(rng.choices("abc", k=rng.randint(0, 9)))
    pairs = [(text(), text()) for _ in range(1500)]
    long = "x" * 250 + "y" * 250
    pairs.append((long, long[3:] + "zz"))
    pairs.append((long, long[2:]))
    df = spark.createDataFrame(pairs, "a string, b string")
    rows = df.select("a", "b", F.arrays_overlap(possible_pieces(F.col("a")), text_pieces(F.col("b"))).alias("share")).collect()
    near = [r for r in rows if _edit_distance(r["a"], r["b"]) <= 2]
    assert len(near) > 100 and all(r["share"] for r in near)


def test_json_values_roundtrip_text():
    body = json.dumps({"x": [{"InterventionName": "Foo"}, {"InterventionName": "Bar"}]})
    doc, ok = parse_json(body)
    assert find_all(doc, ["InterventionName"]) == {"InterventionName": ["Foo", "Bar"]}


def test_typed_byte_table_keeps_invalid_columns_as_bytes(spark):
    from curalink.sources.raw_tsv import typed_byte_table

    # Made-up lines: the second column carries a lone 0x93 byte, invalid as UTF-8.
    texts = [b"single", b"Name\tTitl\xc3\xa9\r", b"a\tcaf\xc3\xa9\r", b"b\tq\x93\tmore\t\r", b"single", b"c\t"]
    rows = [("f", i, bytearray(t)) for i, t in enumerate(texts)] + [("g", 0, bytearray(texts[1])), ("g", 1, bytearray(b"d\te"))]
    out = typed_byte_table(spark.createDataFrame(rows, "feed_file string, line_no bigint, line binary"))
    assert out.dtypes[2:] == [("Name", "string"), ("Titlé", "binary"), ("extra_cells", "array<binary>")]
    got = sorted((r[0], r[1], r[2], bytes(r[3]), [bytes(c) for c in r[4]]) for r in out.collect())
    assert got == [
        ("f", 2, "a", "café".encode(), []), ("f", 3, "b", b"q\x93", [b"more", b""]), ("f", 5, "c", b"", []), ("g", 1, "d", b"e", []),
    ]


def test_typed_byte_table_of_no_lines(spark):
    from curalink.sources.raw_tsv import typed_byte_table

    assert typed_byte_table(spark.createDataFrame([], "feed_file string, line_no bigint, line binary")).count() == 0


def test_long_quoted_cells(spark):
    from curalink.functions.csv import csv_fields

    cells = ["x" * 50_000, 'a"' * 20_000, "plain"]
    line = ",".join('"' + c.replace('"', '""') + '"' for c in cells)
    assert spark.createDataFrame([(line,)], "line string").select(csv_fields("line")).first()[0] == cells


def test_json_values_that_are_deep_or_no_valid_text(spark):
    from curalink.functions.json import json_key_values

    # Made-up documents: half a surrogate pair, and deep nesting.
    docs = ['{"k":"\\ud83d x"}', '{"k":' + "[" * 900 + "1" + "]" * 900 + "}", '{"k":{"a":[true,null,2.50,"\\u00e9"]}}']
    frame = spark.createDataFrame([(d,) for d in docs], "body string")
    found = [r[0]["k"] for r in frame.select(json_key_values("body", ["k"])).collect()]
    assert found == [["� x"], ["[" * 900 + "1" + "]" * 900], ['{"a":[true,null,2.50,"é"]}']]


def test_json_documents_are_parsed_once_in_small_batches(spark):
    from curalink.sources.responses import latest_record_strings, usable_latest

    # Made-up responses.
    docs = spark.createDataFrame([("N1", 200, '{"InterventionName": "x"}', 1, 1), ("N1", 200, "no JSON", 2, 2)], "trial_id string, http_status int, body string, fetched_at int, response_id int")
    for latest in (usable_latest(docs), latest_record_strings(docs)):
        plan = latest._jdf.queryExecution().executedPlan().toString()
        assert plan.count("BatchEvalPython") == 1 and "ArrowEvalPython" not in plan
        assert [r.trial_id for r in latest.collect()] == ["N1"]
