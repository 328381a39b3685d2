"""Close names against a plain comparison of every name with every synonym."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from curalink.operators import close_names
from curalink.plans import learning

LEAST = 0.3


def _grams(text):
    text = text.lower()
    return {text[i : i + 3] for i in range(max(len(text) - 2, 1))}


@pytest.fixture(scope="module")
def invented():
    rng = random.Random(3)
    name = lambda: "".join(rng.choice(["ba", "ri", "ket", "olu", "z"]) for _ in range(rng.randint(1, 5)))
    synonyms = sorted({(f"C{i % 25}", name()) for i in range(60)} | {("C1", "é"), ("C2", "ab"), ("C3", "aaaa")})
    return sorted({name().title() for _ in range(40)} | {s for _, s in synonyms[::3]} | {"É", "aB", "aaaaa"}), synonyms


def test_close_names_match_a_plain_comparison(spark, invented, monkeypatch):
    monkeypatch.setattr(close_names, "BLOCK_ROWS", 20)
    monkeypatch.setattr(close_names, "HELD_PAIRS", 50)
    names, synonyms = invented
    want = {}
    for name in names:
        for compound, synonym in synonyms:
            a, b = _grams(name), _grams(synonym)
            if name.lower() != synonym and len(a & b) / len(a | b) >= LEAST:
                want[name, compound] = max(want.get((name, compound), 0), len(a & b) / len(a | b))
    left = spark.createDataFrame([(n,) for n in [*names, None]], "Drugs string")
    right = spark.createDataFrame(synonyms, "compound_name string, synonym string")
    found = close_names.close_compounds(left, right, LEAST).collect()
    assert len(found) == len(want) and {(r.Drugs, r.compound_name): r.similarity for r in found} == want
    assert dict(close_names.similarity_counts(left, right, LEAST).collect()) == Counter(want.values())
    pairs = left.crossJoin(right.select("compound_name").distinct())
    assert {(r.Drugs, r.compound_name): r.similarity for r in close_names.pair_similarity(pairs, right, LEAST).collect()} == want


def test_similar_names_become_no_row_each(spark):
    # Every two of these names are similar, which makes 150 * 149 examples of wrong compounds.
    names = [(f"C{i}", f"verylongcommonname{i:03}") for i in range(150)]
    synonyms = spark.createDataFrame(names, "compound_name string, synonym string")
    known = synonyms.selectExpr("synonym AS Drugs", "compound_name")
    catalog = spark.createDataFrame([], "compound_name string, pubchem string")
    lookup = spark.createDataFrame([], "name_key string, cids array<string>")
    examples = learning.weighted_examples(known, catalog, synonyms, lookup).collect()
    assert sum(r.n for r in examples) == 150 * 149 and len(examples) < 10 and {r.label for r in examples} == {0.0}
