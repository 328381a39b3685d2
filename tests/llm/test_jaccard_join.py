"""The grouped prefix join against all pairs of small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from curalink.llm import jaccard_join
from curalink.llm.jaccard_join import similar_groups
from curalink.llm.repeated_values import exploded_repeats
from curalink.llm.shingles import CHUNK_BYTES, word_hashes


def brute(rows, words, percent):
    sets, parent = [], list(range(len(rows)))
    for _, text in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(own[i : i + words]) for i in range(max(len(own) - words, 0) + 1)} if own else set())

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and None not in (rows[i][0], rows[j][0]) and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                parent[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[root(i)] = min(doc, least.get(root(i), doc))
    return [(doc, len(s), None if doc is None else least[root(i)]) for i, ((doc, _), s) in enumerate(zip(rows, sets))]


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_components_equal_all_pairs(spark, words, percent):
    rng = random.Random(words)
    word = lambda: rng.choice(["la", "Der", "Ét", "x y", "of"]) + str(rng.randint(0, 40))
    bases = [[word() for _ in range(rng.choice([8, 40, 90]))] for _ in range(8)]
    line = [word() for _ in range(30)]  # shared by unrelated texts
    rows = [(1000, None), (1001, ""), (1002, " \n\t"), (1003, "one"), (1004, "ONE"), (1005, "one two"), (None, "one"), (None, None), (1006, "a a a a a a a a")]
    for i in range(150):
        text = list(rng.choice(bases))
        for _ in range(rng.randint(0, 4)):
            text[rng.randrange(len(text))] = word()
        rows.append((900 - i, " ".join(text + (line if i % 3 == 0 else []))))
    rows += rows[-3:]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n int, node string")
    found = similar_groups(frame, words, percent)
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(brute(rows, words, percent), key=key)


def test_no_documents(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_values_are_never_left_out(spark):
    rng = random.Random(2)
    values = [rng.randrange(-(2**63), 2**63) for _ in range(3000)]
    rows = [(i, [values[i], *rng.sample(values[:300], rng.randint(0, 4))]) for i in range(300, 3000)] + [(1, []), (None, values[:1])]
    frame = spark.createDataFrame(rows, "n long, own array<long>").repartition(7)
    held = Counter(v for _, own in rows for v in own)
    found = [tuple(r) for r in exploded_repeats(frame, "own", "value", "place").collect()]
    every = {(n, v, place) for n, own in rows for place, v in enumerate(own)}
    repeats = {row for row in every if held[row[1]] > 1}
    assert len(found) == len(set(found)) and repeats <= set(found) <= every
    assert len(found) < len(repeats) + 100  # hardly any single value gets through
    assert exploded_repeats(frame.limit(0), "own", "value", "place").count() == 0


def test_copies_under_one_id_do_not_multiply_pairs(spark, monkeypatch):
    # Texts made up for the test: 40 copies each of two near copies, every copy under the id of its text.
    line = [f"w{i}" for i in range(60)]
    texts = [" ".join(line), " ".join([*line[:-1], "other"])]
    frame = spark.createDataFrame([(i, texts[i]) for i in (0, 1) for _ in range(40)], "doc_id long, text string")
    found, links = [], jaccard_join._links

    def counted(*args):
        found.append(links(*args))
        return found[-1]

    monkeypatch.setattr(jaccard_join, "_links", counted)
    assert {tuple(r) for r in similar_groups(frame).collect()} == {(0, 56, 0), (1, 56, 0)}
    assert sum(df.count() for df in found) == 1


def test_word_hashes_do_not_depend_on_what_surrounds_a_word():
    data = "one  two\tthree one é".encode() + b" x" * CHUNK_BYTES + b" two"
    hashes, starts = word_hashes(data)
    alone = lambda word: word_hashes(word.encode())[0][0]
    assert [alone(w) for w in ("one", "two", "three", "one", "é", "x")] == hashes[:6].tolist() and hashes[-1] == alone("two")
    assert starts[:3].tolist() == [0, 5, 9] and len(set(hashes.tolist())) == 5
    assert len(word_hashes(b"")[0]) == len(word_hashes(b" \n")[0]) == 0


def test_large_ids_stay_exact_beside_a_missing_one(spark):
    big = 2**62 + 1
    frame = spark.createDataFrame([(big, "a b c"), (big + 1, "a b c"), (None, None)], "doc_id long, text string")
    assert {tuple(r) for r in similar_groups(frame).collect()} == {(big, 1, big), (big + 1, 1, big), (None, 0, None)}
