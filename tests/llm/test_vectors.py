"""Vector codes and whitening against plain computations over all rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from curalink.llm import vector_codes, whitening
from curalink.llm.vectors import usable_vectors

SCHEMA = "vec_id long, label int, embedding array<float>, codes string, Error string, Whitened int"


def odd_rows(spark, length: int = 8, count: int = 700):
    """Vectors around a few centres, one of them very common, beside unusable ones."""
    rng = random.Random(6)
    centres = [[rng.gauss(0, 1) for _ in range(length)] for _ in range(5)]
    rows = [(i, rng.choice([0, 1, None]), [x + rng.gauss(0, 0.2) for x in rng.choice(centres)], "c", "e", 1) for i in range(count)]
    rows += [(2000 + i, 1, centres[0], "c", "e", 1) for i in range(count // 2)]
    rows += rows[:3] + [(None, 1, centres[1], None, None, None)]
    bad = [None, [], [1.0], [None] * length, [float("nan")] * length, [1.0] * (length - 1) + [float("-inf")]]
    rows += [(-i, 0, vector, "c", "e", 1) for i, vector in enumerate(bad)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def kept(frame) -> list:
    rows = [r for r in frame.collect() if r["embedding"] is not None and len(r["embedding"]) == 8]
    return [r for r in rows if all(x is not None and np.isfinite(x) for x in r["embedding"])]


def test_usable_vectors(spark):
    frame = odd_rows(spark)
    rows, length = usable_vectors(frame, "embedding")
    assert length == 8 and rows.count() == len(kept(frame))
    assert usable_vectors(frame.limit(0), "embedding")[1] == 0


def plain_codes(rows: list, parts: int, entries: int, rounds: int):
    """k-means by comparing every part with every entry."""
    rows = sorted(rows, key=lambda r: (r["vec_id"] is None, r["vec_id"], r["embedding"]))
    points = np.floor(256 * np.array([r["embedding"] for r in rows], "float64")).astype(int).reshape(len(rows), parts, -1)
    books = points[:entries].swapaxes(0, 1).copy()
    for _ in range(rounds + 1):
        gaps = [np.square(points[:, p, None] - books[p][None]).sum(-1) for p in range(parts)]
        codes = np.stack([g.argmin(1) for g in gaps], 1)
        final = books.copy()
        for p in range(parts):
            for e in set(codes[:, p]):
                books[p, e] = points[codes[:, p] == e, p].sum(0) // (codes[:, p] == e).sum()
    return sorted((str(r["vec_id"]), r["label"] or 0, codes[i].tolist(), int(sum(g[i].min() for g in gaps))) for i, r in enumerate(rows)), final


@pytest.mark.parametrize("parts, entries, leaf", [(4, 16, 100), (2, 64, 5), (8, 3, 1), (1, 1, 100)])
def test_codes_equal_a_plain_search(spark, monkeypatch, parts, entries, leaf):
    monkeypatch.setattr(vector_codes, "LEAF_POINTS", leaf)
    frame = odd_rows(spark)
    found, books = vector_codes.compress(frame, "vec_id", "embedding", parts, entries, 2)
    assert found.columns == ["vec_id", "label", "Whitened", "codes", "error"]
    rows, plain = plain_codes(kept(frame), parts, entries, 2)
    assert (books == plain).all()
    assert sorted((str(r["vec_id"]), r["label"] or 0, r["codes"], r["error"]) for r in found.collect()) == rows


def test_owned_balls_take_their_stored_sums():
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.integers(-9, 9, (800, 2)) + c for c in ([0, 0], [900, 0], [0, 900])])
    tree = vector_codes.build_tree(points)
    assert sorted(tree.order) == list(range(len(points)))
    for start, stop, radius, total in zip(tree.start, tree.stop, tree.radius, tree.total.reshape(-1, 2)):
        inside = points[tree.order[start:stop]]
        assert (inside.sum(0) == total).all()
        assert abs(vector_codes.distances(inside, total / len(inside)).max() - radius) < 1e-9
    _, topmost, single = vector_codes.nearest(tree, points[tree.order], np.array([[0, 0], [900, 0], [0, 900]]))
    assert len(single) == 0 and len(topmost) < 10


def test_codes_of_few_and_of_huge_vectors(spark):
    frame = odd_rows(spark)
    none, books = vector_codes.compress(frame.limit(0), "vec_id", "embedding")
    assert none.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        vector_codes.compress(frame, "vec_id", "embedding", parts=3)
    huge = spark.createDataFrame([(1, 0, [3e38, -3e38], "", "", 0), (2, 0, [0.0, 0.0], "", "", 0)], SCHEMA)
    found, books = vector_codes.compress(huge, "vec_id", "embedding", parts=1, entries=1, rounds=0)
    assert books.tolist() == [[[1 << 26, -(1 << 26)]]]
    assert {r["vec_id"]: r["error"] for r in found.collect()} == {1: 0, 2: 1 << 53}


def test_whitened_rows_equal_a_plain_decomposition(spark):
    frame = odd_rows(spark)
    rows, length = usable_vectors(frame, "embedding")
    model = whitening.fit(rows, "embedding", length, components=6)
    found = whitening.with_whitened(rows, "embedding", length, model)
    assert found.columns == ["vec_id", "label", "embedding", "codes", "Error", "whitened", "deviation"]
    got = found.collect()
    x = np.floor(64 * np.array([r["embedding"] for r in got], "float64")).astype(int) + 1_000_000
    n, moved = len(x), len(x) * x - x.sum(0)
    assert [r["deviation"] for r in got] == np.square(moved).sum(1).tolist()
    values, vectors = np.linalg.eigh(np.cov(moved / n, rowvar=False, bias=True))
    plain = (moved / n @ vectors / np.sqrt(values))[:, ::-1][:, :6]
    white = np.array([r["whitened"] for r in got])
    assert np.abs(np.abs(white) - np.abs(plain)).max() < 1e-8
    assert np.allclose(model.explained, values[::-1][:6] / values.sum())
    assert whitening.identity_error(rows, "embedding", length, model) < 1e-9


def test_whitening_where_rows_do_not_vary(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 3))
    dependent = np.column_stack([base, base[:, 0], np.full(60, 7.0), 1e-9 * base[:, 1]])  # repeated, constant, too small to see
    frame = lambda x: spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    model = whitening.fit(frame(dependent), "embedding", 6)
    assert len(model.explained) in (3, 4) and abs(model.explained.sum() - 1) < 1e-9
    assert whitening.identity_error(frame(dependent), "embedding", 6, model) < 1e-6
    same = frame(np.ones((5, 4)))
    still = whitening.fit(same, "embedding", 4)
    assert {tuple(r["whitened"]) for r in whitening.with_whitened(same, "embedding", 4, still).collect()} == {()}
    assert whitening.fit(same.limit(0), "embedding", 0).n == 0
